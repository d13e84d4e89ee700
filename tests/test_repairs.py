"""Rejected lines that are staged after all, and those that stay rejected."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerline.plans import files_sql, repairs
from ledgerline.plans.warehouse import Warehouse
from tests.helpers import assert_same_rows

# Lines with deliberate faults, made up for the tests.
ID = "0000000a-0000-0000-0000-000000000000"
LINES = [
    f"{ID};1;2;840;aa;done;fee;5;2022-11-01 10:00:00",
    f"{ID};1.0;2.000;840.0;aa;done;fee;-5.0;01/11/2022 10:05",
    f"{ID};12.5;2.0;840;aa;done;fee;5;2022-11-01 10:00:00",
    f"{ID};1.0;2;840;aa;done;fee;abc;2022-11-01 10:00:00",
    f"{ID};1;2;840;aa;done;fee;5;31/02/2022 10:00",
    f"{ID};1.;2;840;aa;done;fee;5;2022-11-01 10:00:00",
    f"{ID};1.0;2;840;aa;done;fee;5;",
]


def left_rejected(wh: Warehouse) -> list[tuple]:
    return [tuple(row) for row in wh.read(repairs.REJECTS).select("line_no", "reason").orderBy("line_no").collect()]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(repairs.recover_rejects(spark, source), files_sql.RECOVERED_LINES, source)
