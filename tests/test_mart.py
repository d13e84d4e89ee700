"""The daily mart computed from the source tables matches its reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.plans.mart import global_metrics
from ledgerline.plans.mart_sql import GLOBAL_METRICS
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("fixture", ["sf_small", "sf_mid", "odd_dir"])
def test_global_metrics_matches_sql(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    n = assert_same_rows(global_metrics(spark, source), GLOBAL_METRICS, source)
    assert n > 0


def test_global_metrics_range_equals_union_of_days(spark, sf_small):
    whole = global_metrics(spark, sf_small, "2022-10-01", "2022-10-04").collect()
    days = []
    for start, end in [("2022-10-01", "2022-10-02"), ("2022-10-02", "2022-10-03"), ("2022-10-03", "2022-10-04")]:
        days += global_metrics(spark, sf_small, start, end).collect()
    assert sorted(whole) == sorted(days)
    assert {r.date_update.isoformat() for r in whole} <= {"2022-10-01", "2022-10-02", "2022-10-03"}


def test_ratio_rounds_half_up_from_exact_fraction(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.money import ratio_half_up

    df = spark.createDataFrame([(2001, 2000), (1001, 2000), (2, 3), (1, 8)], "n long, d long")
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("1.001"), Decimal("0.501"), Decimal("0.667"), Decimal("0.125")]
