"""Properties over generated rows: deduplication ignores row order and
partitioning, and every delivered line is either staged or rejected.
The generated ids, lines and values are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.dedup import dedup_transactions
from ledgerline.schemas import EXPORT_LINES, SOURCE_TRANSACTIONS

IDS = [f"00000000-0000-0000-0000-{n:012d}" for n in range(4)]
TIMES = [dt.datetime(2022, 10, 1, 9, 0, 0, 1000 * k) for k in range(3)]

rows = st.lists(
    st.tuples(
        st.sampled_from(IDS),
        st.one_of(st.none(), st.integers(-2, 3)),
        st.integers(1, 3),
        st.sampled_from([410, 420]),
        st.one_of(st.none(), st.sampled_from(["a", "b", "ø"])),
        st.sampled_from(["done", "queued"]),
        st.just("fee"),
        st.integers(-5, 5),
        st.sampled_from(TIMES),
    ),
    min_size=1,
    max_size=30,
)

RUN = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@RUN
@given(rows=rows, seed=st.integers(0, 1000), parts=st.integers(1, 5))
def test_dedup_ignores_order_and_partitioning(spark, rows, seed, parts):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = dedup_transactions(spark.createDataFrame(rows, SOURCE_TRANSACTIONS)).collect()
    b = dedup_transactions(spark.createDataFrame(shuffled, SOURCE_TRANSACTIONS).repartition(parts)).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)
    assert len(a) == len({(r[0], r[8]) for r in rows})


fields = st.one_of(
    st.sampled_from(["", "1", "-7", "1.0", "abc", '"x;y"', '"q""q"', '"open', "2022-10-01 00:00:00", IDS[0]]),
    st.text(alphabet=';"ab1- \r', max_size=6),
)
