"""Hard negatives and the integer product against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import hard_negatives as mining

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 70), (65, 129, 67), (0, 5, 3)])
def test_product_is_exact(shape):
    random = np.random.default_rng(3)
    a = random.integers(-(1 << 40), 1 << 40, shape[:2])
    b = random.integers(-(1 << 15), 1 << 15, shape[1:])
    assert (mining.multiply(a, b) == a @ b).all()


def valid(row: tuple) -> bool:
    vec_id, vector, label, _ = row
    return None not in (vec_id, label) and bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def brute_force(rows: list[tuple], anchor_ids: set[int]) -> list[tuple]:
    numbers = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label, _ in filter(valid, rows)]
    found = []
    for anchor, vector, label in numbers:
        if anchor not in anchor_ids:
            continue
        scored = sorted((-int(v @ vector), i, of) for i, v, of in numbers if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:3]:
            fit = [(i, -s) for s, i, of in scored if of != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            found += [(anchor, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(fit[:4], 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "CANDIDATE_ROWS", 16)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 8)
    random = np.random.default_rng(2)
    vectors = (random.integers(-2, 5, (150, 6)) / 8).tolist()  # few values, so that many scores tie
    vectors[40] = vectors[41]
    odd = [None, [], [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0], [0.5, 2.0], [-1.0] * 6]
    rows = [(i, v, i % 3 if i % 13 else None, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], 1, "x")]
    table = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = mining.hard_negatives(table, table.where("vec_id % 5 = 0"), n_positives=3, n_negatives=4).collect()
    expected = brute_force(rows, set(range(0, 200, 5)))
    assert sorted(map(tuple, found)) == expected
    assert len(expected) > 100


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 0, "x"), (3, [0.5, 0.5], 1, "x"), (3, [0.5, 0.5], 1, "x")]
    table = spark.createDataFrame(rows, COLUMNS)
    found = mining.hard_negatives(table, table.where("vec_id = 1")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 3, 65536, 32768), (1, 2, 2, 3, 65536, 32768)]
    none = table.where("false")
    assert mining.hard_negatives(none, none).isEmpty()
    assert mining.hard_negatives(table, none).isEmpty()
