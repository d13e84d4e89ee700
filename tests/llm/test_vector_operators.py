"""Vector search and vector groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import bit_index, components, vector_duplicates

COLUMNS = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(1)
    centres = random.standard_normal((6, 16))
    vectors = [(centres[i % 6] + 0.05 * (i % 5) * random.standard_normal(16)).tolist() for i in range(240)]
    vectors[50] = vectors[49]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    labels = [i % 6 % 4 if i % 11 else None for i in range(len(vectors) + len(odd))]
    return [(i, v, labels[i], "x") for i, v in enumerate(vectors + odd)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def valid(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_top_k_matches_brute_force(vectors, rows):
    numbers = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, *_ in rows if valid(v)}
    found: dict[int, list] = {}
    for row in bit_index.top_k(vectors, vectors.where("vec_id % 7 = 0"), 4).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in (i for i in numbers if i % 7 == 0):
        scores = [(i, int(v @ numbers[query])) for i, v in numbers.items() if i != query and len(v) == len(numbers[query])]
        assert found.pop(query, []) == sorted(scores, key=lambda s: (-s[1], s[0]))[:4]
    assert not found


def test_vector_groups_match_brute_force(vectors, rows, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 16)
    usable = {i: (np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows if valid(v) and any(v) and label is not None}
    links: dict[int, list[int]] = {i: [] for i, *_ in rows}
    for a, (u, label) in usable.items():
        for b, (v, other) in usable.items():
            if a != b and label == other and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98:
                links[a].append(b)
    component = {i: i for i in links}
    for _ in links:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in links}
    found = vector_duplicates.link_vectors(vectors).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in found} == {
        (i, len(links[i]), component[i], component[i] == i) for i in links
    }
    assert sum(map(len, links.values())) > 100


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert bit_index.top_k(none, none).isEmpty()
    assert vector_duplicates.link_vectors(none).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(20, 35), (35, 21), (22, 35), (21, 20), (7, 7), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 13)} | {i: 20 for i in (20, 21, 22, 35)}
    assert len(found) == 16
