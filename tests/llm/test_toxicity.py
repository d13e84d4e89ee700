"""Toxicity scores: the example index against brute force, and accuracy on unseen texts.
All words and texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import toxicity
from ledgerline.llm.example_index import BLOCK, ExampleIndex


def test_nearest_examples_match_brute_force():
    random = np.random.default_rng(4)
    n, n_terms = 5 * BLOCK + 7, 40
    counts = random.poisson(0.15, (n, n_terms))
    counts[30:60] = counts[0]  # equal examples, so that cosines tie
    owners, terms = np.nonzero(counts)
    index = ExampleIndex(owners, terms, counts[owners, terms].astype(float), n, n_terms)
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * index.idf
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    for _ in range(60):
        at = np.sort(random.choice(n_terms, random.integers(1, 6), replace=False))
        often = random.integers(1, 4, len(at))
        query = np.zeros(n_terms)
        query[at] = (1 + np.log(often)) * index.idf[at]
        cosines = weights @ (query / np.linalg.norm(query))
        found, scores = index.nearest(at.tolist(), often.tolist(), 9)
        expected = np.sort(cosines[cosines > 1e-12])[::-1][:9]
        assert np.allclose(scores, expected)
        assert np.allclose(cosines[found], scores)
        assert len(set(found.tolist())) == len(found)


@pytest.fixture(scope="module")
def corpus(spark):
    """600 texts of chance words; every fifth has forms of two stems, which makes it toxic."""
    random = np.random.default_rng(8)
    syllables = ["ka", "lo", "mi", "ter", "un", "so", "ve", "ri", "an", "do"]
    rows = []
    for i in range(600):
        words = ["".join(random.choice(syllables, random.integers(1, 5))) for _ in range(random.integers(20, 120))]
        if i % 5 == 0:
            at = random.integers(0, len(words), 3)
            for place, stem in zip(at, random.choice(["grobax", "fyzzil"], 3), strict=True):
                words[place] = stem + random.choice(syllables)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    return docs, labels


def test_unseen_texts_are_told_apart(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 4 <> 2"))
    found = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 4 = 2").collect()
    wrong = [row.doc_id for row in found if row.predicted != row.toxic]
    assert len(found) == 150 and len(wrong) <= 3
    assert all(row.evidence and row.evidence[0].toxic == 1 for row in found if row.toxic and row.predicted)
    assert all(0 <= row.score <= 1 for row in found)


def test_odd_texts(spark, corpus):
    docs, labels = corpus
    labels = labels.union(labels.limit(9)).union(spark.createDataFrame([(None, 1), (3, None), (9999, 1), (4, 7)], labels.schema))
    model = toxicity.fit_toxicity(docs, labels)
    texts = [None, "", "\n", "123", "grobaxlo", "grobaxlo", "ka " * 50_000 + "grobaxun fyzzilka", "無" * 5000]
    odd = spark.createDataFrame(list(enumerate(texts)), "predicted int, text string").withColumnRenamed("predicted", "evidence")
    found = toxicity.score_toxicity(odd, model).collect()
    assert [row.predicted for row in found] == [0, 0, 0, 0, 1, 1, 1, 0]
    assert found[0].score == found[1].score == found[3].score
    assert found[4].score == found[5].score


def test_empty_tables_and_missing_labels(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels.where("false"))
    assert {row.score for row in toxicity.score_toxicity(docs.limit(5), model).collect()} == {0.0}
    one_sided = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert {row.predicted for row in toxicity.score_toxicity(docs.limit(5), one_sided).collect()} == {0}
    assert toxicity.score_toxicity(docs.where("false"), model).isEmpty()


def test_document_report(spark, sf_mid):
    found = toxicity.document_toxicity(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    assert found.columns == ["doc_id", "held_out", "score", "predicted", "evidence"]
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.9 * len(rows)
    assert found.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
