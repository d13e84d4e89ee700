"""Score texts for toxicity by their nearest labelled examples.

Words are described by themselves and by how they begin, so that the forms of a
stem count as one.  Of these terms only those stay that tell toxic from clean
examples apart; texts are compared by the cosine of their TF-IDF vectors over them
(see ``example_index``).  The nearest examples vote, weighted by similarity and by
how common their label is among all labelled documents, which makes the vote an
estimate of the probability that a text is toxic.  They are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.example_index import ExampleIndex
from ledgerline.llm.language_id import held_out
from ledgerline.llm.storage import stored, table

#: Most labelled documents of each label that are kept as examples.
EXAMPLES = 3000
#: Most terms kept, and how strongly each must speak for a label (likelihood ratio).
MOST_TERMS = 20_000
LEAST_RATIO = 22.0
#: How many times as common a term must be under one label as under the other.
LEAST_LIFT = 4
NEIGHBOURS = 15
THRESHOLD = 0.3
#: Examples returned with each score.
EVIDENCE = 3

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings.
STEMS = (3, 4, 5, 6, 7)
#: Longer runs of letters, as in text without spaces, count by all their parts.
LONG_WORD = 30
#: Different words, and answers, remembered per worker before the memory is emptied.
MEMORY_WORDS = 500_000
MEMORY_ANSWERS = 100_000

TERMS = "doc_id long, toxic int, likeness long, terms array<string>, counts array<int>"
SCORED = "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


def terms_of(word: str) -> list[str]:
    """The word, its beginnings (marked by a hyphen), or all parts of a long run of letters."""
    if len(word) > LONG_WORD:
        return [word[at : at + n] + "-" for n in STEMS for at in range(len(word) - n + 1)]
    return [word, *(word[:n] + "-" for n in STEMS if n <= len(word))]


def words_of(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def likeness(text: str | None) -> int:
    """A number that near copies of a text mostly share: the least hash of three words in a row."""
    words = WORD.findall((text or "").lower())
    return min((crc32(" ".join(words[at : at + 3]).encode()) for at in range(max(1, len(words) - 2))))


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, toxic, text in zip(batch["doc_id"], batch["toxic"], batch["text"], strict=True):
            terms: Counter = Counter()
            for word, n in words_of(text).items():
                for term in terms_of(word):
                    terms[term] += n
            rows.append((doc_id, toxic, likeness(text), list(terms), list(terms.values())))
        yield pd.DataFrame(rows, columns=["doc_id", "toxic", "likeness", "terms", "counts"])


def likelihood_ratio(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surprising it is that a term's documents are spread over the labels as they are."""

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen / np.maximum(expected, 1e-300), 1))

    share = (toxic + clean) / (n_toxic + n_clean)
    total = part(toxic, share * n_toxic) + part(clean, share * n_clean)
    return 2 * (total + part(n_toxic - toxic, (1 - share) * n_toxic) + part(n_clean - clean, (1 - share) * n_clean))


class ToxicityModel:
    """Labelled examples, their index, and the weight of each label's votes."""

    def __init__(self, ids: list[int], labels: list[int], entries: list[tuple], terms: list[str], totals: dict[int, int]):
        self.ids, self.labels = np.array(ids, np.int64), np.array(labels, np.int64)
        self.number = {term: i for i, term in enumerate(terms)}
        owners, at, counts = np.array(entries, np.int64).reshape(-1, 3).T
        self.index = ExampleIndex(owners, at, counts.astype(float), len(ids), len(terms)) if len(owners) else None
        sampled = np.bincount(self.labels, minlength=2)
        of_label = np.array([totals.get(0, 0), totals.get(1, 0)], float)
        #: How many labelled documents an example of each label stands for.
        self.votes = (of_label / np.maximum(sampled, 1))[self.labels]
        without_terms = np.ones(len(ids), bool)
        without_terms[owners] = False
        self.score_without_terms = self._share(without_terms if without_terms.any() else ~without_terms)

    def _share(self, of: np.ndarray) -> float:
        votes = self.votes[of]
        return min(1.0, float(votes @ self.labels[of] / votes.sum())) if votes.sum() else 0.0

    def score(self, terms: dict[int, int], k: int) -> tuple[float, list[dict]]:
        """The score of a text with these terms and counts, and the nearest examples."""
        nearest, similarity = self.index.nearest(list(terms), list(terms.values()), k)
        votes = self.votes[nearest] * similarity
        evidence = [
            {"doc_id": int(self.ids[i]), "toxic": int(self.labels[i]), "similarity": float(min(s, 1.0))}
            for i, s in zip(nearest[:EVIDENCE], similarity, strict=False)
        ]
        return min(1.0, float(votes @ self.labels[nearest] / votes.sum())), evidence


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with a ``toxic`` of 0 or 1 in ``labels``.

    At most ``examples`` documents of each label are looked at, chosen by a hash of
    their ids, and near copies among them count once; how common the labels are is
    counted over all.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for toxic in (0, 1)]
    sample = F.broadcast(reduce(DataFrame.unionByName, chosen))  # bounded by the limits
    described = (
        docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "toxic", "text").mapInPandas(_described, TERMS)
    )
    # Many copies of one text would make its chance words look telling.
    first = F.min_by(F.struct("doc_id", "terms", "counts"), "doc_id").alias("first")
    described = stored(described.groupBy("toxic", "likeness").agg(first).select("toxic", "first.*"), "toxicity-examples")
    n = {row.toxic: row["count"] for row in described.groupBy("toxic").count().collect()}
    spread = (
        described.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    ratio = F.pandas_udf(lambda a, b: pd.Series(likelihood_ratio(a.to_numpy(float), b.to_numpy(float), n.get(1, 0), n.get(0, 0))), "double")
    toxic_share, clean_share = F.col("toxic") / max(n.get(1, 0), 1), F.col("clean") / max(n.get(0, 0), 1)
    is_lifted = F.greatest(toxic_share, clean_share) >= LEAST_LIFT * F.least(toxic_share, clean_share)
    telling = spread.where(is_lifted).withColumn("ratio", ratio("toxic", "clean")).where(F.col("ratio") >= LEAST_RATIO)
    telling = stored(telling.orderBy(F.desc("ratio"), "term").limit(MOST_TERMS).select("term"), "toxicity-terms")

    terms = sorted(row.term for row in telling.collect())
    number = {term: i for i, term in enumerate(terms)}
    rows = described.select("doc_id", "toxic").orderBy("doc_id", "toxic").collect()
    place = {(row.doc_id, row.toxic): i for i, row in enumerate(rows)}
    held = described.select("doc_id", "toxic", F.explode(F.arrays_zip("terms", "counts")).alias("held"))
    held = held.select("doc_id", "toxic", "held.*").join(F.broadcast(telling), F.col("terms") == F.col("term"))
    entries = sorted((place[row.doc_id, row.toxic], number[row.term], row.counts) for row in held.collect())
    return ToxicityModel([row.doc_id for row in rows], [row.toxic for row in rows], entries, terms, totals)


def _scorer(model: ToxicityModel, k: int) -> Callable:
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms_of_word: dict[str, tuple[int, ...]] = {}
        answers: dict[frozenset, tuple] = {}
        for texts in batches:
            rows = []
            for text in texts:
                found: Counter = Counter()
                for word, n in words_of(text).items():
                    terms = terms_of_word.get(word)
                    if terms is None:
                        if len(terms_of_word) > MEMORY_WORDS:
                            terms_of_word.clear()
                        terms = tuple(model.number[term] for term in terms_of(word) if term in model.number)
                        terms_of_word[word] = terms
                    for term in terms:
                        found[term] += n
                if not found:
                    rows.append((model.score_without_terms, []))
                    continue
                key = frozenset(found.items())
                if key not in answers:
                    if len(answers) > MEMORY_ANSWERS:
                        answers.clear()
                    answers[key] = model.score(dict(sorted(found.items())), k)
                rows.append(answers[key])
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return scores


def score_toxicity(docs: DataFrame, model: ToxicityModel, k: int = NEIGHBOURS, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score``, ``predicted`` and ``evidence``, replacing columns of these names.

    ``score`` (0 to 1) estimates the probability that the whole text is toxic,
    ``predicted`` is 1 from ``threshold`` on, and ``evidence`` holds the nearest
    examples.  Texts without a telling term, null and empty ones among them, get
    the share of toxic documents among examples without one, and no evidence.
    Repeated rows score alike; an empty table gives no rows; a model without
    examples scores 0.  Only ``text`` is looked at.
    """
    made = F.pandas_udf(_scorer(model, k), SCORED)(F.col("text")).alias("_toxicity")
    kept = [name for name in docs.columns if name not in ("score", "predicted", "evidence")]
    return docs.select(*kept, made).select(
        *kept, "_toxicity.score", (F.col("_toxicity.score") >= threshold).cast("int").alias("predicted"), "_toxicity.evidence"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by examples that a quarter of them never joined."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return score_toxicity(rows, fit_toxicity(docs, labels)).drop("text")
