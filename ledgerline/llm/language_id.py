"""Name each document's language from word labels of a conditional random field.

The model (see ``language_crf``) is fitted on a bounded sample of labelled
documents and then labels every word of every text, so texts that switch
between languages are named by what most of their words are.  Long runs of
letters, as in languages written without spaces, are read in pieces that count
as a word each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.language_crf import LETTERS, LanguageCrf, fit, spread
from ledgerline.llm.storage import free_name, table

#: The training sample: about so many documents per language, and at most so
#: many words from the middle of each.
SAMPLE_DOCS = 250
SAMPLE_WORDS = 400
UNKNOWN = "und"
#: Different words, or pieces of them, remembered per worker before the memory is emptied.
MEMORY_WORDS = 400_000
BATCH_WORDS = 1 << 18
PREDICTED = "lang_pred string, score double, is_known boolean"


def held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from: a quarter, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def pieces_of(word: str) -> list[str]:
    """The word in lower case without digits, marks and punctuation, cut every LETTERS letters."""
    letters = "".join(filter(str.isalpha, word)).lower()
    return [letters[at : at + LETTERS] for at in range(0, len(letters), LETTERS)]


def fit_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS) -> LanguageCrf:
    """Fit on a hash-based sample of ``docs`` with a text and a ``lang``.

    The sample is about ``sample_docs`` documents per language, so what reaches
    the driver is bounded by the number of languages alone.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    words = F.split(F.trim("text"), r"\s+")
    middle = F.greatest(F.lit(1), F.floor((F.size(words) - sample_words) / 2)).cast("int")
    most_letters = sample_words * LETTERS  # bounds texts without spaces
    start = F.greatest(F.lit(1), F.floor((F.length("part") - most_letters) / 2)).cast("int")
    sample = (
        labelled.where(chance < F.element_at(share, F.col("lang")))
        .select("lang", F.array_join(F.slice(words, middle, sample_words), " ").alias("part"))
        .select("lang", F.col("part").substr(start, F.lit(most_letters)).alias("part"))
        .orderBy("lang", "part")
        .collect()
    )
    texts = [[piece for word in row["part"].split() for piece in pieces_of(word)] for row in sample]
    return fit(texts, [row["lang"] for row in sample])


class _Labeller:
    """Sums word probabilities per text, remembering the scores of known words."""

    def __init__(self, model: LanguageCrf):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.first = np.zeros(0, np.int64)
        self.n_pieces = np.zeros(0, np.int64)
        self.scores = np.zeros((0, len(self.model.labels)), np.float32)
        self.usual = np.zeros_like(self.scores)

    def _learn(self, words: set[str]) -> None:
        new = sorted(words)
        pieces = [pieces_of(word) for word in new]
        n_pieces = np.array([len(found) for found in pieces], np.int64)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
        self.first = np.concatenate([self.first, len(self.scores) + np.cumsum(n_pieces) - n_pieces])
        self.n_pieces = np.concatenate([self.n_pieces, n_pieces])
        scores, usual = self.model.emissions([piece for found in pieces for piece in found])
        self.scores = np.concatenate([self.scores, scores])
        self.usual = np.concatenate([self.usual, usual])

    def sums(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its pieces' summed label probabilities, their number, and how usual they are.

        Each piece is held against the language it is labelled with.
        """
        if max(len(self.number), len(self.scores)) > MEMORY_WORDS:
            self._forget()
        if new := set().union(*texts) - self.number.keys():
            self._learn(new)
        lengths = [len(text) for text in texts]
        words = np.fromiter((self.number[word] for text in texts for word in text), np.int64, sum(lengths))
        n_pieces = self.n_pieces[words]
        at = spread(self.first[words], n_pieces)
        owner = np.repeat(np.repeat(np.arange(len(texts)), lengths), n_pieces)
        n_words = np.bincount(owner, minlength=len(texts))
        totals = np.zeros((len(texts), len(self.model.labels)))
        usual = np.zeros(len(texts))
        if len(at):
            marginals = self.model.marginals(self.scores[at], n_words)
            for label in range(totals.shape[1]):
                totals[:, label] = np.bincount(owner, marginals[:, label], len(texts))
            usual = np.bincount(owner, np.einsum("wl,wl->w", marginals, self.usual[at]), len(texts))
        return totals, n_words, usual


def predict_language(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    ``score`` is the mean probability of the named language over the text's
    words.  A text that is null or has no letter gets ``und`` and score 0, as
    does every text if the model has learned no language.  Only ``text`` is
    looked at.
    """
    predicted = F.pandas_udf(_predictor(model), PREDICTED)(F.col("text"))
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(*kept, predicted.alias("predicted")).select(*kept, "predicted.lang_pred", "predicted.score")


def _predictor(model: LanguageCrf) -> Callable:
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(model)
        names = np.array([*model.labels, UNKNOWN], dtype=object)

        def named(texts: list[list[str]]) -> pd.DataFrame:
            totals, n_words, usual = labeller.sums(texts)
            known = n_words > 0
            best = np.where(known, totals.argmax(axis=1), len(names) - 1)
            score = np.where(known, totals.max(axis=1) / np.maximum(n_words, 1), 0.0)
            return pd.DataFrame({"lang_pred": names[best], "score": score.clip(0, 1), "is_known": known & (usual >= 0)})

        for batch in batches:
            if not model.labels:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(batch), "score": 0.0, "is_known": False})
                continue
            done, waiting, n_words = [], [], 0
            for text in batch:
                waiting.append((text or "").split())
                n_words += max(len(waiting[-1]), len(text or "") // LETTERS)
                if n_words >= BATCH_WORDS:
                    done.append(named(waiting))
                    waiting, n_words = [], 0
            if waiting:
                done.append(named(waiting))
            yield pd.concat(done, ignore_index=True) if done else pd.DataFrame({"lang_pred": [], "score": [], "is_known": []})

    return predict


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a quarter of them never taught."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is mostly in languages learned from them.

    What counts is how usual a text's letter sequences are in these languages,
    not which of them fits best: one always does.  Null texts and ones without
    letters go; repeated rows stay or go together; an empty table stays empty.
    """
    predicted = F.pandas_udf(_predictor(fit_language_model(docs)), PREDICTED)(F.col("text"))
    name = free_name(docs, "predicted")
    return docs.withColumn(name, predicted).where(F.col(f"{name}.is_known")).select(*docs.columns)
