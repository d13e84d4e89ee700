"""Fill-in-the-middle examples against a line splitter.  The texts are made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import fill_in_middle as fim

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def texts() -> list[str | None]:
    random = np.random.default_rng(5)
    letters = np.array(list("abcdefgh é漢😀\n\n"))
    made = ["".join(random.choice(letters, n)) for n in (1, 3, 40, 400, 4000, 60_000)]
    passage = "".join(random.choice(letters, 5000))
    odd = [None, "", "\n", "\n\n\n", "no end", "a\r\nb\n", "one <P> mark\nx", "<M>", "a<\nb<\n<S", "x" * 100_000, "<", "\0\n\0"]
    return made + odd + [passage + "end", "start\n" + passage, passage]


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 80:
        return doc_id, len(lines), "plain", text, None, None
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if h4 % 100 < 50:
        return doc_id, len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_examples_match_line_splitter_and_restore(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(texts() * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    made = fim.fill_in_middle(docs, fim_per_cent=80)
    found = made.withColumn("restored", fim.restored(F.col("example"), F.col("form"))).orderBy("doc_id").collect()
    assert [tuple(row)[:6] for row in found] == [expected(i, text) for i, text, *_ in rows]
    assert [row.restored for row in found] == [text or "" for _, text, *_ in rows]
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (1, None)], "doc_id long, text string")
    first, second, empty = sorted(fim.fill_in_middle(docs).collect(), key=lambda row: row.doc_id or 0)
    assert first == second and first.n == 2
    assert (empty.n, empty.form, empty.example) == (0, "plain", "")
    assert fim.fill_in_middle(docs.where("false")).isEmpty()


def test_shared_passages_share_chunks():
    cutter = fim.Cutter()
    random = np.random.default_rng(6)
    passage = random.integers(97, 123, 20_000, np.uint8).tobytes().decode()
    whole = cutter.lines(passage)
    known = len(cutter.known)
    moved = cutter.lines("something else\n" + passage)
    assert len(whole.chunks) > 20
    assert len(cutter.known) - known <= 2


def test_remembered_chunks_are_bounded(monkeypatch):
    monkeypatch.setattr(fim, "MEMORY_BYTES", 1000)
    cutter = fim.Cutter()
    for i in range(50):
        assert cutter.lines(f"{i}\n" * 300).count == 300
    assert cutter.size < 10_000


def test_document_report(spark, sf_small):
    found = fim.document_examples(spark, sf_small)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))
    joined = found.join(texts, "doc_id").collect()
    assert len(joined) == texts.count()
    assert all(row.restored_sha256 == row.text_sha256 for row in joined)
    assert all((row.form == "plain") == (row.output_sha256 == row.text_sha256) for row in joined)
