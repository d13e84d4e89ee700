"""Remove text that repeats an earlier document, byte for byte.

A byte goes if some string of 50 bytes that covers it also stands in a document
with a smaller id.  Texts are parsed into phrases (see ``phrases``) that hold
all such strings.  The phrases whose trigger occurs in one document only cannot
repeat and stay where they are; the others form the dictionary.  There the
strings are brought into order, which puts equal ones next to each other, and
each learns the smallest document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.phrases import content_keys, phrases, string_keys, trigger_keys
from ledgerline.llm.storage import stored, table

LENGTH = 50
#: Text per bucket of the dictionary; bounds what a task holds.
BUCKET_BYTES = 1 << 23
#: The filter of repeated triggers has a bit for every four bytes of text, at
#: most 2 ** 30 bits (128 MB).  A full filter lets more phrases through, which
#: costs time but changes no result.
MOST_FILTER_BITS = 30
#: Documents parsed together; their repeats need not leave the task.
BATCH_BYTES = 1 << 24


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and encoded texts in ascending id order, about BATCH_BYTES at a time."""
    ids, texts, size = [], [], 0

    def ordered() -> tuple[np.ndarray, list[bytes]]:
        numbers = np.array(ids, np.int64)
        order = np.argsort(numbers, kind="stable")
        return numbers[order], [texts[i] for i in order]

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            if text and len(text) * 4 >= LENGTH:
                ids.append(doc_id)
                texts.append(text.encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
            if size >= BATCH_BYTES:
                yield ordered()
                ids, texts, size = [], [], 0
    if ids:
        yield ordered()


def _emit_triggers(length: int, bucket_bits: int) -> Callable:
    """Per batch and bucket: trigger keys, those of several documents twice."""

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _batches(frames):
            found = list(trigger_keys(texts, length))
            keys = np.concatenate([key for key, _ in found])
            docs = ids[np.concatenate([text for _, text in found])]
            order = np.argsort(keys, kind="stable")  # texts, and so ids, stay ascending
            keys, docs = keys[order], docs[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            several = docs[np.append(first[1:], len(keys))[: len(first)] - 1] != docs[first]
            keys = np.repeat(keys[first], 1 + several)
            buckets = (keys >> np.uint64(64 - bucket_bits)).astype(np.int64)
            short = (keys >> np.uint64(32 - bucket_bits)).astype("<u4")
            used, starts = np.unique(buckets, return_index=True)
            parts = np.split(short, starts[1:])
            yield pd.DataFrame({"bucket": used, "keys": [part.tobytes() for part in parts]})

    return emit


def _filter_slice(slice_bits: int) -> Callable:
    """The bits of one bucket's triggers that more than one document has."""

    def build(group: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = np.sort(np.frombuffer(b"".join(part for frame in frames for part in frame["keys"]), "<u4"))
        repeated = keys[1:][keys[1:] == keys[:-1]]
        bits = np.zeros(1 << slice_bits, np.uint8)
        bits[repeated >> np.uint32(32 - slice_bits)] = 1
        yield pd.DataFrame({"bucket": [group[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return build


def _emit_phrases(length: int, bucket_bits: int, bitmap, filter_bits: int) -> Callable:
    """Phrases for the dictionary, and the parts that repeat within the batch.

    Of equal phrases only those of the smallest document leave; the others
    repeat that document for certain.  Their spans go to buckets below 0.
    """

    def wanted(keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - filter_bits)
        return (bitmap.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _batches(frames):
            found = [part for part in phrases(texts, length, wanted) if len(part.key)]
            if not found:
                continue
            contents = np.concatenate([content_keys(part) for part in found])
            numbers = np.concatenate([part.text for part in found])
            order = np.lexsort((numbers, contents))
            opens = np.diff(contents[order], prepend=~contents[order[:1]]) != 0
            least = ids[numbers[order]][np.flatnonzero(opens)][np.cumsum(opens) - 1]
            leaves = np.empty(len(order), bool)
            leaves[order] = ids[numbers[order]] == least
            start = np.concatenate([part.start for part in found])
            low = np.concatenate([part.low for part in found])
            high = np.concatenate([part.high for part in found])
            spans = np.stack([ids[numbers], start + low, start + high + length], axis=1).astype("<i8")[~leaves]
            n_buckets = 1 << bucket_bits
            if len(spans):
                yield pd.DataFrame({"bucket": [-1 - int(ids[0]) % n_buckets], "rows": [spans.tobytes()], "contents": [b""]})
            keys = np.concatenate([part.key for part in found])[leaves]
            rows = np.stack([ids[numbers], start, low, high], axis=1).astype("<i8")[leaves]
            content = np.concatenate([part.content for part in found])[leaves]
            buckets = (keys >> np.uint64(64 - bucket_bits)).astype(np.int64)
            order = np.argsort(buckets, kind="stable")
            used, starts = np.unique(buckets[order], return_index=True)
            yield pd.DataFrame(
                {
                    "bucket": used,
                    "rows": [rows[part].tobytes() for part in np.split(order, starts[1:])],
                    "contents": [content[part].tobytes() for part in np.split(order, starts[1:])],
                }
            )

    return emit


def repeated_spans(rows: np.ndarray, content: np.ndarray, length: int) -> np.ndarray:
    """Spans (document, start, end) of phrases that repeat smaller documents.

    ``rows`` has document, start, low and high of each phrase.
    """
    doc, start, low, high = rows.T
    whole, first, same = np.unique(
        np.ascontiguousarray(content).view(f"V{content.shape[1]}").ravel(), return_index=True, return_inverse=True
    )
    least = np.full(len(whole), np.iinfo(np.int64).max)
    np.minimum.at(least, same, doc)
    offsets = np.arange(content.shape[1] - length + 1)
    smallest = np.full((len(whole), len(offsets)), np.iinfo(np.int64).max)
    covered = (offsets >= low[first, None]) & (offsets <= high[first, None])
    keys = np.concatenate(
        [string_keys(content[first[at : at + 4096]], length) for at in range(0, len(first), 4096)]
    )[covered]
    order = np.argsort(keys, kind="stable")
    groups = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    docs = np.repeat(least, covered.sum(axis=1))[order]
    lowest = np.empty(len(keys), np.int64)
    lowest[order] = np.repeat(np.minimum.reduceat(docs, groups), np.diff(groups, append=len(keys)))
    smallest[covered] = lowest
    spans = []
    for at in range(0, len(doc), 1 << 16):
        part = slice(at, at + (1 << 16))
        gone = smallest[same[part]] < doc[part, None]
        edges = np.diff(gone.astype(np.int8), axis=1, prepend=0, append=0)
        phrase, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        origin = start[part][phrase]
        spans.append(np.stack([doc[part][phrase], origin + begin, origin + end - 1 + length], axis=1))
    return np.concatenate(spans)


def _resolve(length: int) -> Callable:
    def resolve(group: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(row.rows, row.contents) for frame in frames for row in frame.itertuples(index=False)]
        rows = np.frombuffer(b"".join(part for part, _ in parts), "<i8")
        if group[0] < 0:
            spans = rows.reshape(-1, 3)
        else:
            content = np.frombuffer(b"".join(part for _, part in parts), np.uint8)
            rows = rows.reshape(-1, 4)
            spans = repeated_spans(rows, content.reshape(len(rows), -1), length)
        yield pd.DataFrame({"doc": spans[:, 0], "span": spans[:, 1] << 32 | spans[:, 2]})

    return resolve


def _cut(frames: Iterator[pd.DataFrame], with_text: bool) -> Iterator[pd.DataFrame]:
    """Take the spans out of each text and digest what is left."""
    for frame in frames:
        rows = []
        for text, spans in zip(frame["text"], frame["spans"], strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, removed, runs = data, 0, 0
            if spans is not None and len(spans):
                spans = np.sort(np.asarray(spans, np.int64))
                starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
                opens = np.append(True, starts[1:] > ends[:-1])
                starts, ends = starts[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]
                removed, runs = int((ends - starts).sum()), len(starts)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
            rows.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        cut = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        cut.insert(0, "doc_id", frame["doc_id"].to_numpy())
        yield cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Each document without the bytes that repeat a document of smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept`` (the bytes that are left, null
    without ``with_text``; a run may begin or end within a character).  Null and empty texts have 0 bytes;
    texts shorter than ``length`` stay whole; repetition within a document is
    no reason to remove; rows with the same id count as one document; a row
    without id stays whole; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where(F.col("doc_id").isNotNull())
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(4, min(20, (total // BUCKET_BYTES).bit_length()))
    slice_bits = max(3, min(MOST_FILTER_BITS, (total // 4).bit_length()) - bucket_bits)
    filter_bits = bucket_bits + slice_bits

    triggers = known.mapInPandas(_emit_triggers(length, bucket_bits), "bucket long, keys binary")
    slices = triggers.groupBy("bucket").applyInPandas(_filter_slice(slice_bits), "bucket long, bits binary")
    bitmap = np.zeros((1 << filter_bits) // 8, np.uint8)
    size = (1 << slice_bits) // 8
    for row in slices.toLocalIterator():
        bitmap[row["bucket"] * size : (row["bucket"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    dictionary = known.mapInPandas(
        _emit_phrases(length, bucket_bits, shared, filter_bits), "bucket long, rows binary, contents binary"
    )
    spans = dictionary.groupBy("bucket").applyInPandas(_resolve(length), "doc long, span long")
    by_document = stored(spans.groupBy("doc").agg(F.collect_set("span").alias("spans")), "repeated-spans")
    joined = texts.join(by_document.hint("shuffle_hash"), texts.doc_id == by_document.doc, "left")
    return joined.select("doc_id", "text", "spans").mapInPandas(
        partial(_cut, with_text=with_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents, as a digest."""
    return remove_repeats(table(spark, folder, "documents"), with_text=False).drop("kept")
