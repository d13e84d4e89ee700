"""Turn documents into fill-in-the-middle examples, cut at line ends.

A text is cut into chunks where a rolling hash of its last bytes has a certain
form, so passages that documents share give the same chunks wherever they stand.
What a cut needs to know of a chunk (its lines, its code points, whether its last
line is open) is worked out once per worker and found again by the chunk's
content.  Adding up the chunks' counts gives the number of lines of a text and
leads to the one chunk that holds a given line's end; only that one is looked
into.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import table

#: Begin the prefix, suffix and middle of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes that decide on a chunk's end; a power of two.
WINDOW = 32
#: One place in so many ends a chunk; a power of two.
MEAN_CHUNK = 512
#: Bytes of chunks remembered per worker before the memory is emptied.
MEMORY_BYTES = 128 << 20

BYTE_VALUES = np.random.default_rng(13).integers(0, 1 << 32, 256, np.uint32)
EXAMPLE = "n long, form string, example string, prefix_chars long, middle_chars long"


class Chunk(NamedTuple):
    """What cutting needs to know of a chunk."""

    line_feeds: int
    chars: int
    is_open: bool  # text follows the last line feed


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, never within a code point.

    A place is an end if the hash of the WINDOW bytes before it has no low bits.
    The hash of a window is put together from those of its halves.
    """
    codes = np.frombuffer(data, np.uint8)
    hashes = BYTE_VALUES[codes]
    width = 1
    while width < WINDOW:
        hashes[width:] = hashes[width:] + (hashes[:-width] * np.uint32(pow(0x01000193, width, 1 << 32)))
        width *= 2
    ends = np.flatnonzero(hashes >> np.uint32(16) & np.uint32(MEAN_CHUNK - 1) == 0) + 1
    ends = ends[(ends >= WINDOW) & (ends < len(data))]
    ends = ends[codes[ends] & 0xC0 != 0x80]
    return np.append(ends, len(data))


class Cutter:
    """Counts and finds lines by the summaries of chunks it has seen before."""

    def __init__(self):
        self.known: dict[bytes, Chunk] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> Chunk:
        """The chunk's counts; a remembered chunk is one of equal content."""
        found = self.known.get(chunk)
        if found is None:
            if self.size > MEMORY_BYTES:
                self.known.clear()
                self.size = 0
            followers = sum(map(chunk.count, CONTINUATIONS)) if not chunk.isascii() else 0
            found = Chunk(chunk.count(b"\n"), len(chunk) - followers, not chunk.endswith(b"\n"))
            self.known[chunk] = found
            self.size += len(chunk) + 200
        return found

    def lines(self, text: str) -> "Lines":
        """The text's lines, ready to be cut."""
        data = text.encode("utf-8", "surrogatepass")
        ends = chunk_ends(data).tolist() if data else []
        chunks = [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        return Lines(chunks, [self.summary(chunk) for chunk in chunks])


#: The bytes that continue a code point in UTF-8.
CONTINUATIONS = [bytes([code]) for code in range(0x80, 0xC0)]


class Lines:
    """A text's lines, by the running sums of its chunks' counts."""

    def __init__(self, chunks: list[bytes], summaries: list[Chunk]):
        self.chunks = chunks
        self.feeds = np.cumsum([0, *(chunk.line_feeds for chunk in summaries)])
        self.chars = np.cumsum([0, *(chunk.chars for chunk in summaries)])
        self.count = int(self.feeds[-1]) + bool(summaries and summaries[-1].is_open)

    def end(self, line: int) -> int:
        """Code points up to the end of the first ``line`` lines."""
        if line == 0:
            return 0
        if line > self.feeds[-1]:
            return int(self.chars[-1])
        at = int(np.searchsorted(self.feeds, line)) - 1  # the chunk with that line feed
        chunk, byte = self.chunks[at], -1
        for _ in range(line - int(self.feeds[at])):
            byte = chunk.index(b"\n", byte + 1)
        return int(self.chars[at]) + len(chunk[: byte + 1].decode("utf-8", "surrogatepass"))


def _examples(fim_per_cent: int, spm_per_cent: int) -> Callable:
    def example(cutter: Cutter, text: str, h1: int, h2: int, h3: int, h4: int) -> tuple:
        lines = cutter.lines(text)
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= fim_per_cent:
            return lines.count, "plain", text, None, None
        first, second = sorted(lines.end(h % (lines.count + 1)) for h in (h1, h2))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if h4 % 100 < spm_per_cent:
            return lines.count, "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", first, second - first
        return lines.count, "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", first, second - first

    def examples(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        cutter = Cutter()
        for texts, draws in batches:
            rows = [example(cutter, text or "", *draw) for text, draw in zip(texts, draws, strict=True)]
            made = pd.DataFrame(rows, columns=[name.split()[0] for name in EXAMPLE.split(", ")])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return examples


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2 ** 32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, fim_per_cent: int = 100, spm_per_cent: int = 50, seed: int = 7) -> DataFrame:
    """A training example per row of ``docs``: ``doc_id``, ``n``, ``form``,
    ``example``, ``prefix_chars`` and ``middle_chars``.

    A text is cut at two of its ``n`` line ends, drawn from the id, into prefix,
    middle and suffix.  Of the texts, ``fim_per_cent`` in a hundred are rearranged,
    of those ``spm_per_cent`` in a hundred with the suffix first (form ``spm``) and
    the others with the prefix first (``psm``).  The rest, empty texts and ones that
    hold a mark themselves stay as they are (``plain``) and have no lengths.

    Null texts are empty; a null id draws like an empty one; repeated rows give the
    same example each; an empty table gives no rows; other columns are ignored.
    """
    made = F.pandas_udf(_examples(fim_per_cent, spm_per_cent), EXAMPLE)("text", draws(F.col("doc_id"), seed))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made of.

    No part holds a mark, so each mark's first place is where the next part starts.
    """

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        at, last = F.instr(example, second), F.instr(example, MIDDLE)
        start = len(first) + 1
        return (
            F.substring(example, F.lit(start), at - start),
            F.substring(example, at + len(second), last - at - len(second)),
            F.substring(example, last + len(MIDDLE), F.length(example)),
        )

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(example)
    )


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: how it was cut, and digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("example").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("example"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
