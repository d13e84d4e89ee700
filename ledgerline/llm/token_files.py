"""Write documents as entropy-coded token files in document order, and read them.

A token file is a Parquet table with one row per segment: up to about four
million ids of whole documents, coded as one run (see ``rans``), beside the
documents' ids and lengths.  Spark's writer commits the files, so a lost
executor leaves no half-written segment behind, and any store that Spark
reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import rans
from ledgerline.llm.storage import table
from ledgerline.llm.tokens import encoder, tokenizer_file
from ledgerline.session import run_dir

END_ID = 2
SEGMENT_IDS = 1 << 22


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to a new folder.

    Documents are ordered by ``doc_id`` (null first; equal ones by text) across
    and within the files.  A null or empty text is its end id alone; an empty
    table gives a table without segments; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = (
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    segments = ordered.mapInPandas(
        _code_segments(tokenizer or tokenizer_file(), end_id),
        f"shard int, segment int, first_id long, n_ids long, doc_ids array<{id_type}>,"
        " doc_lengths array<long>, ids binary",
    )
    segments.write.option("compression", "none").parquet(path)


def _code_segments(path: str, end_id: int) -> Callable:
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        shard = TaskContext.get().partitionId()
        doc_ids, texts, waiting, segment, first_id = [], [], 0, 0, 0

        def coded() -> pd.DataFrame:
            ids = np.concatenate(texts)
            return pd.DataFrame(
                {
                    "shard": [shard],
                    "segment": [segment],
                    "first_id": [first_id],
                    "n_ids": [len(ids)],
                    "doc_ids": [list(doc_ids)],
                    "doc_lengths": [[len(text) for text in texts]],
                    "ids": [rans.encode(ids)],
                }
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else doc_id)
                texts.append(encode(text, end_id))
                waiting += len(texts[-1])
                if waiting >= SEGMENT_IDS:
                    yield coded()
                    segment, first_id, waiting = segment + 1, first_id + waiting, 0
                    doc_ids.clear()
                    texts.clear()
        if texts:
            yield coded()

    return code


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before this one.
    """
    segments = spark.read.parquet(path)
    starts = _shard_starts(segments)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    docs = segments.select("shard", "first_id", "doc_ids", "doc_lengths", "ids").mapInPandas(
        _split_segments, f"shard int, doc_id {id_type}, start_in_shard long, n_tokens long, ids binary"
    )
    return docs.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def _shard_starts(segments: DataFrame) -> DataFrame:
    """Ids before each shard: one row per task that wrote, so always small."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    )


def _split_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = rans.decode(row.ids).astype("<u4")
            lengths = np.asarray(row.doc_lengths, np.int64)
            ends = np.cumsum(lengths)
            for at in range(0, len(ends), 1000):
                part = slice(at, at + 1000)
                yield pd.DataFrame(
                    {
                        "shard": row.shard,
                        "doc_id": list(row.doc_ids[part]),
                        "start_in_shard": row.first_id + ends[part] - lengths[part],
                        "n_tokens": lengths[part],
                        "ids": [
                            ids[end - length : end].tobytes()
                            for end, length in zip(ends[part], lengths[part], strict=True)
                        ],
                    }
                )


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's documents as token files, read them back and digest the ids."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
