"""Combine the small files that repeated loads leave in day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.warehouse import Warehouse

TARGET_BYTES = 128 << 20


def stored_files(rows: DataFrame) -> DataFrame:
    """The data files of a stored table with their day, size and rows, from file metadata alone."""
    return rows.groupBy("p_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def grouped_files(files: DataFrame, target: int) -> DataFrame:
    """Number the new file (``file_no``, from 0) that each file's rows go to.

    A day's small files are lined up by size and cut every ``target`` bytes, so new files
    stay below twice the target; larger files keep a number of their own.  There is one
    row per stored file, so numbering them all in one task is cheap.
    """
    small = F.col("size") < target
    in_line = Window.partitionBy("p_date", small).orderBy("size", "path")
    before = F.coalesce(F.sum("size").over(in_line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = -F.row_number().over(in_line).cast("long")
    of_day = files.withColumn("of_day", F.when(small, F.floor(before / target)).otherwise(own))
    return of_day.withColumn("file_no", F.dense_rank().over(Window.orderBy("p_date", "of_day")) - 1)


def compact_files(wh: Warehouse, table: str, target: int = TARGET_BYTES) -> DataFrame:
    """Combine files below ``target`` bytes within each day of ``table``; per day, its
    rows and its files before and after.

    Days with fewer than two small files are not touched.  Parquet folders can only be
    replaced as a whole without a moment in which rows are missing or doubled, so a
    day's large files are copied along, each as it was.  The job goes on until no day
    has two small files, so running it again writes nothing.
    """
    if not wh.exists(table):
        return wh.spark.createDataFrame([], "p_date date, rows long, files_before long, files_after long")
    wh.finish_replacements(table)
    before = wh.materialize(stored_files(wh.read(table)), "files-before")
    files = before
    while True:
        scattered = files.where(F.col("size") < target).groupBy("p_date").count().where("count > 1 and p_date is not null")
        days = [row.p_date for row in scattered.collect()]
        if not days:
            break
        target_files = grouped_files(files.where(F.col("p_date").isin(days)), target).select("path", "file_no")
        rows = wh.read(table, days=days).withColumn("path", F.col("_metadata.file_path"))
        wh.replace_days(table, rows.join(target_files, "path"), file_column="file_no")
        files = wh.materialize(stored_files(wh.read(table)), "files-after")
    after = files.groupBy("p_date").agg(F.sum("rows").alias("rows"), F.count("path").alias("files_after"))
    counts = before.groupBy("p_date").agg(F.count("path").alias("files_before"))
    return after.join(counts, "p_date").select("p_date", "rows", "files_before", "files_after")
