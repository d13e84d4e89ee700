"""A folder of stored tables and the write patterns the loads use.

Tables are Parquet datasets partitioned by ``p_date``:

* ``staging/transactions``, ``staging/currencies`` and their ``_rej`` tables
  only ever grow (appends);
* ``detail/operations`` and ``detail/currencies`` take appends of keys they
  do not hold yet;
* ``mart/global_metrics`` is rewritten day by day (dynamic partition
  overwrite) from merged rows materialised first;
* ``runs`` records each completed write: layer, table, day and run id; each
  record goes to its own folder, so writers running side by side never
  share a commit folder.

A table is created by its first write; reading a table not yet written gives
no rows.

Reads name the days they need, so Spark prunes partitions.  Writes assume a
single writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerline import schemas
from ledgerline.functions.time import as_date, date_in_days
from ledgerline.operators.layout import COMPRESSION, PLACED, by_day
from ledgerline.session import run_dir

RUNS = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("p_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

REJECTS_STORED = T.StructType(schemas.REJECTS.fields + [T.StructField("p_date", T.DateType())])

# Stored tables: name -> (relative folder, schema with p_date).
TABLES = {
    "staging_transactions": ("staging/transactions", schemas.STAGED_TRANSACTIONS),
    "staging_currencies": ("staging/currencies", schemas.STAGED_RATES),
    "staging_transactions_rej": ("staging/transactions_rej", REJECTS_STORED),
    "staging_currencies_rej": ("staging/currencies_rej", REJECTS_STORED),
    # Lines of delivered files that are named after no table.
    "staging_other_rej": ("staging/other_rej", REJECTS_STORED),
    # Written only by the staging stream: its file sink keeps a commit log
    # that readers follow, so batch appends must not share these folders.
    "staging_transactions_stream": ("staging/transactions_stream", schemas.STAGED_TRANSACTIONS),
    "staging_transactions_rej_stream": ("staging/transactions_rej_stream", REJECTS_STORED),
    "operations": ("detail/operations", schemas.DETAIL_OPERATIONS),
    "currencies": ("detail/currencies", schemas.DETAIL_RATES),
    "amount_summaries": ("detail/amount_summaries", schemas.AMOUNT_SUMMARIES),
    # The mart as it was before any load of this warehouse.
    "global_metrics_start": ("mart/global_metrics_start", T.StructType(schemas.MART.fields + [T.StructField("p_date", T.DateType())])),
    "global_metrics": ("mart/global_metrics", T.StructType(schemas.MART.fields + [T.StructField("p_date", T.DateType())])),
}


# Widest range read through a glob of day folders; wider ranges list the
# table and rely on partition pruning.
GLOB_DAY_LIMIT = 1000


class Warehouse:
    """Stored tables of one load under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._max_ids: dict[str, int] = {}
        # Tables known to have no replacement that was begun and not ended.
        self._whole: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A warehouse in a new folder under the session's shared folder;
        its tables are created by their first write."""
        return cls(spark, run_dir(spark, label))

    def path(self, table: str) -> str:
        return os.path.join(self.root, TABLES[table][0] if table in TABLES else table)

    def schema(self, table: str) -> T.StructType:
        return TABLES[table][1] if table in TABLES else RUNS

    def _stored(self, schema: T.StructType, path: str, base: str | None = None) -> DataFrame:
        """Parquet rows at ``path``; none if nothing is stored there yet.

        Any other failure to read is raised: taking it for an empty table
        would let keys in twice.
        """
        reader = self.spark.read.schema(schema)
        try:
            return (reader.option("basePath", base) if base else reader).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def create_tables(self) -> list[str]:
        """Create each declared table that does not exist yet as an empty,
        typed table; returns the tables created.  Existing tables are left
        as they are."""
        made = []
        for table in TABLES:
            if not self.exists(table):
                empty = self.spark.createDataFrame([], self.schema(table))
                empty.write.partitionBy("p_date").parquet(self.path(table))
                made.append(table)
        return made

    def read_folder(self, folder: str, schema: T.StructType) -> DataFrame:
        """Bookkeeping rows under the warehouse's root; none if nothing is stored yet."""
        return self._stored(schema, os.path.join(self.root, folder))

    def append_folder(self, folder: str, df: DataFrame) -> None:
        """Add bookkeeping rows, which are few, as one file."""
        df.coalesce(1).write.mode("append").parquet(os.path.join(self.root, folder))

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.schema(self.schema(table)).parquet(self.path(table))
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def read(self, table: str, start=None, end=None, days: list | None = None) -> DataFrame:
        """A stored table with its schema; with a bounded range or a day list,
        only those day folders are listed and read (a glob over the days with
        the table root as base path), so the cost does not grow with the
        number of stored days."""
        schema = self.schema(table)
        wanted = None
        if days is not None:
            wanted = sorted({as_date(d) for d in days})
        elif start is not None and end is not None:
            first, stop = as_date(start), as_date(end)
            span = max(0, (stop - first).days)
            if span <= GLOB_DAY_LIMIT:
                wanted = [first + dt.timedelta(days=i) for i in range(span)]
        if wanted is None or table == "runs":
            df = self._stored(schema, self.path(table))
        elif not wanted:
            df = self.spark.createDataFrame([], schema)
        else:
            pattern = os.path.join(self.path(table), "p_date={" + ",".join(d.isoformat() for d in wanted) + "}")
            df = self._stored(schema, pattern, self.path(table))
        if start is not None or end is not None:
            df = df.where(date_in_days(F.col("p_date"), start, end))
        if days is not None:
            df = df.where(F.col("p_date").isin(wanted))
        return df

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, one folder per day.

        The rows are rebalanced by day first: adaptive execution sizes the
        write tasks from the data, merging small days and splitting a very
        large day over several tasks, so file counts and task sizes stay
        bounded whatever the skew between days.  Rows with a column ``PLACED``
        lie that way already and are stored from where they are.
        """
        cols = self.schema(table).fieldNames()
        out = df.select(*cols) if PLACED in df.columns else by_day(df.select(*cols))
        out.write.mode("append").option("compression", COMPRESSION).partitionBy("p_date").parquet(self.path(table))

    def append_day(self, table: str, day: dt.date, df: DataFrame) -> None:
        """Append rows of one day straight to its folder, without a shuffle."""
        cols = [c for c in self.schema(table).fieldNames() if c != "p_date"]
        df.select(*cols).write.mode("append").parquet(self.day_path(table, day))

    def day_path(self, table: str, day: dt.date) -> str:
        return os.path.join(self.path(table), f"p_date={day.isoformat()}")

    def replace_days(self, table: str, df: DataFrame, days: list[dt.date] | None = None, file_column: str | None = None) -> None:
        """Replace day partitions so that a stop in between loses nothing.

        The new rows are stored apart and the replacement is recorded before
        any partition changes; ``finish_replacements`` completes one that was
        stopped.  ``days`` without rows in ``df`` become empty.  An earlier
        replacement that was stopped is completed first, or it would bring back
        older rows later.  ``file_column``, an int from 0, numbers the file that
        each row goes to; without it, files are sized by adaptive execution.
        """
        self.finish_replacements(table)
        folder = os.path.join(self.root, "_materialized", f"replace-{uuid.uuid4().hex[:12]}")
        df.select(*self.schema(table).fieldNames(), *([file_column] if file_column else [])).write.option(
            "compression", COMPRESSION
        ).parquet(folder)
        self._whole.discard(table)
        self.log("replace", table, [(day, 0) for day in days or [None]], folder)
        self._replace(table, folder, days or [], file_column)

    def _replace(self, table: str, folder: str, days: list[dt.date], file_column: str | None = None) -> None:
        schema = self.schema(table).fields + ([T.StructField(file_column, T.IntegerType())] if file_column else [])
        rows = self.spark.read.schema(T.StructType(schema)).parquet(folder)
        self.overwrite_days(table, rows, file_column)
        if days:
            kept = {r.p_date for r in rows.select("p_date").distinct().collect()}
            for day in sorted(set(days) - kept):
                none = self.spark.createDataFrame([], self.schema(table)).drop("p_date")
                none.write.mode("overwrite").parquet(self.day_path(table, day))
        self.log("replaced", table, [(None, 0)], folder)
        self._whole.add(table)

    def finish_replacements(self, table: str) -> int:
        """Complete recorded replacements of ``table`` that were stopped; how many.

        The run log is read once per table, as this object is the table's only
        writer; one that it leaves open itself is looked for again.
        """
        if table in self._whole:
            return 0
        runs = self.read("runs").where(F.col("table_name") == table)
        begun = runs.where("layer = 'replace'").groupBy("run_id").agg(
            F.min("finished_at").alias("at"), F.collect_set("p_date").alias("days")
        )
        ended = runs.where("layer = 'replaced'").select("run_id")
        stopped = begun.join(ended, "run_id", "left_anti").orderBy("at").collect()
        for row in stopped:
            self._replace(table, row.run_id, row.days)
        self._whole.add(table)
        return len(stopped)

    def overwrite_days(self, table: str, df: DataFrame, file_column: str | None = None) -> None:
        """Replace exactly the day partitions present in ``df``."""
        cols = self.schema(table).fieldNames()
        if file_column:
            n_files = (df.agg(F.max(file_column)).first()[0] or 0) + 1
            spread = df.repartitionById(n_files, F.col(file_column))
        else:
            spread = by_day(df)
        (
            spread.select(*cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy("p_date")
            .parquet(self.path(table))
        )

    def materialize(
        self, df: DataFrame, label: str, partition_by: str | None = None, file_rows: int | None = None
    ) -> DataFrame:
        """Write ``df`` to a new folder and read it back, cutting its lineage
        (so a later overwrite of its inputs cannot change it).  Files hold at most
        ``file_rows`` rows, if given."""
        folder = os.path.join(self.root, "_materialized", f"{label}-{uuid.uuid4().hex[:12]}")
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
        writer.option("maxRecordsPerFile", file_rows or 0).option("compression", COMPRESSION).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def max_id(self, table: str) -> int:
        """Largest stored id of a table with an ``id`` column (0 when empty).

        The table is scanned only when this warehouse object has not
        recorded its ids yet; after a write, ``note_max_id`` keeps the new
        maximum, so repeated loads do not rescan a growing table (one writer
        per table is assumed).
        """
        if table not in self._max_ids:
            value = self.read(table).agg(F.max("id")).first()[0]
            self._max_ids[table] = int(value or 0)
        return self._max_ids[table]

    def note_max_id(self, table: str, value: int) -> None:
        """Record the largest id just written to ``table``."""
        self._max_ids[table] = max(value, self._max_ids.get(table, 0))

    def log(self, layer: str, table: str, day_rows: list[tuple], run_id: str) -> None:
        """Record completed writes: one row per day written."""
        self.log_writes([(layer, table, day, n) for day, n in day_rows], run_id)

    def log_writes(self, writes: list[tuple], run_id: str) -> None:
        """Record completed writes of several tables: (layer, table, day, rows) each."""
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(layer, table, day, run_id, int(n), now) for layer, table, day, n in writes]
        if rows:
            folder = os.path.join(self.path("runs"), f"write_id={uuid.uuid4().hex}")
            self.spark.createDataFrame(rows, RUNS).write.parquet(folder)

    def open_run(self, name: str) -> str:
        """Id of the run called ``name`` that has begun but not ended, or of a new one."""
        runs = self.read("runs").where(F.col("table_name") == name)
        ended = runs.where("layer = 'end'").select("run_id")
        begun = runs.where("layer = 'begin'").join(ended, "run_id", "left_anti").select("run_id").first()
        if begun:
            return begun.run_id
        run_id = f"{name}:{uuid.uuid4().hex[:12]}"
        self.log("begin", name, [(None, 0)], run_id)
        return run_id

    def end_run(self, name: str, run_id: str) -> None:
        """Record that a run ended; the next one of this name starts afresh."""
        self.log("end", name, [(None, 0)], run_id)

    def has_logged(self, layer: str, table: str, run_id: str) -> bool:
        """Whether the run recorded a write of ``table`` in ``layer``."""
        of_run = (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("run_id") == run_id)
        return not self.read("runs").where(of_run).isEmpty()

    def done_days(self, layer: str, table: str, run_id: str, start=None, end=None) -> set:
        """Days whose write of ``table`` in ``layer`` the run completed."""
        runs = self.read("runs").select(*RUNS.fieldNames())
        runs = runs.where(
            (F.col("layer") == layer) & (F.col("table_name") == table) & (F.col("run_id") == run_id)
        )
        runs = runs.where(date_in_days(F.col("p_date"), start, end))
        return {r.p_date for r in runs.select("p_date").distinct().collect()}

    def day_counts(self, table: str) -> DataFrame:
        """Rows per stored day."""
        return self.read(table).groupBy("p_date").agg(F.count(F.lit(1)).alias("rows"))
