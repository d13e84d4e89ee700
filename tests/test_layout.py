"""Stored layouts: day partitions, hash buckets sorted within files, tiers."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
from pyspark.sql import functions as F

from ledgerline.operators import layout as placing
from ledgerline.plans import layout
from ledgerline.plans.detail import operations_from_source


def test_partitioned_write_keeps_every_row_once_in_its_day(spark, sf_small, scratch):
    back = layout.partitioned_write(spark, sf_small, folder=scratch)
    ref = operations_from_source(spark, sf_small)
    assert sorted(back.collect()) == sorted(ref.collect())
    assert back.where(F.to_date("transaction_dt") != F.col("p_date")).count() == 0
    days = sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "p_date=*")))
    assert days and all(d.startswith("p_date=20") for d in days)


def test_clustered_files_hold_one_bucket_and_are_sorted(spark, sf_small, scratch):
    back = layout.clustered_write(spark, sf_small, buckets=4, folder=scratch)
    assert back.count() == operations_from_source(spark, sf_small).count()
    files = spark.read.parquet(scratch).withColumn("f", F.input_file_name())
    rows = files.select("f", "operation_id", "transaction_dt", "p_date").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append(r)
    bucket_of = {}
    for f, rs in by_file.items():
        keys = [(r.p_date, r.transaction_dt) for r in rs]
        assert keys == sorted(keys)
        bucket = os.path.basename(f).split("_")[1].split(".")[0]
        for r in rs:
            assert bucket_of.setdefault((r.operation_id, r.transaction_dt), bucket) == bucket


def test_age_tiers_follow_calendar_age(spark):
    from ledgerline.functions.time import age_tier

    days = [dt.date(2024, 1, 3), dt.date(2023, 11, 20), dt.date(2023, 10, 20), dt.date(2022, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    tier, grain = age_tier(F.col("d"), "2024-01-15")
    got = [(r.t, r.g) for r in df.select(tier.alias("t"), grain.alias("g")).collect()]
    assert got == [
        (dt.date(2024, 1, 3), "day"),
        (dt.date(2023, 11, 20), "day"),
        (dt.date(2023, 10, 1), "month"),
        (dt.date(2022, 1, 1), "year"),
    ]


def test_tiered_archive_keeps_rows_and_days(spark, sf_small, scratch):
    tiers = layout.tiered_compaction(spark, sf_small, folder=scratch).collect()
    assert sum(t.rows for t in tiers) == operations_from_source(spark, sf_small).count()
    archive = spark.read.parquet(scratch)
    assert archive.where(F.col("p_date") < F.col("tier_start")).count() == 0


def test_buckets_multiply_before_one_outgrows_a_task(spark):
    assert layout.bucket_count(spark.range(1000)) == 1
    assert layout.bucket_count(spark.range(9_000_000)) >= 4


def codecs(folder: str) -> set:
    return {row[0] for row in duckdb.sql(f"SELECT DISTINCT compression FROM parquet_metadata('{folder}/**/*.parquet')").fetchall()}


def test_clustered_files_are_stored_small(spark, sf_small, scratch):
    layout.clustered_write(spark, sf_small, folder=scratch)
    assert codecs(scratch) == {"ZSTD"}


def test_ids_of_any_form_survive_a_shuffle(spark):
    ids = ["0a1b2c3d-0000-1111-2222-aabbccddeeff", "0A1B2C3D-0000-1111-2222-AABBCCDDEEFF", "0a1b2c3d-0000-1111-2222-aabbccddeeff\n", "x", "", None]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "operation_id string, n int")
    packed = placing.pack_ids(df)
    assert packed.where("length(_id) = 16 and operation_id is null").count() == 1
    back = placing.unpack_ids(packed).select("operation_id", "n").collect()
    assert [r.operation_id for r in sorted(back, key=lambda r: r.n)] == ids
