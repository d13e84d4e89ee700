"""Source reads and session settings."""

from __future__ import annotations

import os

import pytest

from ledgerline.schemas import SOURCE_TRANSACTIONS
from ledgerline.session import RECOMMENDED, tune
from ledgerline.sources.tables import MissingColumnError, read_declared


def test_missing_declared_column_is_an_error(spark, sf_small, scratch):
    path = os.path.join(scratch, "partial.parquet")
    spark.read.parquet(os.path.join(sf_small, "src_transactions.parquet")).drop("country").write.parquet(path)
    with pytest.raises(MissingColumnError, match="country"):
        read_declared(spark, path, SOURCE_TRANSACTIONS)


def test_declared_read_prunes_to_declared_columns(spark, sf_small, scratch):
    path = os.path.join(scratch, "wide.parquet")
    src = spark.read.parquet(os.path.join(sf_small, "src_transactions.parquet"))
    src.withColumn("extra", src.amount * 2).write.parquet(path)
    df = read_declared(spark, path, SOURCE_TRANSACTIONS)
    assert df.columns == SOURCE_TRANSACTIONS.fieldNames()
    assert df.count() == src.count()


def test_tune_keeps_existing_settings(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED}
    spark.conf.set(key, "32m")
    try:
        applied = tune(spark)
        assert key not in applied
        assert spark.conf.get(key) == "32m"
        assert set(applied) <= set(RECOMMENDED)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
