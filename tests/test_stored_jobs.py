"""Jobs that store tables match their reference SQL over the smallest folder
(and the odd tables for the file loads)."""

from __future__ import annotations

import pytest

from ledgerline.plans import backfill, layers


def test_any_table_can_be_ingested(spark, sf_small):
    from ledgerline.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "ingest-test")
    tables = [("transactions", "transaction_dt"), ("transaction_feed", "arrived_at")]
    received = {r.table_name: r.rows_received for r in layers.ingest_tables(spark, sf_small, tables, warehouse=wh).collect()}
    feed = spark.read.parquet(f"{sf_small}/transaction_feed.parquet")
    assert received["transaction_feed"] == feed.count() > 0
    stored = spark.read.schema(feed.schema).parquet(wh.path("staging/transaction_feed")).select(*feed.columns)
    assert stored.exceptAll(feed).isEmpty() and feed.exceptAll(stored).isEmpty()
    alone = layers.ingest_tables(spark, sf_small, tables[:1]).first()
    assert alone.rows_received == received["transactions"]


def test_clean_rates_ids_come_from_staging(spark, sf_small):
    from ledgerline.plans.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "rates-test")
    detail = layers.clean_rates(spark, sf_small, warehouse=wh)
    staged_ids = {r.id for r in wh.read("staging_currencies").select("id").collect()}
    kept = detail.collect()
    assert kept and all(r.id in staged_ids for r in kept)
    assert len({r.id for r in kept}) == len(kept)
