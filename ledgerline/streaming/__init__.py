"""Structured Streaming jobs over arriving source operations.

Each job takes a streaming DataFrame of source transaction rows (for
example ``spark.readStream.schema(SOURCE_TRANSACTIONS).parquet(landing)``)
and a checkpoint folder, and applies the same staging, cleaning and mart
rules as the batch loads, so the final stored tables equal the batch
results whatever the batch sizes, lateness, stops and restarts.
"""
