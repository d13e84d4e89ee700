"""Declared tables of the payments load: their columns, keys and layouts.

Three layers are stored, each partitioned by a ``p_date`` day column:

* staging: every well-typed source row, repeats included, plus reject tables
  holding the rows or lines that could not be staged and why;
* detail: complete, deduplicated operations and rates, keyed;
* mart: one row per day and source currency.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Currency all amounts are converted into, and the first day of the load.
REPORTING_CURRENCY = 420
LOAD_START = "2022-10-01"

# Longest text a varchar(30) staging column holds, in characters.
TEXT_LIMIT = 30

TRANSACTION_COLUMNS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]
TEXT_COLUMNS = ["country", "status", "transaction_type"]
RATE_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_with_div"]
MART_MEASURES = [
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]
MART_KEY = ["date_update", "currency_from"]
OPERATION_KEY = ["operation_id", "transaction_dt"]
RATE_KEY = ["currency_code", "currency_code_with", "date_update"]

SOURCE_TRANSACTIONS = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.ShortType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
    ]
)

# Operations as a feed delivers them, with the time of their delivery.
TRANSACTION_FEED = T.StructType([T.StructField("arrived_at", T.TimestampNTZType()), *SOURCE_TRANSACTIONS.fields])

SOURCE_RATES = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.ShortType()),
        T.StructField("currency_code_with", T.ShortType()),
        T.StructField("currency_with_div", T.DecimalType(9, 3)),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STAGED_TRANSACTIONS = T.StructType(
    SOURCE_TRANSACTIONS.fields + [T.StructField("p_date", T.DateType())]
)

STAGED_RATES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.ShortType()),
        T.StructField("currency_code_with", T.ShortType()),
        T.StructField("currency_with_div", T.DecimalType(5, 3)),
        T.StructField("p_date", T.DateType()),
    ]
)

DETAIL_OPERATIONS = STAGED_TRANSACTIONS
DETAIL_RATES = STAGED_RATES

MART = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.ShortType()),
        T.StructField("amount_total", T.DecimalType(17, 3)),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", T.DecimalType(17, 3)),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
    ]
)

# Rows that could not be staged: from a source table (the row itself as text)
# or from a delivered file (the raw line).
REJECTS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)

# Per day and transaction type: its operations and a quantile sketch of their amounts.
AMOUNT_SUMMARIES = T.StructType(
    [
        T.StructField("transaction_type", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("amounts", T.BinaryType()),
        T.StructField("p_date", T.DateType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, key, required columns and physical layout.

    ``hash_columns`` and ``sort_columns`` are the declared distribution and
    in-file order; every stored table is partitioned by ``p_date``.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    date_column: str | None = None
    hash_columns: tuple[str, ...] = ()
    sort_columns: tuple[str, ...] = ()
    generated: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def compared(self) -> list[str]:
        """Columns that decide which of two rows is the lesser, in that order:
        generated ones last, the partition day never."""
        return [*self.data_columns, *self.generated]

    @property
    def data_columns(self) -> list[str]:
        """Columns filled from input, by position: all but generated ones."""
        return [c for c in self.columns if c not in self.generated and c != "p_date"]


STAGING_TRANSACTIONS_SPEC = TableSpec(
    name="staging_transactions",
    schema=STAGED_TRANSACTIONS,
    required=("operation_id",),
    date_column="transaction_dt",
    hash_columns=("operation_id",),
    sort_columns=("operation_id",),
)
STAGING_RATES_SPEC = TableSpec(
    name="staging_currencies",
    schema=STAGED_RATES,
    date_column="date_update",
    hash_columns=("id",),
    sort_columns=("id",),
    generated=("id",),
)
OPERATIONS_SPEC = TableSpec(
    name="operations",
    schema=DETAIL_OPERATIONS,
    key=tuple(OPERATION_KEY),
    required=tuple(TRANSACTION_COLUMNS),
    date_column="transaction_dt",
    hash_columns=tuple(OPERATION_KEY),
    sort_columns=("transaction_dt",),
)
RATES_SPEC = TableSpec(
    name="currencies",
    schema=DETAIL_RATES,
    key=tuple(RATE_KEY),
    required=tuple(RATE_COLUMNS),
    date_column="date_update",
    hash_columns=("id",),
    sort_columns=("id",),
    generated=("id",),
)
MART_SPEC = TableSpec(
    name="global_metrics",
    schema=MART,
    key=tuple(MART_KEY),
    required=tuple(MART_KEY) + tuple(MART_MEASURES),
    date_column="date_update",
    hash_columns=tuple(MART_KEY),
    sort_columns=("date_update",),
)
