"""Reference SQL (DuckDB) for loads from several sources."""

from ledgerline.plans.files_sql import PARSED
from ledgerline.plans.mart_sql import merged_mart
from ledgerline.plans.staging_sql import CONFORMS, DETAIL_OPS, DETAIL_RATES, PAIRS

_NINE = ("operation_id, account_number_from, account_number_to, currency_code, country, status, "
         "transaction_type, amount, transaction_dt")

# The stored mart with the rows that all sources give together merged in.
ALL_SOURCES_TO_MART = merged_mart(with_pairs=f"""{PARSED}, delivered AS (
    SELECT {_NINE} FROM src_transactions
    UNION ALL
    SELECT {_NINE} FROM transaction_feed
), staged_ops AS (
    SELECT * REPLACE (lower(operation_id) AS operation_id, date_trunc('millisecond', transaction_dt) AS transaction_dt),
           CAST(transaction_dt AS DATE) AS p_date
    FROM delivered WHERE transaction_dt IS NOT NULL AND {CONFORMS}
    UNION ALL
    SELECT {_NINE}, CAST(transaction_dt AS DATE) FROM tx_rows WHERE transaction_dt IS NOT NULL
), staged_rates AS (
    SELECT date_trunc('second', date_update) AS date_update, currency_code, currency_code_with,
           CAST(currency_with_div AS DECIMAL(9, 3)) AS currency_with_div
    FROM src_currencies WHERE date_update IS NOT NULL AND abs(currency_with_div) < 100
    UNION ALL
    SELECT date_update, currency_code, currency_code_with, currency_with_div FROM fx_rows WHERE date_update IS NOT NULL
), {DETAIL_OPS}, {DETAIL_RATES}, {PAIRS}""")
