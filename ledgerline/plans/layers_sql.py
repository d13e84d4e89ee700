"""Reference SQL (DuckDB) for the layer entry points and the backfills."""

from ledgerline.plans.mart_sql import merged_mart
from ledgerline.plans.staging_sql import CONFORMS, DETAIL, WITH_PAIRS

# Rows per table and day of one staging run over all days.
STAGE_DAY = f"""
SELECT 'transactions' AS table_name, CAST(transaction_dt AS DATE) AS p_date,
       CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE {CONFORMS}) AS BIGINT) AS staged_rows,
       CAST(count(*) FILTER (WHERE NOT ({CONFORMS})) AS BIGINT) AS rejected_rows
FROM src_transactions WHERE transaction_dt IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'currencies', CAST(date_update AS DATE), CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE currency_with_div IS NULL OR abs(currency_with_div) < 100) AS BIGINT),
       CAST(count(*) FILTER (WHERE abs(currency_with_div) >= 100) AS BIGINT)
FROM src_currencies WHERE date_update IS NOT NULL GROUP BY 2"""

# Detail rows per table and day.
LOAD_DETAIL_DAY = f"""{DETAIL}
SELECT 'operations' AS table_name, p_date, CAST(count(*) AS BIGINT) AS detail_rows FROM ops GROUP BY p_date
UNION ALL
SELECT 'currencies', p_date, CAST(count(*) AS BIGINT) FROM rates GROUP BY p_date"""

# The mart after a backfill from 2022-10-01 to the last source day.
BACKFILL = merged_mart("p_date >= DATE '2022-10-01'")

# Rows per stored table and day after a backfill and a rerun of 2022-11-01.
RERUN_DAY = f"""{WITH_PAIRS}, new AS (
    SELECT DISTINCT p_date AS date_update, currency_code AS currency_from
    FROM pairs WHERE status = 'done' AND p_date >= DATE '2022-10-01'
), mart AS (
    SELECT date_update FROM new
    UNION ALL
    SELECT t.date_update FROM mart_prior t
    WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date_update = t.date_update AND n.currency_from = t.currency_from)
)
SELECT 'staging_transactions' AS table_name, p_date,
       CAST(count(*) * CASE WHEN p_date = DATE '2022-11-01' THEN 2 ELSE 1 END AS BIGINT) AS rows
FROM staged_ops WHERE p_date >= DATE '2022-10-01' GROUP BY p_date
UNION ALL
SELECT 'staging_currencies', p_date, CAST(count(*) * CASE WHEN p_date = DATE '2022-11-01' THEN 2 ELSE 1 END AS BIGINT)
FROM staged_rates WHERE p_date >= DATE '2022-10-01' GROUP BY p_date
UNION ALL
SELECT 'operations', p_date, CAST(count(*) AS BIGINT) FROM ops WHERE p_date >= DATE '2022-10-01' GROUP BY p_date
UNION ALL
SELECT 'currencies', p_date, CAST(count(*) AS BIGINT) FROM rates WHERE p_date >= DATE '2022-10-01' GROUP BY p_date
UNION ALL
SELECT 'global_metrics', date_update, CAST(count(*) AS BIGINT) FROM mart GROUP BY date_update"""

# Rows received per configured table.
INGEST_TABLES = """
SELECT 'currencies' AS table_name, CAST(count(*) AS BIGINT) AS rows_received FROM src_currencies WHERE date_update IS NOT NULL
UNION ALL
SELECT 'transactions', CAST(count(*) AS BIGINT) FROM src_transactions WHERE transaction_dt IS NOT NULL"""

_TIER = """CASE WHEN year(DATE '2023-01-15') - year(p_date) >= 2 THEN date_trunc('year', p_date)
                WHEN (year(DATE '2023-01-15') * 12 + month(DATE '2023-01-15')) - (year(p_date) * 12 + month(p_date)) >= 3
                THEN date_trunc('month', p_date) ELSE p_date END::DATE AS tier_start,
           CASE WHEN year(DATE '2023-01-15') - year(p_date) >= 2 THEN 'year'
                WHEN (year(DATE '2023-01-15') * 12 + month(DATE '2023-01-15')) - (year(p_date) * 12 + month(p_date)) >= 3
                THEN 'month' ELSE 'day' END AS grain"""

# Age tiers of the detail operations as of 2023-01-15.
TIERED_COMPACTION = f"""{DETAIL}, tiered AS (
    SELECT p_date, {_TIER} FROM ops
)
SELECT tier_start, grain, CAST(count(*) AS BIGINT) AS rows, min(p_date) AS first_day, max(p_date) AS last_day
FROM tiered GROUP BY tier_start, grain"""

# Age tiers of all five stored tables as of 2023-01-15.
WAREHOUSE_LAYOUT = f"""{WITH_PAIRS}, stored AS (
    SELECT 'staging_transactions' AS table_name, p_date FROM staged_ops
    UNION ALL SELECT 'staging_currencies', p_date FROM staged_rates
    UNION ALL SELECT 'operations', p_date FROM ops
    UNION ALL SELECT 'currencies', p_date FROM rates
    UNION ALL SELECT 'global_metrics', date_update FROM (
        SELECT date_update, currency_from FROM mart_prior
        UNION SELECT p_date, currency_code FROM pairs WHERE status = 'done'
    )
), tiered AS (
    SELECT table_name, p_date, {_TIER} FROM stored
)
SELECT table_name, tier_start, grain, CAST(count(*) AS BIGINT) AS rows, min(p_date) AS first_day, max(p_date) AS last_day
FROM tiered GROUP BY table_name, tier_start, grain"""

# Staged operations of all days with their day (what staging streams store).
STAGED_OPERATIONS = f"""{DETAIL}
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, p_date FROM staged_ops"""
