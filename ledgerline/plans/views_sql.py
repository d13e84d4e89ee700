"""Reference SQL (DuckDB) for the source views, extracts and dedup steps."""

from ledgerline.plans.staging_sql import DETAIL, STAGED_OPS, STAGED_RATES

_NINE = ("operation_id, account_number_from, account_number_to, currency_code, country, status, "
         "transaction_type, amount, transaction_dt")

FILTER_DAY = f"""SELECT {_NINE} FROM src_transactions
WHERE transaction_dt >= TIMESTAMP '2022-11-01 00:00:00' AND transaction_dt < TIMESTAMP '2022-11-02 00:00:00'"""

FILTER_COMPLETE = f"""SELECT {_NINE} FROM src_transactions
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
  AND currency_code IS NOT NULL AND country IS NOT NULL AND status IS NOT NULL
  AND transaction_type IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL"""

FILTER_SENDER = f"SELECT {_NINE} FROM src_transactions WHERE account_number_from > 0"

FILTER_DONE = f"SELECT {_NINE} FROM src_transactions WHERE status = 'done'"

PROJECT_COLUMNS = f"SELECT {_NINE}, CAST(transaction_dt AS DATE) AS p_date FROM src_transactions"

EXTRACT_DAY = f"""SELECT {_NINE}, CAST(transaction_dt AS DATE) AS p_date FROM src_transactions
WHERE transaction_dt IS NOT NULL"""

TABLE_SCAN = f"SELECT {_NINE} FROM src_transactions"

DEDUP_TRANSACTIONS = f"""WITH {STAGED_OPS}
SELECT {_NINE} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY operation_id, transaction_dt
        ORDER BY account_number_from NULLS LAST, account_number_to NULLS LAST, currency_code NULLS LAST,
                 country NULLS LAST, status NULLS LAST, transaction_type NULLS LAST, amount NULLS LAST
    ) AS rn FROM staged_ops
) WHERE rn = 1"""

DEDUP_RATES = f"""WITH {STAGED_RATES}
SELECT date_update, currency_code, currency_code_with, min(currency_with_div) AS currency_with_div
FROM staged_rates WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL
GROUP BY date_update, currency_code, currency_code_with"""

# Detail rates without their generated id.
CLEAN_RATES_NO_ID = f"""{DETAIL}
SELECT date_update, currency_code, currency_code_with, currency_with_div, p_date FROM rates"""

CLEAN_OPERATIONS = f"""{DETAIL}
SELECT {_NINE}, p_date FROM ops"""

EXTRACT_COUNTS = """
SELECT 'transactions' AS table_name, CAST(transaction_dt AS DATE) AS p_date, CAST(count(*) AS BIGINT) AS rows
FROM src_transactions WHERE transaction_dt IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'currencies', CAST(date_update AS DATE), CAST(count(*) AS BIGINT)
FROM src_currencies WHERE date_update IS NOT NULL GROUP BY 2"""

MART_BY_DATE = "SELECT * FROM mart_prior"

AGE_TIER = """
SELECT d AS p_date,
       CASE WHEN year(DATE '2023-01-15') - year(d) >= 2 THEN date_trunc('year', d)
            WHEN (year(DATE '2023-01-15') * 12 + month(DATE '2023-01-15')) - (year(d) * 12 + month(d)) >= 3
            THEN date_trunc('month', d) ELSE d END::DATE AS tier,
       CASE WHEN year(DATE '2023-01-15') - year(d) >= 2 THEN 'year'
            WHEN (year(DATE '2023-01-15') * 12 + month(DATE '2023-01-15')) - (year(d) * 12 + month(d)) >= 3
            THEN 'month' ELSE 'day' END AS grain
FROM (SELECT DISTINCT CAST(transaction_dt AS DATE) AS d FROM src_transactions WHERE transaction_dt IS NOT NULL)"""

ALIGN_COLUMNS = """
SELECT date_update, currency_code, currency_code_with, TRY_CAST(currency_with_div AS DECIMAL(5, 3)) AS currency_with_div
FROM src_currencies"""
