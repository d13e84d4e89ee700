"""Reference SQL (DuckDB) for the data-quality profiles and checks."""

from ledgerline.plans.staging_sql import CONFORMS, REASON, STAGED_OPS

RATE_COVERAGE = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_update) AS BIGINT) AS days
FROM src_currencies"""

NEGATIVE_SENDERS = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(sum(CASE WHEN account_number_from < 0 THEN 1 ELSE 0 END) AS BIGINT) AS test_count,
       CAST(100.0 * sum(CASE WHEN account_number_from < 0 THEN 1 ELSE 0 END) / nullif(count(*), 0) AS DOUBLE) AS share_
FROM src_transactions"""

TYPE_FREQUENCY = """
SELECT transaction_type, CAST(count(*) AS BIGINT) AS row_count
FROM src_transactions GROUP BY transaction_type"""

CHECK_TYPES = f"""
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, {REASON} AS reason
FROM src_transactions"""

CHECK_NOT_NULL = f"""WITH {STAGED_OPS}
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
    SELECT count(*) - count(operation_id) AS operation_id,
           count(*) - count(account_number_from) AS account_number_from,
           count(*) - count(account_number_to) AS account_number_to,
           count(*) - count(currency_code) AS currency_code,
           count(*) - count(country) AS country,
           count(*) - count(status) AS status,
           count(*) - count(transaction_type) AS transaction_type,
           count(*) - count(amount) AS amount,
           count(*) - count(transaction_dt) AS transaction_dt
    FROM staged_ops
) UNPIVOT (null_count FOR column_name IN (operation_id, account_number_from, account_number_to, currency_code,
           country, status, transaction_type, amount, transaction_dt))"""

CHECK_PRIMARY_KEY = f"""WITH {STAGED_OPS}
SELECT operation_id, transaction_dt, CAST(count(*) AS BIGINT) AS batch_rows, false AS stored
FROM staged_ops GROUP BY operation_id, transaction_dt HAVING count(*) >= 2"""

DUPLICATE_KEYS = f"""WITH {STAGED_OPS}, d AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM staged_ops
), c AS (
    SELECT operation_id, transaction_dt, count(*) AS copies FROM staged_ops GROUP BY ALL
)
SELECT c.operation_id, c.transaction_dt, CAST(c.copies AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM d WHERE d.operation_id = c.operation_id AND d.transaction_dt = c.transaction_dt) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM d WHERE d.operation_id = c.operation_id AND d.transaction_dt = c.transaction_dt
              AND d.account_number_from > 0 AND d.account_number_to IS NOT NULL AND d.currency_code IS NOT NULL
              AND d.country IS NOT NULL AND d.status IS NOT NULL AND d.transaction_type IS NOT NULL
              AND d.amount IS NOT NULL) AS BIGINT) AS valid_distinct_rows
FROM c WHERE c.copies >= 2"""

DAILY_PROFILE = f"""
WITH t AS (SELECT *, CAST(transaction_dt AS DATE) AS p_date FROM src_transactions),
d AS (SELECT p_date, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY p_date)
SELECT t.p_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL
                  OR currency_code IS NULL OR country IS NULL OR status IS NULL OR transaction_type IS NULL
                  OR amount IS NULL OR transaction_dt IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS incomplete_rows,
       CAST(sum(CASE WHEN account_number_from < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_senders,
       CAST(sum(CASE WHEN account_number_from = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_senders,
       CAST(sum(CASE WHEN NOT ({CONFORMS}) THEN 1 ELSE 0 END) AS BIGINT) AS malformed_rows,
       CAST(count(DISTINCT lower(operation_id)) AS BIGINT) AS distinct_operations,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM t JOIN d ON t.p_date IS NOT DISTINCT FROM d.p_date
GROUP BY t.p_date"""

RECONCILIATION = f"""
WITH t AS (
    SELECT *, CAST(transaction_dt AS DATE) AS p_date, ({CONFORMS}) AS ok,
           (operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL
            AND currency_code IS NOT NULL AND country IS NOT NULL AND status IS NOT NULL
            AND transaction_type IS NOT NULL AND amount IS NOT NULL) AS complete
    FROM src_transactions WHERE transaction_dt IS NOT NULL
), g AS (
    SELECT *, ok AND complete AND account_number_from > 0 AS good FROM t
)
SELECT p_date, CAST(count(*) AS BIGINT) AS source_rows,
       CAST(sum(CASE WHEN NOT ok THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
       CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS staged,
       CAST(sum(CASE WHEN ok AND NOT complete THEN 1 ELSE 0 END) AS BIGINT) AS incomplete,
       CAST(sum(CASE WHEN ok AND complete AND account_number_from <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS bad_sender,
       CAST(sum(CASE WHEN good THEN 1 ELSE 0 END)
            - count(DISTINCT CASE WHEN good THEN (lower(operation_id), date_trunc('millisecond', transaction_dt)) END) AS BIGINT) AS duplicates,
       CAST(count(DISTINCT CASE WHEN good THEN (lower(operation_id), date_trunc('millisecond', transaction_dt)) END) AS BIGINT) AS detail_rows
FROM g GROUP BY p_date"""
