"""Reference SQL (DuckDB) for the reports per account and per operation."""

from ledgerline.plans.staging_sql import DETAIL, WITH_PAIRS

# Converted money out of and into each account per day, and its running net.
ACCOUNT_FLOWS = f"""{WITH_PAIRS}, bookings AS (
    SELECT account_number_from AS account_number, p_date, amount * currency_with_div AS sent, 0 AS received,
           1 AS n_sent, 0 AS n_received
    FROM pairs WHERE status = 'done'
    UNION ALL
    SELECT account_number_to, p_date, 0, amount * currency_with_div, 0, 1 FROM pairs WHERE status = 'done'
), per_day AS (
    SELECT account_number, p_date, CAST(sum(sent) AS DECIMAL(38, 3)) AS sent,
           CAST(sum(received) AS DECIMAL(38, 3)) AS received,
           CAST(sum(n_sent) AS BIGINT) AS cnt_sent, CAST(sum(n_received) AS BIGINT) AS cnt_received
    FROM bookings GROUP BY account_number, p_date
)
SELECT *, CAST(sum(received - sent) OVER (PARTITION BY account_number ORDER BY p_date) AS DECIMAL(38, 3)) AS net_to_date
FROM per_day"""

# First and last status of each operation, and the time to its first completion.
OPERATION_LIFECYCLE = f"""{DETAIL}
SELECT operation_id, CAST(count(*) AS BIGINT) AS status_rows,
       min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       arg_min(status, transaction_dt) AS first_status, arg_max(status, transaction_dt) AS last_status,
       CAST(count(*) FILTER (WHERE status = 'done') AS BIGINT) AS completions,
       CAST(date_diff('millisecond', min(transaction_dt), min(transaction_dt) FILTER (WHERE status = 'done')) AS BIGINT) AS ms_to_done
FROM ops GROUP BY operation_id"""
