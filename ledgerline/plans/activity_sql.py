"""Reference SQL (DuckDB) for the reports on senders' behaviour over days."""

from ledgerline.plans.staging_sql import DETAIL, WITH_PAIRS

# Distinct senders of trailing windows, counted anew for every day.
ACTIVE_SENDERS = f"""{WITH_PAIRS}, active AS (
    SELECT DISTINCT currency_code, account_number_from AS sender, p_date FROM pairs WHERE status = 'done'
), days AS (
    SELECT CAST(unnest(generate_series(min(p_date), max(p_date), INTERVAL 1 DAY)) AS DATE) AS d FROM active
), seen AS (
    SELECT d, currency_code, sender, bool_or(p_date > d - 7) AS recent,
           bool_or(p_date BETWEEN d - 13 AND d - 7) AS earlier
    FROM days JOIN active ON p_date BETWEEN d - 29 AND d GROUP BY ALL
)
SELECT d AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       CAST(count(*) FILTER (WHERE recent) AS BIGINT) AS senders_7d, CAST(count(*) AS BIGINT) AS senders_30d,
       CAST(count(*) FILTER (WHERE recent AND earlier) AS BIGINT) AS returned_7d
FROM seen GROUP BY d, currency_code"""

# Completed operations without a same-day rate at their currency's last earlier rate.
UNCONVERTED_VALUE = f"""{DETAIL}, quoted AS (SELECT * FROM rates WHERE currency_code_with = 420), lost AS (
    SELECT * FROM ops o WHERE status = 'done' AND NOT EXISTS (
        SELECT 1 FROM quoted r WHERE r.currency_code = o.currency_code AND CAST(r.date_update AS DATE) = o.p_date)
)
SELECT o.operation_id, o.transaction_dt, o.currency_code, o.amount, r.date_update AS rate_dt, r.currency_with_div,
       CAST(date_diff('day', CAST(r.date_update AS DATE), o.p_date) AS BIGINT) AS rate_age_days,
       CAST(o.amount * r.currency_with_div AS DECIMAL(26, 3)) AS amount_estimated
FROM lost o ASOF LEFT JOIN quoted r ON r.currency_code = o.currency_code AND r.date_update < o.transaction_dt"""

# Series of alike payments under different ids, each at most ten minutes after the last.
RESENT_PAYMENTS = f"""{DETAIL}, paid AS (
    SELECT operation_id, min(transaction_dt) AS paid_at, arg_min(account_number_from, transaction_dt) AS account_number_from,
           arg_min(account_number_to, transaction_dt) AS account_number_to,
           arg_min(currency_code, transaction_dt) AS currency_code, arg_min(amount, transaction_dt) AS amount
    FROM ops WHERE status = 'done' GROUP BY operation_id
), gaps AS (
    SELECT *, CAST(paid_at - lag(paid_at) OVER alike > INTERVAL 10 MINUTE AS INT) AS is_far FROM paid
    WINDOW alike AS (PARTITION BY account_number_from, account_number_to, currency_code, amount ORDER BY paid_at)
), numbered AS (
    SELECT *, coalesce(sum(is_far) OVER (PARTITION BY account_number_from, account_number_to, currency_code, amount
                                         ORDER BY paid_at ROWS UNBOUNDED PRECEDING), 0) AS series FROM gaps
)
SELECT account_number_from, account_number_to, currency_code, amount, min(paid_at) AS first_dt, max(paid_at) AS last_dt,
       CAST(count(*) AS BIGINT) AS payments
FROM numbered GROUP BY account_number_from, account_number_to, currency_code, amount, series HAVING count(*) > 1"""
