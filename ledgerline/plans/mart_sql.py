"""Reference SQL (DuckDB) for the mart jobs and their building blocks."""

from ledgerline.plans.staging_sql import WITH_PAIRS, ratio

# Every detail operation paired with each same-day detail rate into 420.
RATE_PAIRS = f"""{WITH_PAIRS}
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, rate_dt, currency_with_div
FROM pairs"""

# Each pair's amount converted exactly.
CONVERTED_AMOUNTS = f"""{WITH_PAIRS}
SELECT operation_id, transaction_dt, rate_dt, amount, currency_with_div,
       CAST(amount * currency_with_div AS DECIMAL(26, 3)) AS amount_usd
FROM pairs"""

def done_agg(days: str = "true", with_pairs: str = WITH_PAIRS) -> str:
    """Pairs of completed operations aggregated per day and currency, for
    days satisfying the ``days`` condition on ``p_date``."""
    return f"""{with_pairs}, agg AS (
    SELECT p_date, currency_code, sum(amount * currency_with_div) AS total, count(*) AS n,
           count(DISTINCT account_number_from) AS m
    FROM pairs WHERE status = 'done' AND ({days}) GROUP BY p_date, currency_code
)"""


_DONE_AGG = done_agg()

# Daily mart rows over all days.
GLOBAL_METRICS = f"""{_DONE_AGG}
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       CAST(total AS DECIMAL(17, 3)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
       {ratio('n', 'm')} AS avg_transactions_per_account, CAST(m AS BIGINT) AS cnt_accounts_make_transactions
FROM agg"""

# Converted value and pair count per day and currency.
DAILY_TOTALS = f"""{_DONE_AGG}
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       CAST(total AS DECIMAL(17, 3)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions
FROM agg"""

# Distinct senders per day and currency.
DAILY_SENDERS = f"""{_DONE_AGG}
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       CAST(m AS BIGINT) AS cnt_accounts_make_transactions
FROM agg"""

# Pairs per sender per day and currency.
TX_PER_ACCOUNT = f"""{_DONE_AGG}
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       {ratio('n', 'm')} AS avg_transactions_per_account
FROM agg"""

# Completed operations with no same-day rate into 420, per day and currency.
UNCONVERTED_OPERATIONS = f"""{WITH_PAIRS}
SELECT o.p_date, CAST(o.currency_code AS SMALLINT) AS currency_code, CAST(count(*) AS BIGINT) AS operations,
       CAST(sum(o.amount) AS BIGINT) AS amount_unconverted,
       CAST(count(DISTINCT o.account_number_from) AS BIGINT) AS senders
FROM ops o
WHERE o.status = 'done' AND NOT EXISTS (
    SELECT 1 FROM rates r
    WHERE r.currency_code_with = 420 AND r.currency_code = o.currency_code AND r.p_date = o.p_date)
GROUP BY o.p_date, o.currency_code"""

# Days and currencies with two or more rates into 420.
MULTI_RATE_DAYS = f"""{WITH_PAIRS}, multi AS (
    SELECT p_date, currency_code, count(*) AS n, min(currency_with_div) AS lo, max(currency_with_div) AS hi
    FROM rates WHERE currency_code_with = 420 GROUP BY p_date, currency_code HAVING count(*) >= 2
)
SELECT m.p_date, CAST(m.currency_code AS SMALLINT) AS currency_code, CAST(m.n AS BIGINT) AS rates,
       CAST(m.lo AS DECIMAL(5, 3)) AS min_rate, CAST(m.hi AS DECIMAL(5, 3)) AS max_rate,
       CAST((SELECT count(*) FROM ops o WHERE o.status = 'done' AND o.p_date = m.p_date
             AND o.currency_code = m.currency_code) AS BIGINT) AS done_operations
FROM multi m"""

# Keys of the new mart rows and the stored mart, classified.
MERGE_MATCH = f"""{_DONE_AGG}
SELECT coalesce(n.p_date, t.date_update) AS date_update,
       CAST(coalesce(n.currency_code, t.currency_from) AS SMALLINT) AS currency_from,
       CASE WHEN n.p_date IS NULL THEN 'keep' WHEN t.date_update IS NULL THEN 'insert' ELSE 'update' END AS action
FROM agg n FULL OUTER JOIN mart_prior t ON n.p_date = t.date_update AND n.currency_code = t.currency_from"""

# Per mart key: what an upsert of the new rows would do, with old and new values.
MART_CHANGES = f"""{_DONE_AGG}, new AS (
    SELECT p_date AS date_update, currency_code AS currency_from, CAST(total AS DECIMAL(17, 3)) AS amount_total,
           CAST(n AS BIGINT) AS cnt, {ratio('n', 'm')} AS avg, CAST(m AS BIGINT) AS senders
    FROM agg
)
SELECT coalesce(n.date_update, t.date_update) AS date_update,
       CAST(coalesce(n.currency_from, t.currency_from) AS SMALLINT) AS currency_from,
       CASE WHEN n.date_update IS NULL THEN 'keep' WHEN t.date_update IS NULL THEN 'insert'
            WHEN n.amount_total = t.amount_total AND n.cnt = t.cnt_transactions
             AND n.avg = t.avg_transactions_per_account AND n.senders = t.cnt_accounts_make_transactions
            THEN 'unchanged' ELSE 'update' END AS action,
       t.amount_total AS old_amount_total, n.amount_total AS new_amount_total,
       t.cnt_transactions AS old_cnt_transactions, n.cnt AS new_cnt_transactions
FROM new n FULL OUTER JOIN mart_prior t ON n.date_update = t.date_update AND n.currency_from = t.currency_from"""

def merged_mart(days: str = "true", with_pairs: str = WITH_PAIRS) -> str:
    """The stored mart with the new rows of the selected days merged in:
    matched keys updated, new keys inserted, nothing deleted."""
    return f"""{done_agg(days, with_pairs)}, new AS (
    SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
           CAST(total AS DECIMAL(17, 3)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
           {ratio('n', 'm')} AS avg_transactions_per_account, CAST(m AS BIGINT) AS cnt_accounts_make_transactions
    FROM agg
)
SELECT * FROM new
UNION ALL
SELECT t.* FROM mart_prior t
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.date_update = t.date_update AND n.currency_from = t.currency_from)"""


# The stored mart with every day's new rows merged in.
LOAD_MART = merged_mart()

# The stored mart with November's new rows merged in.
MERGE_UPSERT_NOVEMBER = merged_mart("p_date >= DATE '2022-11-01' AND p_date < DATE '2022-12-01'")

# The three senders with the most pairs per day and currency, with their share.
TOP_SENDERS = f"""{WITH_PAIRS}, per_sender AS (
    SELECT p_date, currency_code, account_number_from, count(*) AS pairs
    FROM pairs WHERE status = 'done' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY p_date, currency_code
                                 ORDER BY pairs DESC, account_number_from) AS rank,
           sum(pairs) OVER (PARTITION BY p_date, currency_code) AS total
    FROM per_sender
)
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from, CAST(rank AS INTEGER) AS rank,
       account_number_from, CAST(pairs AS BIGINT) AS pairs, CAST(pairs AS DOUBLE) / total AS share
FROM ranked WHERE rank <= 3"""
