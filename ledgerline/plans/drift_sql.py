"""Reference SQL (DuckDB) for the drift of amounts."""

from ledgerline.plans.staging_sql import DETAIL

# Exact drift: the amounts of each day and of its 28 days before, counted value by value.
AMOUNT_DRIFT = f"""{DETAIL}, days AS (SELECT DISTINCT p_date, transaction_type FROM ops), amounts AS (
    SELECT d.p_date, d.transaction_type, o.amount, count(*) FILTER (WHERE o.p_date = d.p_date) AS own,
           count(*) FILTER (WHERE o.p_date < d.p_date) AS earlier
    FROM days d JOIN ops o ON o.transaction_type = d.transaction_type AND o.p_date BETWEEN d.p_date - 28 AND d.p_date
    GROUP BY ALL
), shares AS (
    SELECT p_date, transaction_type, sum(own) OVER whole AS day_rows, sum(earlier) OVER whole AS prior_rows,
           sum(own) OVER up_to AS own_so_far, sum(earlier) OVER up_to AS earlier_so_far
    FROM amounts
    WINDOW whole AS (PARTITION BY p_date, transaction_type),
           up_to AS (PARTITION BY p_date, transaction_type ORDER BY amount)
)
SELECT p_date, transaction_type, CAST(day_rows AS BIGINT) AS day_rows, CAST(prior_rows AS BIGINT) AS prior_rows,
       max(abs(own_so_far / day_rows - earlier_so_far / prior_rows)) AS drift
FROM shares WHERE prior_rows > 0 GROUP BY ALL"""
