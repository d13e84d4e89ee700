"""Reference SQL (DuckDB) for the history of the mart."""

from ledgerline.plans.staging_sql import DETAIL_RATES, STAGED_RATES, ratio, staged_from

# What each load changed, with every load's mart rows computed from all rows that had arrived.
MART_HISTORY = f"""WITH {staged_from("transaction_feed", ", CAST(arrived_at AS DATE) AS arrived_on")}, {STAGED_RATES}, {DETAIL_RATES},
loads AS (
    SELECT DISTINCT CAST(arrived_at AS DATE) AS loaded_on FROM transaction_feed
), ops AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY loaded_on, operation_id, transaction_dt
            ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
        ) AS rn
        FROM staged_ops JOIN loads ON arrived_on <= loaded_on
        WHERE account_number_from > 0 AND account_number_to IS NOT NULL AND currency_code IS NOT NULL
          AND country IS NOT NULL AND status IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
    ) WHERE rn = 1
), agg AS (
    SELECT o.loaded_on, o.p_date, o.currency_code, sum(o.amount * r.currency_with_div) AS total, count(*) AS n,
           count(DISTINCT o.account_number_from) AS m
    FROM ops o JOIN rates r ON o.currency_code = r.currency_code AND o.p_date = r.p_date
    WHERE r.currency_code_with = 420 AND o.status = 'done'
    GROUP BY ALL
), marts AS (
    SELECT loaded_on, p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
           CAST(total AS DECIMAL(17, 3)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
           {ratio('n', 'm')} AS avg_transactions_per_account, CAST(m AS BIGINT) AS cnt_accounts_make_transactions
    FROM agg
    UNION ALL
    SELECT DATE '0001-01-01', * FROM mart_prior
), changes AS (
    SELECT *, lag(amount_total) OVER w AS old_amount_total, lag(cnt_transactions) OVER w AS old_cnt_transactions,
           lag(avg_transactions_per_account) OVER w AS old_avg_transactions_per_account,
           lag(cnt_accounts_make_transactions) OVER w AS old_cnt_accounts_make_transactions
    FROM marts WINDOW w AS (PARTITION BY date_update, currency_from ORDER BY loaded_on)
)
SELECT loaded_on, date_update, currency_from,
       CASE WHEN old_amount_total IS NULL THEN 'insert' ELSE 'update' END AS action,
       old_amount_total, old_cnt_transactions, old_avg_transactions_per_account, old_cnt_accounts_make_transactions,
       amount_total AS new_amount_total, cnt_transactions AS new_cnt_transactions,
       avg_transactions_per_account AS new_avg_transactions_per_account,
       cnt_accounts_make_transactions AS new_cnt_accounts_make_transactions
FROM changes
WHERE loaded_on > DATE '0001-01-01'
  AND (old_amount_total IS DISTINCT FROM amount_total OR old_cnt_transactions IS DISTINCT FROM cnt_transactions
       OR old_avg_transactions_per_account IS DISTINCT FROM avg_transactions_per_account
       OR old_cnt_accounts_make_transactions IS DISTINCT FROM cnt_accounts_make_transactions)"""
