"""Reference SQL fragments (DuckDB) for the staging and detail rules.

They state the rules plainly, over the source tables as views, and are
combined into the reference queries of the other ``*_sql`` modules.
"""

# A transaction row fits the staging types.
CONFORMS = """
    regexp_full_match(coalesce(operation_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND coalesce(length(country) <= 30, true)
    AND coalesce(length(status) <= 30, true)
    AND coalesce(length(transaction_type) <= 30, true)
"""

# Name of the first column that breaks the staging types, else null.
REASON = """
    CASE WHEN NOT regexp_full_match(coalesce(operation_id, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'operation_id'
         WHEN length(country) > 30 THEN 'country'
         WHEN length(status) > 30 THEN 'status'
         WHEN length(transaction_type) > 30 THEN 'transaction_type'
    END
"""

def staged_from(source: str, more: str = "") -> str:
    """Staged operations of a table with the source's columns, ``more`` columns kept."""
    return f"""
staged_ops AS (
    SELECT lower(operation_id) AS operation_id, account_number_from, account_number_to, currency_code,
           country, status, transaction_type, amount,
           date_trunc('millisecond', transaction_dt) AS transaction_dt,
           CAST(transaction_dt AS DATE) AS p_date{more}
    FROM {source}
    WHERE transaction_dt IS NOT NULL AND {CONFORMS}
)"""


# Staged operations of all days.
STAGED_OPS = staged_from("src_transactions")

# Detail operations of all days (needs STAGED_OPS).
DETAIL_OPS = """
ops AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY operation_id, transaction_dt
            ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
        ) AS rn
        FROM staged_ops
        WHERE account_number_from > 0 AND account_number_to IS NOT NULL AND currency_code IS NOT NULL
          AND country IS NOT NULL AND status IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
    ) WHERE rn = 1
)"""

# Staged rates of all days (without id).
STAGED_RATES = """
staged_rates AS (
    SELECT date_trunc('second', date_update) AS date_update, currency_code, currency_code_with,
           TRY_CAST(currency_with_div AS DECIMAL(5, 3)) AS currency_with_div,
           CAST(date_update AS DATE) AS p_date
    FROM src_currencies
    WHERE date_update IS NOT NULL AND (currency_with_div IS NULL OR abs(currency_with_div) < 100)
)"""

# Detail rates of all days (needs STAGED_RATES).
DETAIL_RATES = """
rates AS (
    SELECT date_update, currency_code, currency_code_with, min(currency_with_div) AS currency_with_div,
           CAST(date_update AS DATE) AS p_date
    FROM staged_rates
    WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND currency_with_div IS NOT NULL
    GROUP BY date_update, currency_code, currency_code_with
)"""

# Every operation paired with each same-day rate into 420 (needs ops, rates).
PAIRS = """
pairs AS (
    SELECT o.*, r.date_update AS rate_dt, r.currency_with_div
    FROM ops o JOIN rates r
      ON o.currency_code = r.currency_code AND o.p_date = r.p_date
    WHERE r.currency_code_with = 420
)"""

DETAIL = f"WITH {STAGED_OPS}, {DETAIL_OPS}, {STAGED_RATES}, {DETAIL_RATES}"
WITH_PAIRS = f"{DETAIL}, {PAIRS}"

# Three-decimal half-up ratio of two positive integer expressions.
def ratio(n: str, m: str) -> str:
    return f"CAST(((2000 * ({n}) + ({m})) // (2 * ({m}))) * 0.001 AS DECIMAL(17, 3))"
