"""Reference SQL (DuckDB) for delivered export files."""

from ledgerline.plans.staging_sql import ratio

_UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
_FIELD = '(?:[^;"]|"[^"]*")*'
_ENCLOSED = '"(?:[^"]|"")*"'


def _int(v: str, t: str) -> str:
    return f"({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {t}) IS NOT NULL))"


def _ts_ok(v: str) -> str:
    return f"({v} IS NULL OR (regexp_full_match({v}, '{_TS}') AND TRY_CAST(substr({v}, 1, 19) AS TIMESTAMP) IS NOT NULL))"


def _len_ok(v: str) -> str:
    return f"({v} IS NULL OR length({v}) <= 30)"


# Every line with its file's table and day, split into unquoted field values.
FIELDS = f"""
lines AS (
    SELECT file_path, exported_at, line_no, line,
           regexp_extract(file_path, '([A-Za-z]+)_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) AS tbl,
           CAST(regexp_extract(file_path, '([A-Za-z]+)_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 2) AS DATE) AS load_date,
           regexp_replace(line, '\\r$', '') AS text
    FROM export_lines
), fields AS (
    SELECT *, CASE WHEN regexp_full_match(text, '{_FIELD}(?:;{_FIELD})*') THEN len(raw) END AS n,
           list_transform(raw, lambda f: CASE WHEN f = '' THEN NULL
                                         WHEN regexp_full_match(f, '{_ENCLOSED}') THEN replace(f[2:-2], '""', '"') ELSE f END) AS v
    FROM (SELECT *, regexp_extract_all(';' || text, ';({_FIELD})', 1) AS raw FROM lines)
)"""


def _transactions(name: str, source: str) -> str:
    """Two steps: ``name``, the transaction lines of ``source`` with the reason they are
    rejected (null when accepted), and ``name``_rows, the accepted ones as typed rows."""
    return f"""
{name} AS (
    SELECT file_path, exported_at, line_no, line, load_date,
           CASE WHEN coalesce(n, -1) <> 9 THEN 'field_count'
                WHEN v[1] IS NULL OR NOT regexp_full_match(v[1], '{_UUID}') THEN 'operation_id'
                WHEN NOT {_int('v[2]', 'BIGINT')} THEN 'account_number_from'
                WHEN NOT {_int('v[3]', 'BIGINT')} THEN 'account_number_to'
                WHEN NOT {_int('v[4]', 'SMALLINT')} THEN 'currency_code'
                WHEN NOT {_len_ok('v[5]')} THEN 'country'
                WHEN NOT {_len_ok('v[6]')} THEN 'status'
                WHEN NOT {_len_ok('v[7]')} THEN 'transaction_type'
                WHEN NOT {_int('v[8]', 'BIGINT')} THEN 'amount'
                WHEN NOT {_ts_ok('v[9]')} THEN 'transaction_dt'
           END AS reason, v
    FROM {source} WHERE tbl = 'transactions'
), {name}_rows AS (
    SELECT file_path, exported_at, line_no,
           lower(v[1]) AS operation_id, CAST(v[2] AS BIGINT) AS account_number_from,
           CAST(v[3] AS BIGINT) AS account_number_to, CAST(v[4] AS SMALLINT) AS currency_code,
           v[5] AS country, v[6] AS status, v[7] AS transaction_type, CAST(v[8] AS BIGINT) AS amount,
           CAST(substr(v[9], 1, 19) || CASE WHEN length(v[9]) > 20 THEN '.' || substr(v[9], 21, 3) ELSE '' END AS TIMESTAMP) AS transaction_dt
    FROM {name} WHERE reason IS NULL
)"""


TX_LINES = _transactions("tx", "fields")

# Rate lines with the reason they are rejected (null when accepted).
FX_LINES = f"""
fx AS (
    SELECT file_path, exported_at, line_no, line, load_date,
           CASE WHEN coalesce(n, -1) <> 4 THEN 'field_count'
                WHEN NOT {_ts_ok('v[1]')} THEN 'date_update'
                WHEN NOT {_int('v[2]', 'SMALLINT')} THEN 'currency_code'
                WHEN NOT {_int('v[3]', 'SMALLINT')} THEN 'currency_code_with'
                WHEN NOT (v[4] IS NULL OR (regexp_full_match(v[4], '-?[0-9]+(\\.[0-9]{{0,3}})?')
                          AND abs(CAST(v[4] AS DECIMAL(20, 3))) < 100)) THEN 'currency_with_div'
           END AS reason, v
    FROM fields WHERE tbl = 'currencies'
), fx_rows AS (
    SELECT file_path, exported_at, line_no,
           CAST(substr(v[1], 1, 19) AS TIMESTAMP) AS date_update, CAST(v[2] AS SMALLINT) AS currency_code,
           CAST(v[3] AS SMALLINT) AS currency_code_with, CAST(v[4] AS DECIMAL(5, 3)) AS currency_with_div
    FROM fx WHERE reason IS NULL
)"""

PARSED = f"WITH {FIELDS}, {TX_LINES}, {FX_LINES}"

# Accepted transaction lines as typed staging rows.
BULK_LOAD = f"""{PARSED}
SELECT *, CAST(transaction_dt AS DATE) AS p_date FROM tx_rows"""

# Transaction lines that fit only once whole numbers lose their decimal zeros and day-first times are turned.
RECOVERED_LINES = f"""WITH {FIELDS}, {TX_LINES}, repaired AS (
    SELECT * REPLACE (list_transform(v, lambda f, i: CASE
        WHEN i IN (2, 3, 4, 8) THEN regexp_replace(f, '^(-?[0-9]+)\\.0+$', '\\1')
        WHEN i = 9 THEN regexp_replace(f, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}})$', '\\3-\\2-\\1 \\4:00')
        ELSE f END) AS v)
    FROM fields
), {_transactions('again', 'repaired')}
SELECT again_rows.*, CAST(again_rows.transaction_dt AS DATE) AS p_date
FROM again_rows JOIN tx USING (file_path, exported_at, line_no) WHERE tx.reason IS NOT NULL"""

# Every rejected line with its reason.
LOAD_REJECTS = f"""{PARSED}
SELECT file_path AS source_file, exported_at, line_no, line AS raw_line, reason, load_date FROM tx WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, exported_at, line_no, line, reason, load_date FROM fx WHERE reason IS NOT NULL"""

# Rejected lines per table, file day and reason.
REJECT_SUMMARY = f"""{PARSED}, rej AS (
    SELECT 'transactions' AS table_name, load_date, reason, file_path, exported_at FROM tx WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'currencies', load_date, reason, file_path, exported_at FROM fx WHERE reason IS NOT NULL
)
SELECT table_name, load_date, reason, CAST(count(*) AS BIGINT) AS rejected_lines,
       CAST(count(DISTINCT (file_path, exported_at)) AS BIGINT) AS files
FROM rej GROUP BY table_name, load_date, reason"""

# Lines, staged and rejected per file version.
LOAD_EXPORT_FILES = f"""{PARSED}, by_file AS (
    SELECT file_path, exported_at, 'transactions' AS table_name, reason FROM tx
    UNION ALL
    SELECT file_path, exported_at, 'currencies', reason FROM fx
)
SELECT file_path, exported_at, table_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS staged_lines,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected_lines
FROM by_file GROUP BY file_path, exported_at, table_name"""

# Mart rows computed from the delivered files alone.
FILES_TO_MART = f"""{PARSED}, ops AS (
    SELECT * FROM (
        SELECT *, CAST(transaction_dt AS DATE) AS p_date, row_number() OVER (
            PARTITION BY operation_id, transaction_dt
            ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
        ) AS rn
        FROM tx_rows
        WHERE account_number_from > 0 AND account_number_to IS NOT NULL AND currency_code IS NOT NULL
          AND country IS NOT NULL AND status IS NOT NULL AND transaction_type IS NOT NULL AND amount IS NOT NULL
          AND transaction_dt IS NOT NULL
    ) WHERE rn = 1
), rates AS (
    SELECT date_update, currency_code, currency_code_with, min(currency_with_div) AS currency_with_div,
           CAST(date_update AS DATE) AS p_date
    FROM fx_rows
    WHERE date_update IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND currency_with_div IS NOT NULL
    GROUP BY date_update, currency_code, currency_code_with
), agg AS (
    SELECT o.p_date, o.currency_code, sum(o.amount * r.currency_with_div) AS total, count(*) AS n,
           count(DISTINCT o.account_number_from) AS m
    FROM ops o JOIN rates r ON o.currency_code = r.currency_code AND o.p_date = r.p_date
    WHERE r.currency_code_with = 420 AND o.status = 'done'
    GROUP BY o.p_date, o.currency_code
)
SELECT p_date AS date_update, CAST(currency_code AS SMALLINT) AS currency_from,
       CAST(total AS DECIMAL(17, 3)) AS amount_total, CAST(n AS BIGINT) AS cnt_transactions,
       {ratio('n', 'm')} AS avg_transactions_per_account, CAST(m AS BIGINT) AS cnt_accounts_make_transactions
FROM agg"""

# Line-text differences between successive versions of each file.
REEXPORT_DELTA = """
WITH v AS (
    SELECT file_path, exported_at,
           lag(exported_at) OVER (PARTITION BY file_path ORDER BY exported_at) AS previous_exported_at
    FROM (SELECT DISTINCT file_path, exported_at FROM export_lines)
), pairs AS (
    SELECT * FROM v WHERE previous_exported_at IS NOT NULL
), c AS (
    SELECT file_path, exported_at, line, count(*) AS n FROM export_lines GROUP BY ALL
), sides AS (
    SELECT p.file_path, p.exported_at, p.previous_exported_at, c.line, c.n AS this_n, 0 AS prev_n
    FROM pairs p JOIN c ON c.file_path = p.file_path AND c.exported_at = p.exported_at
    UNION ALL
    SELECT p.file_path, p.exported_at, p.previous_exported_at, c.line, 0, c.n
    FROM pairs p JOIN c ON c.file_path = p.file_path AND c.exported_at = p.previous_exported_at
), per_line AS (
    SELECT file_path, exported_at, previous_exported_at, line, sum(this_n) AS a, sum(prev_n) AS b
    FROM sides GROUP BY ALL
)
SELECT file_path, exported_at, previous_exported_at,
       CAST(sum(a) AS BIGINT) AS lines,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS added_lines,
       CAST(sum(greatest(b - a, 0)) AS BIGINT) AS removed_lines
FROM per_line GROUP BY file_path, exported_at, previous_exported_at"""
