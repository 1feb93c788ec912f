"""Reference SQL (DuckDB dialect) stating what each feed-side query of :mod:`etl` returns.

The tests run these over the same Parquet tables, registered as views under their table
names, and compare the results with the Spark queries.  They are written for clarity, not
scale: deduplication is a ``row_number`` window and every rule is a plain ``CASE``.
"""

from __future__ import annotations

from ledgerflow.config import FEED_COLUMNS, MISSING_TOKENS, VALID_TYPES


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({_quoted(MISSING_TOKENS)}) THEN NULL ELSE {col} END"


# Leading/trailing white space: ASCII control spaces, NEL and every Unicode separator.
EDGE_SPACE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$"

FEED_SCAN = (
    "SELECT "
    + ", ".join(f"{_missing_to_null(c)} AS {c}" for c in FEED_COLUMNS)
    + ", feed_file, line_no, received_at FROM transactions_raw"
)

# Typed readings of the delivered text, applied to a relation with the feed columns.
NORMALIZED_TYPE = f"nullif(upper(regexp_replace(transaction_type, '{EDGE_SPACE}', '', 'g')), '')"
PARSED_DATE = (
    "coalesce("
    "CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END, "
    "CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(transaction_date, '%d/%m/%Y')::DATE END, "
    "CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(transaction_date, '%m/%d/%Y')::DATE END)"
)
_TRIMMED_AMOUNT = f"regexp_replace(amount, '{EDGE_SPACE}', '', 'g')"
PARSED_AMOUNT = (
    f"CASE WHEN regexp_full_match({_TRIMMED_AMOUNT}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    f"THEN try_cast({_TRIMMED_AMOUNT} AS DECIMAL(18,2)) END"
)

# Keep-first deduplication and the tagged batch, as common table expressions.
TAGGED_BATCH_CTES = f"""
feed AS ({FEED_SCAN}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, feed_file, line_no) AS rn
  FROM feed
),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
typed AS (
  SELECT *, {NORMALIZED_TYPE} AS n_type, {PARSED_DATE} AS p_date, {PARSED_AMOUNT} AS p_amount FROM kept
),
tagged AS (
  SELECT *,
    CASE WHEN n_type IS NULL OR n_type NOT IN ({_quoted(VALID_TYPES)}) THEN 'invalid_transaction_type'
         WHEN p_date IS NULL THEN 'unparseable_date'
         WHEN p_amount IS NULL THEN 'null_amount' END AS rejection_reason
  FROM typed
),
clean AS (
  SELECT transaction_id, account_id, p_date AS transaction_date, p_amount AS amount,
         n_type AS transaction_type, merchant_category, status,
         CAST(CASE WHEN abs(p_amount) >= 5000.00 THEN 1 ELSE 0 END AS INTEGER) AS is_flagged,
         feed_file, line_no
  FROM tagged WHERE rejection_reason IS NULL
),
rejected AS (
  SELECT transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category,
         status, feed_file, line_no, rejection_reason
  FROM tagged WHERE rejection_reason IS NOT NULL
)
"""

CLEAN_COLUMNS_SQL = (
    "transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category, status, is_flagged"
)

FEED_SCAN_SQL = FEED_SCAN

# Raw landed rows ranked in feed order per id; every missing id (NULL, empty, token) is one id.
RAW_RANKED_CTE = f"""
raw_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY {_missing_to_null("transaction_id")} ORDER BY received_at, feed_file, line_no) AS rn,
         {_missing_to_null("transaction_id")} AS id_key
  FROM transactions_raw
)"""

DEDUP_KEEP_FIRST_SQL = f"""WITH {RAW_RANKED_CTE}
SELECT * EXCLUDE (rn, id_key) FROM raw_ranked WHERE rn = 1"""

DUPLICATE_ROWS_SQL = f"""WITH {RAW_RANKED_CTE},
kept AS (SELECT id_key, feed_file, line_no FROM raw_ranked WHERE rn = 1)
SELECT r.transaction_id, r.account_id, r.transaction_date, r.amount, r.transaction_type,
       r.merchant_category, r.status, r.feed_file, r.line_no, r.received_at,
       k.feed_file AS kept_feed_file, k.line_no AS kept_line_no
FROM raw_ranked r JOIN kept k ON r.id_key IS NOT DISTINCT FROM k.id_key
WHERE r.rn > 1"""

# Mappings of each distinct delivered text (tokens included, each its own row).
_MAPPED = f"SELECT *, {', '.join(f'{_missing_to_null(c)} AS m_{c}' for c in ('transaction_type', 'transaction_date', 'amount'))} FROM transactions_raw"


def _on_mapped(expr: str, column: str) -> str:
    return expr.replace(column, f"m_{column}")


NORMALIZE_TYPE_SQL = f"""WITH raw AS ({_MAPPED})
SELECT transaction_type, {_on_mapped(NORMALIZED_TYPE, "transaction_type")} AS normalized_type,
       coalesce({_on_mapped(NORMALIZED_TYPE, "transaction_type")} IN ({_quoted(VALID_TYPES)}), false) AS is_valid,
       count(*) AS rows
FROM raw GROUP BY transaction_type, m_transaction_type"""

PARSE_DATES_SQL = f"""WITH raw AS ({_MAPPED})
SELECT transaction_date, {_on_mapped(PARSED_DATE, "transaction_date")} AS parsed_date, count(*) AS rows
FROM raw GROUP BY transaction_date, m_transaction_date"""

PARSE_AMOUNT_SQL = f"""WITH raw AS ({_MAPPED})
SELECT amount, {_on_mapped(PARSED_AMOUNT, "amount")} AS parsed_amount,
       abs({_on_mapped(PARSED_AMOUNT, "amount")}) >= 5000.00 AS is_large, count(*) AS rows
FROM raw GROUP BY amount, m_amount"""

CLEAN_TRANSACTIONS_SQL = f"WITH {TAGGED_BATCH_CTES} SELECT {CLEAN_COLUMNS_SQL} FROM clean"

REJECTED_TRANSACTIONS_SQL = f"WITH {TAGGED_BATCH_CTES} SELECT * FROM rejected"

REJECT_INVALID_TYPE_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT transaction_id, feed_file, line_no, transaction_type FROM rejected
WHERE rejection_reason = 'invalid_transaction_type'"""

REJECT_BAD_DATE_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT transaction_id, feed_file, line_no, transaction_date FROM rejected
WHERE rejection_reason = 'unparseable_date'"""

REJECT_NULL_AMOUNT_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT transaction_id, feed_file, line_no, amount FROM rejected
WHERE rejection_reason = 'null_amount'"""

FLAG_LARGE_SQL = f"WITH {TAGGED_BATCH_CTES} SELECT transaction_id, amount, is_flagged FROM clean"

PROFILE_SHAPE_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position, 'string' AS data_type,
       (SELECT count(*) FROM transactions_raw) AS rows
FROM (VALUES ('transaction_id', 1), ('account_id', 2), ('transaction_date', 3), ('amount', 4),
             ('transaction_type', 5), ('merchant_category', 6), ('status', 7)) AS t(column_name, position)"""

PROFILE_NULLS_SQL = f"WITH feed AS ({FEED_SCAN}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM feed"
    for c in FEED_COLUMNS
)

DISTINCT_TYPES_SQL = f"WITH feed AS ({FEED_SCAN}) SELECT DISTINCT transaction_type FROM feed"

ETL_AUDIT_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT (SELECT count(*) FROM feed) AS extracted,
       (SELECT count(*) FROM ranked WHERE rn > 1) AS duplicates,
       count(*) FILTER (WHERE rejection_reason = 'invalid_transaction_type') AS rejected_type,
       count(*) FILTER (WHERE rejection_reason = 'unparseable_date') AS rejected_date,
       count(*) FILTER (WHERE rejection_reason = 'null_amount') AS rejected_amount,
       count(*) FILTER (WHERE rejection_reason IS NULL) AS clean,
       count(*) FILTER (WHERE rejection_reason IS NULL AND abs(p_amount) >= 5000.00) AS flagged,
       (SELECT count(*) FROM clean c WHERE NOT EXISTS (
            SELECT 1 FROM transactions_loaded l WHERE l.transaction_id = c.transaction_id)) AS insertable
FROM tagged"""

REJECTION_COUNTS_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT rejection_reason, count(*) AS rows FROM rejected GROUP BY rejection_reason"""

REJECT_TREND_SQL = f"""WITH {TAGGED_BATCH_CTES},
per_day AS (SELECT CAST(received_at AS DATE) AS delivery_day, count(*) AS kept FROM tagged GROUP BY 1),
per_reason AS (
  SELECT CAST(received_at AS DATE) AS delivery_day, rejection_reason, count(*) AS rejected
  FROM tagged WHERE rejection_reason IS NOT NULL GROUP BY 1, 2
)
SELECT r.delivery_day, r.rejection_reason, r.rejected, d.kept,
       (r.rejected * 100)::DOUBLE / d.kept::DOUBLE AS share
FROM per_reason r JOIN per_day d USING (delivery_day)"""

FLAG_COUNTS_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT is_flagged, count(*) AS rows FROM clean GROUP BY is_flagged ORDER BY rows DESC, is_flagged"""

DATE_RANGE_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM clean"""

SPLIT_LARGE_AMOUNTS_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT account_id, transaction_date, count(*) AS transactions, sum(abs(amount))::DECIMAL(28,2) AS total
FROM clean WHERE is_flagged = 0 AND account_id IS NOT NULL
GROUP BY account_id, transaction_date HAVING sum(abs(amount)) >= 5000"""

FEED_FILE_AUDIT_SQL = f"""WITH {TAGGED_BATCH_CTES},
lines AS (SELECT feed_file, count(*) AS n FROM feed GROUP BY feed_file),
dups AS (SELECT feed_file, count(*) AS n FROM ranked WHERE rn > 1 GROUP BY feed_file),
rej AS (SELECT feed_file, count(*) AS n FROM rejected GROUP BY feed_file),
cln AS (SELECT feed_file, count(*) AS n FROM clean GROUP BY feed_file)
SELECT f.feed_file, coalesce(lines.n, 0) AS lines, coalesce(dups.n, 0) AS duplicates,
       coalesce(rej.n, 0) AS rejected, coalesce(cln.n, 0) AS clean
FROM feed_files f
LEFT JOIN lines USING (feed_file) LEFT JOIN dups USING (feed_file)
LEFT JOIN rej USING (feed_file) LEFT JOIN cln USING (feed_file)"""

SOURCE_GUARD_SQL = """
WITH lines AS (SELECT feed_file, count(DISTINCT line_no) AS n FROM transactions_raw GROUP BY feed_file)
SELECT f.feed_file, coalesce(l.n, 0) AS data_lines,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM feed_files f LEFT JOIN lines l USING (feed_file)
UNION ALL
SELECT l.feed_file, l.n, 'unlisted' FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM feed_files f WHERE f.feed_file = l.feed_file)"""

_EXPECTED = "[" + _quoted(FEED_COLUMNS) + "]"

HEADER_DRIFT_CHECK_SQL = f"""
SELECT feed_file,
  list_sort(list_distinct(list_filter({_EXPECTED}, lambda x: NOT list_contains(header, x)))) AS missing_columns,
  list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_EXPECTED}, x)))) AS extra_columns,
  (len(list_filter({_EXPECTED}, lambda x: NOT list_contains(header, x))) = 0
   AND len(list_filter(header, lambda x: NOT list_contains({_EXPECTED}, x))) = 0
   AND len(header) = {len(FEED_COLUMNS)}) AS reordered
FROM feed_files
WHERE header IS DISTINCT FROM {_EXPECTED}"""

VOLUME_DROP_ALERT_SQL = """
WITH lines AS (SELECT feed_file, count(DISTINCT line_no) AS n FROM transactions_raw GROUP BY feed_file),
per_file AS (
  SELECT f.feed_file, f.delivered_at, coalesce(l.n, 0) AS lines
  FROM feed_files f LEFT JOIN lines l USING (feed_file)
),
with_prev AS (
  SELECT *, lag(lines) OVER (ORDER BY delivered_at, feed_file) AS previous_lines FROM per_file
)
SELECT feed_file, delivered_at, lines, previous_lines,
       CASE WHEN previous_lines > 0 THEN 100.0::DOUBLE * (lines - previous_lines) / previous_lines END AS change_pct,
       coalesce(lines * 100 < previous_lines * 95, false) AS alert
FROM with_prev"""

TABLE_SCAN_SQL = (
    "SELECT transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category, "
    "status, is_flagged, loaded_at FROM transactions_loaded"
)

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS total FROM transactions_loaded"

COUNT_BY_TYPE_SQL = "SELECT transaction_type, count(*) AS count FROM transactions_loaded GROUP BY transaction_type"

COMPLETED_TRANSACTIONS_SQL = (
    "SELECT account_id, transaction_date, amount FROM transactions_loaded WHERE status = 'COMPLETED'"
)

FLAGGED_TRANSACTIONS_SQL = (
    "SELECT transaction_id, account_id, amount, transaction_date FROM transactions_loaded WHERE is_flagged = 1"
)

APPEND_LOAD_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT {CLEAN_COLUMNS_SQL} FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM transactions_loaded l WHERE l.transaction_id = c.transaction_id)"""

#: The stored table after the batch run, without the load time, which only the run knows.
ETL_PIPELINE_SQL = f"""WITH {TAGGED_BATCH_CTES},
fresh AS (
  SELECT {CLEAN_COLUMNS_SQL} FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM transactions_loaded l WHERE l.transaction_id = c.transaction_id)
),
refused AS (
  SELECT count(*) AS n FROM fresh
  WHERE transaction_id IS NULL OR account_id IS NULL
     OR coalesce(status NOT IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED'), true)
)
SELECT {CLEAN_COLUMNS_SQL} FROM transactions_loaded
UNION ALL
SELECT fresh.* FROM fresh, refused WHERE n = 0"""

REJECT_SINK_SQL = f"""WITH {TAGGED_BATCH_CTES}
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category,
       status, feed_file, CAST(line_no AS VARCHAR) AS line_no, rejection_reason
FROM rejected"""

