"""Reference SQL (DuckDB dialect) stating what each scoring-side query of :mod:`segmentation`
returns.

Scores use the rank form of the tertile rule: with b the number of values strictly below x
(``rank() - 1``) among n, ``x > edge(q)`` holds exactly when ``b > q(n-1)``.  Mean spend is
ranked by its exact cent quotient, scaled by 10^18 and floored in 128-bit integers.  Rounded
figures are rounded half up in integer arithmetic.
"""

from __future__ import annotations

from ledgerflow.config import DEFAULT_RULES, MISSING_TOKENS
from ledgerflow.operators.rfm import weekly_dates

_AS_OF = DEFAULT_RULES.scoring.as_of.isoformat()


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _missing_to_null(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({_quoted(MISSING_TOKENS)}) THEN NULL ELSE {col} END"


def _scored_ctes(metrics_source: str, partition: str = "") -> str:
    """CTEs from a metrics relation (as_of?, account_id, recency_days, frequency, cents) to
    ``seg``: scores, total and segment.  ``partition`` names the as-of column when several
    dates are scored at once."""
    over = f"PARTITION BY {partition} " if partition else ""
    return f"""
m2 AS (
  SELECT *, cents::DOUBLE / (100 * frequency)::DOUBLE AS monetary_avg,
         (cents::HUGEINT * 1000000000000000000) // frequency AS spend_key
  FROM {metrics_source}
),
ranked AS (
  SELECT *, count(*) OVER ({over}) AS n,
         rank() OVER ({over}ORDER BY recency_days) - 1 AS br,
         rank() OVER ({over}ORDER BY frequency) - 1 AS bf,
         rank() OVER ({over}ORDER BY spend_key) - 1 AS bm
  FROM m2
),
scored AS (
  SELECT *,
    CAST(4 - (1 + CAST(3 * br > n - 1 AS INTEGER) + CAST(3 * br > 2 * (n - 1) AS INTEGER)) AS INTEGER) AS r_score,
    CAST(1 + CAST(3 * bf > n - 1 AS INTEGER) + CAST(3 * bf > 2 * (n - 1) AS INTEGER) AS INTEGER) AS f_score,
    CAST(1 + CAST(3 * bm > n - 1 AS INTEGER) + CAST(3 * bm > 2 * (n - 1) AS INTEGER) AS INTEGER) AS m_score
  FROM ranked
),
seg AS (
  SELECT *, CASE WHEN rfm_total >= 8 THEN 'HIGH_VALUE'
                 WHEN rfm_total >= 6 AND r_score = 3 THEN 'NEW_CUSTOMER'
                 WHEN rfm_total >= 4 THEN 'AT_RISK'
                 ELSE 'DORMANT' END AS segment
  FROM (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total FROM scored)
)"""


SCORED_CTES = f"""
metrics AS (
  SELECT account_id,
         CAST(datediff('day', max(transaction_date), DATE '{_AS_OF}') AS INTEGER) AS recency_days,
         count(*) AS frequency,
         sum(CAST(abs(amount) * 100 AS BIGINT)) AS cents
  FROM transactions_loaded WHERE status = 'COMPLETED'
  GROUP BY account_id
),
{_scored_ctes("metrics")}"""

PROFILES_CTE = (
    "profiles AS (SELECT account_id, "
    + ", ".join(
        f"{_missing_to_null(c)} AS {c}"
        for c in ("full_name", "age", "province", "customer_since", "account_type")
    )
    + " FROM customers_raw),\njoined AS (SELECT s.*, p.full_name, p.province, p.account_type "
    "FROM seg s JOIN profiles p ON s.account_id = p.account_id)"
)


def _half_up(num: str, den: str, digits: int) -> str:
    """round(num / den, digits) half up for non-negative integers, as a double."""
    scale = 10**digits
    return f"(((2 * {scale} * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)))::DOUBLE / {scale})"


# Mean of the accounts' mean spend in dollars, half up at cents: the sum of 10^-18-cent keys
# is first rounded to 10^-12 cents, absorbing the flooring of each key.
_MEAN_SPEND = (
    "(((((sum(spend_key) + count(*) * 500000) // (count(*) * 1000000)) + 500000000000) "
    "// 1000000000000)::DOUBLE / 100)"
)

RFM9 = "account_id, recency_days, frequency, monetary_avg, r_score, f_score, m_score, rfm_total, segment"

COMPUTE_RFM_SQL = f"WITH {SCORED_CTES} SELECT account_id, recency_days, frequency, monetary_avg FROM m2"

RECENCY_SCORE_SQL = f"WITH {SCORED_CTES} SELECT account_id, recency_days, r_score FROM seg"
FREQUENCY_SCORE_SQL = f"WITH {SCORED_CTES} SELECT account_id, frequency, f_score FROM seg"
MONETARY_SCORE_SQL = f"WITH {SCORED_CTES} SELECT account_id, monetary_avg, m_score FROM seg"
SCORE_RFM_SQL = (
    f"WITH {SCORED_CTES} SELECT account_id, recency_days, frequency, monetary_avg, r_score, f_score, "
    "m_score, rfm_total FROM seg"
)
ASSIGN_SEGMENT_SQL = f"WITH {SCORED_CTES} SELECT {RFM9} FROM seg"

TERTILE_EDGES_SQL = f"""WITH {SCORED_CTES},
long AS (
  SELECT 'recency_days' AS metric, recency_days::DOUBLE AS display, row_number() OVER (ORDER BY recency_days) - 1 AS pos, n FROM ranked
  UNION ALL
  SELECT 'frequency', frequency::DOUBLE, row_number() OVER (ORDER BY frequency) - 1, n FROM ranked
  UNION ALL
  SELECT 'monetary_avg', monetary_avg, row_number() OVER (ORDER BY spend_key) - 1, n FROM ranked
),
pts AS (
  SELECT metric,
    max(display) FILTER (WHERE pos = (n - 1) // 3) AS l_lo,
    max(display) FILTER (WHERE pos = (n - 1) // 3 + CASE WHEN (n - 1) % 3 = 0 THEN 0 ELSE 1 END) AS l_hi,
    max(((n - 1) % 3)::DOUBLE / 3) AS l_w,
    max(display) FILTER (WHERE pos = (2 * (n - 1)) // 3) AS u_lo,
    max(display) FILTER (WHERE pos = (2 * (n - 1)) // 3 + CASE WHEN (2 * (n - 1)) % 3 = 0 THEN 0 ELSE 1 END) AS u_hi,
    max(((2 * (n - 1)) % 3)::DOUBLE / 3) AS u_w
  FROM long GROUP BY metric
)
SELECT metric, l_lo + l_w * (l_hi - l_lo) AS lower_edge, u_lo + u_w * (u_hi - u_lo) AS upper_edge FROM pts"""

TOP_ACCOUNTS_SQL = f"""WITH {SCORED_CTES}
SELECT CAST(row_number() OVER (ORDER BY rfm_total DESC, account_id) AS INTEGER) AS position,
       account_id, rfm_total, segment
FROM seg ORDER BY rfm_total DESC, account_id LIMIT 5"""

RECENCY_FREQUENCY_POINTS_SQL = (
    f"WITH {SCORED_CTES} SELECT account_id, recency_days, frequency, monetary_avg, segment FROM seg"
)

SEGMENT_COUNTS_SQL = f"""WITH {SCORED_CTES}
SELECT segment, count(*) AS accounts FROM seg GROUP BY segment ORDER BY accounts DESC, segment"""

RFM_TOTAL_STATS_SQL = f"""WITH {SCORED_CTES}
SELECT count(*) AS count, avg(rfm_total::DOUBLE) AS mean,
       CASE WHEN count(*) > 1 THEN sqrt(
         (count(*)::HUGEINT * sum(rfm_total::HUGEINT * rfm_total) - sum(rfm_total::HUGEINT) * sum(rfm_total::HUGEINT))::DOUBLE
         / (count(*)::HUGEINT * (count(*) - 1))::DOUBLE) END AS stddev,
       min(rfm_total) AS min,
       quantile_cont(rfm_total::DOUBLE, 0.25) AS q25, quantile_cont(rfm_total::DOUBLE, 0.5) AS q50,
       quantile_cont(rfm_total::DOUBLE, 0.75) AS q75, max(rfm_total) AS max
FROM seg"""

DORMANT_COUNT_SQL = f"WITH {SCORED_CTES} SELECT count(*) FILTER (WHERE segment = 'DORMANT') AS dormant FROM seg"

SEGMENT_AVG_SCORE_SQL = f"""WITH {SCORED_CTES}
SELECT segment, avg(rfm_total::DOUBLE) AS avg_score, count(*) AS accounts
FROM seg GROUP BY segment ORDER BY avg_score DESC, segment"""

SEGMENT_SUMMARY_SQL = f"""WITH {SCORED_CTES}
SELECT segment, count(*) AS customers, {_half_up("sum(rfm_total)", "count(*)", 2)} AS avg_rfm,
       {_MEAN_SPEND} AS avg_spend
FROM seg GROUP BY segment ORDER BY avg_rfm DESC, segment"""

SEGMENT_SPEND_SQL = f"""WITH {SCORED_CTES}
SELECT segment, {_MEAN_SPEND} AS avg_spend, {_half_up("sum(frequency)", "count(*)", 1)} AS avg_freq
FROM seg GROUP BY segment ORDER BY avg_spend DESC, segment"""

PORTFOLIO_SUMMARY_SQL = f"""WITH {SCORED_CTES}
SELECT count(*) AS total,
       count(*) FILTER (WHERE segment = 'HIGH_VALUE') AS high_value,
       count(*) FILTER (WHERE segment = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE segment = 'DORMANT') AS dormant,
       CASE WHEN count(*) > 0 THEN {_MEAN_SPEND} END AS avg_spend
FROM seg"""

AT_RISK_ALERT_SQL = f"""WITH {SCORED_CTES},
c AS (SELECT count(*) AS total, count(*) FILTER (WHERE segment = 'AT_RISK') AS at_risk FROM seg)
SELECT total, at_risk,
       CASE WHEN total > 0 THEN (at_risk * 100)::DOUBLE / total::DOUBLE END AS at_risk_pct,
       at_risk * 100 > total * 40 AS alert
FROM c"""

RFM_HISTOGRAM_SQL = f"""WITH {SCORED_CTES}
SELECT CAST(b.t AS INTEGER) AS rfm_total, count(s.account_id) AS accounts
FROM range(3, 10) AS b(t) LEFT JOIN seg s ON s.rfm_total = b.t
GROUP BY b.t ORDER BY b.t"""

RFM_MEAN_SQL = f"""WITH {SCORED_CTES}
SELECT avg(rfm_total::DOUBLE) AS mean_total,
       CASE WHEN count(*) > 0 THEN {_half_up("sum(rfm_total)", "count(*)", 1)} END AS mean_total_1dp
FROM seg"""

SEGMENT_SHARE_SQL = f"""WITH {SCORED_CTES},
c AS (SELECT segment, count(*) AS count FROM seg GROUP BY segment)
SELECT segment, count, {_half_up("count * 100", "(SELECT count(*) FROM seg)", 1)} AS pct
FROM c ORDER BY count DESC, segment"""

REPLACE_CUSTOMERS_SQL = f"""
WITH mapped AS (
  SELECT {", ".join(f"{_missing_to_null(c)} AS {c}" for c in ("account_id", "full_name", "age", "province", "customer_since", "account_type"))}
  FROM customers_raw
),
trimmed AS (SELECT *, regexp_replace(age, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g') AS age_t FROM mapped)
SELECT account_id, full_name,
       CASE WHEN regexp_full_match(age_t, '[+-]?[0-9]+') THEN try_cast(age_t AS INTEGER) END AS age,
       province,
       CASE WHEN regexp_full_match(customer_since, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_strptime(customer_since, '%Y-%m-%d')::DATE END AS customer_since,
       account_type
FROM trimmed"""

_TYPED = f"typed AS ({REPLACE_CUSTOMERS_SQL})"

CHECK_NOT_NULL_SQL = f"""WITH {_TYPED}
""" + " UNION ALL ".join(
    f"SELECT account_id, '{c}' AS column_name FROM typed WHERE {c} IS NULL"
    for c in ("account_id", "full_name", "age", "province", "customer_since", "account_type")
)

CHECK_PRIMARY_KEY_SQL = """
SELECT account_id, count(*) AS rows FROM customers_raw GROUP BY account_id HAVING count(*) > 1"""

CHECK_DOMAIN_SQL = f"""WITH {_TYPED}
SELECT account_id, 'account_type' AS column_name, account_type AS value FROM typed
WHERE account_type IS NOT NULL AND account_type NOT IN ('CHEQUING', 'SAVINGS', 'BUSINESS')"""

CHECK_RANGE_SQL = f"""WITH {_TYPED}
SELECT account_id, age FROM typed WHERE age IS NOT NULL AND (age < 18 OR age > 100)"""

CHECK_FOREIGN_KEY_SQL = f"""WITH {SCORED_CTES}
SELECT account_id FROM seg s WHERE NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.account_id = s.account_id)"""

CONSTRAINT_VIOLATIONS_SQL = f"""WITH {_TYPED}, {SCORED_CTES}
""" + " UNION ALL ".join(
    [
        f"SELECT 'customers' AS table_name, 'not_null' AS rule, account_id, '{c}' AS column_name, NULL::VARCHAR AS value FROM typed WHERE {c} IS NULL"
        for c in ("account_id", "full_name", "age", "province", "customer_since", "account_type")
    ]
    + [
        "SELECT 'customers', 'primary_key', account_id, 'account_id', CAST(count(*) AS VARCHAR) FROM customers_raw GROUP BY account_id HAVING count(*) > 1",
        "SELECT 'customers', 'domain', account_id, 'account_type', account_type FROM typed WHERE account_type IS NOT NULL AND account_type NOT IN ('CHEQUING', 'SAVINGS', 'BUSINESS')",
        "SELECT 'customers', 'range', account_id, 'age', CAST(age AS VARCHAR) FROM typed WHERE age IS NOT NULL AND (age < 18 OR age > 100)",
        "SELECT 'rfm_scores', 'foreign_key', account_id, 'account_id', NULL FROM seg s WHERE NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.account_id = s.account_id)",
    ]
)

PROVINCE_SEGMENT_COUNTS_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE}
SELECT province, segment, count(*) AS count FROM joined GROUP BY province, segment
ORDER BY province NULLS FIRST, count DESC, segment"""

PROVINCE_PIVOT_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE}
SELECT province,
       count(*) FILTER (WHERE segment = 'HIGH_VALUE') AS high_value,
       count(*) FILTER (WHERE segment = 'NEW_CUSTOMER') AS new_customer,
       count(*) FILTER (WHERE segment = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE segment = 'DORMANT') AS dormant
FROM joined GROUP BY province ORDER BY province NULLS FIRST"""

PROVINCE_STACK_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE},
provinces AS (SELECT DISTINCT province FROM joined),
segs AS (SELECT * FROM (VALUES ('HIGH_VALUE', 1), ('NEW_CUSTOMER', 2), ('AT_RISK', 3), ('DORMANT', 4)) AS t(segment, position)),
grid AS (
  SELECT p.province, s.segment, s.position,
         (SELECT count(*) FROM joined j WHERE j.province IS NOT DISTINCT FROM p.province AND j.segment = s.segment) AS count
  FROM provinces p, segs s
)
SELECT province, segment, CAST(position AS INTEGER) AS position, count,
       coalesce(sum(count) OVER (PARTITION BY province ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS bottom
FROM grid"""

HIGH_VALUE_CUSTOMERS_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE}
SELECT account_id, full_name, province, account_type, rfm_total, segment FROM joined
WHERE segment = 'HIGH_VALUE' ORDER BY rfm_total DESC, account_id"""

HIGH_VALUE_PROFILE_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE}
SELECT account_id, full_name, province, account_type, recency_days, frequency,
       {_half_up("cents", "frequency * 100", 2)} AS avg_spend, rfm_total
FROM joined WHERE segment = 'HIGH_VALUE' ORDER BY rfm_total DESC, account_id"""

AT_RISK_RECENT_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE}
SELECT account_id, full_name, province, recency_days, frequency, rfm_total FROM joined
WHERE segment = 'AT_RISK' AND recency_days <= 60 ORDER BY recency_days, account_id"""

ACCOUNT_TYPE_SEGMENT_COUNTS_SQL = f"""WITH {SCORED_CTES}, {PROFILES_CTE},
c AS (SELECT account_type, segment, count(*) AS count FROM joined GROUP BY account_type, segment)
SELECT account_type, segment, count,
       (count * 100)::DOUBLE / (sum(count) OVER (PARTITION BY account_type))::DOUBLE AS share
FROM c"""

SEGMENT_TENURE_MIX_SQL = f"""WITH {SCORED_CTES}, {_TYPED},
joined AS (
  SELECT s.segment, t.customer_since,
         year(DATE '{_AS_OF}') - year(t.customer_since)
           - CASE WHEN month(t.customer_since) * 100 + day(t.customer_since)
                       > month(DATE '{_AS_OF}') * 100 + day(DATE '{_AS_OF}') THEN 1 ELSE 0 END AS years
  FROM seg s JOIN typed t ON s.account_id = t.account_id
),
banded AS (
  SELECT segment, CASE WHEN customer_since IS NULL THEN 'unknown'
                       WHEN years >= 5 THEN '5y_plus' WHEN years >= 3 THEN '3_to_5y'
                       WHEN years >= 1 THEN '1_to_3y' WHEN years >= 0 THEN 'under_1y'
                       ELSE 'after_scoring_date' END AS tenure_band
  FROM joined
),
c AS (SELECT tenure_band, segment, count(*) AS count FROM banded GROUP BY 1, 2)
SELECT tenure_band, segment, count,
       (count * 100)::DOUBLE / (sum(count) OVER (PARTITION BY tenure_band))::DOUBLE AS share
FROM c"""

_WEEKS = ", ".join(f"(DATE '{d.isoformat()}')" for d in weekly_dates())

WEEKLY_CTES = f"""
dates AS (SELECT * FROM (VALUES {_WEEKS}) AS t(as_of)),
wmetrics AS (
  SELECT d.as_of, t.account_id,
         CAST(datediff('day', max(t.transaction_date), d.as_of) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         sum(CAST(abs(t.amount) * 100 AS BIGINT)) AS cents
  FROM dates d JOIN transactions_loaded t ON t.status = 'COMPLETED' AND t.transaction_date <= d.as_of
  GROUP BY d.as_of, t.account_id
),
{_scored_ctes("wmetrics", "as_of")},
segs AS (SELECT * FROM (VALUES ('HIGH_VALUE'), ('NEW_CUSTOMER'), ('AT_RISK'), ('DORMANT')) AS t(segment)),
counts AS (SELECT as_of, segment, count(*) AS n FROM seg GROUP BY as_of, segment),
shares AS (
  SELECT d.as_of, s.segment, coalesce(c.n, 0) AS accounts,
         CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY d.as_of) > 0
              THEN (coalesce(c.n, 0) * 100)::DOUBLE / (sum(coalesce(c.n, 0)) OVER (PARTITION BY d.as_of))::DOUBLE END AS pct
  FROM dates d CROSS JOIN segs s LEFT JOIN counts c ON c.as_of = d.as_of AND c.segment = s.segment
)"""

WEEKLY_SEGMENT_SHARES_SQL = f"WITH {WEEKLY_CTES} SELECT as_of, segment, accounts, pct FROM shares"

HIGH_VALUE_DRIFT_ALERT_SQL = f"""WITH {WEEKLY_CTES},
weeks AS (
  SELECT as_of, max(pct) FILTER (WHERE segment = 'HIGH_VALUE') AS share,
         sum(accounts) FILTER (WHERE segment = 'HIGH_VALUE')::HUGEINT AS high, sum(accounts)::HUGEINT AS n
  FROM shares GROUP BY as_of
),
hv AS (
  SELECT *, lag(share) OVER w AS previous_share, lag(high) OVER w AS previous_high, lag(n) OVER w AS previous_n
  FROM weeks WINDOW w AS (ORDER BY as_of)
)
SELECT as_of, share, previous_share,
       share IS NOT NULL AND previous_share IS NOT NULL AND coalesce(10 * high * previous_n < 9 * previous_high * n, false) AS alert
FROM hv"""

AT_RISK_TREND_SQL = f"""WITH {WEEKLY_CTES},
ar AS (SELECT as_of, pct, lag(pct) OVER (ORDER BY as_of) AS prev FROM shares WHERE segment = 'AT_RISK')
SELECT as_of, pct AS at_risk_pct, pct - prev AS change_points, coalesce(pct > 40, false) AS above_threshold FROM ar"""

PROVINCE_DRIFT_ALERT_SQL = f"""WITH {WEEKLY_CTES}, {PROFILES_CTE},
per_week AS (
  SELECT as_of, province, count(*) AS accounts, count(*) FILTER (WHERE segment = 'HIGH_VALUE') AS high_value
  FROM joined GROUP BY as_of, province
),
province_shares AS (
  SELECT *, (high_value * 100)::DOUBLE / accounts::DOUBLE AS share FROM per_week
),
with_prev AS (
  SELECT *, lag(share) OVER w AS previous_share, lag(high_value) OVER w AS previous_high, lag(accounts) OVER w AS previous_n
  FROM province_shares WINDOW w AS (PARTITION BY province ORDER BY as_of)
)
SELECT as_of, province, accounts, high_value, share, previous_share, share - previous_share AS change_points,
       coalesce(10 * (previous_high::HUGEINT * accounts - high_value::HUGEINT * previous_n) > previous_n::HUGEINT * accounts, false) AS alert
FROM with_prev"""

_MIGRATION_DATES = ", ".join(
    f"(DATE '{d.isoformat()}')"
    for d in (DEFAULT_RULES.scoring.migration_from, DEFAULT_RULES.scoring.migration_to)
)

SEGMENT_MIGRATION_SQL = f"""WITH
dates AS (SELECT * FROM (VALUES {_MIGRATION_DATES}) AS t(as_of)),
wmetrics AS (
  SELECT d.as_of, t.account_id,
         CAST(datediff('day', max(t.transaction_date), d.as_of) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         sum(CAST(abs(t.amount) * 100 AS BIGINT)) AS cents
  FROM dates d JOIN transactions_loaded t ON t.status = 'COMPLETED' AND t.transaction_date <= d.as_of
  GROUP BY d.as_of, t.account_id
),
{_scored_ctes("wmetrics", "as_of")},
a AS (SELECT account_id, segment FROM seg WHERE as_of = DATE '{DEFAULT_RULES.scoring.migration_from.isoformat()}'),
b AS (SELECT account_id, segment FROM seg WHERE as_of = DATE '{DEFAULT_RULES.scoring.migration_to.isoformat()}')
SELECT coalesce(a.segment, 'NONE') AS from_segment, coalesce(b.segment, 'NONE') AS to_segment, count(*) AS accounts
FROM a FULL OUTER JOIN b ON a.account_id = b.account_id
GROUP BY 1, 2"""

