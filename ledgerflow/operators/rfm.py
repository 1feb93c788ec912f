"""Recency, frequency and monetary (RFM) metrics, tertile scores and segments.

Metrics are one partial + final aggregate per account (the busiest account is collapsed in
every map task before the shuffle).  Scores compare each metric with the tertile edges of its
distribution.  For a data value x and the edge e at 0-based position p = q(n-1),
``x > e`` holds exactly when ``x > v(floor(p))``, so a score needs only the order statistic
v(floor(p)) and never a rounded interpolation: comparisons stay exact, also for the mean
spend, which is ranked as the exact cent quotient (decimal with 18 places) rather than as a
double.

Everything carries an ``as_of`` column, so one code path scores a single date or a whole
calendar of weekly dates; per-date edges are joined back by ``as_of`` (one row per date).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, QuantileRules, ScoringRules
from ledgerflow.operators.quantiles import TERTILES, approx_quantiles, exact_quantiles_of, interpolate

METRICS: tuple[str, ...] = ("recency_days", "frequency", "monetary_avg")


def completed_transactions(stored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Account, date and amount of stored transactions whose status is exactly COMPLETED."""
    return stored.where(F.col("status") == rules.scored_status).select(
        "account_id", "transaction_date", "amount"
    )


def _cents(amount: Column) -> Column:
    return (F.abs(amount) * 100).cast("long")


def _spend_key() -> Column:
    """The exact mean spend in cents."""
    return F.col("_cents").cast("decimal(20,0)") / F.col("frequency").cast("decimal(19,0)")


def _ranked(metric: str) -> Column:
    """What a metric is ranked by: the metric itself, or the exact quotient for spend.

    The quotient is slow to work out, and only values near a tertile edge need it.
    """
    return (_spend_key() if metric == "monetary_avg" else F.col(metric)).cast("decimal(38,18)")


def _finish_metrics(df: DataFrame) -> DataFrame:
    """Derive the metric columns from (as_of, account_id, _last, frequency, _cents)."""
    return df.select(
        "as_of",
        "account_id",
        F.datediff(F.col("as_of"), F.col("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        # The double nearest the exact quotient: one IEEE division of two exact integers.
        (F.col("_cents").cast("double") / (F.col("frequency") * 100).cast("double")).alias("monetary_avg"),
        F.col("_cents"),
        _spend_key().alias("_spend_key"),
    )


def account_totals(completed: DataFrame) -> DataFrame:
    """Latest date, number and exact spend in cents of each account's rows.

    Totals of separate sets of rows can be merged (:func:`merge_totals`) without reading the rows again.
    """
    return completed.groupBy("account_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(_cents(F.col("amount"))).alias("_cents"),
    )


def merge_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """The totals over the rows behind both."""
    return first.unionByName(second).groupBy("account_id").agg(
        F.max("_last").alias("_last"), F.sum("frequency").alias("frequency"), F.sum("_cents").alias("_cents")
    )


def metrics_of_totals(totals: DataFrame, as_of: _dt.date) -> DataFrame:
    """RFM metrics per account from its totals, as of one date."""
    return _finish_metrics(totals.withColumn("as_of", F.lit(as_of)))


def account_metrics(completed: DataFrame, as_of: _dt.date) -> DataFrame:
    """RFM metrics per account over all given rows, as of one date.

    Rows dated after ``as_of`` count and give a negative recency.  Keeps ``_cents`` (the exact
    spend sum in cents) and ``_spend_key`` (its exact quotient by frequency) for exact scoring.
    """
    return metrics_of_totals(account_totals(completed), as_of)


def calendar_metrics(completed: DataFrame, dates: Sequence[_dt.date], counts_from: str = "transaction_date") -> DataFrame:
    """RFM metrics per (as_of, account) for each date, using only rows dated on or before it.

    ``counts_from`` names another date column, from which on a row counts.

    Rows are first aggregated per account and calendar bucket (the first as-of date on or after
    the row's date), a combinable aggregate, so no transaction is copied per date.  One window
    pass per account then turns the account's active buckets (at most ``len(dates)`` rows,
    however busy the account) into running totals, and each running total is repeated for
    the dates up to the account's next active bucket.
    """
    dates = sorted(dates)
    n = len(dates)
    d = F.col(counts_from)
    bucket = sum((d > F.lit(x)).cast("int") for x in dates)
    per_bucket = (
        completed.where(d <= F.lit(dates[-1]))
        .withColumn("_b", bucket)
        .groupBy("account_id", "_b")
        .agg(
            F.max("transaction_date").alias("_last"),
            F.count(F.lit(1)).alias("_freq"),
            F.sum(_cents(F.col("amount"))).alias("_cents"),
        )
    )
    # Every row is repeated for many dates below.  A stated number of partitions keeps adaptive
    # execution from merging them by their size before that.
    tasks = int(completed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_bucket = per_bucket.repartition(tasks, "account_id")
    order = Window.partitionBy("account_id").orderBy("_b")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    cumulative = per_bucket.select(
        "account_id",
        "_b",
        F.max("_last").over(running).alias("_last"),
        F.sum("_freq").over(running).alias("frequency"),
        F.sum("_cents").over(running).alias("_cents"),
        F.coalesce(F.lead("_b").over(order), F.lit(n)).alias("_next"),
    )
    date_of = F.element_at(F.array(*[F.lit(x) for x in dates]), F.col("_w") + 1)
    per_date = cumulative.withColumn("_w", F.explode(F.sequence("_b", F.col("_next") - 1)))
    return _finish_metrics(per_date.withColumn("as_of", date_of))


def _display_values(metrics: DataFrame) -> DataFrame:
    """Long form (as_of, metric, display): each metric as reported, a double."""
    return metrics.select("as_of", *[F.col(name).cast("double").alias(name) for name in METRICS]).unpivot(
        "as_of", list(METRICS), "metric", "display"
    )


def tertile_points(metrics: DataFrame, rules: QuantileRules = DEFAULT_RULES.quantiles) -> DataFrame:
    """Per (as_of, metric): n, the order statistics around both tertile positions and weights.

    All metrics are ranked in the same two passes over the accounts: spend as its exact quotient, the
    others as they are.
    """
    measures = {name: (_ranked(name), F.col(name).cast("double")) for name in METRICS}
    return exact_quantiles_of(metrics, ["as_of"], measures, TERTILES, rules).withColumnRenamed("measure", "metric")


def tertile_edges(metrics: DataFrame, rules: QuantileRules = DEFAULT_RULES.quantiles) -> DataFrame:
    """The two exact interpolated tertile edges of each metric, in the metric's own unit.

    Interpolates between the reported (double) values of the two order statistics.
    """
    pts = tertile_points(metrics, rules)
    return pts.select(
        "as_of",
        "metric",
        interpolate("q0_low_payload", "q0_high_payload", "q0_weight").alias("lower_edge"),
        interpolate("q1_low_payload", "q1_high_payload", "q1_weight").alias("upper_edge"),
    )


def _thresholds_wide(points: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per as_of with, for each metric m, column ``_<m>_<name>`` for every name in ``columns``."""
    aggs = [
        F.max(F.when(F.col("metric") == m, F.col(column))).alias(f"_{m}_{name}") for m in METRICS for name, column in columns.items()
    ]
    return points.groupBy("as_of").agg(*aggs)


def exact_thresholds(metrics: DataFrame, rules: QuantileRules = DEFAULT_RULES.quantiles) -> DataFrame:
    """Per as_of: v(floor(p)) of both tertile positions for each metric, exact and as reported."""
    columns = {"exact1": "q0_low", "exact2": "q1_low", "t1": "q0_low_payload", "t2": "q1_low_payload"}
    return _thresholds_wide(tertile_points(metrics, rules), columns)


def approx_tertile_points(metrics: DataFrame, accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy) -> DataFrame:
    """Per (as_of, metric): tertile edges from a quantile sketch, within n / accuracy in rank.

    The sketch runs over the reported values (doubles), so each edge is one of them.
    """
    return approx_quantiles(_display_values(metrics), ["as_of", "metric"], "display", [1 / 3, 2 / 3], accuracy)


def approx_tertile_edges(metrics: DataFrame, accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy) -> DataFrame:
    """Approximate tertile edges of each metric in its own unit, one row per metric."""
    pts = approx_tertile_points(metrics, accuracy)
    return pts.select("as_of", "metric", F.col("q0").alias("lower_edge"), F.col("q1").alias("upper_edge"))


def approx_thresholds(metrics: DataFrame, accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy) -> DataFrame:
    return _thresholds_wide(approx_tertile_points(metrics, accuracy), {"t1": "q0", "t2": "q1"})


def _above(metric: str, threshold: int, exact: bool) -> Column:
    """Whether a metric exceeds a threshold; the exact values are compared where the reported ones tie."""
    shown, limit = F.col(metric).cast("double"), F.col(f"_{metric}_t{threshold}")
    if not exact or metric != "monetary_avg":
        return shown > limit
    return F.when(shown == limit, _ranked(metric) > F.col(f"_{metric}_exact{threshold}")).otherwise(shown > limit)


def _bin(metric: str, exact: bool = True) -> Column:
    return (1 + _above(metric, 1, exact).cast("int") + _above(metric, 2, exact).cast("int")).cast("int")


def segment_expr(rules: ScoringRules = DEFAULT_RULES.scoring) -> Column:
    """First matching rule on rfm_total and r_score; customer tenure plays no part."""
    total, r = F.col("rfm_total"), F.col("r_score")
    hv, nc, ar, do = rules.segments
    return (
        F.when(total >= rules.high_value_min, F.lit(hv))
        .when((total >= rules.new_customer_min) & (r == 3), F.lit(nc))
        .when(total >= rules.at_risk_min, F.lit(ar))
        .otherwise(F.lit(do))
    )


def apply_scores(
    metrics: DataFrame,
    thresholds: DataFrame,
    rules: ScoringRules = DEFAULT_RULES.scoring,
    exact: bool = True,
) -> DataFrame:
    """Attach r/f/m scores, their total and the segment, using per-as_of thresholds.

    ``thresholds`` has one row per as-of date, so it is broadcast; its size is bounded by the
    scoring calendar, not by the data.  Exact thresholds are compared with the exact ranking
    values, sketch thresholds with the reported values they were taken from.
    """
    scored = metrics.join(F.broadcast(thresholds), "as_of", "inner").select(
        *metrics.columns,
        (4 - _bin("recency_days", exact)).alias("r_score"),
        _bin("frequency", exact).alias("f_score"),
        _bin("monetary_avg", exact).alias("m_score"),
    )
    scored = scored.withColumn(
        "rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    )
    return scored.withColumn("segment", segment_expr(rules))


def score_accounts(
    metrics: DataFrame,
    scoring: ScoringRules = DEFAULT_RULES.scoring,
    quantiles: QuantileRules = DEFAULT_RULES.quantiles,
) -> DataFrame:
    """Exact tertile scores and segments for every (as_of, account) row of ``metrics``.

    The edges and the scoring join read the same shuffled metrics, which Spark keeps for the query
    alone: nothing is cached beyond it.
    """
    return apply_scores(metrics, exact_thresholds(metrics, quantiles), scoring)


def approx_score_accounts(
    metrics: DataFrame,
    scoring: ScoringRules = DEFAULT_RULES.scoring,
    accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy,
) -> DataFrame:
    """Scores and segments from sketch-based tertile edges: one pass, bounded misplacement."""
    return apply_scores(metrics, approx_thresholds(metrics, accuracy), scoring, exact=False)


def scored_accounts(
    stored: DataFrame,
    scoring: ScoringRules = DEFAULT_RULES.scoring,
    quantiles: QuantileRules = DEFAULT_RULES.quantiles,
) -> DataFrame:
    """Every account with a completed stored transaction, scored and segmented at ``as_of``.

    Keeps the internal ``as_of``, ``_cents`` and ``_spend_key`` columns for the reports.
    """
    metrics = account_metrics(completed_transactions(stored, scoring), scoring.as_of)
    return score_accounts(metrics, scoring, quantiles)


def calendar_scores(
    stored: DataFrame,
    dates: Sequence[_dt.date],
    scoring: ScoringRules = DEFAULT_RULES.scoring,
    quantiles: QuantileRules = DEFAULT_RULES.quantiles,
) -> DataFrame:
    """Scores and segments at each date, each from completed rows dated on or before it."""
    metrics = calendar_metrics(completed_transactions(stored, scoring), dates)
    return score_accounts(metrics, scoring, quantiles)


def weekly_dates(rules: ScoringRules = DEFAULT_RULES.scoring) -> list[_dt.date]:
    """Every seventh day from the first weekly as-of date to the last, inclusive."""
    days = (rules.weekly_last - rules.weekly_first).days
    return [rules.weekly_first + _dt.timedelta(days=7 * i) for i in range(days // 7 + 1)]


RFM_OUTPUT = (
    "account_id",
    "recency_days",
    "frequency",
    "monetary_avg",
    "r_score",
    "f_score",
    "m_score",
    "rfm_total",
    "segment",
)
