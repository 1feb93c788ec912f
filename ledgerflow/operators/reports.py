"""Segment, portfolio and customer reports over scored accounts.

Scored accounts are one row per account, so every report is a small aggregate or a join with
the customer profiles on ``account_id``; both sides grow with the number of accounts, so the
join strategy is left to Spark's planner and adaptive execution.  Rounded figures are rounded
half up from exact values (see :mod:`ledgerflow.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, ScoringRules
from ledgerflow.functions.rounding import decimal_half_up, ratio_half_up
from ledgerflow.functions.text import missing_to_null
from ledgerflow.operators.constraints import type_customers

PROFILE_TEXT = ("full_name", "age", "province", "customer_since", "account_type")


def _count():
    return F.count(F.lit(1))


def _pct(part, whole):
    """100 * part / whole as the double nearest the exact ratio; NULL when whole is 0."""
    return F.when(whole > 0, (part * 100).cast("double") / whole.cast("double"))


def _whole(count: str):
    """A count as a decimal, so that products of counts stay exact."""
    return F.col(count).cast("decimal(16,0)")


def mean_spend_half_up(digits: int = 2):
    """Unweighted mean of the accounts' mean spend, rounded half up from the exact value.

    Sums the exact per-account cent quotients (18 decimal places), divides by the account
    count and rounds in decimal arithmetic; the result is in dollars.
    """
    accounts = F.when(_count() > 0, _count()).cast("decimal(19,0)")
    mean_cents = F.try_divide(F.sum("_spend_key"), accounts)
    return decimal_half_up(mean_cents, digits - 2) / 100.0


def profiles(customers_raw: DataFrame) -> DataFrame:
    """Customer profile rows as delivered, missing tokens as NULL; joined by exact account id."""
    return customers_raw.select("account_id", *[missing_to_null(c).alias(c) for c in PROFILE_TEXT])


def with_profiles(scored: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Each scored account paired with every profile row of its account id (inner join)."""
    return scored.join(profiles(customers_raw), "account_id", "inner")


def segment_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("segment").agg(_count().alias("accounts")).orderBy(F.desc("accounts"), "segment")


def segment_share(scored: DataFrame) -> DataFrame:
    """Accounts per segment and their share of all scored accounts, to one decimal."""
    total = scored.agg(_count()).scalar()
    counts = scored.groupBy("segment").agg(_count().alias("count"))
    return counts.select(
        "segment", "count", ratio_half_up(F.col("count") * 100, total, 1).alias("pct")
    ).orderBy(F.desc("count"), "segment")


def segment_avg_score(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("segment")
        .agg(F.avg(F.col("rfm_total").cast("double")).alias("avg_score"), _count().alias("accounts"))
        .orderBy(F.desc("avg_score"), "segment")
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("segment")
        .agg(
            _count().alias("customers"),
            ratio_half_up(F.sum("rfm_total"), _count(), 2).alias("avg_rfm"),
            mean_spend_half_up(2).alias("avg_spend"),
        )
        .orderBy(F.desc("avg_rfm"), "segment")
    )


def segment_spend(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("segment")
        .agg(
            mean_spend_half_up(2).alias("avg_spend"),
            ratio_half_up(F.sum("frequency"), _count(), 1).alias("avg_freq"),
        )
        .orderBy(F.desc("avg_spend"), "segment")
    )


def portfolio_summary(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    hv, _, ar, do = rules.segments
    seg = F.col("segment")
    return scored.agg(
        _count().alias("total"),
        F.count_if(seg == hv).alias("high_value"),
        F.count_if(seg == ar).alias("at_risk"),
        F.count_if(seg == do).alias("dormant"),
        mean_spend_half_up(2).alias("avg_spend"),
    )


def at_risk_alert(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """AT_RISK share of all accounts; alert when strictly above the threshold."""
    ar = rules.segments[2]
    counts = scored.agg(_count().alias("total"), F.count_if(F.col("segment") == ar).alias("at_risk"))
    total, at_risk = F.col("total"), F.col("at_risk")
    return counts.select(
        "total",
        "at_risk",
        _pct(at_risk, total).alias("at_risk_pct"),
        (at_risk * 100 > total * rules.at_risk_alert_pct).alias("alert"),
    )


def dormant_count(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    return scored.agg(F.count_if(F.col("segment") == rules.segments[3]).alias("dormant"))


def rfm_histogram(scored: DataFrame) -> DataFrame:
    """Accounts per total in unit bins 3..9, empty bins included."""
    bins = scored.sparkSession.range(3, 10).select(F.col("id").cast("int").alias("rfm_total"))
    counts = scored.groupBy("rfm_total").agg(_count().alias("_n"))
    return bins.join(counts, "rfm_total", "left").select(
        "rfm_total", F.coalesce("_n", F.lit(0)).cast("long").alias("accounts")
    ).orderBy("rfm_total")


def rfm_mean(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.avg(F.col("rfm_total").cast("double")).alias("mean_total"),
        ratio_half_up(F.sum("rfm_total"), F.when(_count() > 0, _count()), 1).alias("mean_total_1dp"),
    )


def rfm_total_stats(scored: DataFrame) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max of the total.

    The total takes at most seven values, so Spark's exact ``percentile`` keeps a tiny buffer.
    The deviation comes from exact integer sums, (n * sum(t^2) - sum(t)^2) / (n (n - 1)), with
    one final division and square root, so it does not depend on summation order.
    """
    t = F.col("rfm_total")
    q = F.percentile(t, [0.25, 0.5, 0.75])
    stats = scored.agg(
        _count().alias("count"),
        F.avg(t.cast("double")).alias("mean"),
        F.sum(t.cast("decimal(38,0)")).alias("_s"),
        F.sum((t * t).cast("decimal(38,0)")).alias("_ss"),
        F.min(t).alias("min"),
        q.alias("_q"),
        F.max(t).alias("max"),
    )
    n = F.col("count").cast("decimal(38,0)")
    spread = (n * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    variance = spread / (n * (n - 1)).cast("double")
    return stats.withColumn("stddev", F.when(F.col("count") > 1, F.sqrt(variance))).select(
        "count", "mean", "stddev", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max",
    )


def approx_rfm_total_quartiles(scored: DataFrame, accuracy: int = DEFAULT_RULES.quantiles.approx_accuracy) -> DataFrame:
    q = F.percentile_approx("rfm_total", [0.25, 0.5, 0.75], accuracy)
    return scored.agg(_count().alias("count"), q.alias("_q")).select(
        "count",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def top_accounts(scored: DataFrame, k: int = DEFAULT_RULES.scoring.top_k) -> DataFrame:
    """The k accounts with the highest total, ties by account id; a top-k (not a full sort)."""
    top = scored.select("account_id", "rfm_total", "segment").orderBy(
        F.desc("rfm_total"), "account_id"
    ).limit(k)
    order = Window.orderBy(F.desc("rfm_total"), "account_id")
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "account_id", "rfm_total", "segment"
    )


def recency_frequency_points(scored: DataFrame) -> DataFrame:
    return scored.select("account_id", "recency_days", "frequency", "monetary_avg", "segment")


def province_segment_counts(joined: DataFrame) -> DataFrame:
    return (
        joined.groupBy("province", "segment")
        .agg(_count().alias("count"))
        .orderBy("province", F.desc("count"), "segment")
    )


def province_pivot(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """One row per province with a count column per segment, gaps filled with zero."""
    pivot = joined.groupBy("province").pivot("segment", list(rules.segments)).agg(_count())
    return pivot.select(
        "province",
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s.lower()) for s in rules.segments],
    ).orderBy("province")


def province_stack(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Per province, each segment's count and running offset in the fixed segment order."""
    wide = province_pivot(joined, rules)
    long = wide.select(
        "province",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("segment"),
                        F.lit(i).alias("position"),
                        F.col(s.lower()).alias("count"),
                    )
                    for i, s in enumerate(rules.segments, start=1)
                ]
            )
        ).alias("_s"),
    ).select("province", "_s.segment", "_s.position", "_s.count")
    below = Window.partitionBy("province").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return long.select(
        "province",
        "segment",
        F.col("position").cast("int"),
        "count",
        F.coalesce(F.sum("count").over(below), F.lit(0)).cast("long").alias("bottom"),
    )


def account_type_segment_counts(joined: DataFrame) -> DataFrame:
    counts = joined.groupBy("account_type", "segment").agg(_count().alias("count"))
    per_type = Window.partitionBy("account_type")
    return counts.select(
        "account_type",
        "segment",
        "count",
        _pct(F.col("count"), F.sum("count").over(per_type)).alias("share"),
    )


def high_value_customers(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    return (
        joined.where(F.col("segment") == rules.segments[0])
        .select("account_id", "full_name", "province", "account_type", "rfm_total", "segment")
        .orderBy(F.desc("rfm_total"), "account_id")
    )


def high_value_profile(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    return (
        joined.where(F.col("segment") == rules.segments[0])
        .select(
            "account_id",
            "full_name",
            "province",
            "account_type",
            "recency_days",
            "frequency",
            ratio_half_up("_cents", F.col("frequency") * 100, 2).alias("avg_spend"),
            "rfm_total",
        )
        .orderBy(F.desc("rfm_total"), "account_id")
    )


def at_risk_recent(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    return (
        joined.where((F.col("segment") == rules.segments[2]) & (F.col("recency_days") <= rules.recent_days))
        .select("account_id", "full_name", "province", "recency_days", "frequency", "rfm_total")
        .orderBy("recency_days", "account_id")
    )


# Tenure bands in whole years since customer_since, as of the scoring date: label and the
# lowest number of years in the band.
TENURE_BANDS: tuple[tuple[str, int], ...] = (("under_1y", 0), ("1_to_3y", 1), ("3_to_5y", 3), ("5y_plus", 5))


def segment_tenure_mix(
    scored: DataFrame, customers_raw: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring
) -> DataFrame:
    """Scored accounts with a profile per tenure band and segment, with shares per band.

    Tenure is whole years from the profile's customer_since to the scoring date; a profile
    without a readable date is band ``unknown``, one dated after the scoring date
    ``after_scoring_date``.  Each profile row of an account counts, as in
    the other profile reports.
    """
    typed = type_customers(customers_raw).select("account_id", "customer_since")
    joined = scored.select("account_id", "segment").join(typed, "account_id", "inner")
    since = F.col("customer_since")
    as_of = rules.as_of
    # Whole years by anniversary: the year difference, less one before this year's anniversary.
    before_anniversary = (F.month(since) * 100 + F.dayofmonth(since)) > (as_of.month * 100 + as_of.day)
    years = F.lit(as_of.year) - F.year(since) - before_anniversary.cast("int")
    band = F.when(F.col("customer_since").isNull(), F.lit("unknown"))
    for label, low in reversed(TENURE_BANDS):
        band = band.when(years >= low, F.lit(label))
    band = band.otherwise(F.lit("after_scoring_date"))
    counts = joined.groupBy(band.alias("tenure_band"), "segment").agg(_count().alias("count"))
    per_band = Window.partitionBy("tenure_band")
    return counts.select(
        "tenure_band", "segment", "count", _pct(F.col("count"), F.sum("count").over(per_band)).alias("share")
    )


def segment_shares_by_date(scored: DataFrame, dates, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Per (as_of, segment), all segments and dates: accounts and share of that date's accounts."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(d, s) for d in dates for s in rules.segments], "as_of date, segment string")
    counts = scored.groupBy("as_of", "segment").agg(_count().alias("_n"))
    per_date = Window.partitionBy("as_of")
    filled = grid.join(counts, ["as_of", "segment"], "left").select(
        "as_of", "segment", F.coalesce("_n", F.lit(0)).cast("long").alias("accounts")
    )
    total = F.sum("accounts").over(per_date)
    return filled.select(
        "as_of",
        "segment",
        "accounts",
        _pct(F.col("accounts"), total).alias("pct"),
    )


def province_drift_alert(joined: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """Per (as_of, province): HIGH_VALUE share of the joined profile rows, its change from the
    previous scoring date, and an alert when it fell by more than the set number of points.

    ``joined`` holds scores at several as-of dates joined with profiles; the week-on-week
    window runs per province over its dates only (one row per date).
    """
    hv = rules.segments[0]
    per_week = joined.groupBy("as_of", "province").agg(
        _count().alias("accounts"), F.count_if(F.col("segment") == hv).alias("high_value")
    )
    share = _pct(F.col("high_value"), F.col("accounts"))
    with_share = per_week.select("as_of", "province", "accounts", "high_value", share.alias("share"))
    by_date = Window.partitionBy("province").orderBy("as_of")
    out = with_share.withColumns(
        {f"previous_{c}": F.lag(c).over(by_date) for c in ("share", "accounts", "high_value")}
    )
    change = F.col("share") - F.col("previous_share")
    # Both shares over the common denominator: a fall of exactly the limit does not alert.
    n, before = _whole("accounts"), _whole("previous_accounts")
    fall = 100 * (_whole("previous_high_value") * n - _whole("high_value") * before)
    return out.select(
        "as_of",
        "province",
        "accounts",
        "high_value",
        "share",
        "previous_share",
        change.alias("change_points"),
        F.coalesce(fall > rules.province_drop_points * n * before, F.lit(False)).alias("alert"),
    )


def high_value_drift_alert(shares: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    """HIGH_VALUE share per date and the one before, with an alert when it fell by more than the set
    percentage of itself.  The shares are compared as exact ratios of account counts."""
    is_high = F.col("segment") == rules.segments[0]
    weeks = shares.groupBy("as_of").agg(
        F.max(F.when(is_high, F.col("pct"))).alias("share"),
        F.sum(F.when(is_high, F.col("accounts"))).alias("_high"),
        F.sum("accounts").alias("_all"),
    )
    by_date = Window.orderBy("as_of")
    weeks = weeks.withColumns({f"previous{c}": F.lag(c).over(by_date) for c in ("share", "_high", "_all")})
    left = 100 * _whole("_high") * _whole("previous_all")
    limit = (100 - rules.high_value_drop_pct) * _whole("previous_high") * _whole("_all")
    known = F.col("share").isNotNull() & F.col("previousshare").isNotNull()
    return weeks.select(
        "as_of", "share", F.col("previousshare").alias("previous_share"), F.coalesce(known & (left < limit), F.lit(False)).alias("alert")
    )


def at_risk_trend(shares: DataFrame, rules: ScoringRules = DEFAULT_RULES.scoring) -> DataFrame:
    ar = shares.where(F.col("segment") == rules.segments[2])
    prev = F.lag("pct").over(Window.orderBy("as_of"))
    return ar.select(
        "as_of",
        F.col("pct").alias("at_risk_pct"),
        (F.col("pct") - prev).alias("change_points"),
        F.coalesce(F.col("pct") > float(rules.at_risk_alert_pct), F.lit(False)).alias("above_threshold"),
    )


def segment_migration(scored: DataFrame, first, last) -> DataFrame:
    """Accounts per (segment at the first date, segment at the last); NONE where an account is absent."""
    at = {"from_segment": first, "to_segment": last}
    moved = scored.groupBy("account_id").agg(*[F.max(F.when(F.col("as_of") == F.lit(d), F.col("segment"))).alias(c) for c, d in at.items()])
    return moved.groupBy(*[F.coalesce(c, F.lit("NONE")).alias(c) for c in at]).agg(_count().alias("accounts"))
