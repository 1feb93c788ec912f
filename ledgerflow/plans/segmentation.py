"""Scoring-side jobs over a data folder: RFM scores, segments, customer checks and reports.

Every function takes a Spark session and the data folder and returns a DataFrame.  Scores are
computed from the stored transactions (completed rows, as of the scoring date); reports that
show customer details join the delivered customer profiles by exact account id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, Rules
from ledgerflow.operators import constraints, reports, rfm
from ledgerflow.plans.lineage import run_folder, written
from ledgerflow.schemas import RFM_COLUMNS
from ledgerflow.sources.tables import DataFolder, write_snapshot


def scored(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scored accounts with their internal exact-spend columns (for reports)."""
    return rfm.scored_accounts(DataFolder(spark, data_dir).stored(), rules.scoring, rules.quantiles)


def _metrics(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    stored = DataFolder(spark, data_dir).stored()
    return rfm.account_metrics(rfm.completed_transactions(stored, rules.scoring), rules.scoring.as_of)


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_profiles(scored(spark, data_dir), DataFolder(spark, data_dir).customers_raw())


def compute_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and mean absolute spend per account with a completed stored row."""
    return _metrics(spark, data_dir).select("account_id", "recency_days", "frequency", "monetary_avg")


def tertile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two exact interpolated tertile edges of each RFM metric."""
    return rfm.tertile_edges(_metrics(spark, data_dir)).select("metric", "lower_edge", "upper_edge")


def approx_tertile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tertile edges of each metric from a quantile sketch (rank error at most 0.1% of n)."""
    return rfm.approx_tertile_edges(_metrics(spark, data_dir)).select("metric", "lower_edge", "upper_edge")


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversed tertile score of recency: the most recent third scores 3."""
    return scored(spark, data_dir).select("account_id", "recency_days", "r_score")


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending tertile score of the transaction count; ties share a score."""
    return scored(spark, data_dir).select("account_id", "frequency", "f_score")


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ascending tertile score of mean spend, compared as exact quotients."""
    return scored(spark, data_dir).select("account_id", "monetary_avg", "m_score")


def score_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics, three scores and their total per scored account."""
    return scored(spark, data_dir).select(*RFM_COLUMNS[:-1])


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores plus segment (HIGH_VALUE, NEW_CUSTOMER, AT_RISK, DORMANT) per account."""
    return scored(spark, data_dir).select(*RFM_COLUMNS)


def approx_score_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and segments from sketch edges: one pass, misplacement only near edges."""
    return rfm.approx_score_accounts(_metrics(spark, data_dir)).select(*RFM_COLUMNS)


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accounts with the highest total (ties by account id), with positions."""
    return reports.top_accounts(scored(spark, data_dir))


def recency_frequency_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored account's recency, frequency, spend and segment (the scatter)."""
    return reports.recency_frequency_points(scored(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored accounts per segment, most first."""
    return reports.segment_counts(scored(spark, data_dir))


def rfm_total_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the RFM total."""
    return reports.rfm_total_stats(scored(spark, data_dir))


def approx_rfm_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the RFM total from a sketch (rank error at most 0.1% of n)."""
    return reports.approx_rfm_total_quartiles(scored(spark, data_dir))


def dormant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of DORMANT accounts."""
    return reports.dormant_count(scored(spark, data_dir))


def segment_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean total and account count per segment, highest mean first."""
    return reports.segment_avg_score(scored(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, mean total and mean spend (half up to cents) per segment."""
    return reports.segment_summary(scored(spark, data_dir))


def segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend (cents) and mean transaction count (one decimal) per segment."""
    return reports.segment_spend(scored(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, HIGH_VALUE, AT_RISK and DORMANT counts, and mean spend."""
    return reports.portfolio_summary(scored(spark, data_dir))


def at_risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """AT_RISK share of all accounts, alerting when strictly above 40%."""
    return reports.at_risk_alert(scored(spark, data_dir))


def rfm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per total 3..9, empty bins included."""
    return reports.rfm_histogram(scored(spark, data_dir))


def rfm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total over all scored accounts, unrounded and to one decimal."""
    return reports.rfm_mean(scored(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per segment and their share of all accounts (one decimal)."""
    return reports.segment_share(scored(spark, data_dir))


# Customer profile checks -------------------------------------------------------------------


def replace_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the customers table by the typed extract, if valid; returns the typed rows."""
    return run_replace_customers(spark, data_dir, run_folder(spark, "customers")).rows


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows missing a required field after typing, one row per missing field."""
    return constraints.check_not_null(DataFolder(spark, data_dir).customers_raw())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account ids on more than one customer extract row, with their row count."""
    return constraints.check_primary_key(DataFolder(spark, data_dir).customers_raw())


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose account type is outside CHEQUING, SAVINGS and BUSINESS."""
    return constraints.check_domain(DataFolder(spark, data_dir).customers_raw())


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose age is a number outside 18 to 100."""
    return constraints.check_range(DataFolder(spark, data_dir).customers_raw())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored accounts without a customer profile row."""
    return constraints.check_foreign_key(scored(spark, data_dir), DataFolder(spark, data_dir).customers_raw())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the customers and rfm_scores rules, before either is written."""
    return constraints.constraint_violations(
        DataFolder(spark, data_dir).customers_raw(), scored(spark, data_dir).select(*RFM_COLUMNS)
    )


# Reports joining customer profiles ---------------------------------------------------------


def province_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored accounts with a profile, counted by province and segment."""
    return reports.province_segment_counts(_joined(spark, data_dir))


def province_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per province with a count per segment, gaps filled with zero."""
    return reports.province_pivot(_joined(spark, data_dir))


def province_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, each segment's count and running offset in the fixed order."""
    return reports.province_stack(_joined(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH_VALUE accounts with name, province and account type, highest total first."""
    return reports.high_value_customers(_joined(spark, data_dir))


def high_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH_VALUE accounts with profile, recency, frequency and spend to cents."""
    return reports.high_value_profile(_joined(spark, data_dir))


def at_risk_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """AT_RISK accounts active within 60 days, most recent first: re-engagement priority."""
    return reports.at_risk_recent(_joined(spark, data_dir))


def account_type_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored accounts with a profile per account type and segment, with shares."""
    return reports.account_type_segment_counts(_joined(spark, data_dir))


def segment_tenure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored accounts with a profile per tenure band and segment, with shares per band."""
    return reports.segment_tenure_mix(scored(spark, data_dir), DataFolder(spark, data_dir).customers_raw())


def segmentation_post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load verification as (check, segment, account_id, accounts, rfm_total) rows.

    ``segment_avg_score`` rows carry each segment's count and mean total; ``high_value`` rows
    list HIGH_VALUE accounts that have a customer profile, with their total.
    """
    return segmentation_report(scored(spark, data_dir), DataFolder(spark, data_dir).customers_raw())


def segmentation_report(s: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Mean total and count per segment, and the HIGH_VALUE accounts that have a profile."""
    avg = reports.segment_avg_score(s).select(
        F.lit("segment_avg_score").alias("check"),
        "segment",
        F.lit(None).cast("string").alias("account_id"),
        "accounts",
        F.col("avg_score").alias("rfm_total"),
    )
    hv = reports.high_value_customers(reports.with_profiles(s, customers_raw)).select(
        F.lit("high_value").alias("check"),
        "segment",
        "account_id",
        F.lit(1).cast("long").alias("accounts"),
        F.col("rfm_total").cast("double").alias("rfm_total"),
    )
    return avg.unionByName(hv)


def risk_report_bundle(scored_df: DataFrame, customers_raw: DataFrame) -> dict[str, DataFrame]:
    """The datasets behind the five risk charts and the portfolio summary with its alert."""
    joined = reports.with_profiles(scored_df, customers_raw)
    return {
        "segment_share": reports.segment_share(scored_df),
        "segment_spend": reports.segment_spend(scored_df),
        "recency_frequency_points": reports.recency_frequency_points(scored_df),
        "province_stack": reports.province_stack(joined),
        "rfm_histogram": reports.rfm_histogram(scored_df),
        "rfm_mean": reports.rfm_mean(scored_df),
        "portfolio_summary": reports.portfolio_summary(scored_df),
        "at_risk_alert": reports.at_risk_alert(scored_df),
    }


def _long(df: DataFrame, dataset: str, label, segment, measures: list[str]) -> DataFrame:
    """One chart dataset in the report's long shape: one row per (row, measure)."""
    text = F.lit(None).cast("string")
    keyed = df.select(
        F.lit(dataset).alias("dataset"),
        (label if label is not None else text).cast("string").alias("label"),
        (segment if segment is not None else text).cast("string").alias("segment"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    return keyed.unpivot(["dataset", "label", "segment"], measures, "measure", "value")


def risk_report_table(scored_df: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Every dataset of the risk report in one long table: dataset, label, segment, measure,
    value.  The account scatter has three rows per account; the rest are small aggregates."""
    parts = risk_report_bundle(scored_df, customers_raw)
    summary = parts["portfolio_summary"].select(
        "*",
        parts["at_risk_alert"].select("at_risk_pct").scalar().alias("at_risk_pct"),
        parts["at_risk_alert"].select(F.col("alert").cast("int")).scalar().alias("alert"),
        parts["rfm_mean"].select("mean_total").scalar().alias("mean_total"),
        parts["rfm_mean"].select("mean_total_1dp").scalar().alias("mean_total_1dp"),
    )
    pieces = [
        _long(parts["segment_share"], "segment_share", None, F.col("segment"), ["count", "pct"]),
        _long(parts["segment_spend"], "segment_spend", None, F.col("segment"), ["avg_spend", "avg_freq"]),
        _long(
            parts["recency_frequency_points"], "recency_frequency", F.col("account_id"), F.col("segment"),
            ["recency_days", "frequency", "monetary_avg"],
        ),
        _long(parts["province_stack"], "province_stack", F.col("province"), F.col("segment"), ["count", "bottom"]),
        _long(parts["rfm_histogram"], "rfm_histogram", F.col("rfm_total"), None, ["accounts"]),
        _long(
            summary, "portfolio_summary", None, None,
            ["total", "high_value", "at_risk", "dormant", "avg_spend", "at_risk_pct", "alert", "mean_total", "mean_total_1dp"],
        ),
    ]
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk report: segment shares, spend, the recency-frequency scatter, the province
    stack, the total histogram and the portfolio summary with its at-risk alert, as one table."""
    # Every dataset reads the scored accounts, so they are worked out once.
    accounts = written(scored(spark, data_dir), "risk-report")
    return risk_report_table(accounts, DataFolder(spark, data_dir).customers_raw())


# Writing the scoring tables ----------------------------------------------------------------


@dataclass
class TableReplacement:
    """What a gated replacement did."""

    rows: DataFrame  # the rows that the run worked out, written or not
    violations: DataFrame  # constraint violations; empty when the tables were replaced
    written: dict[str, str]  # table name -> snapshot path, empty when nothing was written


def replace_if_valid(
    tables: dict[str, DataFrame], violations: DataFrame, warehouse_dir: str, job: str
) -> tuple[DataFrame, dict[str, str]]:
    """Replace every table when there is no violation, else none of them.

    The violations are kept as a snapshot of ``<warehouse>/<job>_violations`` either way, so an
    empty one shows that the run was checked.  Returns them and the snapshots written.
    """
    root = warehouse_dir.rstrip("/")
    kept = write_snapshot(violations, f"{root}/{job}_violations")
    found = violations.sparkSession.read.schema(violations.schema).parquet(kept)
    if not found.isEmpty():
        return found, {}
    return found, {name: write_snapshot(rows, f"{root}/{name}") for name, rows in tables.items()}


def scores_to_write(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Scored accounts computed once, with ``scored_at`` and the exact-spend columns."""
    scores = rfm.score_accounts(metrics, rules.scoring, rules.quantiles)
    return written(scores.withColumn("scored_at", F.localtimestamp()), "scores")


def run_replace_customers(spark: SparkSession, data_dir: str, warehouse_dir: str) -> TableReplacement:
    """Replace ``<warehouse>/customers`` by the typed extract when it breaks no customers rule."""
    raw = DataFolder(spark, data_dir).customers_raw()
    rows = constraints.type_customers(raw)
    found = replace_if_valid({"customers": rows}, constraints.customer_violations(raw), warehouse_dir, "customers")
    return TableReplacement(rows, *found)


def run_replace_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> TableReplacement:
    """Replace ``<warehouse>/rfm_scores`` when the scores break no rule of that table."""
    folder = DataFolder(spark, data_dir)
    rows = scores_to_write(_metrics(spark, data_dir, rules), rules).select(*RFM_COLUMNS, "scored_at")
    violations = constraints.score_violations(rows, folder.customers_raw())
    return TableReplacement(rows, *replace_if_valid({"rfm_scores": rows}, violations, warehouse_dir, "rfm_scores"))


@dataclass
class SegmentationRun:
    scores: DataFrame  # the rfm_scores rows of the run, with scored_at
    violations: DataFrame  # constraint violations; empty when both tables were written
    written: dict[str, str]  # table name -> snapshot path, empty when nothing was written
    post_load: DataFrame  # mean total and count per segment, HIGH_VALUE accounts with profiles


def run_segmentation(
    spark: SparkSession, data_dir: str, warehouse_dir: str, rules: Rules = DEFAULT_RULES
) -> SegmentationRun:
    """Score, validate and, when no constraint is broken, replace customers and rfm_scores.

    The violations and the segment report of the run are written either way.
    """
    folder = DataFolder(spark, data_dir)
    scores = scores_to_write(_metrics(spark, data_dir, rules), rules).select(*RFM_COLUMNS, "scored_at")
    raw = folder.customers_raw()
    tables = {"customers": constraints.type_customers(raw), "rfm_scores": scores}
    violations = constraints.constraint_violations(raw, scores)
    found, replaced = replace_if_valid(tables, violations, warehouse_dir, "segmentation")
    report = write_snapshot(segmentation_report(scores, raw), f"{warehouse_dir.rstrip('/')}/segmentation_report")
    return SegmentationRun(scores, found, replaced, spark.read.parquet(report))


def replace_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the rfm_scores table, if valid; returns the scores with the time of scoring."""
    return run_replace_scores(spark, data_dir, run_folder(spark, "rfm-scores")).rows


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole segmentation and returns its scores, whether or not they were written."""
    return run_segmentation(spark, data_dir, run_folder(spark, "segmentation")).scores


# Trends over weekly re-scoring -------------------------------------------------------------


def weekly_scores(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    stored = DataFolder(spark, data_dir).stored()
    return rfm.calendar_scores(stored, rfm.weekly_dates(rules.scoring), rules.scoring, rules.quantiles)


def weekly_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and share per segment at every weekly as-of date."""
    return reports.segment_shares_by_date(weekly_scores(spark, data_dir), rfm.weekly_dates())


def high_value_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH_VALUE share week on week, alerting on a relative drop over 10%."""
    return reports.high_value_drift_alert(weekly_segment_shares(spark, data_dir))


def at_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """AT_RISK share week on week, its change and whether it is above 40%."""
    return reports.at_risk_trend(weekly_segment_shares(spark, data_dir))


def province_drift_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly HIGH_VALUE share per province, alerting on a week-on-week drop over 10 points."""
    joined = reports.with_profiles(weekly_scores(spark, data_dir), DataFolder(spark, data_dir).customers_raw())
    return reports.province_drift_alert(joined)


def segment_migration(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts per (segment at the earlier date, segment at the later date)."""
    stored = DataFolder(spark, data_dir).stored()
    first, last = rules.scoring.migration_from, rules.scoring.migration_to
    both = rfm.calendar_scores(stored, [first, last], rules.scoring, rules.quantiles)
    return reports.segment_migration(both, first, last)
