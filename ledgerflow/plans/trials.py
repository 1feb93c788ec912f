"""Trials of changed business rules beside the current ones, before they go live."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, VALID_TYPES
from ledgerflow.functions.text import is_valid_type
from ledgerflow.operators import rfm
from ledgerflow.operators.cleansing import flag_expr, judged_batch
from ledgerflow.plans import etl_sql, segmentation_sql
from ledgerflow.plans.segmentation import scored
from ledgerflow.sources.tables import DataFolder


@dataclass(frozen=True)
class TrialRules:
    """The rules that a trial can change; the defaults are the current ones."""

    valid_types: tuple[str, ...] = VALID_TYPES
    large_amount: str = DEFAULT_RULES.feed.large_amount
    high_value_min: int = DEFAULT_RULES.scoring.high_value_min
    new_customer_min: int = DEFAULT_RULES.scoring.new_customer_min
    at_risk_min: int = DEFAULT_RULES.scoring.at_risk_min
    at_risk_alert_pct: int = DEFAULT_RULES.scoring.at_risk_alert_pct


#: The trial under discussion: wire transfers accepted, a higher review threshold, wider segments.
RULE_SETS: dict[str, TrialRules] = {
    "current": TrialRules(),
    "trial": TrialRules((*VALID_TYPES, "WIRE"), "10000.00", 7, 5, 4, 50),
}


def compare_rules(landed: DataFrame, scores: DataFrame, rule_sets: Mapping[str, TrialRules]) -> DataFrame:
    """One row per rule set: clean and flagged rows, accounts per segment, and the at-risk alert.

    The batch is deduplicated and the accounts are scored once; every rule set is then a few
    conditional counts over the same rows.
    """
    typed = F.col("_date").isNotNull() & F.col("_amount").isNotNull()
    amounts, segments = [], []
    for name, rules in rule_sets.items():
        clean = typed & is_valid_type(F.col("_type"), rules.valid_types)
        large = flag_expr(F.col("_amount"), replace(DEFAULT_RULES.feed, large_amount=rules.large_amount)) == 1
        amounts.append(
            F.struct(
                F.lit(name).alias("rule_set"),
                F.count_if(clean).alias("clean"),
                F.count_if(clean & large).alias("flagged"),
            )
        )
        scoring = replace(
            DEFAULT_RULES.scoring,
            high_value_min=rules.high_value_min,
            new_customer_min=rules.new_customer_min,
            at_risk_min=rules.at_risk_min,
        )
        columns = ("high_value", "new_customer", "at_risk", "dormant")
        counts = [
            F.count_if(rfm.segment_expr(scoring) == segment).alias(column)
            for segment, column in zip(scoring.segments, columns)
        ]
        alert = F.count_if(rfm.segment_expr(scoring) == scoring.segments[2]) * 100 > F.count(F.lit(1)) * rules.at_risk_alert_pct
        segments.append(F.struct(F.lit(name).alias("rule_set"), *counts, alert.alias("alert")))
    feed_side = judged_batch(landed).agg(F.array(*amounts).alias("_sets")).select(F.inline("_sets"))
    score_side = scores.agg(F.array(*segments).alias("_sets")).select(F.inline("_sets"))
    return feed_side.join(score_side, "rule_set")


def rules_trial(
    spark: SparkSession, data_dir: str, rule_sets: Mapping[str, TrialRules] = RULE_SETS
) -> DataFrame:
    """What cleaning and segmentation give under each of the named rule sets."""
    return compare_rules(DataFolder(spark, data_dir).landed(), scored(spark, data_dir), rule_sets)


def _trial_sql(name: str, rules: TrialRules) -> str:
    return f"""
SELECT '{name}' AS rule_set, f.*, s.*, s.at_risk * 100 > (SELECT count(*) FROM seg) * {rules.at_risk_alert_pct} AS alert
FROM (
  SELECT count(*) AS clean, count(*) FILTER (WHERE abs(p_amount) >= {rules.large_amount}) AS flagged
  FROM typed WHERE n_type IN {rules.valid_types} AND p_date IS NOT NULL AND p_amount IS NOT NULL
) f, (
  SELECT count(*) FILTER (WHERE place = 1) AS high_value, count(*) FILTER (WHERE place = 2) AS new_customer,
         count(*) FILTER (WHERE place = 3) AS at_risk, count(*) FILTER (WHERE place = 4) AS dormant
  FROM (SELECT CASE WHEN rfm_total >= {rules.high_value_min} THEN 1
                    WHEN rfm_total >= {rules.new_customer_min} AND r_score = 3 THEN 2
                    WHEN rfm_total >= {rules.at_risk_min} THEN 3 ELSE 4 END AS place FROM seg)
) s"""


#: What :func:`rules_trial` returns for :data:`RULE_SETS`, in DuckDB's dialect.
RULES_TRIAL_SQL = f"""
WITH typed AS (WITH {etl_sql.TAGGED_BATCH_CTES} SELECT n_type, p_date, p_amount FROM tagged),
{segmentation_sql.SCORED_CTES}
{" UNION ALL ".join(_trial_sql(name, rules) for name, rules in RULE_SETS.items())}
"""
