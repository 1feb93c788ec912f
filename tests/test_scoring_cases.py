"""Hand-built accounts exercising metrics, tertile ties, order statistics, segments and alerts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.config import QuantileRules, ScoringRules
from ledgerflow.functions.rounding import ratio_half_up
from ledgerflow.operators import quantiles, reports, rfm

AS_OF = dt.date(2024, 6, 30)


def metrics_from(spark, recency, frequency, monetary_cents):
    rows = [
        (f"A{i:03d}", AS_OF, r, f, c)
        for i, (r, f, c) in enumerate(zip(recency, frequency, monetary_cents))
    ]
    df = spark.createDataFrame(rows, "account_id string, as_of date, recency_days int, frequency long, _cents long")
    return df.select(
        "as_of",
        "account_id",
        "recency_days",
        "frequency",
        (F.col("_cents").cast("double") / (F.col("frequency") * 100).cast("double")).alias("monetary_avg"),
        "_cents",
        (F.col("_cents").cast("decimal(20,0)") / F.col("frequency").cast("decimal(19,0)")).alias("_spend_key"),
    )


def scores_of(spark, column, values):
    n = len(values)
    base = {"recency_days": [1] * n, "frequency": [1] * n, "monetary_cents": [100] * n}
    if column == "frequency":
        base["frequency"] = values
        base["monetary_cents"] = [100 * v for v in values]
    else:
        base[column] = values
    m = metrics_from(spark, base["recency_days"], base["frequency"], base["monetary_cents"])
    out = rfm.score_accounts(m).orderBy("account_id").collect()
    score = {"recency_days": "r_score", "frequency": "f_score", "monetary_cents": "m_score"}[column]
    return [r[score] for r in out]


def test_metrics_from_completed_rows_only(spark):
    rows = [
        ("A1", "COMPLETED", dt.date(2024, 6, 1), Decimal("-10.00")),
        ("A1", "COMPLETED", dt.date(2024, 6, 20), Decimal("30.00")),
        ("A1", "PENDING", dt.date(2024, 6, 29), Decimal("900.00")),
        ("A2", "PENDING", dt.date(2024, 6, 29), Decimal("5.00")),
        ("A3", "COMPLETED", dt.date(2024, 7, 3), Decimal("1.00")),
    ]
    stored = spark.createDataFrame(rows, "account_id string, status string, transaction_date date, amount decimal(18,2)")
    m = rfm.account_metrics(rfm.completed_transactions(stored), AS_OF).orderBy("account_id").collect()
    assert [(r.account_id, r.recency_days, r.frequency, r.monetary_avg) for r in m] == [
        ("A1", 10, 2, 20.0),
        ("A3", -3, 1, 1.0),
    ]


def test_frequency_tertiles_share_scores_on_ties(spark):
    assert scores_of(spark, "frequency", [1, 2, 2, 2, 3, 4, 5, 6]) == [1, 1, 1, 1, 2, 3, 3, 3]
    assert scores_of(spark, "frequency", [1, 2, 3, 4]) == [1, 1, 2, 3]
    assert scores_of(spark, "frequency", [1, 1, 1, 1, 2, 3]) == [1, 1, 1, 1, 3, 3]


def test_recency_is_reversed(spark):
    assert scores_of(spark, "recency_days", [1, 2, 3, 4, 5]) == [3, 3, 2, 1, 1]


def test_monetary_compares_exact_quotients(spark):
    # 1/3, 2/3 and 1 cent means: distinct rationals that rounding could blur.
    m = metrics_from(spark, [1, 1, 1], [3, 3, 1], [1, 2, 1])
    out = rfm.score_accounts(m).orderBy("account_id").collect()
    assert [r.m_score for r in out] == [1, 2, 3]


def test_segments_follow_first_matching_rule(spark):
    rows = [(2, 3, 3), (3, 2, 1), (3, 1, 1), (1, 3, 3), (1, 1, 1)]
    df = spark.createDataFrame(rows, "r_score int, f_score int, m_score int").withColumn(
        "rfm_total", F.col("r_score") + F.col("f_score") + F.col("m_score")
    )
    got = [r[0] for r in df.select(rfm.segment_expr(ScoringRules())).collect()]
    assert got == ["HIGH_VALUE", "NEW_CUSTOMER", "AT_RISK", "AT_RISK", "DORMANT"]


def test_order_statistics_equal_sorting_for_any_ranges(spark):
    rng = random.Random(7)
    values = [rng.randint(-3000, 5000) for _ in range(3000)] + [2500] * 400
    df = spark.createDataFrame([("g", v) for v in values], "g string, v long").repartition(5)
    s = sorted(values)
    n = len(s)
    for rules in (QuantileRules(), QuantileRules(range_steps=1), QuantileRules(range_steps=10**6)):
        got = quantiles.exact_quantiles(df, ["g"], "v", quantiles.TERTILES, rules).first()
        for i, (k, m) in enumerate(quantiles.TERTILES):
            lo, hi = (k * (n - 1)) // m, -((-k * (n - 1)) // m)
            assert (got[f"q{i}_low"], got[f"q{i}_high"]) == (s[lo], s[hi])


def test_order_statistics_with_thousands_of_ties_that_a_double_cannot_hold(spark):
    tied = F.lit(4000).cast("decimal(38,18)") / 3
    df = spark.range(9000).select(
        F.lit("g").alias("g"),
        F.when(F.col("id") < 2000, F.lit(1)).when(F.col("id") < 7000, tied).otherwise(F.lit(9000)).cast("decimal(38,18)").alias("v"),
    )
    got = quantiles.exact_quantiles(df, ["g"], "v", quantiles.TERTILES).first()
    assert got["q0_low"] == got["q1_high"] == df.where("id = 3000").first()["v"]


def test_ratios_round_half_up_from_the_exact_quotient(spark):
    rows = [(9_999_999, 20_000_000, 0), (10_000_000, 20_000_000, 1), (150_000, 3_000_001, 0), (5, 0, None), (None, 3, None)]
    df = spark.createDataFrame(rows, "a long, b long, want long")
    got = df.select(ratio_half_up("a", "b", 0).alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)
    assert df.where("a = 150000").select(ratio_half_up("a", "b", 1).alias("got")).first()["got"] == 0.0


def test_scores_do_not_depend_on_partitioning(spark, data_root):
    from ledgerflow.sources.tables import DataFolder

    stored = DataFolder(spark, f"{data_root}/sf0.001").stored()
    a = rfm.scored_accounts(stored).select("account_id", "rfm_total", "segment")
    b = rfm.scored_accounts(stored.repartition(7, "transaction_id")).select("account_id", "rfm_total", "segment")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_equal_metrics_get_equal_scores(spark, data_root):
    from ledgerflow.sources.tables import DataFolder

    stored = DataFolder(spark, f"{data_root}/sf0.01").stored()
    s = rfm.scored_accounts(stored)
    per_metric = s.groupBy("recency_days", "frequency", "_spend_key").agg(
        F.countDistinct("r_score", "f_score", "m_score").alias("n")
    )
    assert per_metric.where("n > 1").count() == 0


def test_approximate_scores_differ_only_near_edges(spark, data_root):
    from ledgerflow.sources.tables import DataFolder

    stored = DataFolder(spark, f"{data_root}/sf0.01").stored()
    m = rfm.account_metrics(rfm.completed_transactions(stored), AS_OF)
    exact = rfm.score_accounts(m).select("account_id", "frequency", "f_score", "r_score", "m_score")
    approx = rfm.approx_score_accounts(m).select(
        "account_id", F.col("f_score").alias("af"), F.col("r_score").alias("ar"), F.col("m_score").alias("am")
    )
    both = exact.join(approx, "account_id")
    assert both.where("abs(f_score - af) > 1 or abs(r_score - ar) > 1 or abs(m_score - am) > 1").count() == 0


def test_report_edge_cases(spark):
    def scored(segments, totals=None):
        totals = totals or [5] * len(segments)
        rows = [(f"A{i}", s, t, 1, 100, Decimal(100)) for i, (s, t) in enumerate(zip(segments, totals))]
        return spark.createDataFrame(
            rows, "account_id string, segment string, rfm_total int, frequency long, _cents long, _spend_key decimal(38,18)"
        )

    two_of_five = reports.at_risk_alert(scored(["AT_RISK"] * 2 + ["DORMANT"] * 3)).first()
    assert (two_of_five.at_risk_pct, two_of_five.alert) == (40.0, False)
    three_of_five = reports.at_risk_alert(scored(["AT_RISK"] * 3 + ["DORMANT"] * 2)).first()
    assert (three_of_five.at_risk_pct, three_of_five.alert) == (60.0, True)
    empty = reports.at_risk_alert(scored([]).limit(0)).first()
    assert (empty.total, empty.at_risk_pct, empty.alert) == (0, None, False)

    hist = reports.rfm_histogram(scored(["AT_RISK"], [5])).collect()
    assert [(r.rfm_total, r.accounts) for r in hist] == [(t, 1 if t == 5 else 0) for t in range(3, 10)]

    top = reports.top_accounts(scored(["HIGH_VALUE"] * 6, [9] * 6)).collect()
    assert [r.account_id for r in top] == ["A0", "A1", "A2", "A3", "A4"]
    assert [r.position for r in top] == [1, 2, 3, 4, 5]


def _window(values, q, n):
    import math

    a = max(0, math.floor(q * n - 0.01 * n))
    b = min(n - 1, math.ceil(q * n + 0.01 * n))
    return values[a], values[b]


def test_approximate_edges_and_quartiles_stay_within_one_percent_in_rank(spark, data_root):
    from ledgerflow.plans import segmentation

    data = f"{data_root}/odd"
    rfm_rows = segmentation.compute_rfm(spark, data).collect()
    n = len(rfm_rows)
    edges = {r.metric: r for r in segmentation.approx_tertile_edges(spark, data).collect()}
    for metric in ("recency_days", "frequency", "monetary_avg"):
        values = sorted(float(r[metric]) for r in rfm_rows)
        for q, edge in ((1 / 3, edges[metric].lower_edge), (2 / 3, edges[metric].upper_edge)):
            low, high = _window(values, q, n)
            assert low <= edge <= high, metric
    totals = sorted(r.rfm_total for r in segmentation.assign_segment(spark, data).collect())
    quartiles = segmentation.approx_rfm_total_quartiles(spark, data).first()
    assert quartiles["count"] == n
    for q, value in ((0.25, quartiles.q25), (0.5, quartiles.q50), (0.75, quartiles.q75)):
        low, high = _window(totals, q, n)
        assert low <= value <= high and value in totals


def test_scores_do_not_depend_on_the_ranges(spark, data_root):
    from ledgerflow.sources.tables import DataFolder

    stored = DataFolder(spark, f"{data_root}/sf0.01").stored()
    coarse = QuantileRules(range_steps=2)
    cols = ["as_of", "account_id", "r_score", "f_score", "m_score", "segment"]
    usual = rfm.calendar_scores(stored, [AS_OF]).select(*cols)
    other = rfm.calendar_scores(stored, [AS_OF], quantiles=coarse).select(*cols)
    assert usual.exceptAll(other).count() == 0 and other.exceptAll(usual).count() == 0


def test_tenure_bands_turn_over_on_the_anniversary(spark):
    # Made-up profiles around the 2024-06-30 scoring date.
    since = ["2023-06-30", "2023-07-01", "2024-07-01", "2019-06-30", "2021-06-30", "not a date"]
    customers = spark.createDataFrame(
        [(f"A{i}", "Name", "40", "ON", d, "SAVINGS") for i, d in enumerate(since)],
        "account_id string, full_name string, age string, province string, customer_since string, account_type string",
    )
    scored = spark.createDataFrame([(f"A{i}", "AT_RISK") for i in range(len(since))], "account_id string, segment string")
    bands = {r.tenure_band: r["count"] for r in reports.segment_tenure_mix(scored, customers).collect()}
    assert bands == {"1_to_3y": 1, "under_1y": 1, "after_scoring_date": 1, "5y_plus": 1, "3_to_5y": 1, "unknown": 1}


def test_drift_alerts_spare_a_drop_of_exactly_the_limit(spark):
    days = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * k) for k in range(3)]
    # 10 of 15 accounts, then 9 of 15 (exactly 10 percent less), then 8 of 15.
    counts = [(d, s, n) for d, high in zip(days, (10, 9, 8), strict=True) for s, n in (("HIGH_VALUE", high), ("AT_RISK", 15 - high))]
    shares = spark.createDataFrame(counts, "as_of date, segment string, accounts long").withColumn("pct", F.col("accounts") * 100 / 15)
    alerts = [r["alert"] for r in reports.high_value_drift_alert(shares).orderBy("as_of").collect()]
    assert alerts == [False, False, True]
    # 10 of 30 accounts, then 7 of 30 (exactly 10 points less), then 3 of 30.
    rows = [(d, "ON", "HIGH_VALUE" if k < high else "DORMANT") for d, high in zip(days, (10, 7, 3), strict=True) for k in range(30)]
    joined = spark.createDataFrame(rows, "as_of date, province string, segment string")
    alerts = [r["alert"] for r in reports.province_drift_alert(joined).orderBy("as_of").collect()]
    assert alerts == [False, False, True]


def test_ranked_values_are_worked_out_only_near_a_wanted_rank(spark):
    far = (F.col("id") < 20) | (F.col("id") > 80)
    ranked = F.when(far, F.raise_error(F.lit("not needed")).cast("long")).otherwise(F.col("id"))
    found = quantiles.exact_quantiles_of(spark.range(101).withColumn("g", F.lit(1)), ["g"], {"id": (ranked, "id")}, quantiles.TERTILES).first()
    assert (found.n, found.q0_low, found.q0_high, found.q1_low, found.q1_high) == (101, 33, 34, 66, 67)
