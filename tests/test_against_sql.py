"""Every query with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import pytest

from ledgerflow.plans import corrections, customers, etl, etl_sql, segmentation, segmentation_sql, trials
from tests.compare import diff

CASES = [
    (etl.feed_scan, etl_sql.FEED_SCAN_SQL),
    (etl.dedup_keep_first, etl_sql.DEDUP_KEEP_FIRST_SQL),
    (etl.duplicate_rows, etl_sql.DUPLICATE_ROWS_SQL),
    (etl.normalize_type, etl_sql.NORMALIZE_TYPE_SQL),
    (etl.parse_dates, etl_sql.PARSE_DATES_SQL),
    (etl.parse_amount, etl_sql.PARSE_AMOUNT_SQL),
    (etl.clean_transactions, etl_sql.CLEAN_TRANSACTIONS_SQL),
    (etl.rejected_transactions, etl_sql.REJECTED_TRANSACTIONS_SQL),
    (etl.reject_invalid_type, etl_sql.REJECT_INVALID_TYPE_SQL),
    (etl.reject_bad_date, etl_sql.REJECT_BAD_DATE_SQL),
    (etl.reject_null_amount, etl_sql.REJECT_NULL_AMOUNT_SQL),
    (etl.flag_large, etl_sql.FLAG_LARGE_SQL),
    (etl.profile_shape, etl_sql.PROFILE_SHAPE_SQL),
    (etl.profile_nulls, etl_sql.PROFILE_NULLS_SQL),
    (etl.distinct_types, etl_sql.DISTINCT_TYPES_SQL),
    (etl.etl_audit, etl_sql.ETL_AUDIT_SQL),
    (etl.rejection_counts, etl_sql.REJECTION_COUNTS_SQL),
    (etl.reject_trend, etl_sql.REJECT_TREND_SQL),
    (etl.flag_counts, etl_sql.FLAG_COUNTS_SQL),
    (etl.date_range, etl_sql.DATE_RANGE_SQL),
    (etl.feed_file_audit, etl_sql.FEED_FILE_AUDIT_SQL),
    (etl.source_guard, etl_sql.SOURCE_GUARD_SQL),
    (etl.header_drift_check, etl_sql.HEADER_DRIFT_CHECK_SQL),
    (etl.volume_drop_alert, etl_sql.VOLUME_DROP_ALERT_SQL),
    (etl.table_scan, etl_sql.TABLE_SCAN_SQL),
    (etl.table_row_count, etl_sql.TABLE_ROW_COUNT_SQL),
    (etl.count_by_type, etl_sql.COUNT_BY_TYPE_SQL),
    (etl.completed_transactions, etl_sql.COMPLETED_TRANSACTIONS_SQL),
    (etl.flagged_transactions, etl_sql.FLAGGED_TRANSACTIONS_SQL),
    (etl.append_load, etl_sql.APPEND_LOAD_SQL),
    (etl.reject_sink, etl_sql.REJECT_SINK_SQL),
    (etl.split_large_amounts, etl_sql.SPLIT_LARGE_AMOUNTS_SQL),
    (customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    (corrections.apply_corrections, corrections.APPLY_CORRECTIONS_SQL),
    (trials.rules_trial, trials.RULES_TRIAL_SQL),
    (segmentation.compute_rfm, segmentation_sql.COMPUTE_RFM_SQL),
    (segmentation.recency_score, segmentation_sql.RECENCY_SCORE_SQL),
    (segmentation.frequency_score, segmentation_sql.FREQUENCY_SCORE_SQL),
    (segmentation.monetary_score, segmentation_sql.MONETARY_SCORE_SQL),
    (segmentation.score_rfm, segmentation_sql.SCORE_RFM_SQL),
    (segmentation.assign_segment, segmentation_sql.ASSIGN_SEGMENT_SQL),
    (segmentation.tertile_edges, segmentation_sql.TERTILE_EDGES_SQL),
    (segmentation.top_accounts, segmentation_sql.TOP_ACCOUNTS_SQL),
    (segmentation.recency_frequency_points, segmentation_sql.RECENCY_FREQUENCY_POINTS_SQL),
    (segmentation.segment_counts, segmentation_sql.SEGMENT_COUNTS_SQL),
    (segmentation.rfm_total_stats, segmentation_sql.RFM_TOTAL_STATS_SQL),
    (segmentation.dormant_count, segmentation_sql.DORMANT_COUNT_SQL),
    (segmentation.segment_avg_score, segmentation_sql.SEGMENT_AVG_SCORE_SQL),
    (segmentation.segment_summary, segmentation_sql.SEGMENT_SUMMARY_SQL),
    (segmentation.segment_spend, segmentation_sql.SEGMENT_SPEND_SQL),
    (segmentation.portfolio_summary, segmentation_sql.PORTFOLIO_SUMMARY_SQL),
    (segmentation.at_risk_alert, segmentation_sql.AT_RISK_ALERT_SQL),
    (segmentation.rfm_histogram, segmentation_sql.RFM_HISTOGRAM_SQL),
    (segmentation.rfm_mean, segmentation_sql.RFM_MEAN_SQL),
    (segmentation.segment_share, segmentation_sql.SEGMENT_SHARE_SQL),
    (segmentation.replace_customers, segmentation_sql.REPLACE_CUSTOMERS_SQL),
    (segmentation.check_not_null, segmentation_sql.CHECK_NOT_NULL_SQL),
    (segmentation.check_primary_key, segmentation_sql.CHECK_PRIMARY_KEY_SQL),
    (segmentation.check_domain, segmentation_sql.CHECK_DOMAIN_SQL),
    (segmentation.check_range, segmentation_sql.CHECK_RANGE_SQL),
    (segmentation.check_foreign_key, segmentation_sql.CHECK_FOREIGN_KEY_SQL),
    (segmentation.constraint_violations, segmentation_sql.CONSTRAINT_VIOLATIONS_SQL),
    (segmentation.province_segment_counts, segmentation_sql.PROVINCE_SEGMENT_COUNTS_SQL),
    (segmentation.province_pivot, segmentation_sql.PROVINCE_PIVOT_SQL),
    (segmentation.province_stack, segmentation_sql.PROVINCE_STACK_SQL),
    (segmentation.high_value_customers, segmentation_sql.HIGH_VALUE_CUSTOMERS_SQL),
    (segmentation.high_value_profile, segmentation_sql.HIGH_VALUE_PROFILE_SQL),
    (segmentation.at_risk_recent, segmentation_sql.AT_RISK_RECENT_SQL),
    (segmentation.account_type_segment_counts, segmentation_sql.ACCOUNT_TYPE_SEGMENT_COUNTS_SQL),
    (segmentation.segment_tenure_mix, segmentation_sql.SEGMENT_TENURE_MIX_SQL),
    (segmentation.weekly_segment_shares, segmentation_sql.WEEKLY_SEGMENT_SHARES_SQL),
    (segmentation.high_value_drift_alert, segmentation_sql.HIGH_VALUE_DRIFT_ALERT_SQL),
    (segmentation.at_risk_trend, segmentation_sql.AT_RISK_TREND_SQL),
    (segmentation.province_drift_alert, segmentation_sql.PROVINCE_DRIFT_ALERT_SQL),
    (segmentation.segment_migration, segmentation_sql.SEGMENT_MIGRATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    problem = diff(query(spark, data_dir), data_dir, sql)
    assert problem is None, problem
