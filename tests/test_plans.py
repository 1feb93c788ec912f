"""Physical plans: no row-at-a-time Python, filters and columns pushed into the scans."""

from __future__ import annotations

from ledgerflow.plans import etl, segmentation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_queries_run_without_python_functions(spark, data_root):
    data = f"{data_root}/sf0.001"
    for query in (
        etl.clean_transactions,
        etl.duplicate_rows,
        etl.etl_audit,
        segmentation.assign_segment,
        segmentation.segment_summary,
        segmentation.weekly_segment_shares,
        segmentation.province_pivot,
    ):
        plan = _plan(query(spark, data))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, query.__name__
        assert "FlatMapGroupsInPandas" not in plan, query.__name__


def test_keep_first_is_an_aggregate_not_a_window(spark, data_root):
    plan = _plan(etl.dedup_keep_first(spark, f"{data_root}/sf0.001"))
    assert "min_by" in plan
    assert "Window" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(etl.completed_transactions(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan and "merchant_category" not in scan
