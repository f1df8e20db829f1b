"""Plan shape: no Python UDFs, filters and pruning reach the scan, no nested-loop joins."""

import pytest

from tillwise.plans import auditing, modelling, reporting


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reporting.revenue_by_store, reporting.sales_overview, modelling.fact_rejects_with_reasons, auditing.sales_cleaning_ledger],
)
def test_no_python_udfs_or_nested_loops(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_reports_prune_lineage_from_the_sales_scan(spark, small_dir):
    df = reporting.revenue_by_channel(spark, small_dir)
    scans = [leaf for leaf in df._jdf.queryExecution().executedPlan().collectLeaves().toList().mkString("\n").split("\n")]
    text = "\n".join(scans)
    sales_scans = [line for line in text.split("\n") if "sales_transactions" in line]
    assert sales_scans
    for line in sales_scans:
        assert "line_number" not in line and "source_file" not in line


def test_dedup_is_an_aggregate_not_a_window(spark, small_dir):
    p = plan(auditing.clean_sales_export(spark, small_dir))
    assert "HashAggregate" in p or "ObjectHashAggregate" in p or "SortAggregate" in p
    assert "Window" not in p
