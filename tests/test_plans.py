"""Physical-plan checks: pruning, top-k, no Python stages, no nested loops."""

import pytest

from tillroll.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
ANALYSES = ["daily_revenue", "monthly_revenue", "country_revenue", "top_products", "top_customers", "rfm",
            "cohort_retention", "cohort_matrix", "product_pairs", "product_recommendations", "slice_kpis",
            "slice_monthly_revenue", "slice_top_products", "slice_rfm", "slice_cohort_retention",
            "rfm_quintile_scores", "monetary_p99_cap", "pareto_product_share", "data_quality_report",
            "orphan_counts", "invoice_summary", "returns_by_product", "new_vs_returning_revenue",
            "repeat_interval_profile", "basket_size_profile", "dashboard_refresh"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_nested_loops(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_slices_prune_month_folders(spark, small_dir):
    for name in ("filter_dates", "slice_monthly_revenue", "slice_rfm"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "PartitionFilters: [isnotnull(year_month" in plan, name
        assert "(year_month#" in plan and ">= 2022-03" in plan, name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.monthly_revenue(spark, small_dir))
    assert "ReadSchema: struct<line_revenue:decimal(28,4)>" in plan


def test_rankings_use_top_k(spark, small_dir):
    for name in ("top_products", "top_customers", "top_countries", "slice_top_products", "slice_rfm"):
        assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, small_dir)), name


def test_dates_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(jobs.slice_top_products(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date_key), GreaterThanOrEqual(date_key,2022-03-15)" in plan
