"""Physical plan properties: partial top-k limits, anti joins, no Python in the hot path,
no unsliced window over order lines, bucket pruning and shuffle-free bucketed aggregation."""

from __future__ import annotations

import uuid

import pytest

from cartwheel import jobs
from cartwheel.plans import layout
from conftest import data_dir, scratch_dir

FOLDER = data_dir("sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
READ_ONLY_JOBS = [
    "multi_product_customers", "never_ordered_products", "latest_order_per_customer",
    "top_customers_per_category", "monthly_sales", "customer_order_ranks",
    "customer_cumulative_spend", "top_product_per_category", "order_line_amounts",
    "enriched_order_lines", "revenue_by_category", "monthly_sales_by_category",
    "customer_monthly_spend", "monthly_active_customers", "cumulative_monthly_revenue",
    "customer_category_spend", "product_revenue_ranks", "product_customer_counts",
    "latest_order_per_product", "customers_without_orders", "top_orders_per_customer",
    "customer_order_sequence", "customer_spend_leaderboard", "monthly_top_product_per_category",
    "dense_order_numbers", "orders_newest_first", "revenue_reconciliation",
    "feed_key_violations", "duplicate_customer_emails", "missing_customer_emails",
    "overlong_text_values", "feed_price_coercion", "nonpositive_feed_values",
    "orphan_order_references", "constraint_violation_report", "approx_products_per_customer",
    "approx_monthly_active_customers", "approx_customers_per_product",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + \
        df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, FOLDER))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["top_customers_per_category", "top_product_per_category",
                                  "top_orders_per_customer", "customer_spend_leaderboard",
                                  "monthly_top_product_per_category"])
def test_top_k_uses_partial_group_limit(spark, name):
    df = getattr(jobs, name)(spark, FOLDER)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_never_ordered_is_an_anti_join(spark):
    assert "LeftAnti" in plan_of(jobs.never_ordered_products(spark, FOLDER))


@pytest.mark.parametrize("name", ["customer_order_ranks", "customer_cumulative_spend",
                                  "customer_order_sequence", "dense_order_numbers",
                                  "product_revenue_ranks"])
def test_per_customer_windows_run_on_range_slices(spark, name):
    """Windows over order lines are partitioned by range slice, so no customer (or the whole
    table) is sorted in a single task."""
    plan = plan_of(getattr(jobs, name)(spark, FOLDER))
    specs = [part for part in plan.split("windowspecdefinition(")[1:]]
    assert specs and all(spec.startswith("__slice") for spec in specs)


def test_bucketed_layout_prunes_and_avoids_shuffles(spark):
    lines = spark.read.parquet(f"{FOLDER}/order_lines.parquet")
    name = f"lines_by_customer_{uuid.uuid4().hex[:8]}"
    table = layout.cluster_by_key(lines, name, "customer_id", 8, f"{scratch_dir()}/t")
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, lines.collect()))
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        one = layout.rows_of_key(spark, name, "customer_id", 7)
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 8" in plan
        per_customer = spark.table(name).groupBy("customer_id").count()
        assert "Exchange" not in per_customer._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert one.count() == lines.where("customer_id = 7").count()


def test_audit_reads_each_table_few_times(spark):
    plan = jobs.stored_rule_violations(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("order_lines.parquet" in line for line in scans) == 3
    assert len(scans) <= 9
