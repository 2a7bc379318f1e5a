"""Jobs over whole folders of tables: sources that grow, feeds in parts, and loads that resume."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from conftest import as_multiset, data_dir, rows_of, scratch_dir

TABLES = ["customers", "products", "order_lines", "customer_feed", "product_feed", "order_feed"]


@pytest.fixture()
def parts(spark):
    """A copy of the smallest tables in which each one is a folder of part files."""
    folder = scratch_dir()
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.stream_load_customers, jobs.stream_load_products,
                                 jobs.stream_load_orders, jobs.stream_monthly_sales,
                                 jobs.stream_customer_spend, jobs.stream_latest_order_per_customer])
def test_streams_read_files_and_folders_alike(spark, parts, job):
    from_files = as_multiset(rows_of(job(spark, data_dir("sf0.001"))))
    assert from_files and from_files == as_multiset(rows_of(job(spark, parts)))


def test_layout_follows_its_source(spark, parts):
    before = jobs.cluster_orders_by_customer(spark, parts).count()
    of_one = jobs.orders_of_customer(spark, parts).count()
    more = spark.read.parquet(f"{data_dir('sf0.001')}/order_lines.parquet")
    more.write.mode("append").parquet(f"{parts}/order_lines.parquet")
    assert jobs.cluster_orders_by_customer(spark, parts).count() == 2 * before
    assert jobs.orders_of_customer(spark, parts).count() == 2 * of_one


@pytest.mark.parametrize("job", [jobs.load_customer_batches, jobs.stream_load_customers])
def test_loads_resume_from_their_state(spark, parts, job):
    whole = as_multiset(rows_of(job(spark, parts)))
    feed = f"{parts}/customer_feed.parquet"
    rows = spark.read.parquet(feed)
    times = sorted(r[0] for r in rows.select("arrived_at").collect())
    early = F.col("arrived_at") < F.lit(times[len(times) // 2])
    growing, state = scratch_dir(), scratch_dir()
    for table in ("customers", "products", "order_lines"):
        shutil.copytree(f"{parts}/{table}.parquet", f"{growing}/{table}.parquet")
    for some in (rows.where(early), rows.where(~early)):
        some.coalesce(1).write.mode("append").parquet(f"{growing}/customer_feed.parquet")
        got = as_multiset(rows_of(job(spark, growing, state)))
    assert got == whole
    assert as_multiset(rows_of(job(spark, growing, state))) == whole  # nothing new, nothing twice
