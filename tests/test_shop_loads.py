"""Loads that go month by month, and the customer layout that follows a load."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel import jobs
from conftest import as_multiset, data_dir, rows_of, scratch_dir


def test_monthly_loads_add_up_and_store_nothing_twice(spark):
    folder, state = data_dir("sf0.001"), scratch_dir()
    first = rows_of(jobs.monthly_shop_loads(spark, folder, state))
    assert as_multiset(rows_of(jobs.monthly_shop_loads(spark, folder, state))) == as_multiset(first)
    for feed, table, key in (("customer_feed", "customers", "customer_id"),
                             ("product_feed", "products", "product_id"),
                             ("order_feed", "order_lines", "order_id")):
        given = spark.read.parquet(f"{folder}/{table}.parquet").count()
        runs = sorted(r for r in first if r[1] == feed)
        batches = spark.read.parquet(f"{folder}/{feed}.parquet").select("batch_id").distinct().count()
        assert sum(r[2] + r[3] for r in runs) == batches
        for number, run in enumerate(runs, 1):
            assert run[5] == given + sum(r[4] for r in runs[:number])
        keys = [r[6] for r in runs]
        assert keys == sorted(keys)


def test_layout_holds_every_stored_and_loaded_line_once(spark):
    folder = data_dir("sf0.001")
    stored = jobs.load_order_batches(spark, folder).select("order_id", "customer_id")
    given = spark.read.parquet(f"{folder}/order_lines.parquet").select("order_id", "customer_id")
    found = jobs.customer_layout_after_load(spark, folder)
    assert as_multiset(rows_of(found.select("order_id", "customer_id"))) == \
        as_multiset(rows_of(given.union(stored)))
    busy = F.col("customer_id") == 7
    assert found.where(busy).count() == given.where(busy).count() + stored.where(busy).count()
