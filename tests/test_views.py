"""The customer spend view re-reads its tables: rows appended after it was defined show up.

The shop rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from cartwheel.plans import loading, reports
from cartwheel.schema import CUSTOMER_FEED, CUSTOMERS, ORDER_FEED, ORDER_LINES, PRODUCTS
from conftest import scratch_dir


def _table(spark, spec, rows, schema):
    folder = scratch_dir()
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/base.parquet")
    return loading.open_target(spark, spec, f"v_{uuid.uuid4().hex[:8]}", f"{folder}/base.parquet",
                               folder)


def test_view_shows_appended_rows(spark):
    t = dt.datetime(2026, 7, 2)
    customers = _table(spark, loading.customer_spec(), [(1, "Ann", "ann@example.test", t)], CUSTOMERS)
    products = _table(spark, loading.product_spec(), [(1, "P", "c", Decimal("2.50"))], PRODUCTS)
    orders = _table(spark, loading.order_spec(), [(1, 1, 1, 2, t)], ORDER_LINES)
    view = f"spend_{uuid.uuid4().hex[:8]}"
    reports.register_spend_view(spark, customers.table.name, orders.table.name,
                                products.table.name, view)
    assert [tuple(r) for r in spark.table(view).collect()] == [(1, "Ann", Decimal("5.00"))]

    new_customer = spark.createDataFrame(
        [(1, 1, t, ["name", "email"], None, "Bo", "bo@example.test", None)], CUSTOMER_FEED)
    loading.apply_feed(loading.customer_spec(), new_customer, customers)
    new_orders = spark.createDataFrame(
        [(2, 1, t, ["customer_id", "product_id", "quantity"], None, 2, 1, 4, None),
         (2, 2, t, ["customer_id", "product_id", "quantity"], None, 1, 1, 1, None)], ORDER_FEED)
    parents = {"customers": customers.table.read(), "products": products.table.read()}
    loading.apply_feed(loading.order_spec(), new_orders, orders, parents)
    assert sorted(tuple(r) for r in spark.table(view).collect()) == [
        (1, "Ann", Decimal("7.50")), (2, "Bo", Decimal("10.00"))]
