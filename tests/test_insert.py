"""Creating tables and inserting rows like INSERT INTO ... VALUES, then reporting on them."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import garden_shop as shop
from pyspark.sql import functions as F

from cartwheel.plans import loading, reports
from conftest import rows_of, scratch_dir

NOW = dt.datetime(2025, 6, 1, 8, 0, 0)


def _table(spark, spec):
    return loading.create_table(spark, spec, f"{spec.table}_{uuid.uuid4().hex[:8]}", scratch_dir())


def test_inserts_then_reports(spark):
    customers = _table(spark, loading.customer_spec())
    products = _table(spark, loading.product_spec())
    orders = _table(spark, loading.order_spec())
    people = spark.createDataFrame([(name, f"{name}@example.com") for name in shop.PEOPLE],
                                   "name string, email string")
    assert loading.insert_rows(loading.customer_spec(), people, customers, [F.col("email").desc()],
                               batch_id=1, now=NOW) is True
    stored = customers.table.read().collect()
    ids = {r["name"]: r["customer_id"] for r in stored}
    assert ids == {"Eli": 1, "Dov": 2, "Cleo": 3, "Ben": 4, "Ada": 5}  # keys follow the given order
    assert {r["created_at"] for r in stored} == {NOW}

    catalogue = spark.createDataFrame(shop.CATALOGUE, "name string, category string, price decimal(14,3)")
    assert loading.insert_rows(loading.product_spec(), catalogue, products, [F.col("name")],
                               batch_id=3, now=NOW) is True
    free = spark.createDataFrame([("Leaf", "plants", Decimal("0.004"))],
                                 "name string, category string, price decimal(14,3)")
    assert loading.insert_rows(loading.product_spec(), free, products, [F.col("name")],
                               batch_id=2, now=NOW) is False   # rounds to 0.00
    keys = {r["name"]: r["product_id"] for r in products.table.read().collect()}
    lines = spark.createDataFrame(
        [(ids[who], keys[what], count, when) for who, what, count, when in shop.SALES],
        "customer_id long, product_id long, quantity int, order_date timestamp_ntz")
    parents = {"customers": customers.table.read(), "products": products.table.read()}
    assert loading.insert_rows(loading.order_spec(), lines, orders,
                               [F.col("customer_id"), F.col("product_id"), F.col("order_date")],
                               batch_id=4, now=NOW, parents=parents) is True
    c, p, o = customers.table.read(), products.table.read(), orders.table.read()
    assert sorted(r[0] for r in o.select("order_id").collect()) == list(range(1, 10))
    assert {r[1]: r[2] for r in rows_of(reports.customer_spend_summary(c, o, p))} == shop.SPEND
    assert rows_of(reports.monthly_sales(o, p)) == shop.REVENUE

    # a batch with one bad row is rejected whole and stores nothing
    bad = spark.createDataFrame([(1, 1, 2), (1, 1, 0)], "customer_id long, product_id long, quantity int")
    assert loading.insert_rows(loading.order_spec(), bad, orders, [F.col("quantity")],
                               batch_id=5, now=NOW, parents=parents) is False
    assert orders.table.read().count() == 9
