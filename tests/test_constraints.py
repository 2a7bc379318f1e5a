"""Constraint helpers on small tables that break each rule on purpose (made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import constraints
from cartwheel.schema import CUSTOMERS, ORDER_LINES, PRODUCTS


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_each_rule_finds_its_rows(spark):
    customers = spark.createDataFrame([
        (1, "Ann", "a@x.test", None), (1, "Dup", "b@x.test", None), (None, "NoKey", "c@x.test", None),
        (3, "n" * 101, "A@x.test", None), (4, "m" * 100 + "   ", "a@x.test", None),
        (5, "Eve", None, None), (6, "Fay", "", None)], CUSTOMERS)
    assert _ids(constraints.primary_key_violations(customers, ["customer_id"]), "name") == \
        ["Ann", "Dup", "NoKey"]
    assert _ids(constraints.unique_violations(customers, ["email"]), "customer_id") == [1, 4]
    assert _ids(constraints.not_null_violations(customers, "email"), "customer_id") == [5]
    assert _ids(constraints.length_violations(customers, "name", 100), "customer_id") == [3]

    products = spark.createDataFrame([(1, "P", "c", Decimal("0.00")), (2, "Q", "c", None),
                                      (3, "R", "c", Decimal("-1.00")), (4, "S", "c", Decimal("2.00"))],
                                     PRODUCTS)
    assert _ids(constraints.check_violations(products, F.col("price") > 0), "product_id") == [1, 3]

    orders = spark.createDataFrame([(1, 1, 4, 1, None), (2, 99, 4, 1, None), (3, None, 98, 0, None)],
                                   ORDER_LINES)
    assert _ids(constraints.foreign_key_violations(orders, "customer_id", customers, "customer_id"),
                "order_id") == [2]
    assert _ids(constraints.foreign_key_violations(orders, "product_id", products, "product_id"),
                "order_id") == [3]

    audit = {(r[0], r[1], r[2]): r[3] for r in
             constraints.stored_rule_violations(customers, products, orders).collect()}
    assert audit[("customers", "primary_key", "customer_id")] == 3
    assert audit[("customers", "unique", "email")] == 2
    assert audit[("products", "check", "price")] == 2
    assert audit[("order_lines", "check", "quantity")] == 1
    assert audit[("order_lines", "foreign_key", "customer_id")] == 1
    assert audit[("order_lines", "foreign_key", "product_id")] == 1
    assert audit[("order_lines", "primary_key", "order_id")] == 0
