"""Hand-derived results on small tables: a garden shop and edge cases.

All names and e-mails below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import garden_shop as shop
import pytest

from cartwheel.plans import quality, reports, sales
from cartwheel.schema import CUSTOMERS, ORDER_LINES, PRODUCTS
from conftest import as_multiset, rows_of

T0 = dt.datetime(2024, 3, 15, 12, 0, 0)


def _d(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def garden(spark):
    customers = spark.createDataFrame(
        [(n, name, f"{name}@example.com", T0) for n, name in enumerate(shop.PEOPLE, 1)], CUSTOMERS)
    products = spark.createDataFrame([(n, *row) for n, row in enumerate(shop.CATALOGUE, 1)], PRODUCTS)
    names = [row[0] for row in shop.CATALOGUE]
    orders = spark.createDataFrame(
        [(n, shop.PEOPLE.index(who) + 1, names.index(what) + 1, count, when)
         for n, (who, what, count, when) in enumerate(shop.SALES, 1)], ORDER_LINES)
    return customers, products, orders


def test_garden_customers(garden):
    c, p, o = garden
    assert rows_of(reports.multi_product_customers(c, o)) == [("Ada", 3)]
    assert {r[1]: r[2] for r in rows_of(reports.customer_spend_summary(c, o, p))} == shop.SPEND
    assert rows_of(reports.latest_order_per_customer(c, o)) == [
        (5, "Eli", shop.MAY_31), (3, "Cleo", shop.MAY_5), (1, "Ada", shop.APR_20), (2, "Ben", shop.APR_1)]
    assert as_multiset(rows_of(reports.top_customers_per_category(c, o, p))) == as_multiset([
        (2, "Ben", "tools", Decimal("54.00"), 1), (1, "Ada", "tools", Decimal("24.50"), 2),
        (1, "Ada", "bulbs", Decimal("32.00"), 1), (3, "Cleo", "bulbs", Decimal("16.00"), 2),
        (1, "Ada", "plants", Decimal("25.50"), 1), (3, "Cleo", "plants", Decimal("25.50"), 2)])


def test_garden_products_and_months(garden):
    c, p, o = garden
    assert rows_of(reports.never_ordered_products(p, o)) == [(5, "Pot")]
    assert as_multiset(rows_of(reports.top_product_per_category(p, o))) == as_multiset([
        (2, "Rake", "tools", Decimal("54.00"), 1), (3, "Tulip", "bulbs", Decimal("48.00"), 1),
        (4, "Fern", "plants", Decimal("38.25"), 1)])
    assert rows_of(reports.monthly_sales(o, p)) == shop.REVENUE


def test_garden_ranks_and_running_totals(garden):
    c, p, o = garden
    ranks = {r[0]: r[3] for r in rows_of(reports.customer_order_ranks(c, o))}
    assert ranks == {1: 2, 2: 2, 3: 1, 4: 2, 5: 1, 6: 2, 7: 1, 8: 1, 9: 1}
    assert as_multiset(rows_of(reports.customer_cumulative_spend(c, o, p))) == as_multiset([
        ("Ada", shop.FEB_3, Decimal("56.50")), ("Ada", shop.FEB_3, Decimal("56.50")),
        ("Ada", shop.APR_20, Decimal("82.00")), ("Ben", shop.FEB_14, Decimal("36.00")),
        ("Ben", shop.APR_1, Decimal("54.00")), ("Cleo", shop.APR_20, Decimal("25.50")),
        ("Cleo", shop.MAY_5, Decimal("41.50")), ("Eli", shop.MAY_31, Decimal("37.25")),
        ("Eli", shop.MAY_31, Decimal("37.25"))])


def test_garden_customer_category_spend(garden):
    c, p, o = garden
    spent = {(r["customer_id"], r["category"]): r["spend"]
             for r in reports.customer_category_spend(c, o, p).collect()}
    assert spent == {
        (1, "tools"): Decimal("24.50"), (1, "bulbs"): Decimal("32.00"), (1, "plants"): Decimal("25.50"),
        (2, "tools"): Decimal("54.00"), (3, "plants"): Decimal("25.50"), (3, "bulbs"): Decimal("16.00"),
        (5, "tools"): Decimal("24.50"), (5, "plants"): Decimal("12.75")}


@pytest.fixture(scope="module")
def edge(spark):
    customers = spark.createDataFrame(
        [(1, "Sam", "c1@example.com", T0), (2, "Sam", "c2@example.com", T0),
         (3, "Idle", "c3@example.com", T0), (4, "Kit", "c4@example.com", T0)], CUSTOMERS)
    products = spark.createDataFrame(
        [(1, "P1", "X", _d("10.00")), (2, "P2", "X", _d("20.00")), (3, "P3", "Y", _d("5.00")),
         (4, "P4", "Y", None), (5, "P5", None, _d("1.50")), (6, "P6", "Z", _d("9.00"))], PRODUCTS)
    day = lambda m, d: dt.datetime(2024, m, d)
    orders = spark.createDataFrame([
        (1, 1, 1, 1, day(1, 10)), (2, 1, 1, 2, day(1, 31)), (3, 1, 2, 1, day(1, 31)),
        (4, 1, 3, 1, day(3, 1)), (5, 2, 1, 1, day(1, 10)), (6, 2, 5, 2, None),
        (7, 2, None, 1, day(3, 5)), (8, None, 2, 1, day(3, 5)), (9, 4, 4, 1, day(3, 9)),
        (10, 4, 3, None, day(3, 9))], ORDER_LINES)
    return customers, products, orders, day


def test_edge_multi_product(edge):
    c, p, o, _ = edge
    assert rows_of(reports.multi_product_customers(c, o)) == [("Sam", 3)]
    assert as_multiset(rows_of(reports.multi_product_customers(c, o, more_than=1))) == \
        as_multiset([("Sam", 3), ("Sam", 2), ("Kit", 2)])


def test_edge_latest_order(edge):
    c, p, o, day = edge
    assert rows_of(reports.latest_order_per_customer(c, o)) == [
        (4, "Kit", day(3, 9)), (2, "Sam", day(3, 5)), (1, "Sam", day(3, 1))]
    without = o.where("order_id NOT IN (5, 7)")
    assert rows_of(reports.latest_order_per_customer(c, without))[0] == (2, "Sam", None)


def test_edge_spend_summary(edge):
    c, p, o, _ = edge
    assert as_multiset(rows_of(reports.customer_spend_summary(c, o, p))) == as_multiset([
        (1, "Sam", Decimal("55.00")), (2, "Sam", Decimal("13.00")), (3, "Idle", None),
        (4, "Kit", None)])


def test_edge_top_customers(edge):
    c, p, o, _ = edge
    assert as_multiset(rows_of(reports.top_customers_per_category(c, o, p))) == as_multiset([
        (1, "Sam", "X", Decimal("50.00"), 1), (2, "Sam", "X", Decimal("10.00"), 2),
        (4, "Kit", "Y", None, 1), (1, "Sam", "Y", Decimal("5.00"), 2),
        (2, "Sam", None, Decimal("3.00"), 1)])


def test_edge_monthly_sales_order(edge):
    c, p, o, day = edge
    assert rows_of(reports.monthly_sales(o, p)) == [
        (day(1, 1), Decimal("60.00")), (day(3, 1), Decimal("25.00")), (None, Decimal("3.00"))]


def test_edge_order_ranks(edge):
    c, p, o, _ = edge
    ranks = {r[0]: r[3] for r in rows_of(reports.customer_order_ranks(c, o))}
    assert ranks == {1: 4, 2: 2, 3: 2, 4: 1, 5: 3, 6: 1, 7: 2, 9: 1, 10: 1}


def test_edge_cumulative_spend(edge):
    c, p, o, day = edge
    got = as_multiset(rows_of(reports.customer_cumulative_spend(c, o, p)))
    assert got == as_multiset([
        ("Sam", day(1, 10), Decimal("10.00")), ("Sam", day(1, 31), Decimal("50.00")),
        ("Sam", day(1, 31), Decimal("50.00")), ("Sam", day(3, 1), Decimal("55.00")),
        ("Sam", day(1, 10), Decimal("10.00")), ("Sam", None, Decimal("13.00")),
        ("Kit", day(3, 9), None), ("Kit", day(3, 9), None)])


def test_edge_top_product(edge):
    c, p, o, _ = edge
    assert as_multiset(rows_of(reports.top_product_per_category(p, o))) == as_multiset([
        (1, "P1", "X", Decimal("40.00"), 1), (2, "P2", "X", Decimal("40.00"), 1),
        (4, "P4", "Y", None, 1), (5, "P5", None, Decimal("3.00"), 1)])


def test_no_orders(edge, spark):
    c, p, o, _ = edge
    empty = o.limit(0)
    assert len(rows_of(reports.never_ordered_products(p, empty))) == 6
    assert {r[2] for r in rows_of(reports.customer_spend_summary(c, empty, p))} == {None}
    assert rows_of(reports.top_customers_per_category(c, empty, p)) == []
    assert rows_of(reports.monthly_sales(empty, p)) == []
    assert rows_of(reports.customer_order_ranks(c, empty)) == []
    assert rows_of(reports.customer_cumulative_spend(c, empty, p)) == []
    assert rows_of(sales.dense_order_numbers(empty)) == []
    assert rows_of(sales.customer_order_sequence(empty)) == []


def test_repeat_purchase_rate(garden, edge):
    got = {r[0]: tuple(r)[1:] for r in rows_of(sales.product_repeat_purchase_rate(garden[2]))}
    assert got == {1: (2, 0, 0.0), 2: (1, 1, 1.0), 3: (2, 0, 0.0), 4: (2, 0, 0.0), 6: (1, 0, 0.0)}
    undated = {r[0]: tuple(r)[1:] for r in rows_of(sales.product_repeat_purchase_rate(edge[2]))}
    assert undated[5] == (1, 0, 0.0)


def test_category_variants(spark):
    names = ["Café", "cafe\u0301 ", "CAFÉ", "CAFÉ", "tea", " tea", None, "", "  "]
    products = spark.createDataFrame([(n, "P", name, _d("1.00")) for n, name in enumerate(names)], PRODUCTS)
    assert as_multiset(rows_of(quality.category_variants(products))) == as_multiset([
        ("Café", "café", 1), ("cafe\u0301 ", "café", 1), ("CAFÉ", "café", 2), ("", "", 1), ("  ", "", 1)])
