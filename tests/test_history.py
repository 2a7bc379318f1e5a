"""Reports that follow the order of events, against SQL and against small made-up histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel import jobs
from cartwheel.plans import history, layout
from cartwheel.schema import CUSTOMERS, ORDER_LINES, PRICE_CHANGES, PRODUCTS
from conftest import as_multiset, data_dir, duck_over, rows_of, scratch_dir


def _norm(value):
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["monthly_revenue_restatement", "next_product_purchases",
                                  "customer_rfm_scores"])
def test_job_equals_sql(spark, folder, name):
    duck = duck_over(data_dir(folder))
    duck.execute("CREATE VIEW price_changes AS SELECT * FROM "
                 f"read_parquet('{data_dir(folder)}/price_changes.parquet')")
    want = duck.sql(getattr(history, f"{name.upper()}_SQL")).fetchall()
    got = rows_of(getattr(jobs, name)(spark, data_dir(folder)))
    assert got and as_multiset([tuple(map(_norm, r)) for r in got]) == \
        as_multiset([tuple(map(_norm, r)) for r in want])


def _day(n, hour=0):
    return dt.datetime(2025, 3, n, hour)


def test_sale_price_is_the_latest_up_to_the_order(spark):
    products = spark.createDataFrame([(1, "Spade", "tools", Decimal(9)), (2, "Rake", "tools", None)], PRODUCTS)
    changes = spark.createDataFrame(
        [(1, 1, _day(2), Decimal(5)), (4, 1, _day(5), Decimal(7)), (3, 1, _day(5), Decimal(6)),
         (5, 1, _day(9), None), (6, 1, _day(20), Decimal(9)), (7, 3, _day(1), Decimal(1))], PRICE_CHANGES)
    when = [_day(1), _day(2), _day(4), _day(5), _day(10), _day(21), None]
    lines = spark.createDataFrame([(n, 1, 1, 2, day) for n, day in enumerate(when)]
                                  + [(7, 1, 2, 1, _day(3)), (8, 1, 99, 1, _day(3))], ORDER_LINES)
    priced = history.lines_with_sale_prices(lines, products, changes).cache()
    assert {r.order_id: r.sale_price for r in priced.collect()} == {
        0: None, 1: 5, 2: 5, 3: 7, 4: None, 5: 9, 6: None, 7: None}
    assert as_multiset(rows_of(history.monthly_revenue_restatement(priced))) == as_multiset([
        (dt.datetime(2025, 3, 1), Decimal(52), Decimal(108), 3), (None, None, Decimal(18), 1)])


def test_next_products_and_grades_of_a_busy_customer(spark):
    lines = spark.createDataFrame([(n, 1, 1 + n % 2, 1, _day(1)) for n in range(101)]
                                  + [(200, 2, 1, 1, None), (201, 2, 3, 1, _day(1))], ORDER_LINES)
    assert as_multiset(rows_of(history.next_product_purchases(lines))) == as_multiset([
        (1, 1, 2, 50, 1.0), (2, 1, 1, 50, 1.0), (3, 1, 1, 1, 1.0)])
    people = spark.createDataFrame([(n, None, f"{n}@example.com", None) for n in (1, 2, 3)], CUSTOMERS)
    products = spark.createDataFrame([(1, "Spade", "tools", None)], PRODUCTS)
    assert as_multiset(rows_of(history.customer_rfm_scores(people, lines, products))) == as_multiset([
        (1, _day(1), 101, None, 1, 3, 1), (2, _day(1), 2, None, 1, 1, 1)])


def test_influence_is_passed_on_without_bringing_products_to_the_driver(spark):
    shares = layout.cluster_by_key(
        spark.createDataFrame([(1, 2, 0.25), (3, 2, 0.75), (1, 3, 1.0)],
                              "product_id long, next_product_id long, share double"),
        "made_up_shares", "next_product_id", 16, f"{scratch_dir()}/shares")
    influence = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.25)], "product_id long, influence double")
    passed = history._with_passed(influence, shares)
    assert as_multiset(rows_of(passed)) == as_multiset([(1, 0.5, 0.3125), (2, 0.25, None), (3, 0.25, 0.1875)])
    plan = passed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Broadcast" not in plan
    # The sums and both uses of the products are shuffled, the shares are not.
    assert plan.count("Exchange hashpartitioning") <= 3


def test_no_rows_at_all(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in
             (("lines", ORDER_LINES), ("products", PRODUCTS), ("people", CUSTOMERS), ("changes", PRICE_CHANGES))}
    assert not rows_of(history.lines_with_sale_prices(empty["lines"], empty["products"], empty["changes"]))
    assert not rows_of(history.next_product_purchases(empty["lines"]))
    assert not rows_of(history.customer_rfm_scores(empty["people"], empty["lines"], empty["products"]))
