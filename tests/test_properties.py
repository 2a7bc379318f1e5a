"""Properties that must hold on any valid shop (generated with Hypothesis).

Customers, products and order lines below are generated for the test; every line refers to an
existing customer and product and has a price and quantity.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.plans import reports
from cartwheel.schema import CUSTOMERS, ORDER_LINES, PRODUCTS

DAYS = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=h) for d in (0, 20, 45, 90) for h in (0, 5)]

shops = st.tuples(
    st.integers(min_value=1, max_value=6),
    st.lists(st.integers(min_value=1, max_value=99999), min_size=1, max_size=5),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 4), st.integers(1, 9),
                       st.sampled_from(DAYS)), min_size=1, max_size=40),
)


def _frames(spark, shop):
    n_customers, cents, lines = shop
    customers = spark.createDataFrame(
        [(i, f"c{i % 3}", f"c{i}@example.test", None) for i in range(1, n_customers + 1)], CUSTOMERS)
    products = spark.createDataFrame(
        [(i + 1, f"p{i}", f"k{i % 2}", Decimal(c) / 100) for i, c in enumerate(cents)], PRODUCTS)
    orders = spark.createDataFrame(
        [(i + 1, c % n_customers + 1, p % len(cents) + 1, q, d)
         for i, (c, p, q, d) in enumerate(lines)], ORDER_LINES)
    return customers, products, orders


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(shop=shops)
def test_totals_agree_and_running_spend_ends_at_total(spark, shop):
    customers, products, orders = _frames(spark, shop)
    monthly = sum(r["revenue"] for r in reports.monthly_sales(orders, products).collect())
    spend = {r["customer_id"]: r["total_spend"]
             for r in reports.customer_spend_summary(customers, orders, products).collect()}
    assert monthly == sum(v for v in spend.values() if v is not None)

    names = {r["customer_id"]: r["name"] for r in customers.collect()}
    last = defaultdict(Decimal)
    for r in reports.customer_cumulative_spend(customers, orders, products).collect():
        last[r["name"]] = max(last[r["name"]], r["cumulative_spend"])
    by_name = defaultdict(Decimal)
    for cid, total in spend.items():
        if total is not None:
            by_name[names[cid]] = max(by_name[names[cid]], total)
    assert dict(last) == dict(by_name)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(shop=shops)
def test_repartitioning_changes_nothing(spark, shop):
    customers, products, orders = _frames(spark, shop)
    shuffled = orders.repartition(7)

    def run(o):
        return (sorted(map(tuple, reports.customer_order_ranks(customers, o).collect())),
                sorted(map(tuple, reports.top_customers_per_category(customers, o, products).collect())))
    assert run(orders) == run(shuffled)
