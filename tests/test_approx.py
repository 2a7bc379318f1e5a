"""Approximate distinct counts stay within their stated relative error on every row."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from conftest import data_dir, duck_over

CASES = {
    "approx_products_per_customer": (
        "SELECT customer_id, COUNT(DISTINCT product_id) FROM order_lines "
        "WHERE customer_id IS NOT NULL GROUP BY 1", 0.10),
    "approx_monthly_active_customers": (
        "SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP), COUNT(DISTINCT customer_id) "
        "FROM order_lines GROUP BY 1", 0.05),
    "approx_customers_per_product": (
        "SELECT product_id, COUNT(DISTINCT customer_id) FROM order_lines "
        "WHERE product_id IS NOT NULL GROUP BY 1", 0.10),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_within_relative_error(spark, folder, name):
    sql, tolerance = CASES[name]
    exact = dict(duck_over(data_dir(folder)).sql(sql).fetchall())
    estimate = dict(tuple(r) for r in getattr(jobs, name)(spark, data_dir(folder)).collect())
    assert set(estimate) == set(exact)
    for key, value in exact.items():
        assert abs(estimate[key] - value) <= tolerance * value
