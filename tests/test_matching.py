"""Double registrations against comparing all pairs, and product influence against solved equations.

All people and addresses written here are made up.
"""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel import jobs
from cartwheel.plans import history
from cartwheel.schema import ORDER_LINES
from cartwheel.sources.tables import read_table
from conftest import data_dir, duck_over, rows_of


def test_keys_of_accounts_are_not_collected(spark):
    # The keys of an account are many more than its file's size tells.
    found = jobs.likely_double_registrations(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan


def solved(steps, products):
    """Influence from the equations themselves, by numpy."""
    place = {product: n for n, product in enumerate(products)}
    share = np.zeros((len(products), len(products)))
    for before, after, count in steps:
        share[place[before], place[after]] = count
    total = share.sum(axis=0)
    share = np.where(total > 0, share / np.where(total > 0, total, 1), 1 / len(products))
    return np.linalg.solve(np.eye(len(products)) - 0.85 * share, np.full(len(products), 0.15 / len(products)))


def test_influence_solves_its_equations(spark):
    duck = duck_over(data_dir("odd"))
    steps = duck.sql("""SELECT product_id, next_id, COUNT(*) FROM (
        SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) AS next_id
        FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL) WHERE next_id IS NOT NULL GROUP BY ALL""").fetchall()
    products = [row[0] for row in duck.sql("SELECT DISTINCT product_id FROM order_lines WHERE customer_id IS NOT NULL "
                                           "AND product_id IS NOT NULL ORDER BY 1").fetchall()]
    found = dict(rows_of(jobs.product_influence(spark, data_dir("odd"))))
    assert sorted(found) == products and sum(found.values()) == pytest.approx(1)
    np.testing.assert_allclose([found[p] for p in products], solved(steps, products), rtol=1e-3)


def test_influence_of_few_lines(spark):
    # Customer 1 buys 7 then 8, customer 2 buys only 9.
    lines = spark.createDataFrame([(1, 1, 7, 1, None), (2, 1, 8, 1, None), (3, 2, 9, 1, None)], ORDER_LINES)
    found = dict(rows_of(history.product_influence(lines)))
    np.testing.assert_allclose([found[p] for p in (7, 8, 9)], solved([(7, 8, 1)], [7, 8, 9]), rtol=1e-3)
    assert history.product_influence(lines.limit(0)).count() == 0
