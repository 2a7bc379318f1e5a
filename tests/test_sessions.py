"""Buying sessions against a plain pass over the lines in time order.  Orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cartwheel.schema import PRODUCTS
from cartwheel.streaming.sessions import BuyingSessions
from conftest import scratch_dir

START = dt.datetime(2026, 7, 1, 23, 30)
LINES = "customer_id long, product_id long, quantity int, order_date timestamp_ntz, arrived_at timestamp_ntz"


def _line(minutes, arrived_day, customer=1, quantity=1):
    return customer, 1, quantity, START + dt.timedelta(minutes=minutes), START + dt.timedelta(days=arrived_day)


#: The second delivery closes the gap between two sessions of the first; the third is far later.
DELIVERIES = [[_line(0, 1), _line(29, 1), _line(70, 1), _line(100, 1), _line(5, 1, 2, None), (None, *_line(0, 1)[1:])],
              [_line(50, 2), _line(0, 2), _line(-200 * 1440, 2)],
              [_line(300 * 1440, 300)],
              [_line(301 * 1440, 301)]]
EXPECTED = [(1, 0, 70, 5, 50), (1, 100, 100, 1, 10), (1, 300 * 1440, 300 * 1440, 1, 10), (1, 301 * 1440, 301 * 1440, 1, 10),
            (2, 5, 5, 1, None)]


@pytest.mark.parametrize("deliveries", [DELIVERIES, [sum(DELIVERIES[:2], []), sum(DELIVERIES[2:], [])]])
def test_deliveries_join_sessions(spark, deliveries):
    folder = scratch_dir()
    products = spark.createDataFrame([(1, "p", "c", 10)], "product_id long, name string, category string, price int").selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in PRODUCTS])
    for number, lines in enumerate(deliveries):
        sessions = BuyingSessions.open(spark, f"s_{uuid.uuid4().hex[:8]}", folder)  # as after a restart
        for _ in range(2 if number == 1 else 1):  # a delivery that is written again counts once
            sessions.add(spark.createDataFrame(lines, LINES), products, f"n{number}")
    assert sorted((r.customer_id, (r.session_start - START).total_seconds() / 60, (r.session_end - START).total_seconds() / 60,
                   r.order_count, r.amount) for r in sessions.read().collect()) == EXPECTED
    if len(deliveries) == 4:
        assert sessions.finished.read().count() == 3  # those of July
        assert sessions.reachable.read_with_segment().where("segment < 'n2'").count() == 0
