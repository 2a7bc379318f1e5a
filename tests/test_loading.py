"""The distributed whole-batch loader against a one-batch-at-a-time Python loader.

Small feeds below are made up for the tests; they cover every rule and the cases where a
decision depends on earlier batches.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential_loader as seq
from cartwheel.plans import feed_rules, loading
from cartwheel.schema import CUSTOMER_FEED, CUSTOMERS, ORDER_FEED, ORDER_LINES, PRODUCT_FEED, PRODUCTS
from conftest import data_dir, scratch_dir


def _t(i):
    return dt.datetime(2026, 7, 1) + dt.timedelta(hours=i)


def _target(spark, spec, base_df):
    folder = scratch_dir()
    base_path = f"{folder}/base.parquet"
    base_df.coalesce(1).write.parquet(base_path)
    return loading.open_target(spark, spec, f"t_{uuid.uuid4().hex[:8]}", base_path, folder)


def _check_against_sequential(spark, spec, feed_df, stored_df, customers=None, products=None):
    target = _target(spark, spec, stored_df)
    parents = {"customers": customers, "products": products} if customers is not None else None
    assert loading.apply_feed(spec, feed_df, target, parents)
    got_rows = target.accepted_log.read().toPandas()
    got_out = {int(r.batch_id): (bool(r.accepted), sorted(r.rules))
               for r in target.quarantine.read().toPandas().itertuples()}
    exp_rows, exp_out = seq.load(spec.feed, feed_df.toPandas(), stored_df.toPandas(),
                                 None if customers is None else customers.toPandas(),
                                 None if products is None else products.toPandas())
    assert got_out == exp_out
    key = spec.key
    assert sorted((int(r.batch_id), int(r.line_no), int(getattr(r, key)))
                  for r in got_rows.itertuples()) == \
        sorted((r["batch_id"], r["line_no"], r[key]) for r in exp_rows)
    return target, got_rows, got_out


@pytest.mark.parametrize("folder, in_order_rows", [("sf0.01", 1_000_000), ("sf0.01", 0), ("odd", 1_000_000)])
@pytest.mark.parametrize("feed", ["customer_feed", "product_feed", "order_feed"])
def test_real_feeds_match_sequential_loader(spark, folder, in_order_rows, feed, monkeypatch):
    monkeypatch.setattr(loading, "IN_ORDER_ROWS", in_order_rows)
    path = data_dir(folder)
    spec = {"customer_feed": loading.customer_spec(), "product_feed": loading.product_spec(),
            "order_feed": loading.order_spec()}[feed]
    read = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    _check_against_sequential(spark, spec, read(feed), read(spec.table), read("customers"),
                              read("products"))


def _order_feed(spark, batches):
    rows = []
    for batch_id, hour, supplied, lines in batches:
        for i, (oid, cid, pid, qty, date) in enumerate(lines, start=1):
            rows.append((batch_id, i, _t(hour), supplied, oid, cid, pid, qty, date))
    return spark.createDataFrame(rows, ORDER_FEED)


def test_order_batches_depend_on_earlier_decisions(spark):
    customers = spark.createDataFrame([(i, f"n{i}", f"e{i}@example.test", None) for i in (1, 2, 3)],
                                      CUSTOMERS)
    products = spark.createDataFrame([(i, f"p{i}", "c", Decimal("1.00")) for i in (1, 2, 3)], PRODUCTS)
    stored = spark.createDataFrame([(i, 1, 1, 1, _t(-5)) for i in range(1, 6)], ORDER_LINES)
    gen = ["customer_id", "product_id", "quantity", "order_date"]
    sup = ["order_id", "customer_id", "product_id", "quantity", "order_date"]
    feed = _order_feed(spark, [
        (30, 0, sup, [(5, 1, 1, 1, _t(0))]),                                   # key stored
        (10, 1, gen, [(None, 1, 1, 1, _t(1)), (None, 2, 2, 2, _t(1)), (None, 3, 3, 3, _t(1))]),
        (11, 2, sup, [(7, 1, 1, 1, _t(2)), (100, 1, 1, 1, _t(2))]),            # 7 was generated
        (12, 3, sup, [(100, 1, 1, 1, _t(3)), (101, 2, 2, 1, _t(3))]),          # 100 is free again
        (13, 4, gen, [(None, 1, 2, 1, _t(4)), (None, 2, 3, 1, _t(4))]),        # 102, 103
        (14, 5, gen, [(None, 1, 1, 0, _t(5)), (None, 99, 1, 1, _t(5))]),       # check, foreign key
        (15, 6, gen, [(None, None, None, None, None)]),                         # nulls pass
        (16, 7, sup, [(None, 1, 1, 1, _t(7))]),                                 # null key
        (17, 8, sup, [(103, 1, 1, 1, _t(8))]),                                  # generated by 13
        (18, 9, ["customer_id", "product_id", "quantity"], [(None, 2, 2, 5, None)]),
    ])
    # a re-delivered copy of a row counts once
    feed = feed.unionByName(feed.where("batch_id = 13 AND line_no = 1"))
    _, rows, out = _check_against_sequential(spark, loading.order_spec(), feed, stored,
                                             customers, products)
    assert out[30] == (False, ["primary_key"]) and out[11] == (False, ["primary_key"])
    assert out[12][0] and out[13][0] and out[15][0] and out[18][0]
    assert out[14] == (False, ["check", "foreign_key"])
    assert out[16] == (False, ["primary_key"]) and out[17] == (False, ["primary_key"])
    ids = dict(((int(r.batch_id), int(r.line_no)), int(r.order_id)) for r in rows.itertuples())
    assert ids[(10, 1)] == 6 and ids[(10, 3)] == 8
    assert ids[(13, 1)] == 102 and ids[(15, 1)] == 104 and ids[(18, 1)] == 105
    by_key = {int(r.order_id): r for r in rows.itertuples()}
    assert pd.isna(by_key[104].order_date)              # explicit null date stays null
    assert by_key[105].order_date == _t(9)               # omitted date takes arrival time


def test_customer_batches_and_emails(spark):
    stored = spark.createDataFrame([(1, "A", "a@x.test", None), (2, "B", "b@x.test", None)], CUSTOMERS)
    long_name = "n" * 101
    padded = "m" * 100 + "     "
    rows = []

    def batch(batch_id, hour, supplied, lines):
        for i, (cid, name, email, created) in enumerate(lines, start=1):
            rows.append((batch_id, i, _t(hour), supplied, cid, name, email, created))

    ne = ["name", "email"]
    batch(1, 1, ne, [(None, "C", "c@x.test", None), (None, "Ca", "A@x.test", None)])
    batch(2, 2, ne, [(None, "C2", "c@x.test", None)])                          # taken by batch 1
    batch(3, 3, ne, [(None, "D", "d@x.test", None), (None, "D2", "d@x.test", None)])
    batch(4, 4, ne, [(None, long_name, "e@x.test", None)])                      # too long
    batch(5, 5, ne, [(None, padded, "d@x.test", None)])                         # cut to 100
    batch(6, 6, ["customer_id", "name", "email"], [(50, "F", "f@x.test", None)])
    batch(7, 7, ne, [(None, "G", "g@x.test", None)])                            # id 51
    batch(8, 8, ["name"], [(None, "H", None, None)])                            # no e-mail
    batch(9, 9, ["name", "email", "created_at"], [(None, "I", "i@x.test", None)])
    batch(10, 10, ne, [(None, "E", "e@x.test", None)])                          # batch 4 rejected
    feed = spark.createDataFrame(rows, CUSTOMER_FEED)
    _, got, out = _check_against_sequential(spark, loading.customer_spec(), feed, stored)
    assert out[2] == (False, ["unique"]) and out[3] == (False, ["unique"])
    assert out[4] == (False, ["length"]) and out[8] == (False, ["not_null"])
    assert all(out[b][0] for b in (1, 5, 6, 7, 9, 10))
    by = {(int(r.batch_id), int(r.line_no)): r for r in got.itertuples()}
    assert by[(1, 1)].customer_id == 3 and by[(5, 1)].customer_id == 5
    assert by[(5, 1)].name == "m" * 100
    assert by[(7, 1)].customer_id == 51 and by[(9, 1)].customer_id == 52
    assert by[(10, 1)].customer_id == 53
    assert by[(1, 1)].created_at == _t(1) and pd.isna(by[(9, 1)].created_at)


def test_product_prices(spark):
    stored = spark.createDataFrame([(1, "P", "c", Decimal("2.00"))], PRODUCTS)
    rows = []
    prices = {1: "0", 2: "-1", 3: "0.004", 4: "100000000", 5: "1.005", 6: None, 7: "-100000000"}
    for batch_id, price in prices.items():
        rows.append((batch_id, 1, _t(batch_id), ["name", "category", "price"], None, "N", "c",
                     None if price is None else Decimal(price)))
    feed = spark.createDataFrame(rows, PRODUCT_FEED)
    _, got, out = _check_against_sequential(spark, loading.product_spec(), feed, stored)
    assert [out[b] for b in range(1, 8)] == [
        (False, ["check"]), (False, ["check"]), (False, ["check"]), (False, ["overflow"]),
        (True, []), (True, []), (False, ["check"])]
    stored_prices = {int(r.batch_id): r.price for r in got.itertuples()}
    assert stored_prices[5] == Decimal("1.01") and stored_prices[6] is None


def test_rerun_and_crash_store_each_batch_once(spark):
    path = data_dir("sf0.01")
    feed = spark.read.parquet(f"{path}/order_feed.parquet")
    spec = loading.order_spec()
    parents = {"customers": spark.read.parquet(f"{path}/customers.parquet"),
               "products": spark.read.parquet(f"{path}/products.parquet")}
    target = _target(spark, spec, spark.read.parquet(f"{path}/order_lines.parquet"))
    calls = {"n": 0}

    class Crashing:
        """Outcome record whose first write fails, as if the job died just before it."""

        def __init__(self, inner):
            self.inner = inner

        def read(self):
            return self.inner.read()

        def segments(self):
            return self.inner.segments()

        def write_segment(self, rows, segment):
            calls["n"] += 1
            if calls["n"] == 1:
                raise RuntimeError("simulated failure before the outcome record")
            return self.inner.write_segment(rows, segment)

    crashing = loading.LoadTarget(target.table, target.accepted_log, Crashing(target.quarantine))
    with pytest.raises(RuntimeError):
        loading.apply_feed(spec, feed, crashing, parents)
    assert loading.apply_feed(spec, feed, target, parents)        # rerun after the failure
    assert not loading.apply_feed(spec, feed, target, parents)    # nothing left to do
    log = target.accepted_log.read()
    assert log.count() == log.select("batch_id", "line_no").distinct().count() == 2956
    assert target.table.read().count() == 44000 + 2956


def _people(spark, *batches):
    """Customer batches of (batch_id, line numbers); names and e-mails are made up."""
    return spark.createDataFrame(
        [(b, n, _t(b), ["name", "email"], None, f"N{b}-{n}", f"{b}.{n}@x.test", None)
         for b, lines in batches for n in lines], CUSTOMER_FEED)


def test_gaps_in_line_numbers_leave_none_in_keys(spark):
    stored = spark.createDataFrame([(10, "A", "a@x.test", _t(0))], CUSTOMERS)
    _, got, _ = _check_against_sequential(spark, loading.customer_spec(),
                                          _people(spark, (1, [2, 5]), (2, [1, 3, 9])), stored)
    keys = {(r.batch_id, r.line_no): r.customer_id for r in got.itertuples()}
    assert keys == {(1, 2): 11, (1, 5): 12, (2, 1): 13, (2, 3): 14, (2, 9): 15}


def test_stopped_load_rerun_with_an_earlier_batch(spark):
    spec = loading.customer_spec()
    target = _target(spark, spec, spark.createDataFrame([(10, "A", "a@x.test", _t(0))], CUSTOMERS))
    kept = []

    def stop(decision, segment):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        loading.apply_feed(spec, _people(spark, (5, [1, 2])), target, on_decided=stop)
    both = _people(spark, (4, [1]), (5, [1, 2]))
    assert loading.apply_feed(spec, both, target,
                              on_decided=lambda decision, segment: kept.append(decision.rows.count()))
    assert sum(kept) == 3
    rows = {(r.batch_id, r.line_no, r.customer_id) for r in target.accepted_log.read().collect()}
    assert rows == {(4, 1, 11), (5, 1, 12), (5, 2, 13)}
    assert target.table.read().count() == 4 and target.accepted_log.read().count() == 3
    assert not loading.apply_feed(spec, both, target)


def test_largest_key_follows_the_given_files(spark):
    spec = loading.customer_spec()
    target = _target(spark, spec, spark.createDataFrame([(10, "A", "a@x.test", _t(0))], CUSTOMERS))
    assert target.table.max_of("customer_id") == 10
    more = spark.createDataFrame([(20, "B", "b@x.test", _t(0))], CUSTOMERS)
    more.coalesce(1).write.mode("append").parquet(target.table.base_path)
    assert target.table.max_of("customer_id") == 20


def _contested(spark, count):
    """Batches of which each wants an e-mail address of the one before, so every second one is refused."""
    rows = [(n, line, _t(n), ["name", "email"], None, "x", f"{n + line}@chain.test", None)
            for n in range(count) for line in (1, 2)]
    return spark.createDataFrame(rows, CUSTOMER_FEED)


def test_chain_of_contested_batches_takes_few_jobs(spark):
    nobody = spark.createDataFrame([], CUSTOMERS)
    jobs = []
    for count in (3, 40):
        target = _target(spark, loading.customer_spec(), nobody)
        spark.sparkContext.setJobGroup(f"chain-{count}", "a load")
        assert loading.apply_feed(loading.customer_spec(), _contested(spark, count), target)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{count}")))
        accepted = target.quarantine.read().where("accepted").select("batch_id").toPandas()["batch_id"]
        assert sorted(accepted) == list(range(0, count, 2))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] <= 40


def test_a_busy_customer_does_not_gather_rows(spark):
    parents = spark.range(1, 20_001).select(F.col("id").alias("customer_id"), F.col("id").alias("product_id"))
    feed = spark.range(1, 20_004).selectExpr(
        "1L AS batch_id", "CAST(id AS int) AS line_no", "TIMESTAMP_NTZ'2026-07-01 00:00:00' AS arrived_at",
        "array('customer_id', 'product_id', 'quantity') AS supplied", "CAST(NULL AS bigint) AS order_id",
        "id AS customer_id", "id % 50 + 1 AS product_id", "1 AS quantity", "CAST(NULL AS timestamp_ntz) AS order_date")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "20000", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = feed_rules.order_rows(feed, spark.createDataFrame([], ORDER_LINES), parents, parents, loading=True)
        wrong = rows.select("batch_id", "line_no", "rules", "stored_order_date")
        assert sum(row.rules == ["foreign_key"] for row in wrong.collect()) == 3
        plan = wrong._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Only missing customers are looked up, so the rows are not sorted by customer.
    assert "LeftOuter" in plan and not re.search(r"SortMergeJoin \[customer_id#\d+L?\], .*LeftOuter", plan)
