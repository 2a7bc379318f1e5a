"""Merging the small files that loads leave, without changing a row or losing the loads' progress."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cartwheel import jobs
from cartwheel.plans import loading
from cartwheel.schema import CUSTOMER_FEED, CUSTOMERS
from cartwheel.sources.store import GrowingTable
from conftest import as_multiset, data_dir, rows_of, scratch_dir


def _batch(spark, number):
    """A made-up batch of one customer."""
    arrived = dt.datetime(2026, 7, 1) + dt.timedelta(hours=number)
    return spark.createDataFrame([(number, 1, arrived, ["name", "email"], None, "x", f"{number}@tidy.test", None)],
                                 CUSTOMER_FEED)


@pytest.fixture
def folder(spark):
    """A customers table with one given row and four loads of one row each."""
    folder = scratch_dir()
    given = [(7, "Ann", "ann@tidy.test", None)]
    spark.createDataFrame(given, CUSTOMERS).coalesce(1).write.parquet(f"{folder}/base.parquet")
    target = _open(spark, folder)
    for number in range(4):
        assert loading.apply_feed(loading.customer_spec(), _batch(spark, number), target)
    return folder


def _open(spark, folder):
    return loading.open_target(spark, loading.customer_spec(), f"t_{uuid.uuid4().hex[:8]}", f"{folder}/base.parquet", folder)


def test_merged_tables_keep_their_rows_and_go_on_loading(spark, folder):
    target = _open(spark, folder)
    rows = as_multiset(rows_of(target.table.read()))
    assert target.table.data_files().total() == 5
    assert target.table.tidy("customer_id", rows_per_file=3)
    assert target.table.data_files().total() <= 2
    assert as_multiset(rows_of(target.table.read())) == rows
    assert not target.table.tidy("customer_id", rows_per_file=3)

    target = _open(spark, folder)  # after a restart
    assert as_multiset(rows_of(target.table.read())) == rows
    assert not loading.apply_feed(loading.customer_spec(), _batch(spark, 2), target)
    assert loading.apply_feed(loading.customer_spec(), _batch(spark, 9), target)
    assert target.table.tidy("customer_id", rows_per_file=100)  # now with the given file and an earlier merge
    assert target.table.data_files().total() == 1
    assert set(rows) < set(rows_of(_open(spark, folder).table.read()))
    assert [r.customer_id for r in target.table.read().orderBy("customer_id").collect()] == [7, 8, 9, 10, 11, 12]


def test_stopped_merge_changes_nothing(spark, folder, monkeypatch):
    target = _open(spark, folder)
    rows = as_multiset(rows_of(target.table.read()))

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(GrowingTable, "_show", stop)  # once the merged files are written
    with pytest.raises(RuntimeError):
        target.table.tidy("customer_id", rows_per_file=100)
    monkeypatch.undo()
    assert as_multiset(rows_of(target.table.read())) == rows
    again = _open(spark, folder)
    assert as_multiset(rows_of(again.table.read())) == rows
    assert again.table.tidy("customer_id", rows_per_file=100)
    assert as_multiset(rows_of(again.table.read())) == rows


def test_monthly_loads_leave_the_same_rows_in_few_files(spark):
    folder, state = data_dir("sf0.001"), scratch_dir()
    tidy = {r.table_name: r for r in jobs.tidy_shop_tables(spark, folder, state).collect()}
    last = {r.feed: r for r in jobs.monthly_shop_loads(spark, folder).orderBy("month").collect()}
    for feed, table in (("customer_feed", "customers"), ("product_feed", "products"), ("order_feed", "order_lines")):
        assert (tidy[table].table_rows, tidy[table].last_key) == (last[feed].table_rows, last[feed].last_key)
        assert tidy[table].data_files <= 1 + tidy[table].table_rows // 100_000
    assert as_multiset(rows_of(jobs.tidy_shop_tables(spark, folder, state))) == as_multiset(tidy.values())
