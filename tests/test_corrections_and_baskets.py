"""Corrections, table versions, product sets and quantiles against SQL and against every single amount."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from cartwheel.plans import baskets, corrections, quantiles
from cartwheel.schema import ORDER_CHANGES
from cartwheel.sources.tables import read_shop, read_table
from conftest import as_multiset, data_dir, duck_over, rows_of, scratch_dir


def _duck(folder):
    duck = duck_over(data_dir(folder))
    duck.execute(f"CREATE VIEW order_changes AS SELECT * FROM read_parquet('{data_dir(folder)}/order_changes.parquet')")
    return duck


@pytest.mark.parametrize("name, module, folder", [
    ("monthly_sales_corrections", corrections, "sf0.001"), ("monthly_sales_corrections", corrections, "odd"),
    ("table_version_changes", corrections, "odd"), ("frequent_product_sets", baskets, "odd")])
def test_job_equals_sql(spark, folder, name, module, monkeypatch):
    monkeypatch.setattr(baskets, "SHARD_CUSTOMERS", 1500)  # so that there are several
    got, want = (as_multiset([tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows])
                 for rows in (rows_of(getattr(jobs, name)(spark, data_dir(folder))),
                              _duck(folder).sql(getattr(module, f"{name.upper()}_SQL")).fetchall()))
    assert got and got == want


def test_changes_count_once_and_in_any_order(spark):
    folder, state = data_dir("sf0.001"), scratch_dir()
    shop, changes = read_shop(spark, folder), read_table(spark, folder, "order_changes")
    whole = jobs.monthly_sales_corrections(spark, folder, f"{state}/whole")
    expected = {r.month: r.revenue_after for r in whole.collect()}
    assert jobs.monthly_sales_corrections(spark, folder, f"{state}/whole").count() == 0

    # Later changes first: the earlier ones then only matter for lines without a later one.
    parts = corrections.CorrectedSales.open(spark, "parts_of_changes", f"{state}/parts")
    late = F.col("change_id") % 2 == 0
    after = {}
    for some in (changes.where(late), changes.where(~late)):
        after |= {r.month: r.revenue_after for r in parts.apply(shop.order_lines, some, shop.products).collect()}
    given = {r.month: r.revenue_before for r in whole.collect()}
    assert {m: r for m, r in after.items() if r != given.get(m, r)} == {m: r for m, r in expected.items() if m in after}
    assert as_multiset(rows_of(parts.order_lines(shop.order_lines))) == \
        as_multiset(rows_of(corrections.corrected_lines(shop.order_lines, changes)))


def test_cancelled_line_can_come_back(spark):
    day = dt.datetime(2026, 7, 1)
    lines = spark.createDataFrame([(1, 5, 3, 2, day), (2, 5, 3, 1, None)], ORDER_CHANGES[2:])
    changes = spark.createDataFrame([(1, day, 1, 5, 3, 0, day), (2, day, 1, 5, 3, 2, day), (3, day, 2, None, 3, 0, None),
                                     (4, day, 99, 1, 1, 1, day)], ORDER_CHANGES)
    assert rows_of(corrections.corrected_lines(lines, changes)) == [(1, 5, 3, 2, day)]


def test_swapped_versions_swap_added_and_removed(spark):
    older = spark.createDataFrame([(n, n % 5, None) for n in range(9000)], "k long, a int, b int")
    # Row 20 has the same values in other columns, which hashes alone would not tell.
    newer = spark.createDataFrame([(n, None if n == 20 else n % 5, 0 if n == 20 else None) for n in range(1, 9001)],
                                  "k long, a int, b int")
    changed = (20, "changed", "a,b")
    assert as_multiset(rows_of(corrections.version_changes(older, newer, "k"))) == as_multiset(
        [(0, "removed", None), changed, (9000, "added", None)])
    assert as_multiset(rows_of(corrections.version_changes(newer, older, "k"))) == as_multiset(
        [(0, "added", None), changed, (9000, "removed", None)])


@pytest.mark.parametrize("by, group", [(("month", "category"), ("month", "category")), (("year(month) AS year",), ("year",))])
def test_quantiles_stay_within_their_error(spark, by, group):
    shop = read_shop(spark, data_dir("sf0.001"))
    summaries = quantiles.amount_summaries(shop.order_lines, shop.products)
    amounts: dict[tuple, list] = {}
    for month, category, amount in _duck("sf0.001").sql(
            "SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP), category, price * quantity "
            "FROM order_lines JOIN products USING (product_id) WHERE price * quantity IS NOT NULL").fetchall():
        key = (month, category) if len(group) == 2 else (month and month.year,)
        amounts.setdefault(key, []).append(amount)
    found = quantiles.amount_quantiles(summaries, *by).collect()
    assert len(found) == len(amounts)
    for row in found:
        own = amounts[tuple(row[name] for name in group)]
        assert row.line_count == len(own) and min(own) <= row.p50 <= row.p90 <= row.p99 <= max(own)
        for name, share in quantiles.SHARES.items():
            assert sum(a < row[name] for a in own) <= (share + 0.005) * len(own)
            assert sum(a <= row[name] for a in own) >= (share - 0.005) * len(own)
