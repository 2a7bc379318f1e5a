"""The distributed prefix scan and ranks against brute-force Python on generated rows.

Rows include a hot key holding a third of the data, null keys, null and tied order values.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.prefix import dense_sequence, exclusive_running_totals, running_total
from cartwheel.operators.ranking import peer_rank, top_n_per_group


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        r = rnd.random()
        key = 7 if r < 0.34 else (None if r < 0.37 else rnd.randint(1, 200))
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 60)  # many ties
        out.append((i, key, ts, rnd.randint(-5, 50)))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, k long, t long, v long")


def test_running_totals_match_brute_force(spark):
    rows = _rows()
    df = _frame(spark, rows)
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: (r["s"], r["m"]) for r in exclusive_running_totals(
        df, ["k"], order, sums={"s": F.col("v")}, maxes={"m": F.col("v")}, partitions=7).collect()}

    def sort_key(r):
        return (r[2] is None, r[2] if r[2] is not None else 0, r[0])
    expect = {}
    for key in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == key], key=sort_key)
        total, best = 0, None
        for r in group:
            expect[r[0]] = (total, best)
            total += r[3]
            best = r[3] if best is None else max(best, r[3])
    assert got == expect


def test_dense_sequence_ignores_partitioning(spark):
    df = _frame(spark, _rows(2000, seed=3))
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    one = {r["id"]: r["seq"] for r in dense_sequence(df, order, partitions=1).collect()}
    many = {r["id"]: r["seq"] for r in dense_sequence(df.repartition(5), order,
                                                       partitions=11).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 2001))
    expected = {r["id"]: r["rn"] for r in df.select(
        "id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert one == expected
    shifted = {r["id"]: r["seq"] for r in dense_sequence(df, order, partitions=3,
                                                         start=1001).collect()}
    assert shifted == {k: v + 1000 for k, v in one.items()}


def test_peer_rank_matches_window_rank(spark):
    df = _frame(spark, _rows(2500, seed=11))
    got = {r["id"]: r["rk"] for r in peer_rank(df, ["k"], "t", descending=True,
                                                 nulls_first=True, name="rk").collect()}
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_first())
    want = {r["id"]: r["rk"] for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    assert got == want


def test_top_n_with_and_without_ties(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (3, "a", 5), (4, "a", 1), (5, "b", 2)],
                               "id long, g string, v long")
    ties = top_n_per_group(df, ["g"], [F.col("v").desc()], 2, with_ties=True)
    assert sorted(r["id"] for r in ties.collect()) == [1, 2, 3, 5]
    plain = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2)
    assert sorted((r["id"], r["rn"]) for r in plain.collect()) == [(1, 1), (2, 2), (5, 1)]


def test_running_total_matches_range_frame_window(spark):
    rows = [(i, k, t, None if i % 11 == 0 else v) for i, k, t, v in _rows(2500, seed=5)]
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = {r["id"]: r["s"] for r in running_total(df, ["k"], "t", "v", "s").collect()}
    w = (Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = {r["id"]: r["s"] for r in df.select("id", F.sum("v").over(w).alias("s")).collect()}
    assert got == want
