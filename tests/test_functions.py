"""Column functions: money rounding, character limits, month starts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.functions.columns import (
    cut_to_limit,
    fits_after_cut,
    line_amount,
    month_start,
    price_overflows,
    round_to_cents,
)


def test_round_to_cents_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"),), (Decimal("-0.005"),), (Decimal("0.004"),),
         (Decimal("99999999.995"),), (Decimal("100000000.000"),), (None,)],
        "p decimal(14,3)")
    got = [(r[0], r[1]) for r in df.select(round_to_cents("p"), price_overflows("p")).collect()]
    assert got == [(Decimal("1.01"), False), (Decimal("-0.01"), False), (Decimal("0.00"), False),
                   (None, True), (None, True), (None, False)]
    assert str(df.select(round_to_cents("p")).schema[0].dataType) == "DecimalType(10,2)"


def test_text_limits_count_code_points_and_cut_only_spaces(spark):
    df = spark.createDataFrame(
        [("a" * 100 + "     ",), ("a" * 101,), ("a" * 100 + "\t",), ("é" * 100,), (None,)], "s string")
    got = df.select(fits_after_cut("s", 100), cut_to_limit("s", 100)).collect()
    assert [r[0] for r in got] == [True, False, False, True, True]
    assert got[0][1] == "a" * 100 and got[3][1] == "é" * 100


def test_month_start_is_zone_free(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 10, 17, 5, 6, 7),), (None,)],
                                   "t timestamp_ntz")
        assert [r[0] for r in df.select(month_start("t")).collect()] == [dt.datetime(2023, 10, 1), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_line_amount_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"), 3), (Decimal("12345678.99"), 1000), (None, 1)],
                               "price decimal(10,2), quantity int")
    out = df.select(line_amount(F.col("price"), F.col("quantity")).alias("a"))
    assert str(out.schema[0].dataType) == "DecimalType(21,2)"
    assert [r[0] for r in out.collect()] == [Decimal("0.30"), Decimal("12345678990.00"), None]


def test_coerce_decimal_any_precision(spark):
    from cartwheel.functions.columns import coerce_decimal, decimal_overflows
    df = spark.createDataFrame([(Decimal("12.345"),), (Decimal("99.995"),), (Decimal("-0.5"),)],
                               "v decimal(14,3)")
    got = df.select(coerce_decimal("v", 4, 1), decimal_overflows("v", 4, 1)).collect()
    assert [tuple(r) for r in got] == [(Decimal("12.3"), False), (Decimal("100.0"), False),
                                       (Decimal("-0.5"), False)]
    got = df.select(coerce_decimal("v", 4, 2), decimal_overflows("v", 4, 2)).collect()
    assert [tuple(r) for r in got] == [(Decimal("12.35"), False), (None, True),
                                       (Decimal("-0.50"), False)]


def test_bucket_count_follows_table_size(spark):
    from cartwheel.plans.layout import bucket_count
    from conftest import data_dir
    small = bucket_count(spark, f"{data_dir('sf0.01')}/order_lines.parquet")
    assert small == 8
    tiny_buckets = bucket_count(spark, f"{data_dir('sf0.1')}/order_lines.parquet",
                                bytes_per_bucket=1 << 20)
    assert tiny_buckets & (tiny_buckets - 1) == 0 and tiny_buckets >= 8
