"""Typical and extreme order amounts from summaries that can be combined into longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import line_amount, month_start

#: Size of a summary.  Its quantiles are off by less than 0.1% of the rows; 0.5% is what reports promise.
SUMMARY_SIZE = 4000

SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def amount_summaries(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """A KLL sketch of the line amounts, in cents, of each month and category: month, category, line_count, sketch.

    Lines of unknown products or without an amount don't count.  Null dates and categories are groups too.
    """
    cents = (line_amount("price", "quantity") * 100).cast("long")
    return (order_lines.join(products.select("product_id", "category", "price"), "product_id")
            .select(month_start("order_date").alias("month"), "category", cents.alias("cents")).where("cents IS NOT NULL")
            .groupBy("month", "category")
            .agg(F.count(F.lit(1)).alias("line_count"), F.kll_sketch_agg_bigint("cents", SUMMARY_SIZE).alias("sketch")))


def amount_quantiles(summaries: DataFrame, *by: str) -> DataFrame:
    """line_count, p50, p90 and p99 of stored summaries, combined by the columns or expressions ``by``."""
    names = [F.expr(column) for column in by]
    combined = summaries.groupBy(*names).agg(F.sum("line_count").alias("line_count"),
                                             F.kll_merge_agg_bigint("sketch", SUMMARY_SIZE).alias("sketch"))
    amounts = {name: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("decimal(23,0)") / 100)
               .cast("decimal(21,2)") for name, share in SHARES.items()}
    return combined.withColumns(amounts).drop("sketch")
