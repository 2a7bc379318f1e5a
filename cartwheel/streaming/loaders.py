"""Continuous feed loading and reports that stay current while batches stream in.

``run_stream_load`` reads a feed as a file stream and applies the whole-batch loader of
``cartwheel.plans.loading`` to every micro-batch with ``foreachBatch``:

* batches are decided against the stored table plus everything accepted before, in arrival
  order, exactly as the batch load decides them;
* a re-delivered copy of a row whose batch was already decided is skipped, because decided
  batches are in the quarantine record;
* each micro-batch writes one segment of each output table, named after its first batch, so
  a micro-batch replayed after a restart (Spark re-runs the last uncommitted one from its
  checkpoint) rewrites the same segments instead of appending twice.

Reports kept current (monthly revenue, customer spend, latest order per customer) are
``RunningAggregate`` tables: a base segment with partial aggregates of the stored table plus
one segment of partial aggregates per micro-batch of accepted rows.  A late order line simply
adds to its own month's partials.  Reading the report merges the partials, a small
aggregation over one row per group and micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import month_start
from cartwheel.plans.loading import FeedSpec, LoadDecision, LoadTarget, apply_feed
from cartwheel.plans.reports import counted_lines, product_amounts
from cartwheel.sources.store import BASE_SEGMENT, SegmentedTable


def run_stream_load(stream: DataFrame, spec: FeedSpec, target: LoadTarget, checkpoint: str,
                    parents: dict[str, DataFrame] | None = None,
                    on_decided: Callable[[LoadDecision, str], None] | None = None,
                    available_now: bool = True):
    """Start the load of ``stream`` into ``target``; with ``available_now`` wait until done.

    ``on_decided(decision, segment)`` runs after each micro-batch's rows are stored, for
    reports kept current from the accepted rows.
    """
    def each(batch: DataFrame, epoch_id: int) -> None:
        apply_feed(spec, batch, target, parents, on_decided)

    writer = (stream.writeStream.foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


@dataclass(frozen=True)
class RunningAggregate:
    """Partial aggregates per group, one segment per source of rows, merged on read.

    ``merge`` maps each partial column to how partials combine ("sum" or "max").
    """

    table: SegmentedTable
    keys: tuple[str, ...]
    merge: dict[str, str]

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str, schema: T.StructType,
             keys: tuple[str, ...], merge: dict[str, str]) -> "RunningAggregate":
        return cls(SegmentedTable.open(spark, name, path, schema), keys, merge)

    def seed(self, partials: DataFrame) -> None:
        if not self.table.has_segment(BASE_SEGMENT):
            self.table.write_segment(partials, BASE_SEGMENT)

    def add(self, partials: DataFrame, segment: str) -> None:
        self.table.write_segment(partials, segment)

    def read(self) -> DataFrame:
        fns = {"sum": F.sum, "max": F.max}
        return self.table.read().groupBy(*self.keys).agg(
            *[fns[how](c).alias(c) for c, how in self.merge.items()])


MONTHLY_PARTIALS = T.StructType([
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("revenue", T.DecimalType(31, 2)),
    T.StructField("terms", T.LongType()),
])


def monthly_revenue_partials(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per month: revenue of the lines whose product exists, and how many partial amounts
    were non-null (zero means every term was null)."""
    priced = product_amounts(lines, products, by=[month_start("order_date").alias("month")])
    return priced.groupBy("month").agg(F.sum("amount").cast("decimal(31,2)").alias("revenue"),
                                       F.count("amount").alias("terms"))


SPEND_PARTIALS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_spend", T.DecimalType(31, 2)),
    T.StructField("terms", T.LongType()),
])


def customer_spend_partials(lines: DataFrame, products: DataFrame) -> DataFrame:
    counted = counted_lines(lines.where(F.col("customer_id").isNotNull()), products)
    return counted.groupBy("customer_id").agg(
        F.sum("amount").cast("decimal(31,2)").alias("total_spend"),
        F.count("amount").alias("terms"))


LATEST_PARTIALS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("latest_order_date", T.TimestampNTZType()),
])


def latest_order_partials(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("order_date").alias("latest_order_date")))


def monthly_revenue_report(agg: RunningAggregate) -> DataFrame:
    """month, revenue from merged monthly partials (null revenue when no amount was non-null)."""
    merged = agg.read()
    return merged.select("month", F.when(F.col("terms") > 0, F.col("revenue"))
                         .cast("decimal(31,2)").alias("revenue"))


def customer_spend_report(agg: RunningAggregate, customers: DataFrame) -> DataFrame:
    merged = agg.read().select("customer_id", F.when(F.col("terms") > 0, F.col("total_spend"))
                               .cast("decimal(31,2)").alias("total_spend"))
    return (customers.select("customer_id", "name").join(merged, "customer_id", "left")
            .select("customer_id", "name", "total_spend"))


def latest_order_report(agg: RunningAggregate, customers: DataFrame) -> DataFrame:
    merged = agg.read()
    return (merged.join(customers.select("customer_id", F.col("name").alias("customer_name")),
                        "customer_id")
            .select("customer_id", "customer_name", "latest_order_date"))
