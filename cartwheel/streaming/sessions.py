"""Buying sessions of customers, kept while order batches stream in.

A session is a run of a customer's order lines in which each comes soon after the one before.  What is kept of
a session (first and last time, lines, amount) can be joined with other parts of it, so late lines extend
sessions or close the gap between two.  Each micro-batch writes a segment of sessions that later lines can
still reach, and one of those that none can; only the former are read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import new_table_dir
from cartwheel.sources.store import SEGMENT, SegmentedTable

SESSIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("amount", T.DecimalType(31, 2)),
])


@dataclass(frozen=True)
class BuyingSessions:
    """Sessions of lines at most ``gap_minutes`` apart; lines more than ``latest_days`` late are left out."""

    reachable: SegmentedTable
    finished: SegmentedTable
    gap_minutes: int = 30
    latest_days: int = 120

    @classmethod
    def open(cls, spark: SparkSession, name: str, folder: str) -> BuyingSessions:
        """Open, or reopen after a restart, the sessions stored below ``folder``."""
        return cls(SegmentedTable.open(spark, f"{name}_reachable", f"{folder}/reachable", SESSIONS),
                   SegmentedTable.open(spark, f"{name}_finished", f"{folder}/finished", SESSIONS))

    def add(self, lines: DataFrame, products: DataFrame, segment: str) -> None:
        """Take in order lines (with arrived_at) as ``segment``; writing a segment again replaces it.

        Segments are named so that later ones sort after earlier ones, and no line arrives before those of
        an earlier segment.
        """
        in_time = F.col("order_date") >= F.col("arrived_at") - F.expr(f"INTERVAL '{self.latest_days}' DAY")
        lines = lines.where(F.col("customer_id").isNotNull() & in_time)
        single = lines.join(products.select("product_id", "price"), "product_id", "left").select(
            "customer_id", F.col("order_date").alias("session_start"), F.col("order_date").alias("session_end"),
            F.lit(1).cast("long").alias("order_count"),
            (F.col("price") * F.col("quantity")).cast("decimal(31,2)").alias("amount"))
        # A busy customer's lines are first joined within days, in as many tasks, and only then across them.
        parts = self._joined(single, F.to_date("session_start"))
        earlier = sorted(name for name in self.reachable.segments() if name < segment)
        if earlier:
            kept = self.reachable.read_with_segment().where(F.col(SEGMENT) == earlier[-1])
            parts = parts.union(kept.select(*SESSIONS.fieldNames()))
        path = new_table_dir(lines.sparkSession, "sessions")
        self._joined(parts).write.parquet(path)
        sessions = lines.sparkSession.read.schema(SESSIONS).parquet(path)

        latest = lines.agg(F.max("arrived_at")).first()[0]
        further = F.lit(True) if latest is None else (
            F.col("session_end") + F.expr(f"INTERVAL '{self.gap_minutes}' MINUTE")
            > F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL '{self.latest_days}' DAY"))
        self.finished.write_segment(sessions.where(~further), segment)
        self.reachable.write_segment(sessions.where(further), segment)
        if len(earlier) > 1:  # the last one is needed if this segment has to be written again
            self.reachable.write_segment(sessions.limit(0), earlier[-2])

    def read(self) -> DataFrame:
        """All sessions, those that may still grow included."""
        names = self.reachable.segments()
        latest = self.reachable.read_with_segment().where(F.col(SEGMENT) == max(names, default=""))
        return self.finished.read().union(latest.select(*SESSIONS.fieldNames()))

    def _joined(self, parts: DataFrame, *within: Column) -> DataFrame:
        """Join parts of sessions that follow each other closely enough, as far as ``within`` is the same."""
        own = {f"__within_{n}": column for n, column in enumerate(within)}
        in_order = Window.partitionBy("customer_id", *own).orderBy("session_start", "session_end")
        reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("session_start") >= reached + F.expr(f"INTERVAL '{self.gap_minutes}' MINUTE"), F.lit(True))
        return (parts.withColumns(own).withColumn("__begins", begins.cast("int"))
                .withColumn("__number", F.sum("__begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("customer_id", *own, "__number")
                .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                     F.sum("order_count").alias("order_count"), F.sum("amount").cast("decimal(31,2)").alias("amount"))
                .select(*SESSIONS.fieldNames()))
