"""Loading all three feeds month by month, each run continuing where the last one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import month_start
from cartwheel.plans.loading import FeedSpec, LoadTarget, apply_feed

#: A feed's rules, its rows and the tables that it is loaded into.
Load = tuple[FeedSpec, DataFrame, LoadTarget]


def load_by_month(loads: list[Load], rows_per_file: int | None = None) -> None:
    """Load the feeds in their order, one calendar month of arrivals after the other.

    Later feeds of a month are checked against what the earlier ones have stored.  Batches that an
    earlier call has decided are passed over.  With ``rows_per_file``, the tables' small files are merged after
    each month (see ``GrowingTable.tidy``).
    """
    arrivals = [feed.select(month_start("arrived_at").alias("month")) for _, feed, _ in loads]
    months = arrivals[0]
    for other in arrivals[1:]:
        months = months.union(other)
    for month in sorted(row.month for row in months.distinct().collect()):  # one row for each month
        for spec, feed, target in loads:
            stored = {other.table: tables.table.read() for other, _, tables in loads}
            apply_feed(spec, feed.where(month_start("arrived_at") == F.lit(month)), target, stored)
        if rows_per_file:
            for spec, _, target in loads:
                target.table.tidy(spec.key, rows_per_file)


def monthly_outcomes(loads: list[Load]) -> DataFrame:
    """What each month's run did with each feed, and the state in which it left the table.

    (month, feed, batches_accepted, batches_rejected, rows_stored, table_rows, last_key)
    """
    found = None
    for spec, feed, target in loads:
        batches = feed.select("batch_id", month_start("arrived_at").alias("month")).distinct()
        stored = (target.accepted_log.read().groupBy("batch_id")
                  .agg(F.count(F.lit(1)).alias("rows"), F.max(spec.key).alias("last")))
        runs = (target.quarantine.read().select("batch_id", "accepted")
                .join(batches, "batch_id").join(stored, "batch_id", "left").groupBy("month")
                .agg(F.count_if("accepted").alias("batches_accepted"),
                     F.count_if(~F.col("accepted")).alias("batches_rejected"),
                     F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_stored"), F.max("last").alias("last")))
        given, highest = (feed.sparkSession.read.parquet(target.table.base_path)
                          .agg(F.count(F.lit(1)), F.max(spec.key)).first())
        so_far = Window.orderBy("month")  # over one row for each month
        outcome = runs.select(
            "month", F.lit(spec.feed).alias("feed"), "batches_accepted", "batches_rejected", "rows_stored",
            (F.sum("rows_stored").over(so_far) + given).alias("table_rows"),
            F.greatest(F.lit(highest).cast("long"), F.max("last").over(so_far)).alias("last_key"))
        found = outcome if found is None else found.union(outcome)
    return found


def table_states(loads: list[Load]) -> DataFrame:
    """Each table's table_name, table_rows, last_key, key_sum and data_files, the files that a full read opens."""
    states = None
    for spec, _, target in loads:
        state = target.table.read().agg(
            F.lit(spec.table).alias("table_name"), F.count(F.lit(1)).alias("table_rows"), F.max(spec.key).alias("last_key"),
            F.sum(F.col(spec.key).cast("decimal(28,0)")).cast("decimal(38,0)").alias("key_sum"),
            F.lit(target.table.data_files().total()).cast("long").alias("data_files"))
        states = state if states is None else states.union(state)
    return states
