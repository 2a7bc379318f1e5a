"""The feed rules on feeds in which most rows leave out a value."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.plans.feed_rules import _flag_present


def test_rows_without_a_value_are_spread_over_the_tasks(spark):
    rows = spark.range(4000).select(
        F.expr("id div 100").alias("batch_id"), F.expr("cast(id % 100 as int)").alias("line_no"),
        F.when(F.col("id") % 100 == 0, F.col("id")).alias("order_id"))
    stored = spark.range(0, 4000, 200).toDF("order_id")
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        flagged = _flag_present(rows, "order_id", stored, "order_id", "stored")
        # The flag is counted as well, or else Spark would leave out the lookup.
        tasks = flagged.groupBy(F.spark_partition_id()).agg(F.count("stored").alias("rows"), F.count_if("stored"))
        in_tasks = [row.rows for row in tasks.collect()]
        found = {row.order_id for row in flagged.where("stored").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(in_tasks) == 4000 and max(in_tasks) < 2000
    assert found == set(range(0, 4000, 200))
