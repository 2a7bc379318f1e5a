"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import new_table_dir


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``links`` (a, b): node, label.

    Each round joins every node to its smallest neighbour's smallest neighbour and keeps only the links
    between what is left, so the number of rounds grows with the logarithm of the longest path.
    A node's neighbours are never gathered, only compared, so it may have any number of them.
    Every round's tables are written to the shared folder.
    """
    spark = links.sparkSession

    def stored(table: DataFrame, label: str) -> DataFrame:
        path = new_table_dir(spark, label)
        table.write.parquet(path)
        return spark.read.parquet(path)

    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        nearest = stored(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("node", F.min("b")).alias("label")), "nearest")
        further = nearest.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = stored(nearest.join(further, "label").select("node", F.col("next").alias("label")), "step")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = stored(labels.join(moved, "label", "left")
                            .select("node", F.coalesce("next", "label").alias("label")), "labels")
        from_a = step.select(F.col("node").alias("a"), F.col("label").alias("new_a"))
        from_b = step.select(F.col("node").alias("b"), F.col("label").alias("new_b"))
        links = stored(links.join(from_a, "a").join(from_b, "b").where("new_a <> new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels
