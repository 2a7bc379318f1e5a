"""Mix documents from many sources so that their tokens meet target shares, with DataFrames only.

Targets are given for each dimension by itself (source, language, topic), not for every
combination.  Iterative proportional fitting finds weights for the combinations: it scales them to one
dimension's targets after the other until all are met.  The weights differ from the corpus as little as
the targets allow.  Each document is then drawn with a probability in proportion to its combination's
weight, so the sample meets the targets on average.  The sample's size is given.  Combinations too scarce
for their part of it are kept whole and the others make up for them, so a tiny one can't thin out the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import new_table_dir

#: Stop once every share is within this part of its target, or after so many sweeps: targets that
#: contradict each other can't all be met.
TOLERANCE = 0.001
MOST_SWEEPS = 60
SWEEPS_AT_A_TIME = 4

#: The part of all tokens that the sample holds.
KEPT_SHARE = 0.6
#: How far the weight of a combination that is kept whole may grow beyond its tokens.
MOST_EXCESS = 1000.0


def with_probabilities(documents: DataFrame, tokens: Column, dimensions: dict[str, Column],
                       exponent: float = 0.9, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``documents`` with a column ``inclusion_probability`` that gives the target mix of ``tokens``.

    The target of each value of a dimension is its present share to the power ``exponent``, scaled to
    a sum of 1: 1 keeps the mix, 0 evens it out.  The sample holds ``kept_share`` of all tokens.  Null is a value like others.  Documents without
    tokens count as one token.  An existing column of that name is replaced.
    """
    keys = {f"__{name}": F.coalesce(column.cast("string"), F.lit("\x00")) for name, column in dimensions.items()}
    keyed = documents.drop("inclusion_probability").withColumns(keys)
    amounts = keyed.select(*keys, F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).alias("__tokens"))
    cells = _stored(amounts.groupBy(*keys).agg(F.sum("__tokens").cast("double").alias("tokens")), "cells")
    rates = raked_rates(with_tempered_targets(cells, list(keys), exponent, kept_share), list(keys), kept_share)
    chances = _stored(rates.select(*keys, F.col("rate").alias("inclusion_probability")), "chances")
    return keyed.join(chances, list(keys), "left").drop(*keys)


def drawn(probability: Column, seed: int, *identity: Column) -> Column:
    """Whether a row is in the sample: the same for equal ``identity`` and ``seed`` in every run."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return chance < probability


def with_tempered_targets(cells: DataFrame, keys: list[str], exponent: float, kept_share: float) -> DataFrame:
    """``cells`` with the tokens to keep of its value in each dimension: ``<key>_target``.

    A value too scarce for its share of the sample is kept whole; the others share what it lacks.
    """
    for key in keys:
        values = (cells.groupBy(key).agg(F.sum("tokens").alias("there"))
                  .withColumn("raised", F.pow("there", F.lit(exponent))))
        scarcest_first = Window.orderBy(F.col("there") / F.col("raised"), key)
        before = F.sum("there").over(scarcest_first.rowsBetween(Window.unboundedPreceding, -1))
        rest = F.sum("raised").over(scarcest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        wanted = F.sum("there").over(Window.partitionBy()) * kept_share
        level = F.max("level").over(Window.partitionBy())
        targets = (values.withColumn("level", (wanted - F.coalesce(before, F.lit(0.0))) / rest)
                   .select(key, F.least("there", F.col("raised") * level).alias(f"{key}_target")))
        cells = cells.join(targets, key)
    return cells


def raked_rates(cells: DataFrame, keys: list[str], kept_share: float) -> DataFrame:
    """``cells`` with ``rate``, at most 1: what part of its ``tokens`` to keep to meet all ``<key>_target``.

    Combinations that would need more than all their tokens are kept whole, and the others are scaled to
    what is then left of the targets.
    """
    cells = _stored(cells.withColumn("weight", F.col("tokens") * kept_share), "weights")
    whole = F.col("weight") >= F.col("tokens")
    for _ in range(0, MOST_SWEEPS, SWEEPS_AT_A_TIME):
        for key in keys * SWEEPS_AT_A_TIME:
            of_value = Window.partitionBy(key)
            target = F.col(f"{key}_target")
            fixed = F.sum(F.when(whole, F.col("tokens")).otherwise(0.0)).over(of_value)
            free = F.sum(F.when(whole, 0.0).otherwise(F.col("weight"))).over(of_value)
            factor = (F.when((free > 0) & (target > fixed), (target - fixed) / free)
                      .when(fixed + free > target, target / (fixed + free)).otherwise(1.0))
            cells = (cells.withColumn("factor", factor)
                     .withColumn("weight", F.least(F.col("weight") * F.col("factor"), F.col("tokens") * MOST_EXCESS))
                     .drop("factor"))
        cells = _stored(cells, "weights")
        off = [cells.groupBy(key).agg((F.sum(F.least("weight", "tokens")) / F.first(f"{key}_target") - 1).alias("off"))
               for key in keys]
        worst = off[0]
        for other in off[1:]:
            worst = worst.union(other)
        if (worst.agg(F.max(F.abs("off"))).first()[0] or 0.0) < TOLERANCE:
            break
    return cells.withColumn("rate", F.least(F.lit(1.0), F.col("weight") / F.col("tokens")))


def _stored(table: DataFrame, label: str) -> DataFrame:
    """Written to the shared folder and read back, so that its size is known and its plan short."""
    path = new_table_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Words of a text as its spaces tell; 0 for a null or empty one."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(F.octet_length(text) > 0, spaces + 1).otherwise(0).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic by form: tables, licence notices, or prose."""
    return (F.when(text.contains(" | "), "table")
            .when(text.contains("icensed under") | text.contains("ights reserved"), "notice")
            .otherwise("prose"))
