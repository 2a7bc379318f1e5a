"""Ranking operators.

``top_n_per_group`` keeps the filter directly on the ranking column so that Catalyst plans a
partial ``WindowGroupLimit`` before the shuffle: each task forwards at most n rows (n plus
ties for ``rank``) per group, so a group holding a third of the rows costs no more than a small
one.  ``peer_rank`` ranks every row of a group (no limit) without putting the group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.prefix import exclusive_running_totals


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rn", with_ties: bool = False) -> DataFrame:
    """Keep the best ``n`` rows of each group.

    Without ties rows are numbered 1, 2, 3 (``row_number``), so put a tie-breaker in ``order``
    when the pick must be repeatable.  With ties every row whose ``rank`` is at most ``n`` is
    kept, so a tie at the cut may return more than ``n`` rows.  ``name`` is a bigint column.
    """
    fn = F.rank() if with_ties else F.row_number()
    ranked = df.withColumn(name, fn.over(Window.partitionBy(*partition_by).orderBy(*order)))
    return ranked.where(F.col(name) <= n).withColumn(name, F.col(name).cast("bigint"))


def peer_rank(df: DataFrame, keys: Sequence[str], value: str, descending: bool,
              nulls_first: bool, name: str, key_attributes: DataFrame | None = None
              ) -> DataFrame:
    """SQL ``RANK()`` of every row within its key group, ordered by one column.

    The rank is 1 plus the number of rows of the group that sort strictly before the row; equal
    values (and nulls among themselves) share a rank and the next rank skips.  Rows are first
    collapsed to one row per (key, value) with their count, the collapsed rows are scanned with
    the distributed prefix scan, and the ranks are joined back on (key, value).
    ``key_attributes`` works as in ``running_total``: joined (inner) to the collapsed rows.
    """
    col = F.col(value)
    if descending:
        sort = col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    else:
        sort = col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
    peers = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__peers"))
    extra: list[str] = []
    if key_attributes is not None:
        peers = peers.join(key_attributes, list(keys))
        extra = [c for c in key_attributes.columns if c not in keys]
    scanned = exclusive_running_totals(peers, keys, [sort], sums={"__before": F.col("__peers")})
    ranks = scanned.select(*[F.col(k).alias(f"__rk_{k}") for k in keys],
                           F.col(value).alias("__rk_value"), *extra,
                           (F.col("__before") + 1).cast("bigint").alias(name))
    cond = F.col(value).eqNullSafe(F.col("__rk_value"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__rk_{k}"))
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"__rk_{k}" for k in keys], "__rk_value")
