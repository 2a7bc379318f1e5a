"""Distributed prefix scans: running totals and dense numbering without a single-task window.

``Window.partitionBy(key).orderBy(...)`` sends each key to one task, and a window without
``partitionBy`` sends the whole table to one task.  A hot key (one customer owning a tenth of
all order lines) or a global numbering would then run in a single task.  The scan here splits
the ordered data into range partitions instead:

1. ``repartitionByRange`` on (keys, order) cuts the global order into contiguous slices of
   similar size; a hot key spans several slices.  The slice id is saved with a reliable
   checkpoint so that recomputation after a lost executor sees the same slices.
2. Inside each slice a window over (slice, key) computes local running totals.
3. One summary row per slice (first key, last key and their totals) is collected: the driver
   receives exactly as many rows as there are slices, a bound fixed by the caller, not by data.
4. Each slice's carry-in, the totals of its first key in earlier slices, is joined back through
   a broadcast of that bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import default_partitions, shared_dir

_SLICE = "__slice"


def _null_smallest(value):
    """A sort key that puts None before any value, within structs too, as Spark does."""
    inner = tuple(map(_null_smallest, value)) if isinstance(value, tuple) else value
    return (value is not None, inner) if value is not None else (False,)


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int
            ) -> DataFrame:
    shared_dir(df.sparkSession)  # make sure the checkpoint folder is known
    ranged = (df.repartitionByRange(partitions, *[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn(_SLICE, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def exclusive_running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                             sums: dict[str, Column] | None = None,
                             maxes: dict[str, Column] | None = None,
                             partitions: int | None = None) -> DataFrame:
    """Add, for every row, aggregates over the rows of its key group that come strictly before it.

    ``order`` must be a total order inside each key group (add a unique tie-breaker), so that
    "before" is well defined.  ``sums`` maps output names to expressions summed over earlier
    rows (0 when there are none); ``maxes`` to expressions maximised (null when none).  With
    no ``keys`` the whole table is one group, which gives a global running total.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    spark = df.sparkSession
    n = partitions or default_partitions(spark)
    keys = list(keys)
    values = {f"__s_{k}": e for k, e in sums.items()} | {f"__m_{k}": e for k, e in maxes.items()}
    base = df.select("*", *[e.alias(name) for name, e in values.items()])
    ranged = _ranged(base, keys, order, n)

    window = (Window.partitionBy(_SLICE, *keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "*",
        *[F.sum(F.col(f"__s_{k}")).over(window).alias(f"__ls_{k}") for k in sums],
        *[F.max(F.col(f"__m_{k}")).over(window).alias(f"__lm_{k}") for k in maxes])

    # One row per slice and key with the key's totals inside the slice.
    per_key = ranged.groupBy(_SLICE, *keys).agg(
        *[F.sum(F.col(f"__s_{k}")).alias(f"__s_{k}") for k in sums],
        *[F.max(F.col(f"__m_{k}")).alias(f"__m_{k}") for k in maxes])
    agg_cols = [f"__s_{k}" for k in sums] + [f"__m_{k}" for k in maxes]
    if keys:
        edge_struct = F.struct(*[F.col(k) for k in keys], *[F.col(c) for c in agg_cols])
        edges = per_key.groupBy(_SLICE).agg(F.min(edge_struct).alias("first"),
                                            F.max(edge_struct).alias("last"))
    else:
        edges = per_key.select(_SLICE, F.struct(*[F.col(c) for c in agg_cols]).alias("first"),
                               F.struct(*[F.col(c) for c in agg_cols]).alias("last"))
    # Bounded by the number of range slices, not by the data.
    summary = sorted(edges.collect(), key=lambda r: r[_SLICE])

    carry_rows = []
    current_key, acc = None, None

    def combine(a, b):
        if a is None:
            return list(b)
        out = []
        for i, c in enumerate(agg_cols):
            x, y = a[i], b[i]
            if c.startswith("__s_"):
                out.append(y if x is None else x if y is None else x + y)
            else:
                out.append(y if x is None else x if y is None else max(x, y, key=_null_smallest))
        return out

    for row in summary:
        first, last = row["first"], row["last"]
        fkey = tuple(first[k] for k in keys)
        lkey = tuple(last[k] for k in keys)
        carry = acc if (acc is not None and current_key == fkey) else None
        carry_rows.append((row[_SLICE], *fkey, *(carry if carry else [None] * len(agg_cols))))
        if fkey == lkey:
            acc = combine(carry, [first[c] for c in agg_cols])
        else:
            acc = [last[c] for c in agg_cols]
        current_key = lkey

    field_types = {f.name: f.dataType for f in per_key.schema.fields}
    carry_schema = T.StructType(
        [T.StructField(_SLICE, T.IntegerType())]
        + [T.StructField(f"__ck_{k}", field_types[k]) for k in keys]
        + [T.StructField(f"__c{c[2:]}", field_types[c]) for c in agg_cols])
    carry_df = spark.createDataFrame(carry_rows, carry_schema)

    joined = local.join(F.broadcast(carry_df), _SLICE, "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__ck_{k}"))
    out = []
    for k in sums:
        carry = F.when(same_key, F.col(f"__cs_{k}"))
        out.append((F.coalesce(F.col(f"__ls_{k}"), F.lit(0))
                    + F.coalesce(carry, F.lit(0))).alias(k))
    for k in maxes:
        carry = F.when(same_key, F.col(f"__cm_{k}"))
        out.append(F.greatest(F.col(f"__lm_{k}"), carry).alias(k))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq",
                   keys: Sequence[str] = (), partitions: int | None = None, start: int = 1
                   ) -> DataFrame:
    """Number rows start, start+1, ... in ``order`` (a total order), globally or per key group.

    Equivalent to ``row_number()`` over that order (plus ``start - 1``), but no group or
    table goes to one task.  With ``start`` set past the largest existing key it assigns
    new serial keys.
    """
    numbered = exclusive_running_totals(df, keys, order, sums={"__before": F.lit(1)},
                                        partitions=partitions)
    return numbered.withColumn(name, (F.col("__before") + start).cast("bigint")).drop("__before")


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str,
                  ascending: bool = True, nulls_last: bool = True,
                  key_attributes: DataFrame | None = None) -> DataFrame:
    """SQL ``SUM(value) OVER (PARTITION BY keys ORDER BY order)``, the default range frame.

    Every row gets the sum of ``value`` over the rows of its group that sort before it or tie
    with it; null values add nothing, and the total is null until a non-null value has been
    added.  Rows are collapsed to one row per (keys, order value) first, the collapsed rows
    are scanned with ``exclusive_running_totals`` (a hot group spans several range slices),
    and the totals join back on (keys, order value), null-safe.

    ``key_attributes``, a DataFrame with the ``keys`` columns and more, is joined (inner) to
    the collapsed rows, so its columns reach every output row without joining every row, and
    only groups present in it are kept.
    """
    col = F.col(order)
    if ascending:
        sort = col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
    else:
        sort = col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
    keys = list(keys)
    peers = df.groupBy(*keys, order).agg(F.sum(value).alias("__sum"),
                                         F.count(value).alias("__terms"))
    extra: list[str] = []
    if key_attributes is not None:
        peers = peers.join(key_attributes, keys)
        extra = [c for c in key_attributes.columns if c not in keys]
    scanned = exclusive_running_totals(
        peers, keys, [sort], sums={"__sum_before": F.coalesce(F.col("__sum"), F.lit(0)),
                                   "__terms_before": F.col("__terms")})
    total = F.when(F.col("__terms_before") + F.col("__terms") > 0,
                   F.col("__sum_before") + F.coalesce(F.col("__sum"), F.lit(0)))
    totals = scanned.select(*[F.col(k).alias(f"__rt_{k}") for k in keys],
                            F.col(order).alias("__rt_order"), *extra, total.alias(name))
    cond = F.col(order).eqNullSafe(F.col("__rt_order"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__rt_{k}"))
    joined = df.join(totals, cond, "inner")
    return joined.drop(*[f"__rt_{k}" for k in keys], "__rt_order")
