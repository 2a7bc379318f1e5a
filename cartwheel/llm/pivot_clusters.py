"""Cluster vectors around centres exactly, with most distances ruled out by a table of pivots.

The distances of all vectors to a few fixed pivots are worked out once and stored with the vectors.  In
each round, how far a centre is from the pivots tells how near it can be to a vector at the most: the
difference of their distances to any pivot.  Only centres that can still be nearest get an exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import new_table_dir

PIVOTS = 12

#: Pivots lie far apart among so many vectors.  The choice affects the speed alone, not the result.
PIVOT_SAMPLE = 2_000

#: Scaled components beyond this count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``rows`` as (vec_id, vector), each component x turned into floor(scale * x).

    Vectors of another length, and those that hold null or non-finite components, are left out.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (F.size(numbers) == dimensions) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    bound = F.lit(float(LARGEST))
    return rows.where(usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(numbers, lambda x: F.floor(F.greatest(F.least(x * scale, bound), -bound))).alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """A row for each row of ``vectors`` (vec_id, vector of integers, all of one length).

    Returns vec_id, cluster (from 0), distance (squared, to the cluster's centre), cluster_inertia and
    inertia (distances summed over the cluster and over all), and centroid_sha256 (of the centre's
    components, joined by commas).

    The first centres are the vectors with the smallest sha256 of ``seed``, a colon and vec_id.  Each of
    ``rounds`` rounds moves every centre to the floor of its vectors' mean; one without vectors stays.  Ties
    go to the smaller number.  Rows that share an id are vectors of their own; those without one come last
    as first centres.  With fewer vectors than ``clusters``, each is a centre; without any, nothing returns.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return _described(spark.createDataFrame([], schema), [], {})
    centres = np.array([row.vector for row in first], dtype=np.int64)

    sample = vectors.limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = far_apart(_matrix(sample["vector"].combine_chunks()), PIVOTS)
    path = new_table_dir(spark, "pivot-distances")
    vectors.mapInArrow(_measure(pivots), "vec_id long, vector array<long>, distances array<double>").write.parquet(path)
    table = spark.read.parquet(path)

    for _ in range(rounds):
        sums = (table.mapInArrow(_sums(centres, pivots), "cluster int, place int, total long, members long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
        for row in sums.collect():  # a row for each cluster and component
            centres[row.cluster, row.place] = row.total // row.members

    assigned_path = new_table_dir(spark, "clusters")
    table.mapInArrow(_assign(centres, pivots), schema).write.parquet(assigned_path)
    assigned = spark.read.parquet(assigned_path)
    inertia = {row.cluster: row.inertia
               for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return _described(assigned, centres.tolist(), inertia)


def _described(assigned: DataFrame, centres: list[list[int]], inertia: dict[int, int]) -> DataFrame:
    """``assigned`` with what is known of each cluster, joined from a row for each cluster."""
    known = [(number, inertia.get(number, 0), sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
             for number, centre in enumerate(centres)]
    table = assigned.sparkSession.createDataFrame(
        known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(table), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each the farthest from those before it."""
    chosen, nearest = [0], squared_distances(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The squared distance of each point to one other, or to its own."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centres(points: np.ndarray, distances: np.ndarray, centres: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centre, its squared distance, and how many distances had to be worked out.

    ``distances`` holds those of the points to the pivots.
    """
    from_pivots = np.sqrt([squared_distances(pivots, centre) for centre in centres])
    least = np.zeros((len(points), len(centres)))
    for pivot in range(len(pivots)):
        np.maximum(least, np.abs(distances[:, pivot, None] - from_pivots[None, :, pivot]), out=least)
    least = np.maximum(least * (1 - 1e-9) - 1e-3, 0) ** 2  # no rounding may rule out a centre
    nearest = least.argmin(axis=1)
    best = squared_distances(points, centres[nearest])
    guessed, worked_out = nearest.copy(), len(points)
    for number, centre in enumerate(centres):
        able = np.flatnonzero((least[:, number] <= best) & (guessed != number))
        exact = squared_distances(points[able], centre)
        better = (exact < best[able]) | ((exact == best[able]) & (number < nearest[able]))
        nearest[able[better]], best[able[better]] = number, exact[better]
        worked_out += len(able)
    return nearest, best, worked_out


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _measure(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch["vector"])
                distances = np.sqrt(np.column_stack([squared_distances(points, pivot) for pivot in pivots]))
                offsets = np.arange(len(points) + 1, dtype=np.int32) * len(pivots)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(distances.ravel()))],
                    names=["vec_id", "vector", "distances"])
    return measure


def _sums(centres: np.ndarray, pivots: np.ndarray):
    """The components' sums of each cluster's vectors in a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch["vector"])
                nearest, _, _ = nearest_centres(points, _matrix(batch["distances"]), centres, pivots)
                for number in range(len(centres)):
                    totals[number] += points[nearest == number].sum(axis=0)
                members += np.bincount(nearest, minlength=len(centres))
        cluster, place = np.nonzero((members > 0)[:, None] & np.ones(centres.shape[1], dtype=bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array(totals[cluster, place]), pa.array(members[cluster])],
            names=["cluster", "place", "total", "members"])
    return add_up


def _assign(centres: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, best, _ = nearest_centres(_matrix(batch["vector"]), _matrix(batch["distances"]),
                                                   centres, pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(best)],
                    names=["vec_id", "cluster", "distance"])
    return assign
