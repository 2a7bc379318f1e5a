"""Search a table of vectors in blocks: every block of queries meets every block of rows once.

Both tables are cut into blocks of bounded size by their ids' hashes, a task searches one block of
rows for one block of queries, and the best of all blocks are merged.  No task holds a whole table,
and a row that is repeated any number of times counts once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Finds, for each query vector, the positions of rows that may be among its best and their scores.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``rows`` as (vec_id, vector of doubles), without those that hold null or non-finite numbers.

    Rows that share an id are one vector: the smallest, compared component by component.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return (rows.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).where(finite)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def search_in_blocks(rows: DataFrame, queries: DataFrame, search: BlockSearch, k: int,
                     score_type: str, row_block: int = 4096, query_block: int = 4096) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id, score.

    ``search(row_ids, rows, query_ids, queries)`` gets blocks ordered by id and returns columns
    query_id, vec_id and score, at least each query's ``k`` best rows of the block, itself excluded.
    Ties go to the smaller vec_id.  Vectors are compared with those of equal length only.
    """
    n_rows = -(-max(rows.count(), 1) // row_block)
    n_queries = -(-max(queries.count(), 1) // query_block)

    def blocks(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (table.withColumn("length", F.size("vector"))
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def one(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found, asked = found.sort_values("vec_id"), asked.sort_values("vec_id")
        return search(found["vec_id"].to_numpy(), np.stack(found["vector"]),
                      asked["vec_id"].to_numpy(), np.stack(asked["vector"]))

    key = ["length", "row_block", "query_block"]
    best = (blocks(rows, "row_block", n_rows, "query_block", n_queries).groupBy(*key)
            .cogroup(blocks(queries, "query_block", n_queries, "row_block", n_rows).groupBy(*key))
            .applyInPandas(one, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def without_spare_copies(vectors: np.ndarray, copies: int) -> np.ndarray:
    """Positions to search: of equal vectors only the first ``copies``.

    Equal vectors score alike and ties go to smaller ids, so in rows ordered by id no later copy
    can be among a query's best ``copies - 1``.
    """
    order = np.lexsort(vectors.T)
    ordered = vectors[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return np.sort(order[np.arange(len(order)) - first < copies])
