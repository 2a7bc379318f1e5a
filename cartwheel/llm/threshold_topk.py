"""Exact best inner products by the threshold algorithm over sorted lists, one for each dimension.

All lists are read downwards together, from the top where the query's component is positive and
from the bottom where it is negative.  Each vector met is scored in full.  No vector still unseen can
score more than the values last read, weighted by the query, add up to; once that bound is below
the kth best score found, the result is complete.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vector_blocks import search_in_blocks, usable_vectors, without_spare_copies

#: Entries first read from each list; later steps read twice as many as the one before.
FIRST_STEP = 32


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """Usable vectors with each component x turned into floor(scale * x)."""
    vectors = usable_vectors(rows, id_column, vector_column)
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def exact_top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` rows, other than itself, of the largest integer inner product.

    Both tables have columns vec_id and vector (array of long).  Returns query_id, rank (from 1),
    vec_id and score; all rows if there are fewer than ``k``; ties go to the smaller vec_id.
    """
    return search_in_blocks(rows, queries, functools.partial(_search, k=k), k, "long")


def _search(row_ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int) -> pd.DataFrame:
    kept = without_spare_copies(rows, k + 1)
    row_ids, rows = row_ids[kept], rows[kept]
    lists = np.argsort(-rows, axis=0, kind="stable")
    found = []
    for query_id, query in zip(query_ids, queries):
        best, scores = threshold_search(rows, lists, query, k, np.flatnonzero(row_ids == query_id))
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[best], "score": scores}))
    return pd.concat(found)


def threshold_search(rows: np.ndarray, lists: np.ndarray, query: np.ndarray, k: int,
                     excluded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the query's best ``k`` rows, best first, ties in order of position.

    ``lists[:, d]`` has the rows' positions by falling component d.
    """
    dimensions = np.flatnonzero(query)
    weights = query[dimensions]
    seen = np.zeros(len(rows), dtype=bool)
    seen[excluded] = True
    best = np.empty(0, dtype=np.int64)
    scores = np.empty(0, dtype=np.int64)
    depth, step = 0, FIRST_STEP
    while depth < len(rows):
        end = min(depth + step, len(rows)) if len(dimensions) else len(rows)
        down, up = dimensions[weights > 0], dimensions[weights < 0]
        met = np.zeros(len(rows), dtype=bool)
        met[lists[depth:end, down]] = True
        met[lists[len(rows) - end:len(rows) - depth, up]] = True
        new = np.flatnonzero(met & ~seen if len(dimensions) else ~seen)
        seen[new] = True
        best = np.concatenate([best, new])
        scores = np.concatenate([scores, rows[new] @ query])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        last = np.concatenate([rows[lists[end - 1, down], down], rows[lists[len(rows) - end, up], up]])
        bound = last @ np.concatenate([query[down], query[up]])
        if len(best) == k and bound < scores[-1]:
            break
        depth, step = end, 2 * step
    return best, scores
