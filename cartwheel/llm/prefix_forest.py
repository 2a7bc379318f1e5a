"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of hash bits, the signs of its products with random
directions, and keeps the strings sorted; vectors that share a prefix lie side by side.  A query
descends in each tree to the longest prefix that it shares with any vector, then ascends in all trees
together, one bit at a time, until the ranges hold enough candidates.  These are scored exactly.
The prefix length thus adapts to how crowded the query's surroundings are.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vector_blocks import search_in_blocks, usable_vectors, without_spare_copies

TREES = 12
BITS = 32

#: Candidates to gather from all trees for one query, as a share of a block's vectors.
CANDIDATE_SHARE = 2.0


def nonzero_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors with at least one component other than zero."""
    return usable_vectors(rows, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))


def nearest(rows: DataFrame, queries: DataFrame, k: int, trees: int = TREES,
            candidate_share: float = CANDIDATE_SHARE, seed: int = 7) -> DataFrame:
    """For each query ``k`` rows, other than itself, of about the largest inner product.

    Both tables have columns vec_id and vector (array of double).  Returns query_id, rank (from 1),
    vec_id and score, the exact product; all rows if there are at most ``k``; ties go to the smaller
    vec_id.  Every row is indexed.  More trees or candidates raise the recall.
    """
    search = functools.partial(_search, k=k, trees=trees, share=candidate_share, seed=seed)
    return search_in_blocks(rows, queries, search, k, "double")


def _search(row_ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            k: int, trees: int, share: float, seed: int) -> pd.DataFrame:
    kept = without_spare_copies(rows, k + 1)
    row_ids, rows = row_ids[kept], rows[kept]
    # Inner products order vectors as angles do once all have the same length, so the rows get one
    # more component that makes up for what they are shorter than the longest.
    squares = np.einsum("ij,ij->i", rows, rows)
    lifted = np.column_stack([rows, np.sqrt(np.maximum(squares.max() - squares, 0))])
    planes = np.random.default_rng(seed).standard_normal((lifted.shape[1], trees * BITS))
    row_codes = hash_strings(lifted @ planes, trees)
    query_codes = hash_strings(queries @ planes[:-1], trees)
    order = np.argsort(row_codes, axis=0, kind="stable")
    low, high = ascend(np.take_along_axis(row_codes, order, axis=0), query_codes,
                       max(share * len(rows), trees * (k + 1)))  # a row may count once in each tree
    found = []
    for number, (query_id, query) in enumerate(zip(query_ids, queries)):
        candidates = np.zeros(len(rows), dtype=bool)
        for tree in range(trees):
            candidates[order[low[number, tree]:high[number, tree], tree]] = True
        candidates &= row_ids != query_id
        positions = np.flatnonzero(candidates)
        scores = np.einsum("ij,j->i", rows[positions], query)
        best = np.lexsort((row_ids[positions], -scores))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[positions[best]],
                                   "score": scores[best]}))
    return pd.concat(found)


def hash_strings(products: np.ndarray, trees: int) -> np.ndarray:
    """The signs of each tree's products as one integer, the first bit highest."""
    bits = (products > 0).reshape(len(products), trees, BITS)
    return bits @ (np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def ascend(codes: np.ndarray, query_codes: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
    """Each query's range in each tree, at the longest common prefix length that gives enough.

    ``codes`` holds the sorted hash strings, a column for each tree.  A range may be empty where a tree
    has no match of that length; the length is the same in all trees.
    """
    low = np.zeros(query_codes.shape, dtype=np.int64)
    high = np.full(query_codes.shape, len(codes), dtype=np.int64)
    waiting = np.arange(len(query_codes))
    for rest in range(BITS):  # bits left out of the prefix
        first = query_codes[waiting] >> rest << rest
        starts, ends = np.empty_like(first), np.empty_like(first)
        for tree in range(codes.shape[1]):
            starts[:, tree] = np.searchsorted(codes[:, tree], first[:, tree], "left")
            ends[:, tree] = np.searchsorted(codes[:, tree], first[:, tree] + (1 << rest), "left")
        enough = (ends - starts).sum(axis=1) >= wanted
        low[waiting[enough]], high[waiting[enough]] = starts[enough], ends[enough]
        waiting = waiting[~enough]
        if not len(waiting):
            break
    return low, high
