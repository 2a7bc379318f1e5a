"""Exact clustering and hard negatives against plain versions that work out every distance and score.

Vectors are made up for the tests; many are copies of one, so that distances and scores tie.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cartwheel.llm import hard_negatives, pivot_clusters

SIZE = 6


def made_up_vectors(count: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    rows = draw.standard_normal((count, SIZE)) + 3 * draw.integers(0, 4, (count, 1))
    rows[50:150] = rows[50]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    rows = [(n, [float(x) for x in row], n % 3) for n, row in enumerate(made_up_vectors(700, 1))]
    odd = [(1000, None, 1), (1001, [None] * SIZE, 1), (1002, [float("nan")] * SIZE, 1), (1003, [], 1),
           (1004, [1.0], 1), (1005, [float("inf")] * SIZE, 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def plain_clusters(points: np.ndarray, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(points)), key=lambda n: hashlib.sha256(f"3:{n}".encode()).hexdigest())
    centres = points[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for number in set(nearest.tolist()) if left else ():
            centres[number] = points[nearest == number].sum(axis=0) // (nearest == number).sum()
    return nearest, distances.min(axis=1), centres


def test_clusters_equal_plain_ones(table):
    vectors = pivot_clusters.integer_vectors(table, "vec_id", "embedding", SIZE, 16)
    got = pivot_clusters.cluster_vectors(vectors.withColumn("cluster", vectors.vec_id), clusters=5, rounds=4, seed=3)
    nearest, distances, centres = plain_clusters(np.floor(16 * made_up_vectors(700, 1)).astype(int), 5, 4)
    names = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    assert sorted(map(tuple, got.collect())) == [
        (n, own, distance, distances[nearest == own].sum(), distances.sum(), names[own])
        for n, (own, distance) in enumerate(zip(nearest.tolist(), distances.tolist()))]


def test_few_or_no_vectors_and_repeated_ids(spark, table):
    vectors = pivot_clusters.integer_vectors(table, "vec_id", "embedding", SIZE, 16)
    few = vectors.where("vec_id < 3")
    assert pivot_clusters.cluster_vectors(few).select("cluster").distinct().count() == 3
    assert pivot_clusters.cluster_vectors(few.union(few), clusters=2).count() == 6
    assert pivot_clusters.cluster_vectors(vectors.limit(0)).collect() == []


def test_pivots_spare_distances():
    points = np.floor(16 * made_up_vectors(700, 2)).astype(np.int64)
    pivots, centres = pivot_clusters.far_apart(points, 6), points[[0, 1, 2, 3, 200, 300, 400, 500]]
    distances = np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2))
    nearest, best, worked_out = pivot_clusters.nearest_centres(points, distances, centres, pivots)
    exact = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (nearest == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()
    assert worked_out < exact.size * 0.7


def plain_negatives(points: np.ndarray, labels: np.ndarray, anchors: range) -> list[tuple[int, ...]]:
    found = []
    for anchor in anchors:
        scores = points @ points[anchor]
        order = np.lexsort((np.arange(len(points)), -scores))
        others = order[labels[order] != labels[anchor]]
        for positive in [n for n in order if labels[n] == labels[anchor] and n != anchor][:5]:
            fits = (80 * scores[positive] <= 100 * scores[others]) & (scores[others] <= scores[positive])
            found.extend((anchor, int(positive), rank, int(n), int(scores[positive]), int(scores[n]))
                         for rank, n in enumerate(others[fits][:5], 1))
    return found


@pytest.mark.parametrize("block_rows, queries", [(4096, 4096), (100, 10)])
def test_negatives_equal_plain_ones(table, monkeypatch, block_rows, queries):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "QUERIES_AT_A_TIME", queries)
    rows = hard_negatives.labelled_vectors(table, "vec_id", "embedding", "label", 16)
    got = hard_negatives.hard_negatives(rows, rows.where("vec_id % 20 = 0"))
    points = np.floor(16 * made_up_vectors(700, 1)).astype(int)
    assert sorted(map(tuple, got.collect())) == sorted(plain_negatives(points, np.arange(700) % 3, range(0, 700, 20)))


def test_negatives_of_few_rows(table):
    rows = hard_negatives.labelled_vectors(table, "vec_id", "embedding", "if(vec_id = 5, null, label)", 16)
    assert rows.where("vec_id = 5 OR vec_id >= 1000").count() == 0
    assert hard_negatives.hard_negatives(rows.limit(0), rows.limit(0)).collect() == []
    assert hard_negatives.hard_negatives(rows.where("vec_id = 1"), rows.where("vec_id = 1")).collect() == []


def test_tree_leaves_out_nodes():
    draw = np.random.default_rng(3)
    points = 10 * draw.standard_normal((4000, SIZE)) + 400 * draw.standard_normal((40, SIZE)).repeat(100, axis=0)
    points = np.floor(points).astype(np.int64)
    tree = hard_negatives.CoverTree(points)
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            scored.append(np.size(key))
            return np.asarray(self)[key]

    tree.points = tree.points.view(Watched)
    ends = np.full((1, 1), hard_negatives.UNLIMITED)
    found = tree.search(points[7:8], -ends, ends, 5, lambda places, queries: np.ones((len(places), 1), dtype=bool))
    assert found.score.tolist() == sorted((points @ points[7]).tolist(), reverse=True)[:5]
    assert sum(scored) < len(points) / 2
