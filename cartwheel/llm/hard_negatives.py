"""Mine hard negatives: rows of other labels that score nearly as high as a row of the anchor's own label.

Scores are inner products.  With one more component that makes up for what a vector is shorter than
the longest, a high product with a query is a small distance to it, so the rows can be kept in a cover tree:
every node has a centre and a covering radius, which together tell how high or low the rows below it can
score.  A search visits the most promising leaves first and leaves out nodes that lie outside the range of
scores it looks for.  The rows of a leaf are scored exactly.

The top of the tree is laid out over the whole table: its nodes decide which rows lie together, and which
of them a query has to visit.  A node with many rows is dealt out in blocks; each task grows the rest of
the tree for one block.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import new_table_dir

#: Rows in a block, and queries that visit it at a time, on average.
BLOCK_ROWS = 4096
QUERIES_AT_A_TIME = 4096

#: Queries that go down a tree together.
QUERIES_IN_MEMORY = 512

#: Most nodes in the top of the tree, which are chosen from so many rows.  Both affect the speed alone.
TOP_NODES = 256
TOP_SAMPLE = 4096

#: Children of a node, and rows up to which a node is a leaf.
FAN_OUT = 32
LEAF_ROWS = 128

#: Scaled components beyond this count as this much, so that a hundred times a product fits 64 bits.
LARGEST = 1 << 22

#: Stands for no limit to a score.
UNLIMITED = 1 << 62


def labelled_vectors(rows: DataFrame, id_column: str, vector_column: str, label: str, scale: int) -> DataFrame:
    """``rows`` as (vec_id, label, vector), each component x turned into floor(scale * x).

    Left out are rows without an id or a label and vectors that are null or empty, hold null or non-finite
    components, or differ in length from the longest.  Rows that share an id are one: the smallest by label
    and vector.  ``label`` is an expression of whole numbers.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (F.size(numbers) > 0) & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    bound = F.lit(float(LARGEST))
    whole = F.transform(numbers, lambda x: F.floor(F.greatest(F.least(x * scale, bound), -bound)))
    rows = rows.where(usable)
    longest = rows.agg(F.max(F.size(numbers))).first()[0] or 0
    return (rows.where(F.size(numbers) == longest)
            .select(F.col(id_column).cast("long").alias("vec_id"),
                    F.struct(F.expr(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .where("vec_id IS NOT NULL AND row.label IS NOT NULL")
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80, highest_percent: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a window.

    ``rows`` and ``anchors`` are (vec_id, label, vector of integers), each id once.  An anchor's positives are
    its ``positives`` highest-scoring other rows of its label.  A negative's score is at least
    ``lowest_percent`` and at most ``highest_percent`` of the positive's; none fits a positive below 0.  Fewer
    are returned where there are fewer.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    tree = _top_of_tree(_stored(rows, "labelled-vectors"))
    if tree is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    anything = {"lowest": F.array(F.lit(-UNLIMITED)), "highest": F.array(F.lit(UNLIMITED))}
    anchors = _stored(anchors.select("vec_id", "label", "vector"), "anchors")

    # The node that an anchor lies in gives a first set of positives.  Their lowest score tells which other nodes
    # may hold better ones.
    near = _stored(tree.search(anchors.withColumns(anything), positives, own_label=True, own_node=True), "near-positives")
    enough = (near.groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") >= positives, F.min("score")).alias("floor")))
    further = anchors.join(enough, "vec_id", "left").withColumns(
        anything | {"lowest": F.array(F.coalesce("floor", F.lit(-UNLIMITED)))}).drop("floor")
    far = tree.search(further, positives, own_label=True, own_node=False)
    best = _stored(_best(near.union(far), positives), "positives")

    # The windows of all positives of an anchor are looked up together.
    found = (best.groupBy(F.col("query_id").alias("vec_id"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("found")))
    windows = anchors.join(found, "vec_id").select(
        "vec_id", "label", "vector",
        F.expr(f"transform(found, p -> if(p.score < 0, 1, (p.score * {lowest_percent} + 99) div 100))").alias("lowest"),
        F.expr(f"transform(found, p -> if(p.score < 0, 0, p.score * {highest_percent} div 100))").alias("highest"))
    hard = _best(tree.search(windows, negatives, own_label=False), negatives)
    return (hard.join(best.select("query_id", (F.col("rank") - 1).alias("range"), F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), ["query_id", "range"])
            .select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _stored(table: DataFrame, label: str) -> DataFrame:
    path = new_table_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _top_of_tree(rows: DataFrame) -> TopOfTree | None:
    """Lay out ``rows`` under the nodes of a tree's top."""
    n_rows, longest = rows.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x))).first()
    if not n_rows:
        return None
    sample = _matrix(rows.select("vector").limit(TOP_SAMPLE).toArrow()["vector"].combine_chunks())
    centres = lifted(sample, longest)
    centres = centres[spread(centres, min(TOP_NODES, -(-n_rows // BLOCK_ROWS)))]
    placed = _stored(rows.select("vec_id", "label", "vector").mapInArrow(
        _place_under(centres, longest), "vec_id long, label long, vector array<long>, node int, distance double"), "tree-nodes")
    radii, counts = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    for node in placed.groupBy("node").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():
        radii[node.node], counts[node.node] = node.radius, node.n
    return TopOfTree(placed, centres, radii, -(-counts // BLOCK_ROWS), float(longest))


@dataclass(frozen=True)
class TopOfTree:
    """Rows (vec_id, label, vector, node) and the nodes' centres, covering radii and numbers of blocks."""

    rows: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray
    longest: float

    def search(self, queries: DataFrame, k: int, own_label: bool, own_node: bool | None = None) -> DataFrame:
        """The best ``k`` rows of each block for each range of scores that a query asks for, itself excluded.

        ``queries`` has vec_id, label, vector and the ranges' ends, lowest and highest.  Returns query_id, range
        (from 0), vec_id and score.  ``own_node`` tells whether to visit only the node that a query lies in, or
        only the others; by default, all.
        """
        parts = -(-max(queries.count(), 1) // QUERIES_AT_A_TIME)
        first_block = np.cumsum(self.blocks) - self.blocks
        blocks = F.element_at(F.array(*map(F.lit, self.blocks.tolist())), F.col("node") + 1)
        first = F.element_at(F.array(*map(F.lit, first_block.tolist())), F.col("node") + 1)
        rows = (self.rows.withColumn("block", (first + F.pmod(F.xxhash64("vec_id"), blocks)).cast("int"))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                .select("block", "part", "vec_id", "label", "vector"))
        visits = (queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                  .select("part", "vec_id", "label", "vector", "lowest", "highest")
                  .mapInArrow(_route(self.centres, self.radii, self.blocks, first_block, self.longest, own_node),
                              "part int, vec_id long, label long, vector array<long>, lowest array<long>, "
                              "highest array<long>, block int"))
        return (rows.groupBy("block", "part").cogroup(visits.groupBy("block", "part"))
                .applyInArrow(functools.partial(_search_block, k=k, own_label=own_label),
                              "query_id long, range int, vec_id long, score long"))


def _place_under(centres: np.ndarray, longest: int):
    """Add the nearest node and the distance to its centre."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                node, distance = nearest(lifted(_matrix(batch["vector"]), longest), centres)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(node.astype(np.int32)), pa.array(distance)],
                    names=["vec_id", "label", "vector", "node", "distance"])
    return place


def _route(centres: np.ndarray, radii: np.ndarray, blocks: np.ndarray, first_block: np.ndarray, longest: float,
           own_node: bool | None):
    """Repeat each query for every block of the nodes that may hold scores in its ranges."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"]).astype(float)
            lowest, highest = _ranges(batch["lowest"], UNLIMITED), _ranges(batch["highest"], -UNLIMITED)
            least, most = score_bounds(vectors, centres, radii, longest)
            own, _ = nearest(lifted(vectors, longest), centres)
            queries, targets = [], []
            for node in np.flatnonzero(blocks):
                visitors = may_score(least[:, node], most[:, node], lowest, highest)
                if own_node is not None:
                    visitors &= (own == node) == own_node
                visitors = np.flatnonzero(visitors)
                for block in range(first_block[node], first_block[node] + blocks[node]):
                    queries.append(visitors)
                    targets.append(np.full(len(visitors), block))
            queries, targets = (np.concatenate(x).astype(np.int32) for x in (queries, targets))
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(queries)) for column in batch.columns), pa.array(targets)],
                names=[*batch.schema.names, "block"])
    return route


def _search_block(rows: pa.Table, queries: pa.Table, k: int, own_label: bool) -> pa.Table:
    """The best rows of a block for each query and range, found through the block's own tree."""
    found = [Found.none()]
    ids = np.zeros(0, dtype=np.int64)
    if len(rows) and len(queries):
        rows = rows.sort_by("vec_id")  # equal scores keep the order of ids
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        tree = CoverTree(_matrix(rows["vector"].combine_chunks()))
        for first in range(0, len(queries), QUERIES_IN_MEMORY):
            some = queries.slice(first, QUERIES_IN_MEMORY).combine_chunks()
            query_ids, query_labels = some["vec_id"].to_numpy(), some["label"].to_numpy()

            def allowed(places: np.ndarray, asked: np.ndarray) -> np.ndarray:
                same = labels[places][:, None] == query_labels[asked]
                return (same == own_label) & (ids[places][:, None] != query_ids[asked])

            best = tree.search(_matrix(some["vector"].combine_chunks()), _ranges(some["lowest"], UNLIMITED),
                               _ranges(some["highest"], -UNLIMITED), k, allowed)
            found.append(Found(query_ids[best.query], best.range, best.place, best.score))
    best = Found.of(found)
    return pa.table({"query_id": best.query, "range": best.range.astype(np.int32),
                     "vec_id": ids[best.place], "score": best.score})


def _ranges(ends: pa.ChunkedArray, missing: int) -> np.ndarray:
    """Lists of numbers as a matrix; shorter lists are filled up with ``missing``."""
    lists = ends.to_pylist()
    width = max(map(len, lists))
    return np.array([own + [missing] * (width - len(own)) for own in lists], dtype=np.int64)


@dataclass(frozen=True)
class Found:
    """Rows found for queries, as columns: the query, its range of scores, the row's place and its score."""

    query: np.ndarray
    range: np.ndarray
    place: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls) -> Found:
        return cls(*np.zeros((4, 0), dtype=np.int64))

    @classmethod
    def of(cls, parts: list[Found]) -> Found:
        return cls(*(np.concatenate([getattr(part, name) for part in parts])
                     for name in ("query", "range", "place", "score")))

    def best(self, k: int) -> Found:
        """The ``k`` highest scores of each query and range; ties go to the smaller place."""
        order = np.lexsort((self.place, -self.score, self.range, self.query))
        query, in_range = self.query[order], self.range[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (in_range[1:] != in_range[:-1])
        count = np.arange(len(order))
        order = order[count - np.maximum.accumulate(np.where(new, count, 0)) < k]
        return Found(self.query[order], self.range[order], self.place[order], self.score[order])


class CoverTree:
    """A tree over whole-number vectors that finds those of the highest inner products."""

    def __init__(self, points: np.ndarray):
        self.longest = int(np.einsum("ij,ij->i", points, points).max())
        # Products of floating-point numbers are exact up to 2^53, and much faster.
        self.points = points.astype(float) if self.longest < 1 << 50 else points
        places = lifted(points, self.longest)
        #: For each node its children's centres, radii and numbers, or the rows of a leaf.
        self.nodes: list[tuple[np.ndarray, np.ndarray, list[int]] | np.ndarray] = []
        self._grow(places, np.arange(len(points)), np.inf)

    def _grow(self, places: np.ndarray, rows: np.ndarray, radius: float) -> int:
        number = len(self.nodes)
        self.nodes.append(rows)
        if len(rows) > LEAF_ROWS:
            centres = places[rows[spread(places[rows], FAN_OUT)]]
            child, distance = nearest(places[rows], centres)
            radii = np.array([distance[child == n].max(initial=0) for n in range(len(centres))])
            if radii.max() < radius:  # else more levels would not tell the rows apart
                self.nodes[number] = centres, radii, [
                    self._grow(places, rows[child == n], radii[n]) for n in range(len(centres))]
        return number

    def search(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int,
               allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Found:
        """The best ``k`` allowed rows for each query and each of its ranges of scores.

        All queries go down together, but each visits its most promising leaves first, then four times
        as many, and so on; what it has found by then decides which leaves it still needs.
        ``allowed(places, queries)`` tells which rows count for which queries.
        """
        if self.longest * int(np.einsum("ij,ij->i", queries, queries).max()) < 1 << 104:
            queries = queries.astype(self.points.dtype)
        leaves, least, most = self._leaves(queries, lowest, highest)
        turn = np.argsort(np.argsort(-most, axis=0, kind="stable"), axis=0)  # when a query visits each leaf
        needed, best = lowest.copy(), Found.none()  # needed: the least score that still counts in each range
        start, stop = 0, 1
        while start < len(leaves):
            parts = [best]
            visits = (turn >= start) & (turn < stop) & (most > -np.inf)
            visits[visits] = may_score(least[visits], most[visits], needed[np.nonzero(visits)[1]],
                                       highest[np.nonzero(visits)[1]])
            for leaf, asked in enumerate(visits):
                asked = np.flatnonzero(asked)
                if len(asked):
                    rows = leaves[leaf]
                    scores = self.points[rows] @ queries[asked].T
                    able = (scores >= needed[asked].min(axis=1)) & (scores <= highest[asked].max(axis=1))
                    row, query = np.nonzero(able & allowed(rows, asked))
                    score = scores[row, query].astype(np.int64)
                    row, query = rows[row], asked[query]
                    for number in range(lowest.shape[1]):
                        fits = (score >= needed[query, number]) & (score <= highest[query, number])
                        parts.append(Found(query[fits], np.full(fits.sum(), number), row[fits], score[fits]))
            best = Found.of(parts).best(k)
            full = np.zeros(needed.shape, dtype=np.int64)
            np.add.at(full, (best.query, best.range), 1)
            reached = np.full(needed.shape, UNLIMITED)
            np.minimum.at(reached, (best.query, best.range), best.score)
            needed = np.where(full == k, reached, needed)
            start, stop = stop, 4 * stop
        return best

    def _leaves(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray
                ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The leaves that any query may need, and the bounds of their scores for each query.

        Where a query has no use for a leaf, its highest score is minus infinity.
        """
        everyone = np.arange(len(queries))
        waiting = [(0, everyone, np.full(len(queries), -np.inf), np.full(len(queries), np.inf))]
        leaves, least, most = [], [], []
        while waiting:
            node, asked, low, high = waiting.pop()
            if isinstance(self.nodes[node], tuple):
                centres, radii, children = self.nodes[node]
                lows, highs = score_bounds(queries[asked], centres, radii, self.longest)
                for child, low, high in zip(children, lows.T, highs.T):
                    needs = may_score(low, high, lowest[asked], highest[asked])
                    if needs.any():
                        waiting.append((child, asked[needs], low[needs], high[needs]))
            else:
                leaves.append(self.nodes[node])
                for bounds, own in ((least, low), (most, high)):
                    bounds.append(np.full(len(queries), -np.inf))
                    bounds[-1][asked] = own
        return leaves, np.reshape(least, (-1, len(queries))), np.reshape(most, (-1, len(queries)))


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """The points with one more component, which brings all to the squared length ``longest``."""
    squares = np.einsum("ij,ij->i", points, points)
    return np.column_stack([points, np.sqrt(np.maximum(longest - squares, 0))]).astype(float)


def spread(points: np.ndarray, count: int) -> np.ndarray:
    """Places of up to ``count`` points, each the farthest from those before it."""
    chosen, apart = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < count and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and how far it is."""
    node, best = np.zeros(len(points), dtype=np.int64), np.full(len(points), np.inf)
    for number, centre in enumerate(centres):
        distance = np.linalg.norm(points - centre, axis=1)
        closer = distance < best
        node[closer], best[closer] = number, distance[closer]
    return node, best


def score_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product of each query with rows within ``radii`` of lifted ``centres``."""
    both = np.einsum("ij,ij->i", queries, queries)[:, None] + float(longest)
    distance = np.sqrt(np.maximum(both - 2 * (queries @ centres[:, :-1].T), 0))
    slack = 1 + 1e-9 * both  # no rounding may leave out a row
    return ((both - (distance + radii) ** 2) / 2 - slack,
            (both - np.maximum(distance - radii, 0) ** 2) / 2 + slack)


def may_score(least: np.ndarray, most: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """Which bounds overlap any of the ranges beside them."""
    return ((most[:, None] >= lowest) & (least[:, None] <= highest) & (lowest <= highest)).any(axis=1)


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
