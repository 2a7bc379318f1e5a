"""Pack tokenised documents into training sequences of a fixed capacity, wasting little room.

Which documents share a sequence depends on their lengths alone, so the plan is made from the
histogram of lengths, which has as many entries as the capacity however large the corpus is:

1. enumerate the patterns of up to three lengths that fill a sequence exactly;
2. fit how often each pattern repeats to the histogram by non-negative least squares;
3. round the counts down, and pack what is left by best fit, again on counts of lengths.

Documents then take the places of their length in the order of their rank.  A document's rank is
its position within the task that encoded it plus the number of such lengths in earlier tasks, so
no task ever sorts or holds all documents of one length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tokens import piece_encoder
from cartwheel.session import new_table_dir

#: Rounds of coordinate descent; the residual is packed by best fit, so the fit may stop early.
FIT_ROUNDS = 40

#: What the shortest lengths weigh in the fit, against 1 for those that fill a sequence.
LEAST_WEIGHT = 0.0001


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Place every token of ``documents`` (doc_id, text) in sequences of at most ``capacity``.

    Each text is encoded whole and closed with ``end_id``.  Only documents longer than a sequence
    are cut: into pieces of the full capacity, after a first one that takes the remainder.

    Returns a row for each piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids (binary: little-endian unsigned 32-bit), sequence_id and offset.  The pieces
    of a sequence lie side by side from offset 0.  A null or empty text is the end token alone;
    repeated rows and null ids are documents of their own; other columns are ignored.
    """
    spark = documents.sparkSession
    path = new_table_dir(spark, "packing-pieces")
    schema = ("doc_id long, piece int, start long, length int, ids binary, task int, nth long")
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(_cutter(tokenizer, capacity, end_id), schema)
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("task", "length").count()
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row.length] = row.n
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
             .groupBy("task")
             .agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")))
    ranks_path = new_table_dir(spark, "packing-ranks")
    ranks.coalesce(1).write.parquet(ranks_path)  # one row for each task; its size is known when read

    placed = (pieces.join(spark.read.parquet(ranks_path), "task")
              .withColumn("rank", F.col("nth") + F.col("before")[F.col("length")])
              .drop("task", "nth", "before"))
    return placed.mapInArrow(_placer(sequence_runs(plan_sequences(histogram, capacity))),
                             "doc_id long, piece int, start long, length int, ids binary, "
                             "sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id, ids (binary) and where each piece ends."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id",
                    F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p.ids)).alias("ids"),
                    F.transform("parts", lambda p: p.offset + p.length).alias("ends")))


def _cutter(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = piece_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for some, ids, ends in encoder.encode_slices(batch["text"], end_id):
                raw, rows = ids.astype("<u4", copy=False).tobytes(), []
                for doc_id, begin, end in zip(batch["doc_id"][some].to_pylist(), ends.tolist(), ends[1:].tolist()):
                    total = end - begin
                    stop = total - (total - 1) // capacity * capacity
                    start = piece = 0
                    while start < total:
                        length = stop - start
                        rows.append((doc_id, piece, start, length,
                                     raw[4 * (begin + start):4 * (begin + stop)], task, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(),
                                      pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids", "task", "nth"])
    return cut


def plan_sequences(histogram: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """How many sequences to fill with each combination of lengths, to use every document once.

    ``histogram[n]`` counts the documents of n tokens; lengths run from 1 to ``capacity``.
    """
    left = histogram.astype(np.int64).copy()
    plan: Counter[tuple[int, ...]] = Counter()
    patterns = full_patterns(np.flatnonzero(left), capacity)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-9).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable"):
        if not repeats[index]:
            break
        lengths = Counter(int(n) for n in patterns[index] if n)
        times = min(int(repeats[index]), *(int(left[n]) // k for n, k in lengths.items()))
        if times > 0:
            plan[tuple(sorted(lengths.elements(), reverse=True))] += times
            for n, k in lengths.items():
                left[n] -= k * times
    for lengths, times in best_fit(left, capacity):
        plan[lengths] += times
    return dict(plan)


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with one, two or three of the lengths, padded with zeros."""
    lengths = np.concatenate([[0], present])
    exists = np.zeros(capacity + 1, dtype=bool)
    exists[lengths] = True
    small, middle = np.meshgrid(lengths, lengths, indexing="ij")
    large = capacity - small - middle
    fits = (small <= middle) & (middle <= large) & exists[np.maximum(large, 0)]
    return np.stack([small[fits], middle[fits], large[fits]], axis=1).astype(np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest, in least squares, to the histogram.

    Long lengths weigh more, so that what is left over is short and fills gaps easily.
    Coordinate descent: each round changes, all at once, the patterns that gain most among those
    they share a length with, so no two of them touch the same entry of the histogram.
    """
    repeats = np.zeros(len(patterns))
    if not len(patterns):
        return repeats
    rest = histogram.astype(float)
    rest[0] = 0.0
    used = patterns > 0
    same = (patterns[:, :, None] == patterns[:, None, :]) & used[:, :, None] & used[:, None, :]
    weights = (np.arange(len(rest)) / (len(rest) - 1)) ** 2 + LEAST_WEIGHT
    # Of the pattern's column: its counts squared, with their weights.
    squares = (same * weights[patterns][:, :, None]).sum(axis=(1, 2))
    for _ in range(FIT_ROUNDS):
        step = np.maximum(((weights * rest)[patterns] * used).sum(axis=1) / squares, -repeats)
        gain = step * step * squares
        able = np.flatnonzero(np.abs(step) > 0.3)
        if not len(able):
            break
        able = able[np.argsort(gain[able], kind="stable")]
        place = np.arange(len(able))
        best = np.zeros(len(rest), dtype=np.int64)
        best[patterns[able].ravel()] = np.repeat(place, 3)  # the last, so largest, gain stays
        chosen = able[((best[patterns[able]] == place[:, None]) | ~used[able]).all(axis=1)]
        repeats[chosen] += step[chosen]
        np.subtract.at(rest, patterns[chosen], np.where(used[chosen], step[chosen, None], 0.0))
    return repeats


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal lengths move together, so work follows the lengths."""
    open_by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        count, room = int(left[length]), length
        while count and room <= capacity:
            if not open_by_room[room]:
                room += 1
                continue
            lengths, bins = open_by_room[room].pop()
            taken = min(count, bins)
            if bins > taken:
                open_by_room[room].append((lengths, bins - taken))
            open_by_room[room - length].append((lengths + (length,), taken))
            count -= taken
            room = max(length, min(room, room - length))
        each = capacity // length
        for times, bins in ((each, count // each), (count % each, 1)):
            if times and bins:
                open_by_room[capacity - times * length].append(((length,) * times, bins))
    return [group for groups in open_by_room for group in groups]


def sequence_runs(plan: dict[tuple[int, ...], int]) -> np.ndarray:
    """Where the documents of each length go, as runs of consecutive ranks.

    Rows are (length, first rank, first sequence, offset), ordered by length and rank.
    """
    runs, taken, sequence = [], Counter(), 0
    for lengths, times in plan.items():
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def _placer(runs: np.ndarray):
    lengths, first_rank, first_sequence, offsets = runs.T
    span = np.int64(1) << 42  # more documents than this of one length would not fit the keys
    keys = lengths * span + first_rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rank = batch["rank"].to_numpy(zero_copy_only=False)
                run = np.searchsorted(keys, batch["length"].to_numpy() * span + rank, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["doc_id", "piece", "start", "length", "ids"]).columns,
                     pa.array(first_sequence[run] + rank - first_rank[run]),
                     pa.array(offsets[run])],
                    names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
    return place
