"""Group documents whose texts are nearly the same, by DartMinHash signatures and a banded join.

A document is the set of its distinct word shingles, each of weight 1.  Every shingle has an endless series of darts,
fixed by its hash, that fall on a board of weight by time; a document owns those that fall within its
shingles' weights.  For each coordinate of the signature the earliest dart counts.  Two documents
agree in a coordinate with the probability of their similarity.  As only darts up to the
time by which every coordinate has one are thrown, a signature costs about as much as reading the
document, however long the signature is.

Documents that agree in all coordinates of a band meet in a bucket.  There each is first compared with
the bucket's smallest and largest member alone, on the exact shingles, so that a bucket full of copies
costs no more than its rows.  Linked documents form a class.

Buckets whose members are then still in different classes hold pairs that are not settled.  Of two
similar texts, the rarest shingles can't all be missing in the other.  So only members of different
classes that share one of their rarest shingles are compared, which leaves out no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import component_labels
from cartwheel.llm.words import mix, shingle_hashes, word_hashes
from cartwheel.session import new_table_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Bands and coordinates in each: two documents of similarity 0.8 miss each other in all bands with
#: a probability of 5 in 100,000.
BANDS = 25
BAND_SIZE = 5

TEXTS_AT_A_TIME = 400

#: How rare a shingle is, is told from counts in so many slots, which only affects how many pairs are
#: compared, not which are found.
RARITY_SLOTS = 1 << 20


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY,
                           shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """A row for each row of ``documents`` (doc_id, text): doc_id and class_id.

    Two documents are linked if they share at least ``similarity`` of all their distinct shingles; case,
    punctuation and spacing don't count.  A class holds all that are linked directly or through others;
    class_id is its smallest doc_id.  Texts of fewer words than a shingle are linked if their words are
    the same.  A text without words, or null, is in a class of its own.  Rows that share a doc_id
    are each classed by their own text.  A null doc_id has the class null.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = texts.where("doc_id IS NOT NULL")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        classes = _classes(named, similarity, shingle_words)
    else:  # rows take the place of ids, and their classes are named after the ids
        rows = _stored(named.select(F.monotonically_increasing_id().alias("row"), "*"), "numbered-texts")
        found = _classes(rows.select(F.col("row").alias("doc_id"), "text"), similarity, shingle_words)
        members = rows.select("row", "doc_id").join(found.select(F.col("doc_id").alias("row"), "class_id"), "row")
        names = members.groupBy("class_id").agg(F.min("doc_id").alias("name"))
        classes = members.join(names, "class_id").select("doc_id", F.col("name").alias("class_id"))
    unnamed = texts.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return classes.union(unnamed)


def _classes(texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The class_id of each doc_id, where none is null or repeated."""
    spark = texts.sparkSession
    path = new_table_dir(spark, "signatures")
    (texts.mapInArrow(_signer(shingle_words), "doc_id long, words_a long, words_b long, bands array<long>")
     .write.parquet(path))
    signed = spark.read.parquet(path)

    # Texts with the same words are one from here on, under the smallest id.
    same = ["words_a", "words_b"]
    groups_path = new_table_dir(spark, "same-words")
    (signed.where(F.size("bands") > 0).groupBy(*same)
     .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")).write.parquet(groups_path))
    groups = spark.read.parquet(groups_path)

    members = groups.select("first_id", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
               .where("low < high"))
    pairs = (members.join(buckets, "bucket")
             .select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("first_id").alias("b")),
                                       F.struct(F.col("first_id").alias("a"), F.col("high").alias("b"))))
                     .alias("pair"))
             .select("pair.*").where("a < b").distinct())
    labels = component_labels(similar_pairs(pairs, texts, similarity, shingle_words))

    # Written, so that Spark knows how few they are before it joins them with the texts.
    further = _stored(pairs_between_classes(groups, labels, texts, similarity, shingle_words), "further-pairs")
    links = _stored(similar_pairs(further, texts, similarity, shingle_words), "further-links")
    if not links.isEmpty():
        labels = component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(links))

    firsts = (signed.join(groups.select(*same, "first_id"), same, "left")
              .select("doc_id", F.coalesce("first_id", "doc_id").alias("node")))
    return (firsts.join(labels, "node", "left")
            .select("doc_id", F.coalesce("label", "node").alias("class_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates: that of the smallest doc_id.

    Rows with a null doc_id all stay.
    """
    kept = near_duplicate_classes(documents).where("doc_id = class_id").select("doc_id").distinct()
    single = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(documents.where("doc_id IS NULL"))


def pairs_between_classes(groups: DataFrame, labels: DataFrame, texts: DataFrame, similarity: float,
                          shingle_words: int) -> DataFrame:
    """Pairs (a, b) of different classes that may be similar, among members of buckets with several classes.

    ``groups`` has first_id and bands; ``labels`` the class of each node that has links.  No pair that
    shares a bucket and at least ``similarity`` of its shingles is left out.
    """
    members = (groups.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("first_id", F.coalesce("label", "first_id").alias("label"), F.explode("bands").alias("bucket")))
    mixed = (members.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least < most").select("bucket"))
    unsettled = _stored(members.join(mixed, "bucket").select("first_id", "label").distinct(), "unsettled")
    unsettled_texts = _stored(texts.join(unsettled.withColumnRenamed("first_id", "doc_id"), "doc_id"),
                              "unsettled-texts")
    rarity = _shingle_counts(unsettled_texts, shingle_words)
    rarest = _stored(unsettled_texts.mapInArrow(
        _rarest_shingles(rarity, similarity, shingle_words),
        "doc_id long, label long, size int, place int, shingle long"), "rarest-shingles")

    # A shingle's commonest class is only joined with the others, so that a large class costs no more
    # than its rows.
    commonest = (rarest.groupBy("shingle", "label").count().groupBy("shingle")
                 .agg(F.max(F.struct("count", "label")).alias("top"), F.count("*").alias("classes"))
                 .where("classes > 1").select("shingle", F.col("top.label").alias("main")))
    shared = _stored(rarest.join(commonest, "shingle"), "shared-shingles")
    # From the first shingle on that both share, both must have enough left.
    enough = (F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
              >= F.expr("x.size + y.size") * (similarity / (1 + similarity)) - 1e-6)
    return (shared.where("label <> main").alias("x")
            .join(shared.alias("y"), F.expr("x.shingle = y.shingle AND x.label <> y.label "
                                            "AND (y.label = y.main OR x.doc_id < y.doc_id)") & enough)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct())


def _shingle_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How often shingles of each slot occur in ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)["text"].to_pylist()
                shingles, _ = distinct_shingles(*shingle_hashes(*word_hashes(some), shingle_words))
                times += np.bincount(_slots(shingles), minlength=RARITY_SLOTS)
        slots = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times[slots])], names=["slot", "times"])

    counted = (texts.select("text").mapInArrow(count, "slot long, times long")
               .groupBy("slot").agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros(RARITY_SLOTS, dtype=np.int64)
    counts[counted["slot"].to_numpy()] = counted["times"].to_numpy()
    return counts


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(RARITY_SLOTS)).astype(np.int64)


def _rarest_shingles(rarity: np.ndarray, similarity: float, shingle_words: int):
    """For each text its rarest shingles, of which any similar text has at least one among its own.

    ``place`` is a shingle's place among all ``size`` shingles of the text, from the rarest on.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)
                shingles, sizes = distinct_shingles(
                    *shingle_hashes(*word_hashes(some["text"].to_pylist()), shingle_words))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                shingles = shingles[np.lexsort((shingles, rarity[_slots(shingles)], owner))]
                place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                kept = place <= (sizes * (1 - similarity) + 1e-6)[owner]
                owner = owner[kept]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(pa.array(owner)), some["label"].take(pa.array(owner)),
                     pa.array(sizes[owner].astype(np.int32)), pa.array(place[kept].astype(np.int32)),
                     pa.array(shingles[kept].view(np.int64))],
                    names=["doc_id", "label", "size", "place", "shingle"])
    return cut


def _stored(table: DataFrame, label: str) -> DataFrame:
    path = new_table_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts share enough of their distinct shingles."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)
                both = [text for pair in zip(some["text_a"].to_pylist(), some["text_b"].to_pylist())
                        for text in pair]
                shares = shared_shares(*shingle_hashes(*word_hashes(both), shingle_words))
                kept.append(pa.Table.from_batches([some.select(["a", "b"])])
                            .filter(pa.array(shares >= similarity)))
            yield from pa.concat_tables(kept).to_batches() if kept else []

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(compare, "a long, b long")


def shared_shares(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of each two sets that follow each other."""
    pair = np.repeat(np.arange(len(counts)) // 2, counts)
    side = np.repeat(np.arange(len(counts)) % 2, counts)
    order = np.lexsort((side, shingles, pair))
    pair, side, shingles = pair[order], side[order], shingles[order]
    new = np.ones(len(pair), dtype=bool)  # a shingle's first place in its pair
    new[1:] = (pair[1:] != pair[:-1]) | (shingles[1:] != shingles[:-1])
    in_both = np.zeros(len(pair), dtype=bool)
    in_both[1:] = ~new[1:] & (side[1:] != side[:-1])
    together = np.bincount(pair[new], minlength=len(counts) // 2)
    return np.bincount(pair[in_both], minlength=len(counts) // 2) / np.maximum(together, 1)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray,
                    size: int) -> np.ndarray:
    """DartMinHash signatures of weighted sets, a row for each set.

    ``elements`` holds the distinct hashed elements of all sets one after the other, ``weights`` their
    weights above 0, ``counts`` how many each set has (at least one).  The board is cut into strips of
    weight 1; the darts on an element's strip arrive at random intervals, ``size`` in a unit of time.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    strips = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(source)) - np.repeat(np.cumsum(strips) - strips, strips)
    seeds = mix(elements[source] + mix(strip.astype(np.uint64) + np.uint64(1)))
    room = weights[source] - strip  # of the strip's width, what the element's weight covers
    owner = owner[source]
    totals = np.bincount(owner, weights=np.minimum(room, 1.0), minlength=len(counts))
    signatures = np.zeros((len(counts), size), dtype=np.uint64)
    waiting, limit = np.arange(len(counts)), (np.log(size) + 3) / totals
    while len(waiting):
        thrown = np.isin(owner, waiting) if len(waiting) < len(counts) else np.ones(len(owner), bool)
        sets, times, darts = _throw(seeds[thrown], room[thrown], owner[thrown], limit, size)
        slot = sets * size + (darts % np.uint64(size)).astype(np.int64)
        order = np.lexsort((times, slot))
        slot, darts = slot[order], darts[order]
        earliest = np.concatenate([[True], slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, bool)
        filled = slot[earliest]
        signatures.ravel()[filled] = darts[earliest]
        complete = np.bincount(filled // size, minlength=len(counts)) == size
        waiting = waiting[~complete[waiting]]
        limit[waiting] *= 2
    return signatures


def _throw(seeds: np.ndarray, room: np.ndarray, owner: np.ndarray, limit: np.ndarray,
           size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All darts up to each set's time limit that fall within its weights: set, time and dart."""
    time, number = np.zeros(len(seeds)), 0
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(seeds):
        number += 1
        darts = mix(seeds + np.uint64(number * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((darts >> np.uint64(11)).astype(float) + 1) / 2.0**53) / size
        soon = time <= limit[owner]
        seeds, room, owner, time, darts = seeds[soon], room[soon], owner[soon], time[soon], darts[soon]
        darts = mix(darts)  # its place must not depend on its time
        within = (mix(darts) >> np.uint64(11)).astype(float) / 2.0**53 < room
        found.append((owner[within], time[within], darts[within]))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else \
        (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.uint64))


def distinct_shingles(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and how many there are."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def _signer(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                some = batch.slice(first, TEXTS_AT_A_TIME)
                words, counts = word_hashes(some["text"].to_pylist())
                shingles, sizes = distinct_shingles(*shingle_hashes(words, counts, shingle_words))
                full = counts > 0
                signatures = dart_signatures(shingles, np.ones(len(shingles)), sizes[full], BANDS * BAND_SIZE)
                bands = np.zeros((len(counts), BANDS), dtype=np.uint64)
                for place in range(BAND_SIZE):
                    bands[full] = mix(bands[full] + signatures[:, place::BAND_SIZE])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                offsets = np.concatenate([[0], np.cumsum(full * BANDS)])
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], *(pa.array(x.view(np.int64)) for x in _sequence_hashes(words, counts)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                              pa.array(bands[full].ravel().view(np.int64)))],
                    names=["doc_id", "words_a", "words_b", "bands"])
    return sign


def _sequence_hashes(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's words in order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    place = (np.arange(len(words)) - (np.cumsum(counts) - counts)[owner]).astype(np.uint64)
    ends = np.cumsum(counts)
    hashes = []
    for seed in (1, 2):
        placed = np.concatenate([[0], np.cumsum(mix(words + mix(place * np.uint64(2) + np.uint64(seed))),
                                                dtype=np.uint64)]).astype(np.uint64)
        hashes.append(mix(placed[ends] - placed[ends - counts] + counts.astype(np.uint64)))
    return hashes[0], hashes[1]
