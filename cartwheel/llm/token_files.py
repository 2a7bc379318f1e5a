"""A corpus as token ids in ORC files: compact, in document order, and searchable by document.

ORC stores integer columns with run-length encoding and keeps statistics for every stripe and every
row group, so readers take stripes in parallel and skip those that cannot hold what they look for.
A Bloom filter on ``doc_id`` lets a lookup of single documents skip row groups whose range of ids
covers them but that do not contain them.

A folder of token files has two parts: ``tokens`` (doc_id, part, start_in_part, n_tokens, ids) in
ascending order of doc_id, and ``parts``, the number of tokens before each part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tokens import piece_encoder

ORC_OPTIONS = {
    "compression": "lz4",                 # run lengths have taken out most already
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",       # rows for each index entry and Bloom filter
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode each whole text of ``documents`` (doc_id, text), close it with ``end_id``, and store it.

    A null or empty text is the end token alone.  Rows with a null doc_id come first; rows that share
    an id are all stored, ordered by their text's hash.  Other columns are ignored.
    """
    spark = documents.sparkSession
    tie = F.xxhash64("text")
    encoded = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
               .mapInArrow(_encoder(tokenizer, end_id),
                           "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"))
    encoded.write.options(**ORC_OPTIONS).orc(f"{path}/tokens")

    # One row for each file of tokens, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.orc(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
     .select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("tokens_before"))
     .write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (tokens of all documents before it), n_tokens, ids.

    Filters on doc_id reach the files, whose statistics and Bloom filters decide what is read.
    """
    tokens = spark.read.orc(f"{path}/tokens")
    return (tokens.join(spark.read.parquet(f"{path}/parts"), "part")
            .select("doc_id", (F.col("tokens_before") + F.col("start_in_part")).alias("start"),
                    "n_tokens", "ids"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ids_crc32, of the ids as little-endian unsigned 32-bit numbers, in place of the ids."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            raw = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = [4 * end for end in ids.offsets.to_pylist()]
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(add_up, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _encoder(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder, part, reached = piece_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some, ids, ends in encoder.encode_slices(batch["text"], end_id):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][some], pa.array(np.full(len(ends) - 1, part, dtype=np.int32)),
                     pa.array(reached + ends[:-1]), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                reached += len(ids)
    return encode
