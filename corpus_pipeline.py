"""Prepare a corpus for training: from raw documents to packed sequences of tokens.

``run(spark, data_dir)`` applies the stages in order to the documents in ``data_dir``.  Each stage's
result is written as Parquet to the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import jobs, near_duplicates, packing, surrogates
from cartwheel.llm.tokens import tokenizer_path
from cartwheel.session import new_table_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the classifier chain finds toxic."""
    scored = jobs.score_toxicity(spark, docs, data_dir)
    return scored.where(~F.col("is_toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With surrogates for private data."""
    return surrogates.replace_private_data(docs, jobs.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return jobs.with_mix(docs).where("selected").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir`` that all stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
