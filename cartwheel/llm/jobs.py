"""One entry point per corpus job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the corpus tables as Parquet files: documents, labels, pages and embeddings.
Jobs that write tables put them in fresh folders below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (archives, hard_negatives, mixing, near_duplicates, packing, pivot_clusters,
                           prefix_forest, surrogates, threshold_topk, token_counts, token_files, toxicity)
from cartwheel.llm.tokens import tokenizer_path
from cartwheel.session import new_table_dir


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; tells where each piece went."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = packing.pack_documents(documents, tokenizer_path(), capacity=1024, end_id=2)
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids in ORC files and tell what the files hold of each."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_table_dir(spark, "token-files")
    token_files.write_token_files(documents, path, tokenizer_path(), end_id=0)
    return token_files.checksums(token_files.read_token_files(spark, path))


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every hundredth embedding with all others."""
    rows = threshold_topk.integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                                          "vec_id", "embedding", scale=1024)
    return threshold_topk.exact_top_k(rows, rows.where("vec_id % 100 = 0"), k=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest neighbours of every twentieth embedding among all others."""
    rows = prefix_forest.nonzero_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                                         "vec_id", "embedding")
    return prefix_forest.nearest(rows, rows.where("vec_id % 20 = 0"), k=20)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and tell what the archives hold of each."""
    path = new_table_dir(spark, "archives")
    archives.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = "<urn:page:(.*)>"
    return (archives.read_archives(spark, path).where("problem IS NULL")
            .select(F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
                    "payload_bytes", "payload_digest", "record_type",
                    F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to")))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates.near_duplicate_classes(documents)


def replace_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with private data replaced by surrogates."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return surrogates.replace_private_data(documents, surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The key that surrogates depend on, from the session's ``spark.cartwheel.surrogateKey``."""
    return spark.conf.get("spark.cartwheel.surrogateKey", "cartwheel")


#: What the chain predicts, in order: whether a text is junk, then whether it is toxic.
TOXICITY_CATEGORIES = ["junk", "toxic"]


def score_toxicity(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` scored by a chain that learns from the labels of the documents in ``data_dir``."""
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet")
              .select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"))
    chain = toxicity.fit_chain(labelled, labels, TOXICITY_CATEGORIES)
    return toxicity.score_documents(documents, chain, TOXICITY_CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probabilities of being junk and toxic, and the verdicts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_toxicity(spark, documents, data_dir).drop("text")


def with_mix(documents: DataFrame) -> DataFrame:
    """``documents`` with topic, tokens, inclusion_probability, and whether they are selected."""
    text = F.col("text")
    sized = documents.withColumns({"topic": mixing.text_topic(text), "tokens": mixing.word_count(text)})
    mixed = mixing.with_probabilities(sized, F.col("tokens"), {c: F.col(c) for c in ("source", "lang", "topic")})
    chosen = mixing.drawn(F.col("inclusion_probability"), 11, F.col("doc_id"), F.xxhash64("text"))
    return mixed.withColumn("selected", chosen)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability in a mix with evened-out sources, languages and topics."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_mix(documents).select("doc_id", "source", "lang", "topic", "tokens",
                                      "inclusion_probability", "selected")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 8 clusters, after 10 rounds of moving the centres."""
    vectors = pivot_clusters.integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                                             "vec_id", "embedding", dimensions=64, scale=1024)
    return pivot_clusters.cluster_vectors(vectors, clusters=8, rounds=10, seed=3)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it is too long for a context of 4096."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts.token_counts(documents, token_counts.vocabulary_path(), limit=4096)


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are moved on by one."""
    rows = hard_negatives.labelled_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding",
        label="if(vec_id % 7 = 0, (label + 1) % 10, label)", scale=256)
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))
