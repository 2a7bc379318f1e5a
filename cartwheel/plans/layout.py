"""A customer-keyed layout of the order lines: Spark's answer to an index on customer_id.

The lines are written as a bucketed table: ``bucketBy(n, customer_id)`` puts every line of a
customer in one bucket, and ``sortBy(customer_id)`` orders each file so Parquet row-group
statistics narrow a lookup further.  A filter on one customer_id then reads one bucket
(bucket pruning), and joins or aggregations keyed by customer_id on two tables bucketed the
same way need no shuffle.

Skew: before writing, rows are rebalanced on their bucket id.  Adaptive execution splits a
bucket that is too big for one task (the busiest customer owns a tenth of all lines) across
several tasks, each writing its own file of that bucket, and merges small buckets.  Rows are
never dropped or changed; null customer_ids land in a bucket of their own hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.lookup import present_values


def bucket_count(spark: SparkSession, path: str, bytes_per_bucket: int = 256 << 20,
                 minimum: int = 8) -> int:
    """Buckets for a table of the size stored at ``path``: about ``bytes_per_bucket`` each,
    rounded up to a power of two (so layouts of related tables can be made compatible)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hadoop_path).getLength()
    wanted = max(minimum, -(-size // bytes_per_bucket))
    return 1 << (int(wanted) - 1).bit_length()


def bucket_of(column: str, buckets: int):
    """The bucket id Spark's bucketed writer gives ``column``: pmod(murmur3 hash, buckets)."""
    return F.pmod(F.hash(F.col(column)), F.lit(buckets))


def cluster_by_key(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Write ``df`` as table ``table`` at ``path``, bucketed and sorted by ``key``; read it back."""
    spark = df.sparkSession
    rebalanced = (df.withColumn("__bucket", bucket_of(key, buckets))
                  .hint("rebalance", "__bucket").drop("__bucket"))
    (rebalanced.write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def add_missing_rows(rows: DataFrame, table: str, key: str, buckets: int, unique: str) -> None:
    """Append to a bucketed ``table`` those of ``rows`` whose ``unique`` value it does not hold yet.

    So rows handed over twice, or again after a stop, are stored once.
    """
    stored = rows.sparkSession.table(table)
    held = present_values(rows, unique, stored, unique, name=unique, in_range=True)
    (rows.join(held, unique, "left_anti").select(stored.columns)
     .withColumn("__bucket", bucket_of(key, buckets)).hint("rebalance", "__bucket").drop("__bucket")
     .write.insertInto(table))


def rows_of_key(spark: SparkSession, table: str, key: str, value) -> DataFrame:
    """All rows of a bucketed ``table`` whose ``key`` equals ``value``; reads one bucket."""
    return spark.table(table).where(F.col(key) == F.lit(value))


CLUSTER_ORDERS_BY_CUSTOMER_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date FROM order_lines
"""

ORDERS_OF_CUSTOMER_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date FROM order_lines
WHERE customer_id = 7
"""
