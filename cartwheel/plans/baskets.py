"""Sets of products that many customers have bought.

Customers are dealt into shards.  A set that is frequent over all customers is as frequent in at least one
shard, so every shard is mined alone first, and only what is found there is counted everywhere.  In a
shard a customer is one row of a matrix, however many products they bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import new_table_dir

FREQUENT_PRODUCT_SETS_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), customers AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought
), often AS (
    SELECT * FROM bought WHERE product_id IN (
        SELECT product_id FROM bought GROUP BY product_id HAVING 200 * COUNT(*) >= (SELECT n FROM customers))
), sets AS (
    SELECT a.product_id AS product_1, b.product_id AS product_2, NULL AS product_3, COUNT(*) AS customer_count
    FROM often a JOIN often b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2
    UNION ALL
    SELECT a.product_id, b.product_id, c.product_id, COUNT(*)
    FROM often a JOIN often b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    JOIN often c ON a.customer_id = c.customer_id AND b.product_id < c.product_id GROUP BY 1, 2, 3
)
SELECT sets.*, customer_count / n AS support FROM sets, customers WHERE 200 * customer_count >= n
"""

#: Customers in a shard, on average.
SHARD_CUSTOMERS = 20_000

SETS = "product_1 long, product_2 long, product_3 long, customers long"


def frequent_product_sets(order_lines: DataFrame, one_in: int = 200) -> DataFrame:
    """Pairs and triples of products that at least one in ``one_in`` customers has bought in full.

    (product_1, product_2, product_3, customer_count, support), ids in ascending order, product_3 null for a
    pair.  A customer has bought a product if any line says so; lines without either id don't count.
    support is the share of all customers with a line that counts.
    """
    spark = order_lines.sparkSession
    path = new_table_dir(spark, "baskets")
    (order_lines.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id")
     .distinct().write.parquet(path))
    bought = spark.read.parquet(path)
    customers = bought.select("customer_id").distinct().count()
    shards = max(1, -(-customers // SHARD_CUSTOMERS))
    often = bought.groupBy("product_id").count().where(F.col("count") * one_in >= customers).select("product_id")
    baskets = (bought.join(often, "product_id")
               .withColumn("shard", F.pmod(F.xxhash64("customer_id"), F.lit(shards)).cast("int")))

    def mine(shard: pa.Table) -> pa.Table:
        return _counted(shard, None, customers / shards / one_in)

    def count(shard: pa.Table, sets: pa.Table) -> pa.Table:
        return _counted(shard, sets, 1)

    found = baskets.groupBy("shard").applyInArrow(mine, SETS)
    if shards > 1:
        sets_path = new_table_dir(spark, "candidate-sets")
        found.drop("customers").distinct().write.parquet(sets_path)
        everywhere = spark.read.parquet(sets_path).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        found = baskets.groupBy("shard").cogroup(everywhere.groupBy("shard")).applyInArrow(count, SETS)
    return (found.groupBy("product_1", "product_2", "product_3").agg(F.sum("customers").alias("customer_count"))
            .where(F.col("customer_count") * one_in >= customers)
            .withColumn("support", F.col("customer_count") / F.lit(float(customers))))


def _counted(shard: pa.Table, sets: pa.Table | None, least: float) -> pa.Table:
    """Sets of two and three products that at least ``least`` customers of the shard bought; of ``sets``, if given."""
    wanted = None
    if sets is not None:
        wanted = {}
        for first, second, third in zip(*(sets[f"product_{n}"].to_pylist() for n in (1, 2, 3))):
            wanted.setdefault(first, []).append((second, second if third is None else third))
    rows = []
    for first, others, together in _bought_together(shard, least):
        if wanted is None:
            second, third = np.nonzero(np.triu(together) >= least)
        else:
            pairs = np.array([pair for pair in wanted.get(first, ()) if np.isin(pair, others).all()],
                             dtype=np.int64).reshape(-1, 2)
            second, third = np.searchsorted(others, pairs).T
        count = together[second, third].astype(np.int64)
        rows.append((np.full(len(second), first), others[second], np.where(second == third, -1, others[third]), count))
    columns = [np.concatenate(column) for column in zip(*rows)] if rows else [np.zeros(0, dtype=np.int64)] * 4
    pair = columns[2] == -1
    return pa.table({"product_1": columns[0], "product_2": columns[1],
                     "product_3": pa.array(columns[2], mask=pair), "customers": columns[3]})


def _bought_together(shard: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each product, the larger ids bought with it and how many customers bought each two of them as well.

    The diagonal counts the customers who bought the product and one other.
    """
    customers, row = np.unique(shard["customer_id"].to_numpy(), return_inverse=True)
    products, column = np.unique(shard["product_id"].to_numpy(), return_inverse=True)
    baskets = np.zeros((len(customers), len(products)), dtype=np.float32)  # exact up to 16 million customers
    baskets[row, column] = 1
    for place, product in enumerate(products.tolist()):
        own = baskets[baskets[:, place] > 0, place + 1:]
        others = np.flatnonzero(own.sum(axis=0) >= least)
        if len(others):
            own = own[:, others]
            yield product, products[place + 1 + others], own.T @ own
