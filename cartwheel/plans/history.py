"""Reports that follow the order of events: prices over time, next purchases, and customer grades.

All of them rest on the distributed prefix scan of ``cartwheel.operators.prefix``, so that neither a busy
customer nor a popular product has to fit in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import line_amount, month_start
from cartwheel.operators.prefix import exclusive_running_totals
from cartwheel.operators.ranking import top_n_per_group
from cartwheel.plans.layout import bucket_count, cluster_by_key
from cartwheel.session import new_table_dir

MONTHLY_REVENUE_RESTATEMENT_SQL = """
WITH sold AS (
    SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month, o.quantity, p.price,
           (SELECT arg_max(struct_pack(price := c.price), struct_pack(t := c.changed_at, id := c.change_id))
            FROM price_changes c
            WHERE c.product_id = o.product_id AND c.changed_at <= o.order_date).price AS sale_price
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
)
SELECT month, CAST(SUM(sale_price * quantity) AS DECIMAL(31,2)) AS revenue_then,
       CAST(SUM(price * quantity) AS DECIMAL(31,2)) AS revenue_now,
       COUNT(*) - COUNT(sale_price) AS unpriced_lines
FROM sold GROUP BY month
"""


def lines_with_sale_prices(order_lines: DataFrame, products: DataFrame, price_changes: DataFrame
                           ) -> DataFrame:
    """Order lines of known products with the price at which they were sold and today's price.

    (order_id, product_id, quantity, order_date, price, sale_price).  The sale price is that of the
    product's latest change up to the order; of changes at one instant the one entered last counts.
    It is null for undated lines, and where the log begins later or holds no price.  Lines and changes
    are put on one timeline for each product, on which every line looks back to the latest change.
    """
    lines = (order_lines.join(products.select("product_id", "price"), "product_id")
             .select("order_id", "product_id", "quantity", "order_date", "price"))
    changes = price_changes.select(
        "product_id", F.col("changed_at").alias("order_date"),
        F.struct("changed_at", "change_id", F.col("price").alias("sale_price")).alias("change"))
    timeline = lines.unionByName(changes, allowMissingColumns=True)
    order = [F.col("order_date").asc_nulls_first(), F.col("change").isNull().asc(), F.col("order_id").asc()]
    seen = exclusive_running_totals(timeline, ["product_id"], order, maxes={"latest": F.col("change")})
    return (seen.where(F.col("change").isNull())
            .select(*lines.columns, F.col("latest.sale_price").alias("sale_price")))


def monthly_revenue_restatement(priced_lines: DataFrame) -> DataFrame:
    """Monthly revenue at the prices of the time and at today's: from ``lines_with_sale_prices``.

    (month, revenue_then, revenue_now, unpriced_lines); undated lines form a month of their own.
    """
    def revenue(price: str):
        return F.sum(line_amount(F.col(price), F.col("quantity"))).cast("decimal(31,2)")

    return (priced_lines.groupBy(month_start("order_date").alias("month"))
            .agg(revenue("sale_price").alias("revenue_then"), revenue("price").alias("revenue_now"),
                 F.count_if(F.col("sale_price").isNull()).alias("unpriced_lines")))


NEXT_PRODUCT_PURCHASES_SQL = """
WITH steps AS (
    SELECT product_id, lead(product_id) OVER (PARTITION BY customer_id
                                              ORDER BY order_date NULLS LAST, order_id) AS next_product_id
    FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), follows AS (
    SELECT product_id, next_product_id, COUNT(*) AS follow_count
    FROM steps WHERE next_product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id
                                      ORDER BY follow_count DESC, next_product_id) AS next_rank,
       next_product_id, follow_count,
       follow_count / SUM(follow_count) OVER (PARTITION BY product_id) AS follow_share
FROM follows QUALIFY next_rank <= 5
"""


def purchase_steps(order_lines: DataFrame) -> DataFrame:
    """How often each product was a customer's next purchase after another: product_id, next_product_id, follow_count."""
    place = F.struct(F.col("order_date").isNull().alias("undated"), "order_date", "order_id")
    lines = (order_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id", place.alias("place")))
    # The latest of a customer's earlier lines is the one just before.
    steps = exclusive_running_totals(lines, ["customer_id"], [F.col("place").asc()],
                                     maxes={"before": F.struct("place", "product_id")})
    return (steps.where(F.col("before").isNotNull())
            .groupBy(F.col("before.product_id").alias("product_id"),
                     F.col("product_id").alias("next_product_id"))
            .agg(F.count(F.lit(1)).alias("follow_count")))


def next_product_purchases(order_lines: DataFrame, followers: int = 5) -> DataFrame:
    """For each product, the products most often bought next by the same customer.

    (product_id, next_rank, next_product_id, follow_count, follow_share).  A customer's lines follow
    each other by time, undated ones last, then by order_id.  The share is of all purchases of the
    product that any other followed.  Lines without a customer or product are left out.
    """
    follows = purchase_steps(order_lines)
    totals = follows.groupBy("product_id").agg(F.sum("follow_count").alias("followed"))
    top = top_n_per_group(follows, ["product_id"], [F.col("follow_count").desc(), F.col("next_product_id")],
                          followers, name="next_rank")
    return (top.join(totals, "product_id")
            .select("product_id", "next_rank", "next_product_id", "follow_count",
                    (F.col("follow_count") / F.col("followed")).alias("follow_share")))


#: The share of a product's influence that purchases pass on, and how far a result may be off.
PASSED_ON, INFLUENCE_ERROR = 0.85, 0.0005


def _with_passed(influence: DataFrame, shares: DataFrame) -> DataFrame:
    """Add ``passed``: what each product gets of the influence of those bought after it, null if none was.

    Hash joins by partition, since a broadcast would bring all products to the driver, turn after turn.  With
    ``shares`` clustered by next_product_id, only the products are shuffled to meet them.
    """
    later = influence.withColumnRenamed("product_id", "next_product_id").hint("shuffle_hash")
    passed = (shares.join(later, "next_product_id")
              .groupBy("product_id").agg(F.sum(F.col("share") * F.col("influence")).alias("passed")))
    return influence.join(passed.hint("shuffle_hash"), "product_id", "left")


def product_influence(order_lines: DataFrame) -> DataFrame:
    """How much further buying each product leads to, as shares of 1: product_id, influence.

    A product passes most of its influence back to the products bought just before it, in proportion to
    how often they were; one that never followed any passes it to all alike.  The rest is dealt out evenly.
    Lines follow each other as in ``next_product_purchases``; lines without a customer or product are left out.

    The values are improved until their distance from the solution is proven to be below
    ``INFLUENCE_ERROR`` of the smallest possible value.  Each round's values are a table in the shared folder.
    """
    spark, path = order_lines.sparkSession, new_table_dir(order_lines.sparkSession, "product-influence")
    purchase_steps(order_lines).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")
    totals = steps.groupBy("next_product_id").agg(F.sum("follow_count").alias("followed"))
    shares = cluster_by_key(
        steps.join(totals.hint("shuffle_hash"), "next_product_id")
        .select("product_id", "next_product_id", (F.col("follow_count") / F.col("followed")).alias("share")),
        f"product_shares_{uuid.uuid4().hex[:10]}", "next_product_id",
        bucket_count(spark, f"{path}/steps", bytes_per_bucket=32 << 20, minimum=16), f"{path}/shares")
    (order_lines.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("product_id").distinct()
     .write.parquet(f"{path}/products"))
    products = spark.read.parquet(f"{path}/products")
    count = max(products.count(), 1)
    influence, turn = products.withColumn("influence", F.lit(1 / count)), 0
    while True:
        _with_passed(influence, shares).write.parquet(f"{path}/turn-{turn}")
        last = spark.read.parquet(f"{path}/turn-{turn}").fillna(0.0, "passed")
        # All influence adds up to 1, so what no step passed on is what goes to all alike.
        spread = 1 - (last.agg(F.sum("passed")).first()[0] or 0.0)
        better = F.lit((1 - PASSED_ON + PASSED_ON * spread) / count) + PASSED_ON * F.col("passed")
        moved = last.agg(F.sum(F.abs(better - F.col("influence")))).first()[0] or 0.0
        influence, turn = last.select("product_id", better.alias("influence")), turn + 1
        # Every turn brings any two distributions closer by the factor PASSED_ON at least.
        if moved * PASSED_ON / (1 - PASSED_ON) <= INFLUENCE_ERROR * (1 - PASSED_ON) / count:
            return influence


CUSTOMER_RFM_SCORES_SQL = """
WITH ordering AS (
    SELECT o.customer_id, MAX(o.order_date) AS latest_order_date, COUNT(*) AS order_count,
           CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2)) AS total_spend
    FROM order_lines o LEFT JOIN products p ON p.product_id = o.product_id
    WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY o.customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY latest_order_date NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER)
           AS spend_score
FROM ordering
"""


def customer_rfm_scores(customers: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Grade ordering customers from 1 to 5 by how recently, how often and for how much they bought.

    (customer_id, latest_order_date, order_count, total_spend, recency_score, frequency_score,
    spend_score).  A score tells the fifth of all these customers that one is in, by the share of
    them with a smaller value; equal values score alike, and null is smaller than any value.
    """
    amount = line_amount(F.col("price"), F.col("quantity"))
    scored = (order_lines.where(F.col("customer_id").isNotNull())
              .join(products.select("product_id", "price"), "product_id", "left")
              .groupBy("customer_id")
              .agg(F.max("order_date").alias("latest_order_date"), F.count(F.lit(1)).alias("order_count"),
                   F.sum(amount).cast("decimal(31,2)").alias("total_spend"))
              .join(customers, "customer_id", "left_semi").checkpoint())
    ordering, everyone = scored, scored.count()
    for value, score in (("latest_order_date", "recency_score"), ("order_count", "frequency_score"),
                         ("total_spend", "spend_score")):
        peers = ordering.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("peers"))
        fifths = (exclusive_running_totals(peers, [], [F.col("value").asc_nulls_first()],
                                           sums={"smaller": F.col("peers")})
                  .select("value", F.expr(f"1 + 5 * smaller div {max(everyone, 1)}").cast("int").alias(score)))
        scored = scored.join(fifths, F.col(value).eqNullSafe(F.col("value"))).drop("value")
    return scored
