"""The shop's reports, as functions from DataFrames to a DataFrame.

Each report accepts any DataFrames with the stored tables' columns and returns the report's
columns in order.  Money stays exact: line amounts are decimal(21,2), their sums decimal(31,2).
Ordering follows the shop database's convention that a null sorts as the largest value, so a
null spend or revenue comes first in a descending order and a null month comes last.

Each report has a ``*_SQL`` constant: the same result stated in SQL over tables named
``customers``, ``products`` and ``order_lines``, used by the test suite as an independent oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import line_amount, month_start
from cartwheel.operators.prefix import running_total
from cartwheel.operators.ranking import peer_rank, top_n_per_group


def counted_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product exists, with the product's attributes and the line amount.

    This is the input of every revenue figure: lines without a matching product add nothing.
    The join strategy is left to Spark; adaptive execution broadcasts the product side when
    its measured size is under the broadcast threshold and sort-merges otherwise.
    """
    product = products.select("product_id", F.col("name").alias("product_name"), "category",
                              "price")
    return (order_lines.join(product, "product_id", "inner")
            .withColumn("amount", line_amount(F.col("price"), F.col("quantity"))))


def product_amounts(order_lines: DataFrame, products: DataFrame, by=(), product_columns=()
                    ) -> DataFrame:
    """Money per product and group, summed before the products table is joined.

    A product has one price, so the sum of price * quantity over its lines in a group equals
    price * (sum of quantities).  Quantities are therefore summed per (product_id, *by) with
    map-side partial aggregation, and only those sums meet the products table: order lines
    are never shuffled by product_id, however skewed product popularity is.  Used where the
    groups are coarse (months, categories, products), so the sums are far fewer than the
    lines; per-customer reports join line by line instead, because (customer, product) pairs
    rarely repeat and pre-summing them would only add a shuffle.  Returns
    product_id, the ``by`` columns, ``product_columns``, ``quantity`` (sum of non-null
    quantities) and ``amount`` (exact; null when the price or every quantity is null).
    ``by`` may hold column names or aliased column expressions.
    """
    quantities = (order_lines.where(F.col("product_id").isNotNull())
                  .groupBy("product_id", *by).agg(F.sum("quantity").alias("quantity")))
    priced = quantities.join(products.select("product_id", "price", *product_columns),
                             "product_id")
    return priced.withColumn("amount", F.col("price") * F.col("quantity"))


def _money(column: str):
    """An exact sum of amounts as the reports' money type, decimal(31,2)."""
    return F.sum(column).cast("decimal(31,2)")


def _customer_names(customers: DataFrame, alias: str = "name") -> DataFrame:
    return customers.select("customer_id", F.col("name").alias(alias))


def multi_product_customers(customers: DataFrame, order_lines: DataFrame, more_than: int = 2
                            ) -> DataFrame:
    """Customers who ordered more than ``more_than`` distinct products: (name, product_count).

    Counts are formed per customer_id before the join, so only qualifying customers meet the
    customers table.  No id is returned, so namesakes appear as separate rows.
    """
    counts = (order_lines.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count_distinct("product_id").alias("product_count"))
              .where(F.col("product_count") > more_than))
    return counts.join(_customer_names(customers), "customer_id").select("name", "product_count")


NEVER_ORDERED_PRODUCTS_SQL = """
SELECT p.product_id, p.name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = p.product_id)
"""


def never_ordered_products(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Products that no order line refers to: (product_id, name).

    The ordered ids are reduced to distinct values first (map-side), so the anti join never
    shuffles raw order lines, whatever the popularity skew.
    """
    ordered = order_lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(ordered, "product_id", "left_anti").select("product_id", "name")


def latest_order_per_customer(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each ordering customer's latest order time, newest first (a null time first)."""
    latest = (order_lines.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.max("order_date").alias("latest_order_date")))
    return (latest.join(_customer_names(customers, "customer_name"), "customer_id")
            .select("customer_id", "customer_name", "latest_order_date")
            .orderBy(F.col("latest_order_date").desc_nulls_first()))


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT c.customer_id, c.name,
       (SELECT CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2))
        FROM order_lines o JOIN products p ON p.product_id = o.product_id
        WHERE o.customer_id = c.customer_id) AS total_spend
FROM customers c
"""


def customer_spend_per_id(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Total spend per non-null customer_id over counted lines: (customer_id, total_spend)."""
    return (counted_lines(order_lines, products).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(_money("amount").alias("total_spend")))


def customer_spend_summary(customers: DataFrame, order_lines: DataFrame, products: DataFrame
                           ) -> DataFrame:
    """Every customer with total spend; null (not 0) when no line adds anything.

    Spend is aggregated per customer_id first (partial aggregation absorbs a hot customer),
    then left-joined from customers so customers without orders keep a null total.
    """
    spend = customer_spend_per_id(order_lines, products)
    return (_customer_names(customers).join(spend, "customer_id", "left")
            .select("customer_id", "name", "total_spend"))


SPEND_VIEW_TEMPLATE = """
CREATE OR REPLACE TEMP VIEW {view} AS
SELECT c.customer_id, c.name, s.total_spend
FROM {customers} c
LEFT JOIN (
    SELECT o.customer_id, SUM(p.price * o.quantity) AS total_spend
    FROM {order_lines} o JOIN {products} p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
) s ON c.customer_id = s.customer_id
"""


def register_spend_view(spark: SparkSession, customers: str, order_lines: str, products: str,
                        view: str = "customer_spend_summary") -> DataFrame:
    """Register ``view`` as a named view over three table references and return a read of it.

    The references are catalog table names, so each read of the view re-resolves the tables
    and shows rows appended after the view was defined.  The view is stored as SQL text, not
    as a frozen plan.
    """
    spark.sql(SPEND_VIEW_TEMPLATE.format(view=view, customers=customers,
                                         order_lines=order_lines, products=products))
    return spark.table(view)


TOP_CUSTOMERS_PER_CATEGORY_SQL = """
WITH spend AS (
    SELECT o.customer_id, p.category, SUM(p.price * o.quantity) AS spend
    FROM order_lines o
    JOIN products p ON p.product_id = o.product_id
    WHERE o.customer_id IN (SELECT customer_id FROM customers)
    GROUP BY o.customer_id, p.category
), numbered AS (
    -- position in the category: groups with more spend (a null spend counts as the most),
    -- or equal spend and a smaller customer_id, come first
    SELECT a.customer_id, a.category, a.spend,
           1 + (SELECT COUNT(*) FROM spend b
                WHERE b.category IS NOT DISTINCT FROM a.category
                  AND ((a.spend IS NOT NULL AND (b.spend IS NULL OR b.spend > a.spend))
                       OR (b.spend IS NOT DISTINCT FROM a.spend AND b.customer_id < a.customer_id))
               ) AS rn
    FROM spend a
)
SELECT n.customer_id, c.name, n.category, CAST(n.spend AS DECIMAL(31,2)) AS spend, n.rn
FROM numbered n JOIN customers c ON c.customer_id = n.customer_id
WHERE n.rn <= 2
"""


def customer_category_spend(customers: DataFrame, order_lines: DataFrame, products: DataFrame
                            ) -> DataFrame:
    """Spend per (customer, category) over lines whose customer and product both exist."""
    spend = (counted_lines(order_lines, products).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "category").agg(_money("amount").alias("spend")))
    return (spend.join(_customer_names(customers), "customer_id")
            .select("customer_id", "name", "category", "spend"))


def top_customers_per_category(customers: DataFrame, order_lines: DataFrame,
                               products: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` biggest spenders of each category, numbered 1..n (never more than n).

    Spend ties are broken by customer_id so the pick is repeatable; a null spend ranks first.
    The ranking runs as a partial group limit before the shuffle, so a large category sends
    only ``n`` rows per task across the network.
    """
    spend = customer_category_spend(customers, order_lines, products)
    top = top_n_per_group(spend, ["category"],
                          [F.col("spend").desc_nulls_first(), F.col("customer_id").asc()], n)
    return top.select("customer_id", "name", "category", "spend", "rn")


MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month,
       CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2)) AS revenue
FROM order_lines o JOIN products p ON o.product_id = p.product_id
GROUP BY 1
ORDER BY month ASC NULLS LAST
"""


def monthly_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per calendar month of order date, oldest first; the null-date month last."""
    return (product_amounts(order_lines, products, by=[month_start("order_date").alias("month")])
            .groupBy("month").agg(_money("amount").alias("revenue"))
            .orderBy(F.col("month").asc_nulls_last()))


CUSTOMER_ORDER_RANKS_SQL = """
SELECT o.order_id, c.name, o.order_date,
       1 + (SELECT COUNT(*) FROM order_lines later
            WHERE later.customer_id = o.customer_id
              AND o.order_date IS NOT NULL
              AND (later.order_date IS NULL OR later.order_date > o.order_date)) AS order_rank
FROM order_lines o JOIN customers c ON c.customer_id = o.customer_id
"""


def customer_order_ranks(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Rank each customer's order lines by recency: newest (or undated) is 1, ties share.

    ``peer_rank`` collapses lines to one row per (customer, timestamp), attaches names to
    those collapsed rows (not to every line), counts strictly newer lines with the
    distributed prefix scan and joins the rank back: a busy customer spans several range
    slices instead of one window task.
    """
    lines = order_lines.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    ranked = peer_rank(lines, ["customer_id"], "order_date", descending=True, nulls_first=True,
                       name="order_rank", key_attributes=_customer_names(customers))
    return ranked.select("order_id", "name", "order_date", "order_rank")


CUSTOMER_CUMULATIVE_SPEND_SQL = """
WITH counted AS (
    SELECT o.customer_id, o.order_date, p.price * o.quantity AS amount
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    WHERE o.customer_id IN (SELECT customer_id FROM customers)
)
SELECT c.name, a.order_date,
       (SELECT CAST(SUM(b.amount) AS DECIMAL(31,2)) FROM counted b
        WHERE b.customer_id = a.customer_id
          AND (a.order_date IS NULL OR b.order_date <= a.order_date)) AS cumulative_spend
FROM counted a JOIN customers c ON c.customer_id = a.customer_id
"""


def customer_cumulative_spend(customers: DataFrame, order_lines: DataFrame, products: DataFrame
                              ) -> DataFrame:
    """Each customer's spend to date at every one of their counted lines.

    Lines with equal timestamps share one total (a range frame), and an undated line sorts
    after every date: ``running_total`` over the counted lines, names attached to the
    collapsed (customer, timestamp) rows.
    """
    lines = (counted_lines(order_lines, products).where(F.col("customer_id").isNotNull())
             .select("customer_id", "order_date", "amount"))
    spend = running_total(lines, ["customer_id"], "order_date", "amount", "cumulative_spend",
                          key_attributes=_customer_names(customers))
    return spend.select("name", "order_date",
                        F.col("cumulative_spend").cast("decimal(31,2)").alias("cumulative_spend"))


TOP_PRODUCT_PER_CATEGORY_SQL = """
WITH revenue AS (
    SELECT o.product_id, SUM(p.price * o.quantity) AS revenue
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    GROUP BY o.product_id
), ranked AS (
    SELECT p.product_id, p.name, p.category, r.revenue
    FROM revenue r JOIN products p ON p.product_id = r.product_id
)
SELECT a.product_id, a.name, a.category, CAST(a.revenue AS DECIMAL(31,2)) AS revenue,
       CAST(1 AS BIGINT) AS rn
FROM ranked a
WHERE NOT EXISTS (
    -- nothing in the category beats it; a null revenue beats every value
    SELECT 1 FROM ranked b
    WHERE b.category IS NOT DISTINCT FROM a.category
      AND ((a.revenue IS NOT NULL AND b.revenue IS NULL) OR b.revenue > a.revenue))
"""


def product_revenue(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Revenue of every ordered product: (product_id, name, category, revenue)."""
    return (product_amounts(order_lines, products, product_columns=["name", "category"])
            .select("product_id", "name", "category",
                    F.col("amount").cast("decimal(31,2)").alias("revenue")))


def top_product_per_category(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The highest-revenue product(s) of each category, all ties kept; rn is always 1.

    A null revenue counts as the greatest, as in the shop database's descending order.
    """
    revenue = product_revenue(products, order_lines)
    top = top_n_per_group(revenue, ["category"], [F.col("revenue").desc_nulls_first()], 1,
                          with_ties=True)
    return top.select("product_id", "name", "category", "revenue", "rn")
