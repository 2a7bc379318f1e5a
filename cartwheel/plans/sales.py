"""Sales and customer analytics beyond the core reports.

Same conventions as ``cartwheel.plans.reports``: exact decimals, the null-sorts-largest
ordering convention, and a ``*_SQL`` oracle statement beside each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import line_amount, month_start
from cartwheel.operators.prefix import dense_sequence
from cartwheel.operators.ranking import peer_rank, top_n_per_group
from cartwheel.plans.reports import (
    counted_lines,
    customer_spend_summary,
    monthly_sales,
    product_amounts,
    product_revenue,
)

ORDER_LINE_AMOUNTS_SQL = """
SELECT o.order_id, CAST(p.price * o.quantity AS DECIMAL(21,2)) AS amount
FROM order_lines o LEFT JOIN products p ON o.product_id = p.product_id
"""


def order_line_amounts(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its exact amount (null when price, quantity or product is missing)."""
    return (order_lines.select("order_id", "product_id", "quantity")
            .join(products.select("product_id", "price"), "product_id", "left")
            .select("order_id", line_amount(F.col("price"), F.col("quantity")).alias("amount")))


ENRICHED_ORDER_LINES_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, c.name AS customer_name, o.product_id,
       p.name AS product_name, p.category, p.price, o.quantity,
       CAST(p.price * o.quantity AS DECIMAL(21,2)) AS amount
FROM order_lines o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON o.product_id = p.product_id
"""


def enriched_order_lines(order_lines: DataFrame, customers: DataFrame, products: DataFrame
                         ) -> DataFrame:
    """The wide order table: every line with customer name, product attributes and amount."""
    customer = customers.select("customer_id", F.col("name").alias("customer_name"))
    product = products.select("product_id", F.col("name").alias("product_name"), "category",
                              "price")
    wide = (order_lines.join(customer, "customer_id", "left")
            .join(product, "product_id", "left"))
    return wide.select("order_id", "order_date", "customer_id", "customer_name", "product_id",
                       "product_name", "category", "price", "quantity",
                       line_amount(F.col("price"), F.col("quantity")).alias("amount"))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(o.quantity) AS BIGINT) AS units
FROM order_lines o JOIN products p ON o.product_id = p.product_id
GROUP BY p.category
"""


def revenue_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units sold per category (null category is one group)."""
    return (product_amounts(order_lines, products, product_columns=["category"])
            .groupBy("category")
            .agg(F.sum("amount").cast("decimal(31,2)").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units")))


MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month, p.category,
       CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2)) AS revenue
FROM order_lines o JOIN products p ON o.product_id = p.product_id
GROUP BY 1, 2
"""


def monthly_sales_by_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (calendar month, category)."""
    return (product_amounts(order_lines, products, by=[month_start("order_date").alias("month")],
                            product_columns=["category"])
            .groupBy("month", "category")
            .agg(F.sum("amount").cast("decimal(31,2)").alias("revenue")))


CUSTOMER_MONTHLY_SPEND_SQL = """
SELECT o.customer_id, CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month,
       CAST(SUM(p.price * o.quantity) AS DECIMAL(31,2)) AS spend
FROM order_lines o JOIN products p ON o.product_id = p.product_id
WHERE o.customer_id IS NOT NULL
GROUP BY 1, 2
"""


def customer_monthly_spend(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Spend of each customer_id in each calendar month."""
    return (counted_lines(order_lines, products).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", month_start("order_date").alias("month"))
            .agg(F.sum("amount").cast("decimal(31,2)").alias("spend")))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
       COUNT(DISTINCT customer_id) AS customer_count
FROM order_lines GROUP BY 1
"""


def monthly_active_customers(order_lines: DataFrame) -> DataFrame:
    """Exact number of distinct ordering customers per calendar month."""
    return (order_lines.groupBy(month_start("order_date").alias("month"))
            .agg(F.count_distinct("customer_id").alias("customer_count")))


CUMULATIVE_MONTHLY_REVENUE_SQL = """
WITH m AS (
    SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month,
           SUM(p.price * o.quantity) AS revenue
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1
)
SELECT month, CAST(revenue AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY month) AS DECIMAL(31,2)) AS cumulative_revenue
FROM m
"""


def cumulative_monthly_revenue(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue with its running total from the first month; undated lines left out.

    The running total runs over the monthly aggregate, one row per calendar month, so its
    size is bounded by the calendar span rather than by the number of order lines.
    """
    months = monthly_sales(order_lines.where(F.col("order_date").isNotNull()), products)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("month", "revenue",
                         F.sum("revenue").over(running).cast("decimal(31,2)")
                         .alias("cumulative_revenue"))


PRODUCT_REVENUE_RANKS_SQL = """
WITH revenue AS (
    SELECT o.product_id, SUM(p.price * o.quantity) AS revenue
    FROM order_lines o JOIN products p ON p.product_id = o.product_id
    GROUP BY o.product_id
), r AS (
    SELECT p.product_id, p.name, p.category, v.revenue
    FROM revenue v JOIN products p ON p.product_id = v.product_id
)
SELECT a.product_id, a.name, a.category, CAST(a.revenue AS DECIMAL(31,2)) AS revenue,
       1 + (SELECT COUNT(*) FROM r b
            WHERE b.category IS NOT DISTINCT FROM a.category
              AND ((a.revenue IS NOT NULL AND b.revenue IS NULL) OR b.revenue > a.revenue))
           AS revenue_rank
FROM r a
"""


def product_revenue_ranks(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every ordered product ranked by revenue inside its category (ties share, then skip).

    Ranked with the distributed peer rank, so a category holding most products is not
    sorted in a single task.
    """
    revenue = product_revenue(products, order_lines)
    ranked = peer_rank(revenue, ["category"], "revenue", descending=True, nulls_first=True,
                       name="revenue_rank")
    return ranked.select("product_id", "name", "category", "revenue", "revenue_rank")


PRODUCT_CUSTOMER_COUNTS_SQL = """
SELECT p.product_id, p.name, p.category, COUNT(DISTINCT o.customer_id) AS customer_count
FROM products p LEFT JOIN order_lines o ON p.product_id = o.product_id
GROUP BY p.product_id, p.name, p.category
"""


def product_customer_counts(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Number of distinct customers per product, 0 for products never ordered."""
    counts = (order_lines.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count_distinct("customer_id").alias("customer_count")))
    return (products.select("product_id", "name", "category")
            .join(counts, "product_id", "left")
            .select("product_id", "name", "category",
                    F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint")
                    .alias("customer_count")))


LATEST_ORDER_PER_PRODUCT_SQL = """
SELECT product_id, MAX(order_date) AS latest_order_date
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""


def latest_order_per_product(order_lines: DataFrame) -> DataFrame:
    """Most recent order time of every ordered product_id (null if all its dates are null)."""
    return (order_lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.max("order_date").alias("latest_order_date")))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.customer_id = c.customer_id)
"""


def customers_without_orders(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Registered customers with no order line, all four columns."""
    ordering = order_lines.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ordering, "customer_id", "left_anti").select(*customers.columns)


TOP_ORDERS_PER_CUSTOMER_SQL = """
WITH c AS (
    SELECT o.customer_id, o.order_id, CAST(p.price * o.quantity AS DECIMAL(21,2)) AS amount
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND p.price IS NOT NULL AND o.quantity IS NOT NULL
), r AS (
    SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY amount DESC) AS amount_rank FROM c
)
SELECT customer_id, order_id, amount, amount_rank FROM r WHERE amount_rank <= 3
"""


def top_orders_per_customer(order_lines: DataFrame, products: DataFrame, n: int = 3
                            ) -> DataFrame:
    """Each customer's ``n`` largest lines by amount, ties at the cut kept.

    A partial group limit keeps at most n rows plus ties per customer and task before the
    shuffle, so the busiest customer costs no more than any other.
    """
    candidates = (counted_lines(order_lines, products)
                  .where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
                  .select("customer_id", "order_id", "amount"))
    top = top_n_per_group(candidates, ["customer_id"], [F.col("amount").desc()], n,
                          name="amount_rank", with_ties=True)
    return top.select("customer_id", "order_id", "amount", "amount_rank")


CUSTOMER_ORDER_SEQUENCE_SQL = """
SELECT order_id, customer_id,
       ROW_NUMBER() OVER (PARTITION BY customer_id
                          ORDER BY order_date ASC NULLS LAST, order_id) AS seq
FROM order_lines WHERE customer_id IS NOT NULL
"""


def customer_order_sequence(order_lines: DataFrame) -> DataFrame:
    """Number each customer's lines 1, 2, 3 in time order (undated last, then by order_id)."""
    lines = order_lines.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    numbered = dense_sequence(lines, [F.col("order_date").asc_nulls_last(),
                                      F.col("order_id").asc()], keys=["customer_id"])
    return numbered.select("order_id", "customer_id", "seq")


CUSTOMER_SPEND_LEADERBOARD_SQL = """
WITH s AS (
    SELECT c.customer_id, c.name, SUM(p.price * o.quantity) AS total_spend
    FROM customers c
    JOIN order_lines o ON c.customer_id = o.customer_id
    JOIN products p ON o.product_id = p.product_id
    GROUP BY c.customer_id, c.name
), r AS (
    SELECT *, RANK() OVER (ORDER BY total_spend DESC) AS spend_rank
    FROM s WHERE total_spend IS NOT NULL
)
SELECT customer_id, name, CAST(total_spend AS DECIMAL(31,2)) AS total_spend, spend_rank
FROM r WHERE spend_rank <= 100
"""


def customer_spend_leaderboard(customers: DataFrame, order_lines: DataFrame,
                               products: DataFrame, n: int = 100) -> DataFrame:
    """The top ``n`` customers by total spend, ties at the cut kept.

    A global top-n: every task keeps its own n best (plus ties) before the single final
    ranking step, which therefore sees at most n rows per task.
    """
    spend = (customer_spend_summary(customers, order_lines, products)
             .where(F.col("total_spend").isNotNull()))
    top = top_n_per_group(spend, [], [F.col("total_spend").desc()], n, name="spend_rank",
                          with_ties=True)
    return top.select("customer_id", "name", "total_spend", "spend_rank")


MONTHLY_TOP_PRODUCT_PER_CATEGORY_SQL = """
WITH r AS (
    SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month, p.category,
           p.product_id, SUM(p.price * o.quantity) AS revenue
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    GROUP BY 1, 2, 3
), k AS (
    SELECT *, RANK() OVER (PARTITION BY month, category ORDER BY revenue DESC NULLS FIRST) AS rk
    FROM r
)
SELECT month, category, product_id, CAST(revenue AS DECIMAL(31,2)) AS revenue FROM k WHERE rk = 1
"""


def monthly_top_product_per_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each (month, category), the product(s) with the highest revenue, ties kept."""
    revenue = (product_amounts(order_lines, products,
                               by=[month_start("order_date").alias("month")],
                               product_columns=["category"])
               .select("month", "category", "product_id",
                       F.col("amount").cast("decimal(31,2)").alias("revenue")))
    top = top_n_per_group(revenue, ["month", "category"], [F.col("revenue").desc_nulls_first()],
                          1, name="__rk", with_ties=True)
    return top.select("month", "category", "product_id", "revenue")


DENSE_ORDER_NUMBERS_SQL = """
SELECT order_id, ROW_NUMBER() OVER (ORDER BY order_date ASC NULLS LAST, order_id) AS seq
FROM order_lines
"""


def dense_order_numbers(order_lines: DataFrame) -> DataFrame:
    """Number all order lines 1..n in time order (undated last, then by order_id).

    The numbering does not depend on how the input is split: range slices are checkpointed
    and their offsets come from a prefix over the slices' counts.
    """
    lines = order_lines.select("order_id", "order_date")
    numbered = dense_sequence(lines, [F.col("order_date").asc_nulls_last(),
                                      F.col("order_id").asc()])
    return numbered.select("order_id", "seq")


ORDERS_NEWEST_FIRST_SQL = """
SELECT order_id, customer_id, product_id, quantity, order_date FROM order_lines
ORDER BY order_date DESC NULLS FIRST, order_id ASC
"""


def orders_newest_first(order_lines: DataFrame) -> DataFrame:
    """All lines in one total order: newest first (undated first), then by order_id.

    A global sort: Spark range-partitions on the sort key, so the export is written in
    parallel and each output partition is a contiguous run of the order.
    """
    return (order_lines.select("order_id", "customer_id", "product_id", "quantity", "order_date")
            .orderBy(F.col("order_date").desc_nulls_first(), F.col("order_id").asc()))


REVENUE_RECONCILIATION_SQL = """
WITH l AS (
    SELECT o.customer_id, p.price * o.quantity AS amount,
           EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) AS attributed
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
)
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(31,2)) AS revenue_all,
       CAST(COALESCE(SUM(amount) FILTER (WHERE attributed), 0) AS DECIMAL(31,2)) AS revenue_customers,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT attributed), 0) AS DECIMAL(31,2))
           AS revenue_unattributed
FROM l
"""


def revenue_reconciliation(order_lines: DataFrame, products: DataFrame, customers: DataFrame
                           ) -> DataFrame:
    """Total revenue split into the part the spend view attributes to customers and the rest.

    Revenue is summed per customer_id first; only those per-id sums meet the customers table.
    """
    per_id = (counted_lines(order_lines, products).groupBy("customer_id")
              .agg(F.sum("amount").alias("amount")))
    known = customers.select(F.col("customer_id").alias("__known"))
    flagged = per_id.join(known, per_id["customer_id"] == known["__known"], "left")
    attributed = F.col("__known").isNotNull()
    zero = F.lit(0).cast("decimal(31,2)")
    return flagged.agg(
        F.coalesce(F.sum("amount"), zero).cast("decimal(31,2)").alias("revenue_all"),
        F.coalesce(F.sum(F.when(attributed, F.col("amount"))), zero).cast("decimal(31,2)")
        .alias("revenue_customers"),
        F.coalesce(F.sum(F.when(~attributed, F.col("amount"))), zero).cast("decimal(31,2)")
        .alias("revenue_unattributed"))


# Sketch sizes (log2 of the HLL register count).  The relative standard error of an HLL
# sketch is about 1.04 / sqrt(2^lg_k): 1.6% at 12 and 0.8% at 14, so the allowed errors
# (10% per customer or product, 5% per month) are about six standard errors.  Small groups
# are exact: the sketch keeps a list of distinct hash coupons until it fills up, and an
# all-null group estimates 0.
PRODUCTS_PER_CUSTOMER_LG_K = 12
MONTHLY_ACTIVE_LG_K = 14
CUSTOMERS_PER_PRODUCT_LG_K = 12


def distinct_estimate(column: str, lg_k: int):
    """Estimated number of distinct non-null values of ``column``, from a mergeable HLL sketch.

    Partial sketches are built per task and merged after one shuffle, instead of the two
    shuffles of an exact distinct count; memory per group is bounded by 2^lg_k registers.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double")


def approx_products_per_customer(order_lines: DataFrame, lg_k: int = PRODUCTS_PER_CUSTOMER_LG_K
                                 ) -> DataFrame:
    """Estimated distinct products per customer_id."""
    return (order_lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(distinct_estimate("product_id", lg_k).alias("products_est")))


def approx_monthly_active_customers(order_lines: DataFrame, lg_k: int = MONTHLY_ACTIVE_LG_K
                                    ) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    return (order_lines.groupBy(month_start("order_date").alias("month"))
            .agg(distinct_estimate("customer_id", lg_k).alias("customers_est")))


def approx_customers_per_product(order_lines: DataFrame, lg_k: int = CUSTOMERS_PER_PRODUCT_LG_K
                                 ) -> DataFrame:
    """Estimated distinct customers per ordered product_id."""
    return (order_lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(distinct_estimate("customer_id", lg_k).alias("customers_est")))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month
    FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), first_month AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY customer_id
)
SELECT f.cohort_month, a.month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS customers
FROM active a JOIN first_month f ON f.customer_id = a.customer_id
GROUP BY 1, 2, 3
"""


def customer_retention_cohorts(order_lines: DataFrame) -> DataFrame:
    """Monthly retention: customers grouped by the month of their first dated order.

    (cohort_month, month, months_since, customers): how many customers of the cohort ordered
    in ``month``, ``months_since`` months after their first.  Lines are reduced to distinct
    (customer, month) pairs map-side first, so a customer with a tenth of all lines adds at
    most one row per month; undated lines and lines without a customer are left out.
    """
    active = (order_lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return (active.join(first, "customer_id")
            .groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("customers"))
            .select("cohort_month", "month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "customers"))


def product_repeat_purchase_rate(order_lines: DataFrame) -> DataFrame:
    """For each product, the share of its customers who bought it in more than one calendar month.

    A line without a date makes its customer a buyer but belongs to no month.
    """
    month = month_start("order_date")
    buyers = (order_lines.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("product_id", "customer_id")
              .agg(F.coalesce(F.min(month) < F.max(month), F.lit(False)).cast("long").alias("repeats")))
    return (buyers.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("repeats").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customer_count")))
