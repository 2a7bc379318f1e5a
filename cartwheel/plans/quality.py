"""Data-quality reports on the stored tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBMISSION_COLUMNS = ("customer_id", "product_id", "quantity", "order_date")

REPEATED_ORDER_SUBMISSIONS_SQL = """
WITH g AS (
    SELECT customer_id, product_id, quantity, order_date,
           MIN(order_id) AS first_order_id, COUNT(*) AS copies
    FROM order_lines GROUP BY customer_id, product_id, quantity, order_date
    HAVING COUNT(*) > 1
)
SELECT o.order_id, g.first_order_id, g.copies
FROM order_lines o JOIN g
  ON o.customer_id IS NOT DISTINCT FROM g.customer_id
 AND o.product_id IS NOT DISTINCT FROM g.product_id
 AND o.quantity IS NOT DISTINCT FROM g.quantity
 AND o.order_date IS NOT DISTINCT FROM g.order_date
"""


def repeated_order_submissions(order_lines: DataFrame) -> DataFrame:
    """Order lines equal in every column but order_id: (order_id, first_order_id, copies).

    One row per line of every group of two or more equal lines (nulls compare equal);
    first_order_id is the group's smallest order_id.  Groups are found with a partially
    aggregated groupBy; only groups with copies are joined back, and adaptive execution
    splits a group holding many lines across tasks.
    """
    groups = (order_lines.groupBy(*SUBMISSION_COLUMNS)
              .agg(F.min("order_id").alias("first_order_id"),
                   F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))
    renamed = groups.select(*[F.col(c).alias(f"__g_{c}") for c in SUBMISSION_COLUMNS],
                            "first_order_id", "copies")
    cond = None
    for c in SUBMISSION_COLUMNS:
        part = F.col(c).eqNullSafe(F.col(f"__g_{c}"))
        cond = part if cond is None else cond & part
    return (order_lines.select("order_id", *SUBMISSION_COLUMNS).join(renamed, cond)
            .select("order_id", "first_order_id", "copies"))


EMAIL_CASE_COLLISIONS_SQL = """
WITH k AS (
    SELECT lower(email) AS email_key, COUNT(DISTINCT email) AS variants
    FROM customers GROUP BY 1 HAVING COUNT(DISTINCT email) > 1
)
SELECT c.customer_id, c.email, k.email_key, k.variants
FROM customers c JOIN k ON lower(c.email) = k.email_key
"""


def email_case_collisions(customers: DataFrame) -> DataFrame:
    """Customers whose e-mail equals another customer's except for letter case.

    (customer_id, email, email_key, variants): email_key is the lower-cased address and
    variants the number of exactly distinct addresses sharing it.  Such addresses are valid
    (uniqueness is case-sensitive) but often mean one person registered twice.
    """
    keyed = customers.select("customer_id", "email", F.lower("email").alias("email_key"))
    shared = (keyed.groupBy("email_key").agg(F.count_distinct("email").alias("variants"))
              .where(F.col("variants") > 1))
    return keyed.join(shared, "email_key").select("customer_id", "email", "email_key", "variants")


def category_variants(products: DataFrame) -> DataFrame:
    """Product categories stored in several spellings, with the name that they share.

    Two spellings are variants if they are equal in lower case, in Unicode's composed form (NFC), and
    without trailing spaces.  One row for each such spelling, with the products stored under it.
    """
    @F.pandas_udf("string")
    def normalised(names: pd.Series) -> pd.Series:
        # Spark has no function for Unicode forms; only distinct spellings come here.
        return names.map(lambda name: unicodedata.normalize("NFC", name.lower()).rstrip(" "))

    spellings = (products.where(F.col("category").isNotNull()).groupBy("category")
                 .agg(F.count(F.lit(1)).alias("product_count"))
                 .select("category", normalised("category").alias("normalised_name"), "product_count"))
    shared = spellings.groupBy("normalised_name").count().where("count > 1").drop("count")
    return spellings.join(shared, "normalised_name").select("category", "normalised_name", "product_count")
