"""Integrity checks of the raw insert feeds, each a distributed job returning offending rows.

Copies of a feed row (equal batch_id and line_no) count once throughout.  Every check is
independent of batch order and of whether a batch would be accepted; the batch loader in
``cartwheel.plans.loading`` combines the same rules with the order of arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import fits_after_cut, price_overflows, round_to_cents
from cartwheel.plans.feed_rules import (
    _key_flags,
    customer_rows,
    distinct_rows,
    order_rows,
    product_rows,
)
from cartwheel.schema import TEXT_LIMITS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


FEED_KEY_VIOLATIONS_SQL = """
WITH c AS (SELECT DISTINCT 'customer_feed' AS feed, batch_id, line_no, customer_id AS k
           FROM customer_feed WHERE list_contains(supplied, 'customer_id')),
p AS (SELECT DISTINCT 'product_feed' AS feed, batch_id, line_no, product_id AS k
      FROM product_feed WHERE list_contains(supplied, 'product_id')),
o AS (SELECT DISTINCT 'order_feed' AS feed, batch_id, line_no, order_id AS k
      FROM order_feed WHERE list_contains(supplied, 'order_id')),
stored AS (SELECT 'customer_feed' AS feed, customer_id AS k FROM customers
           UNION ALL SELECT 'product_feed', product_id FROM products
           UNION ALL SELECT 'order_feed', order_id FROM order_lines),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY feed, batch_id, k) AS n
      FROM (SELECT * FROM c UNION ALL SELECT * FROM p UNION ALL SELECT * FROM o)),
j AS (SELECT r.*, EXISTS (SELECT 1 FROM stored s WHERE s.feed = r.feed AND s.k = r.k) AS is_stored
      FROM r)
SELECT feed, batch_id, line_no, k AS key_value,
       CASE WHEN k IS NULL THEN 'null' WHEN is_stored THEN 'stored' ELSE 'repeated' END AS reason
FROM j WHERE k IS NULL OR is_stored OR n > 1
"""


def feed_key_violations(customers: DataFrame, products: DataFrame, order_lines: DataFrame,
                        customer_feed: DataFrame, product_feed: DataFrame,
                        order_feed: DataFrame) -> DataFrame:
    """Feed rows whose supplied serial key is null, already stored, or repeated in its batch.

    reason is the first of 'null', 'stored', 'repeated' that applies.
    """
    parts = []
    for feed_name, feed, stored, key in [("customer_feed", customer_feed, customers, "customer_id"),
                                         ("product_feed", product_feed, products, "product_id"),
                                         ("order_feed", order_feed, order_lines, "order_id")]:
        rows = distinct_rows(feed.select("batch_id", "line_no", "supplied", key))
        rows = _key_flags(rows.where(F.array_contains("supplied", key)), key, stored, False, feed)
        bad = rows.where(F.col("key_null") | F.col("key_stored") | F.col("key_repeated"))
        parts.append(bad.select(
            F.lit(feed_name).alias("feed"), "batch_id", "line_no",
            F.col(key).alias("key_value"),
            F.when(F.col("key_null"), "null").when(F.col("key_stored"), "stored")
            .otherwise("repeated").alias("reason")))
    return _union(parts)


DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, line_no, email FROM customer_feed WHERE email IS NOT NULL),
c AS (SELECT email, COUNT(*) AS feed_rows FROM r GROUP BY email)
SELECT r.batch_id, r.line_no, r.email, s.customer_id AS stored_customer_id, c.feed_rows
FROM r JOIN c ON r.email = c.email LEFT JOIN customers s ON s.email = r.email
WHERE c.feed_rows > 1 OR s.customer_id IS NOT NULL
"""


def duplicate_customer_emails(customers: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Incoming customer rows whose exact e-mail is stored already or carried by another row.

    The stored side is probed with the distinct incoming e-mails only.
    """
    rows = distinct_rows(customer_feed.select("batch_id", "line_no", "email")).where(
        F.col("email").isNotNull())
    counts = rows.groupBy("email").agg(F.count(F.lit(1)).alias("feed_rows"))
    stored = (customers.select("email", F.col("customer_id").alias("stored_customer_id"))
              .join(rows.select("email").distinct(), "email"))
    joined = rows.join(counts, "email").join(stored, "email", "left")
    return (joined.where((F.col("feed_rows") > 1) | F.col("stored_customer_id").isNotNull())
            .select("batch_id", "line_no", "email", "stored_customer_id", "feed_rows"))


MISSING_CUSTOMER_EMAILS_SQL = """
SELECT DISTINCT batch_id, line_no, name FROM customer_feed WHERE email IS NULL
"""


def missing_customer_emails(customer_feed: DataFrame) -> DataFrame:
    """Incoming customer rows without an e-mail (left out of the batch or supplied as null)."""
    rows = distinct_rows(customer_feed.select("batch_id", "line_no", "name", "email"))
    return rows.where(F.col("email").isNull()).select("batch_id", "line_no", "name")


OVERLONG_TEXT_VALUES_SQL = """
WITH c AS (SELECT DISTINCT batch_id, line_no, name, email FROM customer_feed),
p AS (SELECT DISTINCT batch_id, line_no, name, category FROM product_feed)
SELECT 'customer_feed' AS feed, batch_id, line_no, 'name' AS column_name,
       CAST(length(name) AS INTEGER) AS char_count, length(rtrim(name, ' ')) <= 100 AS fits_after_cut
FROM c WHERE length(name) > 100
UNION ALL
SELECT 'customer_feed', batch_id, line_no, 'email', CAST(length(email) AS INTEGER),
       length(rtrim(email, ' ')) <= 150 FROM c WHERE length(email) > 150
UNION ALL
SELECT 'product_feed', batch_id, line_no, 'name', CAST(length(name) AS INTEGER),
       length(rtrim(name, ' ')) <= 100 FROM p WHERE length(name) > 100
UNION ALL
SELECT 'product_feed', batch_id, line_no, 'category', CAST(length(category) AS INTEGER),
       length(rtrim(category, ' ')) <= 150 FROM p WHERE length(category) > 150
"""


def overlong_text_values(customer_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Incoming text values over their column's character limit, and whether cutting saves them.

    fits_after_cut is true when everything past the limit is plain spaces (U+0020).
    """
    parts = []
    for feed_name, feed, table in [("customer_feed", customer_feed, "customers"),
                                   ("product_feed", product_feed, "products")]:
        limits = TEXT_LIMITS[table]
        rows = distinct_rows(feed.select("batch_id", "line_no", *limits))
        for column, limit in limits.items():
            parts.append(rows.where(F.char_length(column) > limit).select(
                F.lit(feed_name).alias("feed"), "batch_id", "line_no",
                F.lit(column).alias("column_name"),
                F.char_length(column).cast("int").alias("char_count"),
                fits_after_cut(column, limit).alias("fits_after_cut")))
    return _union(parts)


FEED_PRICE_COERCION_SQL = """
SELECT DISTINCT batch_id, line_no, price,
       CASE WHEN abs(round(price, 2)) < 100000000 THEN CAST(round(price, 2) AS DECIMAL(10,2)) END
           AS rounded,
       COALESCE(abs(round(price, 2)) >= 100000000, false) AS overflow
FROM product_feed
"""


def feed_price_coercion(product_feed: DataFrame) -> DataFrame:
    """Incoming prices rounded to cents (half away from zero), with an overflow flag."""
    rows = distinct_rows(product_feed.select("batch_id", "line_no", "price"))
    return rows.select("batch_id", "line_no", "price",
                       round_to_cents("price").alias("rounded"),
                       price_overflows("price").alias("overflow"))


NONPOSITIVE_FEED_VALUES_SQL = """
SELECT DISTINCT 'product_feed' AS feed, batch_id, line_no, 'price' AS column_name,
       CAST(round(price, 2) AS DECIMAL(14,3)) AS offending_value
FROM product_feed WHERE round(price, 2) <= 0 AND abs(round(price, 2)) < 100000000
UNION ALL
SELECT DISTINCT 'order_feed', batch_id, line_no, 'quantity', CAST(quantity AS DECIMAL(14,3))
FROM order_feed WHERE quantity <= 0
"""


def nonpositive_feed_values(product_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Rounded prices and quantities that break the greater-than-zero checks.

    Prices too large to store are left to the overflow rule; nulls pass.
    """
    prices = distinct_rows(product_feed.select("batch_id", "line_no", "price")).select(
        "batch_id", "line_no", round_to_cents("price").alias("value"))
    quantities = distinct_rows(order_feed.select("batch_id", "line_no", "quantity")).select(
        "batch_id", "line_no", F.col("quantity").alias("value"))
    parts = [
        prices.where(F.col("value") <= 0).select(
            F.lit("product_feed").alias("feed"), "batch_id", "line_no",
            F.lit("price").alias("column_name"),
            F.col("value").cast("decimal(14,3)").alias("offending_value")),
        quantities.where(F.col("value") <= 0).select(
            F.lit("order_feed").alias("feed"), "batch_id", "line_no",
            F.lit("quantity").alias("column_name"),
            F.col("value").cast("decimal(14,3)").alias("offending_value")),
    ]
    return _union(parts)


ORPHAN_ORDER_REFERENCES_SQL = """
WITH r AS (SELECT DISTINCT batch_id, line_no, customer_id, product_id FROM order_feed)
SELECT batch_id, line_no, 'customer_id' AS column_name, customer_id AS offending_value FROM r
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id)
UNION ALL
SELECT batch_id, line_no, 'product_id', product_id FROM r
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
"""


def orphan_order_references(order_feed: DataFrame, customers: DataFrame, products: DataFrame
                            ) -> DataFrame:
    """Incoming order rows referring to a customer or product that does not exist."""
    rows = distinct_rows(order_feed.select("batch_id", "line_no", "customer_id", "product_id"))
    parts = []
    for column, parent in [("customer_id", customers), ("product_id", products)]:
        refs = rows.where(F.col(column).isNotNull()).select(
            "batch_id", "line_no", F.lit(column).alias("column_name"),
            F.col(column).alias("offending_value"))
        known = parent.select(F.col(column).alias("offending_value"))
        parts.append(refs.join(known, "offending_value", "left_anti")
                     .select("batch_id", "line_no", "column_name", "offending_value"))
    return _union(parts)


CONSTRAINT_VIOLATION_REPORT_SQL = """
WITH c AS (SELECT DISTINCT * EXCLUDE (supplied), list_contains(supplied, 'customer_id') AS sk
           FROM customer_feed),
c2 AS (
    SELECT c.*, email AS e,
           COUNT(*) OVER (PARTITION BY batch_id, CASE WHEN sk THEN customer_id END) AS kn
    FROM c),
c3 AS (SELECT c2.*, COUNT(*) OVER (PARTITION BY batch_id, e) AS en FROM c2),
cr AS (
    SELECT batch_id, line_no, unnest(list_filter([
        CASE WHEN sk AND (customer_id IS NULL OR kn > 1 OR customer_id IN (SELECT customer_id FROM customers))
             THEN 'primary_key' END,
        CASE WHEN email IS NULL THEN 'not_null' END,
        CASE WHEN e IS NOT NULL AND (en > 1 OR e IN (SELECT email FROM customers)) THEN 'unique' END,
        CASE WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(email, ' ')) > 150 THEN 'length' END
    ], lambda x: x IS NOT NULL)) AS rule
    FROM c3),
p AS (SELECT DISTINCT * EXCLUDE (supplied), list_contains(supplied, 'product_id') AS sk
      FROM product_feed),
p2 AS (SELECT p.*, COUNT(*) OVER (PARTITION BY batch_id, CASE WHEN sk THEN product_id END) AS kn,
              round(price, 2) AS r FROM p),
pr AS (
    SELECT batch_id, line_no, unnest(list_filter([
        CASE WHEN sk AND (product_id IS NULL OR kn > 1 OR product_id IN (SELECT product_id FROM products))
             THEN 'primary_key' END,
        CASE WHEN length(rtrim(name, ' ')) > 100 OR length(rtrim(category, ' ')) > 150 THEN 'length' END,
        CASE WHEN r <= 0 AND abs(r) < 100000000 THEN 'check' END,
        CASE WHEN abs(r) >= 100000000 THEN 'overflow' END
    ], lambda x: x IS NOT NULL)) AS rule
    FROM p2),
o AS (SELECT DISTINCT * EXCLUDE (supplied), list_contains(supplied, 'order_id') AS sk FROM order_feed),
o2 AS (SELECT o.*, COUNT(*) OVER (PARTITION BY batch_id, CASE WHEN sk THEN order_id END) AS kn FROM o),
orr AS (
    SELECT batch_id, line_no, unnest(list_filter([
        CASE WHEN sk AND (order_id IS NULL OR kn > 1 OR order_id IN (SELECT order_id FROM order_lines))
             THEN 'primary_key' END,
        CASE WHEN quantity <= 0 THEN 'check' END,
        CASE WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers))
               OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
             THEN 'foreign_key' END
    ], lambda x: x IS NOT NULL)) AS rule
    FROM o2),
u AS (SELECT 'customer_feed' AS feed, * FROM cr UNION ALL SELECT 'product_feed', * FROM pr
      UNION ALL SELECT 'order_feed', * FROM orr)
SELECT feed, rule, COUNT(*) AS row_count, COUNT(DISTINCT batch_id) AS batches
FROM u GROUP BY feed, rule
"""


def constraint_violation_report(customers: DataFrame, products: DataFrame,
                                order_lines: DataFrame, customer_feed: DataFrame,
                                product_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Rows and batches breaking each rule, per feed, each row judged on its own.

    Uniqueness is judged against stored e-mails and the row's own batch, ignoring batch order.
    """
    judged = [
        ("customer_feed", customer_rows(customer_feed, customers)),
        ("product_feed", product_rows(product_feed, products)),
        ("order_feed", order_rows(order_feed, order_lines, customers, products)),
    ]
    exploded = _union([rows.select(F.lit(name).alias("feed"), "batch_id", "line_no",
                                   F.explode("rules").alias("rule"))
                       for name, rows in judged])
    return exploded.groupBy("feed", "rule").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("batch_id").alias("batches"))
