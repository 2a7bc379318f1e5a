"""Table constraints as distributed checks: each helper returns the offending rows.

An empty result means the rule holds.  The helpers work on any DataFrame, so a table can be
validated before it is written or audited after; ``stored_rule_violations`` audits the shop's
three stored tables against their declared rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import fits_after_cut
from cartwheel.schema import TEXT_LIMITS


def primary_key_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose key is null in any column, or shared with another row."""
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    repeated = (df.where(~null_key).groupBy(*cols).count().where(F.col("count") > 1)
                .select(*[F.col(c).alias(f"__k_{c}") for c in cols]))
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__k_{c}") for c in cols])
    shared = df.join(repeated, cond, "left_semi")
    return df.where(null_key).unionByName(shared)


def unique_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose non-null value (exact, case-sensitive) is shared with another row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    repeated = (df.where(present).groupBy(*cols).count().where(F.col("count") > 1)
                .select(*[F.col(c).alias(f"__u_{c}") for c in cols]))
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__u_{c}") for c in cols])
    return df.join(repeated, cond, "left_semi")


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null; an empty string is a value."""
    return df.where(F.col(col).isNull())


def check_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a null result passes, as in SQL CHECK."""
    return df.where(F.coalesce(~predicate, F.lit(False)))


def foreign_key_violations(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null ``col`` that matches no ``parent[key]``; null references pass."""
    keys = parent.select(F.col(key).alias("__parent_key")).distinct()
    return df.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti")


def length_violations(df: DataFrame, col: str, limit: int) -> DataFrame:
    """Rows whose text is longer than ``limit`` characters even after cutting trailing spaces."""
    return df.where(~fits_after_cut(col, limit))


STORED_RULE_VIOLATIONS_SQL = """
WITH c_key AS (SELECT customer_id FROM customers GROUP BY 1 HAVING COUNT(*) > 1),
p_key AS (SELECT product_id FROM products GROUP BY 1 HAVING COUNT(*) > 1),
o_key AS (SELECT order_id FROM order_lines GROUP BY 1 HAVING COUNT(*) > 1),
c_mail AS (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
v AS (
    SELECT 'customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
           COUNT(*) AS row_count FROM customers
    WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c_key)
    UNION ALL SELECT 'customers', 'unique', 'email', COUNT(*) FROM customers
    WHERE email IN (SELECT email FROM c_mail)
    UNION ALL SELECT 'customers', 'not_null', 'email', COUNT(*) FROM customers WHERE email IS NULL
    UNION ALL SELECT 'customers', 'length', 'name', COUNT(*) FROM customers
    WHERE length(rtrim(name, ' ')) > 100
    UNION ALL SELECT 'customers', 'length', 'email', COUNT(*) FROM customers
    WHERE length(rtrim(email, ' ')) > 150
    UNION ALL SELECT 'products', 'primary_key', 'product_id', COUNT(*) FROM products
    WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM p_key)
    UNION ALL SELECT 'products', 'length', 'name', COUNT(*) FROM products
    WHERE length(rtrim(name, ' ')) > 100
    UNION ALL SELECT 'products', 'length', 'category', COUNT(*) FROM products
    WHERE length(rtrim(category, ' ')) > 150
    UNION ALL SELECT 'products', 'check', 'price', COUNT(*) FROM products WHERE price <= 0
    UNION ALL SELECT 'order_lines', 'primary_key', 'order_id', COUNT(*) FROM order_lines
    WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM o_key)
    UNION ALL SELECT 'order_lines', 'check', 'quantity', COUNT(*) FROM order_lines
    WHERE quantity <= 0
    UNION ALL SELECT 'order_lines', 'foreign_key', 'customer_id', COUNT(*) FROM order_lines o
    WHERE customer_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
    UNION ALL SELECT 'order_lines', 'foreign_key', 'product_id', COUNT(*) FROM order_lines o
    WHERE product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
)
SELECT table_name, rule, column_name, row_count FROM v
"""


def stored_rule_violations(customers: DataFrame, products: DataFrame, order_lines: DataFrame
                           ) -> DataFrame:
    """Offending row counts of the stored tables, one row per (table, rule, column).

    Every rule of the shop database is checked, and every rule gets a row (0 when it holds),
    so the audit's shape does not depend on the data.  Rows are only counted, never joined back: a
    table's keys and single-row rules share one pass, and every other unique or referring column
    takes one more over that column alone.
    """
    def too_long(table: str, column: str) -> tuple[str, str, Column]:
        return "length", column, ~fits_after_cut(column, TEXT_LIMITS[table][column])

    counts = [
        _key_and_row_counts(customers, "customers", "customer_id", [
            ("not_null", "email", F.col("email").isNull()),
            too_long("customers", "name"), too_long("customers", "email")]),
        _total(_repeated(customers.where(F.col("email").isNotNull()), "email"), "customers", "unique", "email"),
        _key_and_row_counts(products, "products", "product_id", [
            too_long("products", "name"), too_long("products", "category"),
            ("check", "price", F.col("price") <= 0)]),
        _key_and_row_counts(order_lines, "order_lines", "order_id",
                            [("check", "quantity", F.col("quantity") <= 0)]),
        _total(_orphans(order_lines, "customer_id", customers), "order_lines", "foreign_key", "customer_id"),
        _total(_orphans(order_lines, "product_id", products), "order_lines", "foreign_key", "product_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _key_and_row_counts(df: DataFrame, table: str, key: str, rules: list[tuple[str, str, Column]]
                        ) -> DataFrame:
    """Counts of rows without a key of their own, and of those that break each of ``rules``
    (rule, column, whether a row breaks it)."""
    broken = [F.count_if(breaks).alias(f"broken_{n}") for n, (_, _, breaks) in enumerate(rules)]
    keys = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"), *broken)
    bad_key = F.when(F.col("key").isNull() | (F.col("rows") > 1), F.col("rows"))
    sums = keys.agg(F.sum(bad_key).alias("bad_keys"),
                    *[F.sum(f"broken_{n}").alias(f"broken_{n}") for n in range(len(rules))])
    named = [("primary_key", key, "bad_keys")] + [
        (rule, column, f"broken_{n}") for n, (rule, column, _) in enumerate(rules)]
    return sums.select(F.inline(F.array(*[_outcome(table, rule, column, F.col(total))
                                          for rule, column, total in named])))


def _repeated(df: DataFrame, column: str) -> DataFrame:
    """How many rows hold each value that several do: ``rows``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _orphans(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """How many rows refer to each value that ``parent`` lacks: ``rows``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .join(parent.select(column), column, "left_anti"))


def _total(counted: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    total = counted.agg(F.sum("rows").alias("rows"))
    return total.select(F.inline(F.array(_outcome(table, rule, column, F.col("rows")))))


def _outcome(table: str, rule: str, column: str, rows: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), F.coalesce(rows, F.lit(0)).alias("row_count"))
