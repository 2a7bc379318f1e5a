"""Later changes to stored order lines: the revenue they correct, and what differs between two versions.

Changes never rewrite the order table.  The lines they lead to are stored beside it, and the monthly revenue
takes in only what they add to or take from the months they touch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.columns import month_start
from cartwheel.schema import ORDER_CHANGES, ORDER_LINES
from cartwheel.session import new_table_dir
from cartwheel.sources.store import BASE_SEGMENT, SEGMENT, SegmentedTable

MONTHLY_SALES_CORRECTIONS_SQL = """
WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), corrected AS (
    SELECT product_id, quantity, order_date FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT product_id, quantity, order_date FROM latest
    WHERE (quantity > 0 OR quantity IS NULL) AND order_id IN (SELECT order_id FROM order_lines)
), amounts AS (
    SELECT order_date, price * quantity AS before, NULL AS after FROM order_lines JOIN products USING (product_id)
    UNION ALL
    SELECT order_date, NULL, price * quantity FROM corrected JOIN products USING (product_id)
)
SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month, CAST(SUM(before) AS DECIMAL(31,2)) AS revenue_before,
       CAST(SUM(after) AS DECIMAL(31,2)) AS revenue_after
FROM amounts GROUP BY 1 HAVING SUM(before) IS DISTINCT FROM SUM(after)
"""

TABLE_VERSION_CHANGES_SQL = """
WITH latest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT o.order_id, CASE WHEN c.quantity <= 0 THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN c.quantity <= 0 THEN NULL ELSE concat_ws(',',
           CASE WHEN o.customer_id IS DISTINCT FROM c.customer_id THEN 'customer_id' END,
           CASE WHEN o.product_id IS DISTINCT FROM c.product_id THEN 'product_id' END,
           CASE WHEN o.quantity IS DISTINCT FROM c.quantity THEN 'quantity' END,
           CASE WHEN o.order_date IS DISTINCT FROM c.order_date THEN 'order_date' END) END AS changed_columns
FROM order_lines o JOIN latest c ON o.order_id = c.order_id
WHERE c.quantity <= 0 OR (o.customer_id, o.product_id, o.quantity, o.order_date)
      IS DISTINCT FROM (c.customer_id, c.product_id, c.quantity, c.order_date)
"""

#: What a set of lines adds to a month: its amounts, and how many of them are known.
MONTHLY_TERMS = T.StructType([
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("revenue", T.DecimalType(31, 2)),
    T.StructField("terms", T.LongType()),
])

#: Keys in a range that is compared as a whole before any of its rows.
KEYS_IN_RANGE = 4096


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change of each order line that counts: the latest, and of one instant that entered last."""
    columns = [name for name in ORDER_CHANGES.fieldNames() if name != "order_id"]
    first = ["changed_at", "change_id"]
    latest = F.max(F.struct(*first, *[name for name in columns if name not in first])).alias("latest")
    return changes.groupBy("order_id").agg(latest).select("order_id", *[f"latest.{name}" for name in columns])


def corrected_lines(order_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_lines`` after ``changes``: cancelled lines are gone, changed ones have their latest values."""
    latest = latest_changes(changes).select("order_id", F.struct("*").alias("new"))
    changed = F.col("new").isNotNull()
    return (order_lines.join(latest, "order_id", "left").where(~changed | ~_cancelled("new.quantity"))
            .select(*[F.when(changed, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name)
                      for name in ORDER_LINES.fieldNames()]))


def _cancelled(quantity: str) -> Column:
    return F.coalesce(F.col(quantity) <= 0, F.lit(False))


@dataclass(frozen=True)
class CorrectedSales:
    """Order changes applied so far, and the monthly revenue that they lead to."""

    applied: SegmentedTable
    monthly: SegmentedTable

    @classmethod
    def open(cls, spark: SparkSession, name: str, folder: str) -> CorrectedSales:
        """Open, or reopen, what is stored below ``folder``."""
        return cls(SegmentedTable.open(spark, f"{name}_applied", f"{folder}/applied", ORDER_CHANGES),
                   SegmentedTable.open(spark, f"{name}_monthly", f"{folder}/monthly", MONTHLY_TERMS))

    def apply(self, order_lines: DataFrame, changes: DataFrame, products: DataFrame) -> DataFrame:
        """Take in ``changes`` and return the months that they correct: month, revenue_before, revenue_after.

        ``order_lines`` is the table as it was before any change.  Changes that were applied before, or are
        older than one that was, do nothing.  What a run that failed half-way left is emptied first.
        """
        spark = order_lines.sparkSession
        if not self.monthly.has_segment(BASE_SEGMENT):
            self.monthly.write_segment(_monthly_terms(order_lines.withColumn("sign", F.lit(1)), products), BASE_SEGMENT)
        done = self.applied.segments()
        for segment in sorted(self.monthly.segments() - done - {BASE_SEGMENT}):
            self.monthly.write_segment(spark.createDataFrame([], MONTHLY_TERMS), segment)

        # Each new change beside the line it replaces: the one given, or what an earlier change has made of it.
        known = latest_changes(self.applied.read()).select("order_id", F.struct("*").alias("known"))
        given = order_lines.select("order_id", F.struct(*ORDER_LINES.fieldNames()).alias("given"))
        path = new_table_dir(spark, "new-changes")
        (latest_changes(changes).select("order_id", F.struct("*").alias("new"))
         .join(given, "order_id").join(known, "order_id", "left")
         .where("known IS NULL OR struct(new.changed_at, new.change_id) > struct(known.changed_at, known.change_id)")
         .write.parquet(path))
        new = spark.read.parquet(path)

        columns = ("product_id", "quantity", "order_date")
        before = [F.when(F.col("known").isNull(), F.col(f"given.{c}")).otherwise(F.col(f"known.{c}")).alias(c) for c in columns]
        taken = new.where(F.col("known").isNull() | ~_cancelled("known.quantity")).select(*before, F.lit(-1).alias("sign"))
        added = new.where(~_cancelled("new.quantity")).select(*[f"new.{c}" for c in columns], F.lit(1).alias("sign"))
        segment = f"run-{len(done):06d}"
        self.monthly.write_segment(_monthly_terms(taken.union(added), products), segment)
        self.applied.write_segment(new.select("new.*"), segment)  # last: now the run counts

        earlier = F.col(SEGMENT) != segment
        return (self.monthly.read_with_segment().groupBy("month")
                .agg(_revenue(earlier).alias("revenue_before"), _revenue(F.lit(True)).alias("revenue_after"))
                .where(~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))))

    def order_lines(self, order_lines: DataFrame) -> DataFrame:
        """``order_lines`` with all changes applied so far."""
        return corrected_lines(order_lines, self.applied.read())


def _revenue(counted: Column) -> Column:
    """Revenue of the counted segments; null if no amount in them is known."""
    terms = F.sum(F.when(counted, F.col("terms")))
    return F.when(terms > 0, F.sum(F.when(counted, F.col("revenue")))).cast("decimal(31,2)")


def _monthly_terms(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What lines (product_id, quantity, order_date) add to their months, or take from them if ``sign`` is -1."""
    sold = (lines.groupBy("product_id", month_start("order_date").alias("month"))
            .agg(F.sum(F.col("sign") * F.col("quantity")).alias("quantity"),
                 F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("known")))
    return (sold.join(products.where("price IS NOT NULL").select("product_id", "price"), "product_id").groupBy("month")
            .agg(F.sum(F.col("price") * F.col("quantity")).cast("decimal(31,2)").alias("revenue"),
                 F.coalesce(F.sum("known"), F.lit(0)).alias("terms")))


def version_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """What differs between two versions of a table: ``key``, change and changed_columns.

    change is removed, added or changed; changed_columns names what changed, in the order of the columns.
    Whole ranges of keys are compared first, by their row counts and two sums of row hashes; rows are only
    matched where those differ.  ``key`` is a whole number, never null and never repeated.
    """
    columns = [name for name in older.columns if name != key]
    ranged = [version.withColumn("__range", F.floor(F.col(key) / KEYS_IN_RANGE)) for version in (older, newer)]
    nulls = F.concat(*[F.isnull(name).cast("string") for name in columns])  # hashes pass over nulls

    def digests(version: DataFrame) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), key, *columns, nulls).cast("decimal(38,0)") for seed in (1, 2)]
        return version.groupBy("__range").agg(F.struct(F.count(F.lit(1)), *map(F.sum, hashes)).alias("digest"))

    same = digests(ranged[0]).join(digests(ranged[1]), ["__range", "digest"]).select("__range")
    a, b = (version.join(same, "__range", "left_anti").select(F.col(key), F.struct(*columns).alias(name))
            for version, name in zip(ranged, ("a", "b")))
    differing = F.concat_ws(",", *[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns])
    change = F.when(F.col("b").isNull(), "removed").when(F.col("a").isNull(), "added").otherwise("changed")
    return (a.join(b, key, "full").where(~F.col("a").eqNullSafe(F.col("b")))
            .select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")))
