"""Row-level rules of the three insert feeds, shared by the feed checks and the batch loader.

A feed row is judged on its own against the stored tables as given and the other rows of its
batch.  Rules that depend on which earlier batches were accepted (a key or e-mail taken by an
earlier batch of the same load) are decided by ``cartwheel.plans.loading``.

Each ``*_rows`` function returns one row per distinct feed row (copies, equal in batch_id
and line_no, count once) with the values the row would be stored with, a ``rules`` array of
the rule names it breaks, and the flags behind them.  Rule names:

primary_key  supplied key null, already stored, or repeated in the batch
not_null     e-mail missing
unique       e-mail already stored or repeated in the batch (exact)
length       text longer than its column even after cutting trailing spaces
check        rounded price or quantity 0 or less
overflow     rounded price 100,000,000 or more in magnitude
foreign_key  customer or product reference without a parent row
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (
    cut_to_limit,
    fits_after_cut,
    price_overflows,
    round_to_cents,
    supplies,
)
from cartwheel.operators.lookup import present_values
from cartwheel.schema import TEXT_LIMITS

RULES = ("primary_key", "not_null", "unique", "length", "check", "overflow", "foreign_key")


def distinct_rows(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); re-delivered copies are identical, so any copy serves."""
    return feed.dropDuplicates(["batch_id", "line_no"])


def _flag_listed(rows: DataFrame, column: str, listed: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose ``column`` is among the distinct values of ``listed``, which has that one column.

    Most feed rows supply no key.  Rows without a value are spread by their place in the feed, since a join on
    the value alone would gather them all in one task.
    """
    value = listed.columns[0]
    spread = F.when(F.col(column).isNull(), F.xxhash64("batch_id", "line_no")).otherwise(F.xxhash64(column))
    rows = rows.withColumn("__spread", spread)
    listed = listed.withColumn("__listed_spread", F.xxhash64(value))
    return (rows.join(listed, (rows["__spread"] == listed["__listed_spread"]) & (rows[column] == listed[value]), "left")
            .withColumn(flag, F.col(value).isNotNull()).drop(value, "__spread", "__listed_spread"))


def _flag_present(rows: DataFrame, column: str, stored: DataFrame, stored_column: str,
                  flag: str) -> DataFrame:
    return _flag_listed(rows, column, present_values(rows, column, stored, stored_column, name="__hit"), flag)


def _flag_orphans(rows: DataFrame, column: str, parents: DataFrame, flag: str, source: DataFrame) -> DataFrame:
    """Flag rows whose non-null ``column`` refers to no row of ``parents``, which has a column of that name.

    Only missing values are joined back.  They are few, so no task gathers all rows of a busy customer.  The
    values are read from ``source`` (the feed before copies are removed), which needs no shuffle.
    """
    wanted = source.select(F.col(column).alias("__missing")).where(F.col("__missing").isNotNull()).distinct()
    missing = wanted.join(parents.select(F.col(column).alias("__parent")),
                          F.col("__missing") == F.col("__parent"), "left_anti")
    # A shuffle of their own, at which Spark measures how few they are.
    missing = missing.repartition(F.hash("__missing"))
    return _flag_listed(rows, column, missing, flag)


def _flag_repeated(rows: DataFrame, column: str, flag: str) -> DataFrame:
    """Flag rows whose non-null ``column`` value occurs in another row of the same batch.

    Counts are pre-aggregated per (batch, value) and only repeated values are joined back,
    so the joined side holds just the (rare) repeats.
    """
    repeats = (rows.where(F.col(column).isNotNull()).groupBy("batch_id", column).count()
               .where(F.col("count") > 1)
               .select(F.col("batch_id").alias("__rb"), F.col(column).alias("__rv")))
    cond = (rows["batch_id"] == repeats["__rb"]) & (rows[column] == repeats["__rv"])
    return (rows.join(repeats, cond, "left").withColumn(flag, F.col("__rb").isNotNull())
            .drop("__rb", "__rv"))


def _key_flags(rows: DataFrame, key: str, stored: DataFrame, loading: bool, source: DataFrame
               ) -> DataFrame:
    """primary_key flags for the serial key ``key``; only batches that supply it are judged.

    A load checks a few recent keys against a large table, run after run, so it reads only their
    range of the stored key column (see ``present_values``).  The supplied keys are read from
    ``source`` (the feed before copies are removed), which needs no shuffle.
    """
    rows = rows.withColumn("supplies_key", supplies(key)).withColumn(
        "key", F.when(F.col("supplies_key"), F.col(key)))
    supplied = source.select(F.when(supplies(key), F.col(key)).alias("key"))
    hits = present_values(supplied, "key", stored, key, name="__hit", in_range=loading)
    rows = _flag_listed(rows, "key", hits, "key_stored")
    rows = _flag_repeated(rows, "key", "key_repeated")
    return rows.withColumn("key_null", F.col("supplies_key") & F.col(key).isNull())


def _or_arrival(column: str) -> Column:
    """A timestamp as supplied, or else the batch's arrival."""
    return F.when(supplies(column), F.col(column)).otherwise(F.col("arrived_at"))


def _rules(*pairs: tuple[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
                    lambda x: x.isNotNull())


def customer_rows(feed: DataFrame, customers: DataFrame, loading: bool = False) -> DataFrame:
    """Customer feed rows with stored values and the rules each row breaks on its own.

    With ``loading`` an e-mail must be unique as it would be stored, cut to its column's limit;
    otherwise as it arrived.
    """
    limits = TEXT_LIMITS["customers"]
    # Defaults are filled in first, so that ``supplied`` need not go through the joins.
    rows = distinct_rows(feed).withColumn("stored_created_at", _or_arrival("created_at"))
    rows = _key_flags(rows, "customer_id", customers, loading, feed)
    email_fits = fits_after_cut("email", limits["email"])
    rows = rows.select(
        "*",
        fits_after_cut("name", limits["name"]).alias("name_fits"),
        email_fits.alias("email_fits"),
        cut_to_limit("name", limits["name"]).alias("stored_name"),
        F.when(email_fits, cut_to_limit("email", limits["email"])).otherwise(F.col("email"))
        .alias("stored_email"))
    compared = "stored_email" if loading else "email"
    rows = _flag_present(rows, compared, customers, "email", "email_stored")
    rows = _flag_repeated(rows, compared, "email_repeated")
    return rows.withColumn("rules", _rules(
        ("primary_key", F.col("key_null") | F.col("key_stored") | F.col("key_repeated")),
        ("not_null", F.col("email").isNull()),
        ("unique", F.col("email_stored") | F.col("email_repeated")),
        ("length", ~F.col("name_fits") | ~F.col("email_fits"))))


def product_rows(feed: DataFrame, products: DataFrame, loading: bool = False) -> DataFrame:
    """Product feed rows with stored values (price rounded to cents) and their rule breaks.

    A price of -100,000,000 or less breaks the check when ``loading``; otherwise it is reported
    as an overflow, since it could not be stored at all.
    """
    limits = TEXT_LIMITS["products"]
    rows = _key_flags(distinct_rows(feed), "product_id", products, loading, feed)
    rows = rows.select(
        "*",
        fits_after_cut("name", limits["name"]).alias("name_fits"),
        fits_after_cut("category", limits["category"]).alias("category_fits"),
        cut_to_limit("name", limits["name"]).alias("stored_name"),
        cut_to_limit("category", limits["category"]).alias("stored_category"),
        round_to_cents("price").alias("stored_price"),
        price_overflows("price").alias("price_overflow"))
    if loading:
        check = F.round("price", 2) <= 0
        overflow = F.col("price_overflow") & ~check
    else:
        check, overflow = F.col("stored_price") <= 0, F.col("price_overflow")
    return rows.withColumn("rules", _rules(
        ("primary_key", F.col("key_null") | F.col("key_stored") | F.col("key_repeated")),
        ("length", ~F.col("name_fits") | ~F.col("category_fits")),
        ("check", F.coalesce(check, F.lit(False))),
        ("overflow", F.coalesce(overflow, F.lit(False)))))


def order_rows(feed: DataFrame, order_lines: DataFrame, customers: DataFrame,
               products: DataFrame, loading: bool = False) -> DataFrame:
    """Order feed rows with stored values (date defaulted) and their rule breaks."""
    rows = distinct_rows(feed).withColumn("stored_order_date", _or_arrival("order_date"))
    rows = _key_flags(rows, "order_id", order_lines, loading, feed)
    rows = _flag_orphans(rows, "customer_id", customers, "customer_orphan", feed)
    rows = _flag_orphans(rows, "product_id", products, "product_orphan", feed)
    return rows.withColumn("rules", _rules(
        ("primary_key", F.col("key_null") | F.col("key_stored") | F.col("key_repeated")),
        ("check", F.coalesce(F.col("quantity") <= 0, F.lit(False))),
        ("foreign_key", F.col("customer_orphan") | F.col("product_orphan"))))
