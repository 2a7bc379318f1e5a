"""Parquet sources for the shop tables.

Every table is read with its declared schema, never inferred, so a file with a drifted column
type fails loudly instead of changing a report.  Scans stay lazy: Spark prunes columns and
pushes filters into the Parquet reader for whatever the report selects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table or feed named ``name`` below ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    return read_table(spark, base_dir, feed)


def stream_feed(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read a feed as a stream of the Parquet files at ``path``: a folder, a file or a file glob."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from folders and from globs only; as a glob, a path may be either kind.
    path = path.rstrip("/")
    return reader.parquet(path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]")


@dataclass(frozen=True)
class ShopTables:
    """The three stored tables of the shop."""

    customers: DataFrame
    products: DataFrame
    order_lines: DataFrame


def read_shop(spark: SparkSession, base_dir: str) -> ShopTables:
    return ShopTables(
        customers=read_table(spark, base_dir, "customers"),
        products=read_table(spark, base_dir, "products"),
        order_lines=read_table(spark, base_dir, "order_lines"),
    )
