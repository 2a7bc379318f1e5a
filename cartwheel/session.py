"""Spark session settings and the shared scratch folder used for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning, skew-join splitting,
# partition coalescing) and a zone-free calendar for timestamp_ntz month arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # remove checkpoint files of this application once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and the tables that jobs write live below it.  The setting is read from the
    session; a job never invents a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_table_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared folder, for one table written by a job."""
    return f"{shared_dir(spark)}/cartwheel-tables/{label}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Number of range partitions for distributed scans: the shuffle partition setting."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
