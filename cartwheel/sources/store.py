"""Catalog tables written in segments, for loads that must store each batch exactly once.

A ``SegmentedTable`` is an external Parquet table in the session catalog, partitioned by a
``segment`` string.  The initial rows go to segment ``base``; every load run writes its own
segment with dynamic partition overwrite.  Rewriting a segment replaces it, so a run that is
retried after a failure (or after a restart) stores its rows once, never twice.

Readers use the catalog name.  A view defined over the name re-resolves the table on every
read, so it shows segments appended after the view was defined.

Loads leave many small files in time.  ``GrowingTable.tidy`` writes the rows of small segments anew as
one segment, and then a record of what it replaces.  Only that record makes readers change over, so a
merge that was stopped before has changed nothing.  Replaced files stay until an administrator removes them.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT = "segment"
BASE_SEGMENT = "base"
MERGED = "merged-"  # how the names of merged segments begin


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system that Spark writes to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def content_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever files at ``path`` (a file or a folder) are added or replaced."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(hadoop_path)
    return f"{size.getLength()}-{size.getFileCount()}-{fs.getFileStatus(hadoop_path).getModificationTime()}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class SegmentedTable:
    spark: SparkSession
    name: str
    path: str
    schema: T.StructType

    @classmethod
    def open(cls, spark: SparkSession, name: str, path: str, schema: T.StructType
             ) -> "SegmentedTable":
        """Register (or re-register after a restart) the table stored at ``path``."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}, {SEGMENT} STRING) "
                  f"USING parquet PARTITIONED BY ({SEGMENT}) LOCATION '{path}'")
        if path_exists(spark, path):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return cls(spark, name, path, schema)

    @classmethod
    def create(cls, spark: SparkSession, name: str, path: str, schema: T.StructType,
               initial: DataFrame | None = None) -> "SegmentedTable":
        """Open the table and write ``initial`` as its base segment when that is not there yet."""
        table = cls.open(spark, name, path, schema)
        if initial is not None and not table.has_segment(BASE_SEGMENT):
            table.write_segment(initial, BASE_SEGMENT)
        return table

    def has_segment(self, segment: str) -> bool:
        """Whether ``segment`` has been written (checks its folder, not the list of all)."""
        return path_exists(self.spark, f"{self.path.rstrip('/')}/{SEGMENT}={segment}")

    def segments(self) -> set[str]:
        """The names of all segments written so far."""
        return {row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def read(self) -> DataFrame:
        """All rows of all segments, in the table's own columns."""
        return self.spark.table(self.name).select(*[f.name for f in self.schema.fields])

    def read_with_segment(self) -> DataFrame:
        return self.spark.table(self.name)

    def write_segment(self, rows: DataFrame, segment: str) -> None:
        """Write ``rows`` as segment ``segment``, replacing any earlier write of it.

        A static-partition ``INSERT OVERWRITE`` replaces that one segment and nothing else,
        whatever the session's partition overwrite mode.
        """
        if not segment.replace("-", "").replace("_", "").isalnum():
            raise ValueError(f"segment names are letters, digits, '-' and '_': {segment!r}")
        # The rows may belong to another session (a streaming micro-batch); the temporary
        # view and the insert run in that session, the table is in the shared catalog.
        session = rows.sparkSession
        view = f"__segment_rows_{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]
                    ).createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({SEGMENT}='{segment}') "
                        f"SELECT * FROM {view}")
        finally:
            session.catalog.dropTempView(view)


@dataclass(frozen=True)
class GrowingTable:
    """A stored table that loads append to: read-only base files plus appended segments.

    The base (the table as given, possibly very large) is never copied.  Accepted batches
    go to ``appended``, a ``SegmentedTable``.  ``name`` is a view over the union of both,
    stored as SQL text, so every read (and every view defined over ``name``) sees the
    segments appended so far.
    """

    spark: SparkSession
    name: str
    base_path: str
    appended: SegmentedTable

    @classmethod
    def open(cls, spark: SparkSession, name: str, base_path: str, appended_path: str,
             schema: T.StructType) -> "GrowingTable":
        table = cls(spark, name, base_path, SegmentedTable.open(spark, f"{name}_appended", appended_path, schema))
        table._define_view()
        return table

    def _merges(self) -> DataFrame:
        """What finished merges have replaced: merged, replaced."""
        schema = "merged string, replaced string"
        path = f"{self.appended.path.rstrip('/')}_merges"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def _define_view(self) -> None:
        """Let ``name`` stand for the base and all segments but replaced ones and those of unfinished merges."""
        merges = self._merges().collect()  # a row for each load since the table was created
        hidden = {row.replaced for row in merges} | {
            segment for segment in self.appended.segments() if segment.startswith(MERGED)} - {row.merged for row in merges}
        self._show(hidden)

    def _show(self, hidden: set[str]) -> None:
        plain = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        appended = f"SELECT {plain} FROM {self.appended.name}"
        if hidden - {BASE_SEGMENT}:
            names = ", ".join(f"'{segment}'" for segment in sorted(hidden - {BASE_SEGMENT}))
            appended += f" WHERE {SEGMENT} NOT IN ({names})"
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                         for f in self.schema.fields)
        base = "" if BASE_SEGMENT in hidden else f"SELECT {cols} FROM parquet.`{self.base_path}` UNION ALL "
        self.spark.sql(f"CREATE OR REPLACE TEMP VIEW {self.name} AS {base}{appended}")

    def data_files(self) -> Counter[str]:
        """How many files a full read opens in each segment; those of the base count as one."""
        places = (re.search(f"/{SEGMENT}=([^/]*)/", path) for path in self.read().inputFiles())
        return Counter(place[1] if place else BASE_SEGMENT for place in places)

    def tidy(self, key: str, rows_per_file: int) -> bool:
        """Merge small files until there is at most one, and one more for every ``rows_per_file`` rows.

        The segments with the fewest rows in a file are merged first, so large files are seldom written
        again.  Rows are stored in order of ``key``.  No row changes, and no load may run meanwhile.  Returns
        whether there was anything to merge.
        """
        files = self.data_files()
        rows = {segment: 0 for segment in files}
        own = F.regexp_extract(F.col("_metadata.file_path"), f"/{SEGMENT}=([^/]*)/", 1)
        appended = self.spark.table(self.appended.name).select(own.alias(SEGMENT))
        rows |= {row[0]: row[1] for row in appended.groupBy(SEGMENT).count().collect() if row[0] in files}
        if BASE_SEGMENT in files:
            rows[BASE_SEGMENT] = self.spark.read.schema(self.schema).parquet(self.base_path).count()
        allowed = 1 + sum(rows.values()) // rows_per_file
        left, merged_rows, chosen = files.total(), 0, []
        for segment in sorted(files, key=lambda segment: rows[segment] / files[segment]):
            if left + (max(1, merged_rows // rows_per_file) if chosen else 0) <= allowed:
                break
            chosen.append(segment)
            left, merged_rows = left - files[segment], merged_rows + rows[segment]
        if not chosen:
            return False

        name, path = f"{MERGED}{uuid.uuid4().hex}", self.appended.path.rstrip("/")
        kept = self.spark.table(self.appended.name).where(F.col(SEGMENT).isin(chosen)).select(*self.schema.fieldNames())
        if BASE_SEGMENT in chosen:
            kept = kept.union(self.spark.read.schema(self.schema).parquet(self.base_path))
        (kept.repartitionByRange(max(1, merged_rows // rows_per_file), key).sortWithinPartitions(key)
         .write.parquet(f"{path}/{SEGMENT}={name}"))
        already = {row.replaced for row in self._merges().collect()}
        self._show(already | {name})
        self.spark.sql(f"ALTER TABLE {self.appended.name} ADD PARTITION ({SEGMENT}='{name}')")
        (self.spark.createDataFrame([(name, segment) for segment in chosen], "merged string, replaced string")
         .coalesce(1).write.parquet(f"{path}_merges/{name}"))
        self._define_view()
        return True

    @property
    def schema(self) -> T.StructType:
        return self.appended.schema

    def max_of(self, column: str):
        """Largest value of ``column``, scanning only the appended segments each time.

        The base files' maximum is kept as a one-row Parquet file next to the appended segments, under
        the files' stamp, and worked out again once they have changed.
        """
        stats = (f"{self.appended.path.rstrip('/')}_stats/max_{column}-"
                 f"{content_stamp(self.spark, self.base_path)}")
        field = next(f for f in self.schema.fields if f.name == column)
        kept = T.StructType([T.StructField("m", field.dataType)])
        if path_exists(self.spark, stats):
            base_max = self.spark.read.schema(kept).parquet(stats).first()[0]
        else:
            base = self.spark.read.schema(self.schema).parquet(self.base_path)
            base_max = base.agg(F.max(column)).first()[0]
            self.spark.createDataFrame([(base_max,)], kept).write.mode("overwrite").parquet(stats)
        appended_max = (self.appended.read().agg(F.max(column)).first()[0]
                        if self.appended.segments() else None)
        values = [v for v in (base_max, appended_max) if v is not None]
        return max(values) if values else None

    def read(self) -> DataFrame:
        """All rows: the base and every appended segment."""
        return self.spark.table(self.name)
