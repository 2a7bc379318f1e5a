"""Whole-batch loading of the insert feeds, in arrival order, as distributed Spark jobs.

Semantics (those of applying each feed batch as one INSERT, one after another):

* batches are applied in order of (arrived_at, batch_id); copies of a row count once;
* a batch is stored only if every row passes every rule; a rejected batch stores nothing and
  uses no keys, and is kept in a quarantine record with the rules its rows break;
* columns named in ``supplied`` keep their values, nulls included; an unsupplied serial key
  takes the next integers after the largest key stored so far, in line_no order (gaps in line_no leave
  none in the keys); an
  unsupplied ``created_at`` / ``order_date`` takes the batch's ``arrived_at``;
* "stored" means the table as given plus the rows of earlier accepted batches.

Most rules concern one row or one batch and are evaluated for all rows at once
(``cartwheel.plans.feed_rules``).  Only two depend on earlier decisions: a supplied key or an
e-mail already taken by an earlier accepted batch, and the position of generated keys, which
start after the largest key stored before the batch.  For loads of up to ``IN_ORDER_ROWS`` rows, one task
goes through the batches in order, with the keys and e-mails of the rows alone; every other step of the load
is spread over the cluster.  So a chain of batches that contest each other's keys costs nothing extra.

For larger loads, decisions are found as a fixpoint over one summary row per batch:

1. assume every batch that passes its own rules is accepted;
2. with running totals over slices of batches, compute each batch's key base under that
   assumption: base = G + max(M0, max over earlier accepted key-supplying batches s of
   (largest key of s - G_s)), where G is the number of rows of accepted key-generating batches
   before the batch and M0 the largest stored key;
3. find batches whose claims (supplied keys, e-mails) collide with an earlier accepted batch's
   supplied keys, e-mails or generated key range;
4. re-decide every batch from 1-3 and repeat until no decision changes.

A batch's decision depends only on earlier batches, so the map in step 4 has exactly one
fixpoint, the sequential result, and the iteration reaches it (batch k is final after at most
k rounds; in practice two rounds).  Every step is a join, aggregation or range scan over the
batch summaries and key claims; no per-batch loop runs on the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.lookup import present_values
from cartwheel.operators.prefix import dense_sequence
from cartwheel.plans.feed_rules import customer_rows, order_rows, product_rows
from cartwheel.schema import CUSTOMERS, ORDER_LINES, PRODUCTS
from cartwheel.session import new_table_dir
from cartwheel.sources.store import MERGED, GrowingTable, SegmentedTable

# Width of the key buckets used to match supplied keys against generated key ranges.
KEY_BUCKET = 1 << 16

# Rows of a load up to which one task decides its batches in order; it needs about 200 bytes for each.
IN_ORDER_ROWS = 1_000_000

# Most rows that one window covers where batches, or the rows of one, are numbered.
SLICE = 1 << 16

OUTCOME_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
])


@dataclass(frozen=True)
class FeedSpec:
    """How one feed loads its table."""

    feed: str
    table: str
    key: str
    schema: T.StructType
    # target column -> expression over the judged rows (the key is filled in by the loader)
    values: dict[str, Column]
    # expression giving the row's e-mail claim, for feeds with a unique e-mail
    email_claim: Column | None = None

    @property
    def log_schema(self) -> T.StructType:
        return T.StructType([T.StructField("batch_id", T.LongType()),
                             T.StructField("line_no", T.IntegerType())] + list(self.schema.fields))


def customer_spec() -> FeedSpec:
    return FeedSpec("customer_feed", "customers", "customer_id", CUSTOMERS,
                    {"name": F.col("stored_name"), "email": F.col("stored_email"),
                     "created_at": F.col("stored_created_at")},
                    email_claim=F.col("stored_email"))


def product_spec() -> FeedSpec:
    return FeedSpec("product_feed", "products", "product_id", PRODUCTS,
                    {"name": F.col("stored_name"), "category": F.col("stored_category"),
                     "price": F.col("stored_price")})


def order_spec() -> FeedSpec:
    return FeedSpec("order_feed", "order_lines", "order_id", ORDER_LINES,
                    {"customer_id": F.col("customer_id"), "product_id": F.col("product_id"),
                     "quantity": F.col("quantity"), "order_date": F.col("stored_order_date")})


@dataclass(frozen=True)
class LoadDecision:
    rows: DataFrame       # batch_id, line_no, arrived_at and the stored values of every accepted row
    outcomes: DataFrame   # feed, batch_id, row_count, accepted, rules


def _batch_summary(judged: DataFrame) -> DataFrame:
    per_batch = judged.groupBy("batch_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("supplies_key").cast("int")).alias("__supplies"),
        F.max("key").alias("max_key"))
    rules = (judged.select("batch_id", F.explode("rules").alias("rule")).distinct()
             .groupBy("batch_id").agg(F.collect_set("rule").alias("static_rules")))
    summary = per_batch.join(rules, "batch_id", "left").select(
        "batch_id", "arrived_at", "n_rows", (F.col("__supplies") == 1).alias("supplies_key"),
        "max_key",
        F.coalesce(F.col("static_rules"), F.array().cast("array<string>")).alias("static_rules"))
    return dense_sequence(summary, [F.col("arrived_at").asc(), F.col("batch_id").asc()],
                          name="bseq")


def _with_key_base(batches: DataFrame, stored_max: int) -> DataFrame:
    """Add ``base``: the largest key stored just before each batch, given ``accepted``.

    Batches are numbered without gaps, so a slice of numbers bounds what one window covers; what earlier
    slices add comes from one row for each slice.
    """
    sliced = batches.withColumn("__slice", F.floor(F.col("bseq") / SLICE))
    earlier = (Window.partitionBy("__slice").orderBy("bseq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    generated = F.when(F.col("accepted") & ~F.col("supplies_key"), F.col("n_rows")).otherwise(0)
    # The largest supplied key, less the keys generated before it: what generated keys are added to.
    anchor = F.when(F.col("accepted") & F.col("supplies_key"), F.col("max_key") - F.col("__generated"))
    local = (sliced.withColumn("__generated", F.coalesce(F.sum(generated).over(earlier), F.lit(0)))
             .withColumn("__anchor", F.max(anchor).over(earlier)))
    before = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    slices = (local.groupBy("__slice").agg(F.sum(generated).alias("__total"), F.max(anchor).alias("__top"))
              .withColumn("__generated_before", F.coalesce(F.sum("__total").over(before), F.lit(0)))
              .withColumn("__anchor_before",
                          F.max(F.col("__top") - F.col("__generated_before")).over(before))
              .select("__slice", "__generated_before", "__anchor_before"))
    base = (F.col("__generated_before") + F.col("__generated")
            + F.greatest(F.lit(stored_max), F.col("__anchor_before"),
                         F.col("__anchor") - F.col("__generated_before")))
    return local.join(slices, "__slice").select(*batches.columns, base.cast("bigint").alias("base"))


def _contested_claims(spec: FeedSpec, judged: DataFrame, batches: DataFrame, stored_max: int) -> DataFrame:
    """Keys and e-mails that another batch may take first: batch_id, bseq, rule, value and key.

    These are values that several batches claim, and keys beyond the stored ones, which may be generated.
    """
    key = F.when(F.col("supplies_key"), F.col("key"))
    claims = judged.select("batch_id", F.lit("primary_key").alias("rule"), key.cast("string").alias("value"),
                           key.alias("key"))
    if spec.email_claim is not None:
        claims = claims.union(judged.select("batch_id", F.lit("unique"), "claimed_email",
                                            F.lit(None).cast("bigint")))
    claims = claims.where(F.col("value").isNotNull()).distinct()
    shared = claims.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("__claims")).where(
        (F.col("__claims") > 1)
        | ((F.col("rule") == "primary_key") & (F.col("value").cast("bigint") > stored_max)))
    return (claims.join(shared.drop("__claims"), ["rule", "value"])
            .join(batches.select("batch_id", "bseq"), "batch_id"))


def _taken_claims(claims: DataFrame, batches: DataFrame) -> DataFrame:
    """The rules (batch_id, rule) that claims break because an earlier accepted batch has the value."""
    claimed = claims.join(batches.select("batch_id", "accepted"), "batch_id")
    first = (claimed.where(F.col("accepted")).groupBy("rule", "value")
             .agg(F.min("bseq").alias("__first")))
    supplied = claimed.join(first, ["rule", "value"]).where(F.col("__first") < F.col("bseq"))

    # Ranges of generated keys are cut into buckets of fixed width, so that the match is an equi-join.
    ranges = (batches.where(F.col("accepted") & ~F.col("supplies_key") & (F.col("n_rows") > 0))
              .select(F.col("bseq").alias("__gseq"), (F.col("base") + 1).alias("__lo"),
                      (F.col("base") + F.col("n_rows")).alias("__hi")))
    ranges = ranges.withColumn("__bucket", F.explode(F.sequence(
        F.floor(F.col("__lo") / KEY_BUCKET), F.floor(F.col("__hi") / KEY_BUCKET))))
    generated = (claims.where(F.col("key").isNotNull())
                 .withColumn("__bucket", F.floor(F.col("key") / KEY_BUCKET)).join(ranges, "__bucket")
                 .where(F.col("key").between(F.col("__lo"), F.col("__hi"))
                        & (F.col("__gseq") < F.col("bseq"))))
    return supplied.select("batch_id", "rule").union(generated.select("batch_id", "rule"))


def _with_positions(rows: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, ... within each batch by line_no, which may have gaps.

    A window covers a slice of a batch's line numbers, so a batch of any size is split.
    """
    sliced = rows.withColumn("__slice", F.floor(F.col("line_no") / SLICE))
    before = (Window.partitionBy("batch_id").orderBy("__slice")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    slices = (sliced.groupBy("batch_id", "__slice").agg(F.count(F.lit(1)).alias("__rows"))
              .withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows"))
    place = F.row_number().over(Window.partitionBy("batch_id", "__slice").orderBy("line_no"))
    return (sliced.withColumn("__place", place).join(slices, ["batch_id", "__slice"])
            .withColumn("position", F.col("__before") + F.col("__place"))
            .drop("__slice", "__place", "__before"))


def _stored(table: DataFrame, label: str) -> DataFrame:
    """Written to the shared folder and read back: computed once, and of a size that Spark knows."""
    path = new_table_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)  # no job to find out the schema


def decide(spec: FeedSpec, judged: DataFrame, stored_max: int, row_count: int) -> LoadDecision:
    """Decide every batch of ``judged`` (the feed rule output) against the stored state.

    ``row_count`` is at least the number of rows.
    """
    email = spec.email_claim if spec.email_claim is not None else F.lit(None).cast("string")
    judged = _stored(judged.select(
        "arrived_at", "batch_id", "line_no", "supplies_key", "key", "rules", email.alias("claimed_email"),
        *[value.alias(name) for name, value in spec.values.items()]), "judged-rows")
    few = row_count <= IN_ORDER_ROWS
    state = (_decided_in_order if few else _decided_in_rounds)(spec, judged, stored_max)
    accepted = state.where(F.col("accepted")).select("batch_id", "base")
    key_value = F.when(F.col("supplies_key"), F.col("key")).otherwise(
        F.col("base") + F.col("position"))
    values = {**{name: F.col(name) for name in spec.values}, spec.key: key_value}
    rows = judged.join(accepted, "batch_id")
    in_batch = F.row_number().over(Window.partitionBy("batch_id").orderBy("line_no"))
    rows = (rows.withColumn("position", in_batch) if few else _with_positions(rows)).select(
        "batch_id", "line_no", "arrived_at",
        *[values[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    outcomes = state.select(F.lit(spec.feed).alias("feed"), "batch_id", F.col("n_rows").alias("row_count"),
                            "accepted", "rules")
    return LoadDecision(rows, outcomes)


def _decided_in_order(spec: FeedSpec, judged: DataFrame, stored_max: int) -> DataFrame:
    """Each batch's n_rows, whether it is accepted, the rules it breaks and its key base, found in one task."""
    rows = judged.select("arrived_at", "batch_id", F.when(F.col("supplies_key"), F.col("key")).alias("key"),
                         "supplies_key", F.col("claimed_email").alias("email"), "rules")
    return _stored(rows.repartition(1).sortWithinPartitions("arrived_at", "batch_id").mapInArrow(
        _in_order(stored_max),
        "batch_id long, n_rows long, accepted boolean, rules array<string>, base long"), "decided-batches")


def _in_order(largest: int):
    """Apply batches one after the other, as an insert would, starting after the key ``largest``."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist()
                             for name in ("batch_id", "key", "supplies_key", "email", "rules")))

    def decide_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = largest  # the greatest key so far
        keys, emails = set(), set()
        first_generated, last_generated = [], []  # the ranges of generated keys, in ascending order
        decided = []
        for batch_id, rows in groupby(rows_of(batches), itemgetter(0)):
            _, own_keys, supplies, own_emails, rules = zip(*rows)
            broken = {rule for row_rules in rules for rule in row_rules}
            new_keys = {key for key in own_keys if key is not None}
            new_emails = {email for email in own_emails if email is not None}

            def generated(key: int) -> bool:
                place = bisect_right(first_generated, key) - 1
                return place >= 0 and key <= last_generated[place]

            if not keys.isdisjoint(new_keys) or any(map(generated, new_keys)):
                broken.add("primary_key")
            if not emails.isdisjoint(new_emails):
                broken.add("unique")
            decided.append((batch_id, len(rules), not broken, sorted(broken), last))
            if broken:
                continue
            keys |= new_keys
            emails |= new_emails
            if supplies[0]:
                last = max(last, *new_keys)
            else:
                first_generated.append(last + 1)
                last += len(rules)
                last_generated.append(last)
        kinds = pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.string()), pa.int64()
        columns = zip(*decided) if decided else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                         names=["batch_id", "n_rows", "accepted", "rules", "base"])
    return decide_batches


def _decided_in_rounds(spec: FeedSpec, judged: DataFrame, stored_max: int) -> DataFrame:
    """What ``_decided_in_order`` returns, found for all batches at once in as many rounds as it takes."""
    state = _stored(_batch_summary(judged)
                    .withColumn("static_ok", F.size("static_rules") == 0)
                    .withColumn("accepted", F.col("static_ok")), "batches")
    claims = _stored(_contested_claims(spec, judged, state, stored_max), "contested-claims")
    while True:
        based = _with_key_base(state.drop("base", "dynamic_rules"), stored_max)
        dynamic = (_taken_claims(claims, based).groupBy("batch_id")
                   .agg(F.collect_set("rule").alias("dynamic_rules")))
        decided = _stored(
            based.join(dynamic, "batch_id", "left")
            .withColumn("dynamic_rules", F.coalesce("dynamic_rules", F.array().cast("array<string>")))
            .withColumn("next", F.col("static_ok") & (F.size("dynamic_rules") == 0)), "decided-batches")
        settled = decided.where("next <> accepted").isEmpty()
        state = decided.withColumn("accepted", F.col("next")).drop("next")
        if settled:
            break
    rules = F.array_sort(F.array_union("static_rules", "dynamic_rules"))
    return state.select("batch_id", "n_rows", "accepted", rules.alias("rules"), "base")


def judge(spec: FeedSpec, feed: DataFrame, stored: DataFrame,
          parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply the row rules of ``spec``'s feed against the stored table (and order parents).

    Only the range of supplied keys is read from the stored key column, since a load checks a few
    incoming keys against a large, growing table.
    """
    if spec.feed == "customer_feed":
        return customer_rows(feed, stored, loading=True)
    if spec.feed == "product_feed":
        return product_rows(feed, stored, loading=True)
    parents = parents or {}
    return order_rows(feed, stored, parents["customers"], parents["products"], loading=True)


@dataclass(frozen=True)
class LoadTarget:
    """Where one feed's load writes: the growing table, the accepted-row log and the
    quarantine record (one outcome row per decided batch)."""

    table: GrowingTable
    accepted_log: SegmentedTable
    quarantine: SegmentedTable


def open_target(spark: SparkSession, spec: FeedSpec, name: str, base_path: str, folder: str
                ) -> LoadTarget:
    """Open (or reopen after a restart) the tables of a load below ``folder``."""
    table = GrowingTable.open(spark, name, base_path, f"{folder}/appended", spec.schema)
    log = SegmentedTable.open(spark, f"{name}_accepted", f"{folder}/accepted", spec.log_schema)
    quarantine = SegmentedTable.open(spark, f"{name}_outcomes", f"{folder}/outcomes",
                                     OUTCOME_SCHEMA)
    return LoadTarget(table, log, quarantine)


def apply_feed(spec: FeedSpec, feed: DataFrame, target: LoadTarget,
               parents: dict[str, DataFrame] | None = None,
               on_decided: Callable[[LoadDecision, str], None] | None = None) -> bool:
    """Load the batches of ``feed`` not yet decided; returns False when nothing was pending.

    Batches already in the quarantine record (accepted or not) are skipped, so re-delivered
    copies and re-runs never store a row twice.  Results go to one segment named after the
    first pending batch.  The accepted rows are written first, then ``on_decided(decision,
    segment)`` runs (for reports kept current from the accepted rows), and the outcome record,
    which marks the batches as done, is written last.  A run that was stopped before that has left
    segments without a record; the next run empties them before it decides anything, so the
    batches of the stopped run may come back together with others.
    """
    _empty_unfinished(target, on_decided)
    pending = feed
    if target.quarantine.segments():
        # Incoming batch ids are recent: read only their range of the ever-growing outcome record.
        decided = present_values(feed, "batch_id", target.quarantine.read(), "batch_id",
                                 name="batch_id", in_range=True)
        pending = feed.join(decided, "batch_id", "left_anti")
    # The row rules read the pending rows several times and join them with what is stored.
    pending = _stored(pending, "pending-rows")
    first, row_count = pending.agg(F.min(F.struct("arrived_at", "batch_id")), F.count(F.lit(1))).first()
    if first is None:
        return False
    segment = f"{first['arrived_at']:%Y%m%d%H%M%S%f}-{first['batch_id']}"
    stored_max = target.table.max_of(spec.key) or 0
    decision = decide(spec, judge(spec, pending, target.table.read(), parents), stored_max, row_count)
    rows, outcomes = _stored(decision.rows, "accepted-rows"), decision.outcomes
    target.accepted_log.write_segment(rows, segment)
    target.table.appended.write_segment(rows, segment)
    if on_decided is not None:
        on_decided(LoadDecision(rows, outcomes), segment)
    target.quarantine.write_segment(outcomes, segment)
    return True


def _empty_unfinished(target: LoadTarget, on_decided: Callable[[LoadDecision, str], None] | None
                      ) -> None:
    """Empty the segments that stopped runs have left without an outcome record."""
    log = target.accepted_log
    nothing = LoadDecision(log.spark.createDataFrame([], log.schema).withColumn("arrived_at", F.localtimestamp()),
                           log.spark.createDataFrame([], OUTCOME_SCHEMA))
    written = log.segments() | target.table.appended.segments()
    written = {segment for segment in written if not segment.startswith(MERGED)}
    for segment in sorted(written - target.quarantine.segments()):
        log.write_segment(nothing.rows, segment)
        target.table.appended.write_segment(nothing.rows, segment)
        if on_decided is not None:
            on_decided(nothing, segment)
        target.quarantine.write_segment(nothing.outcomes, segment)


def create_table(spark: SparkSession, spec: FeedSpec, name: str, folder: str) -> LoadTarget:
    """Create an empty table with ``spec``'s schema below ``folder``, ready for inserts."""
    base = f"{folder.rstrip('/')}/base"
    spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(base)
    return open_target(spark, spec, name, base, folder)


def insert_rows(spec: FeedSpec, rows: DataFrame, target: LoadTarget, order_by: list[Column],
                batch_id: int, now=None, parents: dict[str, DataFrame] | None = None) -> bool:
    """Insert ``rows`` as one batch, like ``INSERT INTO table (columns of rows) VALUES ...``.

    The columns of ``rows`` are the supplied columns; the others take their defaults (the
    next serial keys in ``order_by`` order, and ``now`` for the timestamp default, one clock
    reading for the whole batch, taken from the session clock when not given).  The batch is
    stored whole or not at all, under the same rules as a feed batch; returns whether it
    was accepted.  ``batch_id`` identifies the insert in the quarantine record.
    """
    spark = rows.sparkSession
    supplied = [c for c in rows.columns if c in spec.schema.fieldNames()]
    clock = now if now is not None else spark.range(1).select(F.localtimestamp()).first()[0]
    numbered = dense_sequence(rows.select(*supplied), order_by, name="line_no")
    batch = numbered.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.lit(clock).cast("timestamp_ntz").alias("arrived_at"),
        F.array(*[F.lit(c) for c in supplied]).alias("supplied"),
        *[(F.col(f.name) if f.name in supplied else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in spec.schema.fields])
    apply_feed(spec, batch, target, parents)
    decided = target.quarantine.read().where(F.col("batch_id") == batch_id)
    return bool(decided.select("accepted").first()[0])
