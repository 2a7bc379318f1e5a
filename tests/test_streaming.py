"""Streaming loads: several micro-batches, re-delivered copies, a stop and a restart.

The order feed is split into files by arrival order; a later file repeats rows of an early
batch, as a re-delivery would.  The final result must equal the batch load.
"""

from __future__ import annotations

import os
import shutil
import uuid

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import sequential_loader as seq
from cartwheel import streaming
from cartwheel.plans import loading, reports
from cartwheel.schema import SCHEMAS
from cartwheel.streaming import loaders
from conftest import as_multiset, data_dir, scratch_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def feed_files():
    """The order feed cut into four files by arrival, plus one file of re-delivered copies."""
    table = pq.read_table(f"{data_dir(FOLDER)}/order_feed.parquet")
    feed = table.select(["batch_id", "arrived_at"]).to_pandas()
    order = feed.sort_values(["arrived_at", "batch_id"])["batch_id"].drop_duplicates().tolist()
    parts = [order[i * len(order) // 4:(i + 1) * len(order) // 4] for i in range(4)]
    folder = scratch_dir()
    files = []
    for i, batch_ids in enumerate(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.filter(pc.is_in(table["batch_id"], pa.array(batch_ids))), path)
        files.append(path)
    copies = table.filter(pc.equal(table["batch_id"], order[0])).slice(0, 5)
    path = f"{folder}/part-4.parquet"
    pq.write_table(copies, path)
    files.append(path)
    return files


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMAS["order_feed"]).option("maxFilesPerTrigger", "1")
            .parquet(folder))


def test_stream_load_restarts_without_double_counting(spark, feed_files):
    path = data_dir(FOLDER)
    spec = loading.order_spec()
    parents = {"customers": spark.read.parquet(f"{path}/customers.parquet"),
               "products": spark.read.parquet(f"{path}/products.parquet")}
    work = scratch_dir()
    target = loading.open_target(spark, spec, f"o_{uuid.uuid4().hex[:8]}",
                                 f"{path}/order_lines.parquet", f"{work}/tables")
    incoming = f"{work}/incoming"
    checkpoint = f"{work}/checkpoint"
    agg = streaming.RunningAggregate.open(
        spark, f"m_{uuid.uuid4().hex[:8]}", f"{work}/monthly", loaders.MONTHLY_PARTIALS,
        ("month",), {"revenue": "sum", "terms": "sum"})
    products = parents["products"]
    agg.seed(loaders.monthly_revenue_partials(spark.read.parquet(f"{path}/order_lines.parquet"),
                                              products))

    def keep_current(decision, segment):
        agg.add(loaders.monthly_revenue_partials(decision.rows, products), segment)

    os.makedirs(incoming)

    def deliver(files):
        # The file source takes files in modification-time order: keep arrival order.
        for f in files:
            dest = shutil.copy(f, incoming)
            stamp = 1_700_000_000 + feed_files.index(f)
            os.utime(dest, (stamp, stamp))

    deliver(feed_files[:2])
    streaming.run_stream_load(_stream(spark, incoming), spec, target, checkpoint, parents,
                              keep_current)
    first_run = target.accepted_log.read().count()
    deliver(feed_files[2:])                      # more files arrive; the job restarts
    streaming.run_stream_load(_stream(spark, incoming), spec, target, checkpoint, parents,
                              keep_current)
    got = target.accepted_log.read().toPandas()
    feed = pd.read_parquet(f"{path}/order_feed.parquet")
    exp_rows, exp_out = seq.load("order_feed", feed, pd.read_parquet(f"{path}/order_lines.parquet"),
                                 pd.read_parquet(f"{path}/customers.parquet"),
                                 pd.read_parquet(f"{path}/products.parquet"))
    assert 0 < first_run < len(got)
    assert sorted((int(r.batch_id), int(r.line_no), int(r.order_id)) for r in got.itertuples()) == \
        sorted((r["batch_id"], r["line_no"], r["order_id"]) for r in exp_rows)
    outcomes = {int(r.batch_id): (bool(r.accepted), sorted(r.rules))
                for r in target.quarantine.read().toPandas().itertuples()}
    assert outcomes == exp_out

    # monthly revenue kept current equals the report over the grown table, late rows included
    grown = pd.concat([pd.read_parquet(f"{path}/order_lines.parquet"),
                       pd.DataFrame(exp_rows)[["order_id", "customer_id", "product_id",
                                               "quantity", "order_date"]]], ignore_index=True)
    con = duckdb.connect()
    con.register("order_lines", grown)
    con.register("products", pd.read_parquet(f"{path}/products.parquet"))
    want = [tuple(map(str, r)) for r in con.sql(reports.MONTHLY_SALES_SQL).fetchall()]
    have = [tuple(map(str, r)) for r in loaders.monthly_revenue_report(agg).collect()]
    assert as_multiset(have) == as_multiset(want)


def test_customer_stream_matches_batch_rules(spark):
    """E-mails and keys taken in one micro-batch are seen by the next ones."""
    path = data_dir(FOLDER)
    table = pq.read_table(f"{path}/customer_feed.parquet")
    feed = table.select(["batch_id", "arrived_at"]).to_pandas()
    order = feed.sort_values(["arrived_at", "batch_id"])["batch_id"].drop_duplicates().tolist()
    work = scratch_dir()
    incoming = f"{work}/incoming"
    os.makedirs(incoming)
    for i in range(3):
        part = order[i * len(order) // 3:(i + 1) * len(order) // 3]
        dest = f"{incoming}/part-{i}.parquet"
        pq.write_table(table.filter(pc.is_in(table["batch_id"], pa.array(part))), dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
    spec = loading.customer_spec()
    target = loading.open_target(spark, spec, f"c_{uuid.uuid4().hex[:8]}",
                                 f"{path}/customers.parquet", f"{work}/tables")
    stream = (spark.readStream.schema(SCHEMAS["customer_feed"]).option("maxFilesPerTrigger", "1")
              .parquet(incoming))
    streaming.run_stream_load(stream, spec, target, f"{work}/checkpoint")
    got = target.accepted_log.read().toPandas()
    exp_rows, exp_out = seq.load("customer_feed", pd.read_parquet(f"{path}/customer_feed.parquet"),
                                 pd.read_parquet(f"{path}/customers.parquet"))
    assert sorted((int(r.batch_id), int(r.line_no), int(r.customer_id), r.email)
                  for r in got.itertuples()) == \
        sorted((r["batch_id"], r["line_no"], r["customer_id"], r["email"]) for r in exp_rows)
    outcomes = {int(r.batch_id): (bool(r.accepted), sorted(r.rules))
                for r in target.quarantine.read().toPandas().itertuples()}
    assert outcomes == exp_out
