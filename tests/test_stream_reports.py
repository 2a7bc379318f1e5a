"""Reports kept current by streamed order batches, and the nightly load-then-report run, on the
odd tables, against SQL over the tables grown by the one-batch-at-a-time loader."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

import sequential_loader as seq
from cartwheel import jobs
from cartwheel.plans import reports
from conftest import as_multiset, data_dir, scratch_dir

FOLDER = "odd"
ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date"]


def _read(name):
    return pd.read_parquet(f"{data_dir(FOLDER)}/{name}.parquet")


def _rows(df):
    return as_multiset([tuple(map(str, r)) for r in df.collect()])


def _sql(con, sql):
    return as_multiset([tuple(map(str, r)) for r in con.sql(sql).fetchall()])


@pytest.fixture(scope="module")
def grown_orders():
    customers, products, orders = _read("customers"), _read("products"), _read("order_lines")
    accepted, _ = seq.load("order_feed", _read("order_feed"), orders, customers, products)
    added = pd.DataFrame(accepted)[ORDER_COLUMNS].astype(orders.dtypes.to_dict())
    con = duckdb.connect()
    con.register("order_lines", pd.concat([orders, added], ignore_index=True))
    con.register("products", products)
    con.register("customers", customers)
    return con


@pytest.mark.parametrize("job, sql", [
    ("stream_monthly_sales", reports.MONTHLY_SALES_SQL),
    ("stream_customer_spend", reports.CUSTOMER_SPEND_SUMMARY_SQL),
])
def test_stream_reports_equal_batch_reports(spark, grown_orders, job, sql):
    assert _rows(getattr(jobs, job)(spark, data_dir(FOLDER))) == _sql(grown_orders, sql)


def test_streamed_latest_orders_equal_the_report_over_grown_orders(spark, grown_orders):
    path = f"{scratch_dir()}/orders.parquet"
    grown_orders.execute("COPY (SELECT CAST(customer_id AS BIGINT) AS customer_id, order_date FROM order_lines) "
                         f"TO '{path}' (FORMAT parquet)")
    customers = spark.read.parquet(f"{data_dir(FOLDER)}/customers.parquet")
    want = reports.latest_order_per_customer(customers, spark.read.parquet(path))
    assert _rows(jobs.stream_latest_order_per_customer(spark, data_dir(FOLDER))) == _rows(want)


def test_nightly_load_then_spend_view(spark):
    customers, products, orders = _read("customers"), _read("products"), _read("order_lines")
    new_customers, _ = seq.load("customer_feed", _read("customer_feed"), customers)
    new_products, _ = seq.load("product_feed", _read("product_feed"), products)
    all_customers = pd.concat(
        [customers, pd.DataFrame(new_customers)[list(customers.columns)]], ignore_index=True)
    all_products = pd.concat(
        [products, pd.DataFrame(new_products)[list(products.columns)].astype({"price": object})],
        ignore_index=True)
    new_orders, _ = seq.load("order_feed", _read("order_feed"), orders, all_customers, all_products)
    all_orders = pd.concat(
        [orders, pd.DataFrame(new_orders)[ORDER_COLUMNS].astype(orders.dtypes.to_dict())],
        ignore_index=True)
    con = duckdb.connect()
    con.register("customers", all_customers)
    con.register("products", all_products)
    con.register("order_lines", all_orders)
    got = _rows(jobs.spend_summary_after_load(spark, data_dir(FOLDER)))
    assert got == _sql(con, reports.CUSTOMER_SPEND_SUMMARY_SQL)
