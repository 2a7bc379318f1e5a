"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the shop's Parquet tables (``customers.parquet``,
``products.parquet``, ``order_lines.parquet`` and the three feeds).  Jobs that write tables
put them in fresh folders below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel import streaming
from cartwheel.plans import (baskets, constraints, corrections, feed_checks, history, layout, loading, matching,
                             quality, quantiles, reports, sales, shop_loads)
from cartwheel.session import new_table_dir, shared_dir
from cartwheel.sources.store import content_stamp
from cartwheel.sources.tables import read_feed, read_shop, read_table, stream_feed, table_path
from cartwheel.streaming import loaders, sessions



def multi_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered more than two distinct products, by name."""
    s = read_shop(spark, data_dir)
    return reports.multi_product_customers(s.customers, s.order_lines)


def never_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that no order line refers to."""
    s = read_shop(spark, data_dir)
    return reports.never_ordered_products(s.products, s.order_lines)


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordering customer's latest order time, newest first."""
    s = read_shop(spark, data_dir)
    return reports.latest_order_per_customer(s.customers, s.order_lines)


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two biggest spenders of each product category."""
    s = read_shop(spark, data_dir)
    return reports.top_customers_per_category(s.customers, s.order_lines, s.products)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, oldest first, undated lines last."""
    s = read_shop(spark, data_dir)
    return reports.monthly_sales(s.order_lines, s.products)


def customer_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order lines ranked by recency (ties share a rank)."""
    s = read_shop(spark, data_dir)
    return reports.customer_order_ranks(s.customers, s.order_lines)


def customer_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend to date at every one of their order lines."""
    s = read_shop(spark, data_dir)
    return reports.customer_cumulative_spend(s.customers, s.order_lines, s.products)


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-revenue product(s) of each category, ties kept."""
    s = read_shop(spark, data_dir)
    return reports.top_product_per_category(s.products, s.order_lines)


def order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its exact amount, price times quantity."""
    s = read_shop(spark, data_dir)
    return sales.order_line_amounts(s.order_lines, s.products)


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with customer name, product attributes and amount."""
    s = read_shop(spark, data_dir)
    return sales.enriched_order_lines(s.order_lines, s.customers, s.products)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units sold per product category."""
    s = read_shop(spark, data_dir)
    return sales.revenue_by_category(s.order_lines, s.products)


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month and product category."""
    s = read_shop(spark, data_dir)
    return sales.monthly_sales_by_category(s.order_lines, s.products)


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each customer in each calendar month."""
    s = read_shop(spark, data_dir)
    return sales.customer_monthly_spend(s.order_lines, s.products)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct ordering customers per calendar month."""
    s = read_shop(spark, data_dir)
    return sales.monthly_active_customers(s.order_lines)


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with its running total from the first month."""
    s = read_shop(spark, data_dir)
    return sales.cumulative_monthly_revenue(s.order_lines, s.products)


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of every customer in every category they bought from."""
    s = read_shop(spark, data_dir)
    return reports.customer_category_spend(s.customers, s.order_lines, s.products)


def product_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered product ranked by revenue within its category."""
    s = read_shop(spark, data_dir)
    return sales.product_revenue_ranks(s.products, s.order_lines)


def product_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct customers per product, 0 when never ordered."""
    s = read_shop(spark, data_dir)
    return sales.product_customer_counts(s.products, s.order_lines)


def latest_order_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent order time of every ordered product."""
    s = read_shop(spark, data_dir)
    return sales.latest_order_per_product(s.order_lines)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers who never placed an order."""
    s = read_shop(spark, data_dir)
    return sales.customers_without_orders(s.customers, s.order_lines)


def top_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's three largest order lines by amount, ties kept."""
    s = read_shop(spark, data_dir)
    return sales.top_orders_per_customer(s.order_lines, s.products)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's order lines numbered 1, 2, 3 in time order."""
    s = read_shop(spark, data_dir)
    return sales.customer_order_sequence(s.order_lines)


def customer_spend_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 100 customers by total spend, ties at the cut kept."""
    s = read_shop(spark, data_dir)
    return sales.customer_spend_leaderboard(s.customers, s.order_lines, s.products)


def monthly_top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top product(s) of each category in each month."""
    s = read_shop(spark, data_dir)
    return sales.monthly_top_product_per_category(s.order_lines, s.products)


def dense_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines numbered 1..n in time order, as a new surrogate key."""
    s = read_shop(spark, data_dir)
    return sales.dense_order_numbers(s.order_lines)


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order lines in one global order, newest first."""
    s = read_shop(spark, data_dir)
    return sales.orders_newest_first(s.order_lines)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue split into revenue attributed to customers and the rest."""
    s = read_shop(spark, data_dir)
    return sales.revenue_reconciliation(s.order_lines, s.products, s.customers)


def approx_products_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per customer (HLL sketch)."""
    return sales.approx_products_per_customer(read_shop(spark, data_dir).order_lines)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HLL sketch)."""
    return sales.approx_monthly_active_customers(read_shop(spark, data_dir).order_lines)


def approx_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per ordered product (HLL sketch)."""
    return sales.approx_customers_per_product(read_shop(spark, data_dir).order_lines)


def _feeds(spark: SparkSession, data_dir: str):
    return (read_feed(spark, data_dir, "customer_feed"), read_feed(spark, data_dir, "product_feed"),
            read_feed(spark, data_dir, "order_feed"))


def feed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose supplied key is null, already stored or repeated."""
    s = read_shop(spark, data_dir)
    cf, pf, of = _feeds(spark, data_dir)
    return feed_checks.feed_key_violations(s.customers, s.products, s.order_lines, cf, pf, of)


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming customer rows whose e-mail is stored or carried twice."""
    s = read_shop(spark, data_dir)
    return feed_checks.duplicate_customer_emails(s.customers, _feeds(spark, data_dir)[0])


def missing_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming customer rows without an e-mail."""
    return feed_checks.missing_customer_emails(_feeds(spark, data_dir)[0])


def overlong_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming text values over their column limit, and whether a cut fits."""
    cf, pf, _ = _feeds(spark, data_dir)
    return feed_checks.overlong_text_values(cf, pf)


def feed_price_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming prices rounded to cents, with an overflow flag."""
    return feed_checks.feed_price_coercion(_feeds(spark, data_dir)[1])


def nonpositive_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming prices and quantities that break the > 0 checks."""
    _, pf, of = _feeds(spark, data_dir)
    return feed_checks.nonpositive_feed_values(pf, of)


def orphan_order_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming order rows referring to a missing customer or product."""
    s = read_shop(spark, data_dir)
    return feed_checks.orphan_order_references(_feeds(spark, data_dir)[2], s.customers, s.products)


def constraint_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and batches breaking each rule, per feed."""
    s = read_shop(spark, data_dir)
    cf, pf, of = _feeds(spark, data_dir)
    return feed_checks.constraint_violation_report(s.customers, s.products, s.order_lines,
                                                   cf, pf, of)


# ---------------------------------------------------------------------------------------------
# Loads, layout and streams: these write tables below the session's spark.checkpoint.dir, or, for
# loads and streams, below ``state``.  A later call with the same ``state`` continues from the tables
# and the progress that it finds there; without one, each call starts from the tables as given.

def _unique(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def _folder(spark: SparkSession, state: str | None, label: str) -> str:
    return f"{state.rstrip('/')}/{label}" if state else new_table_dir(spark, label)


def _load_target(spark: SparkSession, data_dir: str, spec: loading.FeedSpec, state: str | None
                 ) -> loading.LoadTarget:
    return loading.open_target(spark, spec, _unique(spec.table), table_path(data_dir, spec.table),
                               _folder(spark, state, spec.table))


def _load(spark: SparkSession, data_dir: str, spec: loading.FeedSpec, state: str | None
          ) -> loading.LoadTarget:
    shop = read_shop(spark, data_dir)
    target = _load_target(spark, data_dir, spec, state)
    loading.apply_feed(spec, read_feed(spark, data_dir, spec.feed), target,
                       {"customers": shop.customers, "products": shop.products})
    return target


def load_customer_batches(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load customer_feed batch by batch; returns the accepted rows as stored."""
    return _load(spark, data_dir, loading.customer_spec(), state).accepted_log.read()


def load_product_batches(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load product_feed batch by batch; returns the accepted rows as stored."""
    return _load(spark, data_dir, loading.product_spec(), state).accepted_log.read()


def load_order_batches(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load order_feed batch by batch; returns the accepted rows as stored."""
    return _load(spark, data_dir, loading.order_spec(), state).accepted_log.read()


def feed_batch_outcomes(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The quarantine record of all three feeds, each loaded against the tables as given."""
    records = [_load(spark, data_dir, spec, state).quarantine.read()
               for spec in (loading.customer_spec(), loading.product_spec(), loading.order_spec())]
    return records[0].unionByName(records[1]).unionByName(records[2])


def spend_summary_after_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Nightly run: load customers, then products, then orders; read the spend view."""
    targets = {spec.table: _load_target(spark, data_dir, spec, state)
               for spec in (loading.customer_spec(), loading.product_spec(), loading.order_spec())}
    view = _unique("customer_spend_summary")
    reports.register_spend_view(spark, targets["customers"].table.name,
                                targets["order_lines"].table.name,
                                targets["products"].table.name, view)
    for spec in (loading.customer_spec(), loading.product_spec()):
        loading.apply_feed(spec, read_feed(spark, data_dir, spec.feed), targets[spec.table])
    parents = {"customers": targets["customers"].table.read(),
               "products": targets["products"].table.read()}
    spec = loading.order_spec()
    loading.apply_feed(spec, read_feed(spark, data_dir, spec.feed), targets["order_lines"], parents)
    return spark.table(view)


def _write_layout(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    buckets = layout.bucket_count(spark, table_path(data_dir, "order_lines"))
    return layout.cluster_by_key(read_shop(spark, data_dir).order_lines, name, "customer_id", buckets,
                                 new_table_dir(spark, "order_lines_by_customer"))


def cluster_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order_lines bucketed by customer_id to a new table and read it back."""
    return _write_layout(spark, data_dir, _unique("order_lines_by_customer"))


def customer_layout_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay order_lines out by customer, load order_feed, add what it stored; returns the layout."""
    name = _unique("order_lines_by_customer")
    _write_layout(spark, data_dir, name)
    loaded = load_order_batches(spark, data_dir)
    layout.add_missing_rows(loaded, name, "customer_id",
                            layout.bucket_count(spark, table_path(data_dir, "order_lines")), "order_id")
    return spark.table(name)


def monthly_shop_loads(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load the three feeds month by month; tells what each month's run stored in each table."""
    loads = _all_loads(spark, data_dir, state)
    shop_loads.load_by_month(loads)
    return shop_loads.monthly_outcomes(loads)


def _all_loads(spark: SparkSession, data_dir: str, state: str | None) -> list[shop_loads.Load]:
    return [(spec, read_feed(spark, data_dir, spec.feed), _load_target(spark, data_dir, spec, state))
            for spec in (loading.customer_spec(), loading.product_spec(), loading.order_spec())]


def tidy_shop_tables(spark: SparkSession, data_dir: str, state: str | None = None,
                     rows_per_file: int = 100_000) -> DataFrame:
    """Load the three feeds month by month and merge small files after each; tells how the tables stand."""
    loads = _all_loads(spark, data_dir, state)
    shop_loads.load_by_month(loads, rows_per_file)
    return shop_loads.table_states(loads)


def orders_of_customer(spark: SparkSession, data_dir: str, customer_id: int = 7) -> DataFrame:
    """Order lines of one customer (the busiest by default), read through the bucketed layout.

    The layout is written on the first call, and anew once the files of order_lines have changed.
    """
    source = table_path(data_dir, "order_lines")
    version = hashlib.sha1(f"{source} {content_stamp(spark, source)}".encode()).hexdigest()[:12]
    name = f"order_lines_by_customer_{version}"
    if not spark.catalog.tableExists(name):
        _write_layout(spark, data_dir, name)
    return layout.rows_of_key(spark, name, "customer_id", customer_id)


def _stream_load(spark: SparkSession, data_dir: str, spec: loading.FeedSpec, state: str | None,
                 on_decided=None) -> loading.LoadTarget:
    target = _load_target(spark, data_dir, spec, state)
    shop = read_shop(spark, data_dir)
    streaming.run_stream_load(stream_feed(spark, table_path(data_dir, spec.feed), spec.feed), spec, target,
                              _folder(spark, state, f"{spec.feed}_progress"),
                              {"customers": shop.customers, "products": shop.products}, on_decided)
    return target


def stream_load_customers(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load customer_feed as a stream; returns the accepted rows as stored."""
    return _stream_load(spark, data_dir, loading.customer_spec(), state).accepted_log.read()


def stream_load_products(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load product_feed as a stream; returns the accepted rows as stored."""
    return _stream_load(spark, data_dir, loading.product_spec(), state).accepted_log.read()


def stream_load_orders(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load order_feed as a stream; returns the accepted rows as stored."""
    return _stream_load(spark, data_dir, loading.order_spec(), state).accepted_log.read()


def _running(spark: SparkSession, state: str | None, label: str, schema, keys, merge
             ) -> streaming.RunningAggregate:
    return streaming.RunningAggregate.open(spark, _unique(label), _folder(spark, state, label),
                                           schema, keys, merge)


def stream_monthly_sales(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Monthly revenue over order_lines plus the order batches accepted as they stream in."""
    shop = read_shop(spark, data_dir)
    agg = _running(spark, state, "monthly_sales_partials", loaders.MONTHLY_PARTIALS, ("month",),
                   {"revenue": "sum", "terms": "sum"})
    agg.seed(loaders.monthly_revenue_partials(shop.order_lines, shop.products))
    _stream_load(spark, data_dir, loading.order_spec(), state, lambda decision, segment: agg.add(
        loaders.monthly_revenue_partials(decision.rows, shop.products), segment))
    return loaders.monthly_revenue_report(agg)


def stream_customer_spend(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every customer's total spend over order_lines plus streamed, accepted order batches."""
    shop = read_shop(spark, data_dir)
    agg = _running(spark, state, "customer_spend_partials", loaders.SPEND_PARTIALS, ("customer_id",),
                   {"total_spend": "sum", "terms": "sum"})
    agg.seed(loaders.customer_spend_partials(shop.order_lines, shop.products))
    _stream_load(spark, data_dir, loading.order_spec(), state, lambda decision, segment: agg.add(
        loaders.customer_spend_partials(decision.rows, shop.products), segment))
    return loaders.customer_spend_report(agg, shop.customers)


def stream_latest_order_per_customer(spark: SparkSession, data_dir: str, state: str | None = None
                                     ) -> DataFrame:
    """Each customer's latest order time over order_lines plus streamed, accepted batches."""
    shop = read_shop(spark, data_dir)
    agg = _running(spark, state, "latest_order_partials", loaders.LATEST_PARTIALS, ("customer_id",),
                   {"latest_order_date": "max"})
    agg.seed(loaders.latest_order_partials(shop.order_lines))
    _stream_load(spark, data_dir, loading.order_spec(), state, lambda decision, segment: agg.add(
        loaders.latest_order_partials(decision.rows), segment))
    return loaders.latest_order_report(agg, shop.customers)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the customer_spend_summary view over the shop tables and read it.

    The tables are exposed by name (views over their files), so the view re-reads them on
    every use.
    """
    names = {}
    for table in ("customers", "order_lines", "products"):
        names[table] = _unique(table)
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {names[table]} AS "
                  f"SELECT * FROM parquet.`{table_path(data_dir, table)}`")
    return reports.register_spend_view(spark, names["customers"], names["order_lines"],
                                       names["products"])


def repeated_order_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines equal in every column but order_id."""
    return quality.repeated_order_submissions(read_shop(spark, data_dir).order_lines)


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored e-mails that differ from another customer's only by case."""
    return quality.email_case_collisions(read_shop(spark, data_dir).customers)


def stored_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stored tables against every rule of the shop database."""
    s = read_shop(spark, data_dir)
    return constraints.stored_rule_violations(s.customers, s.products, s.order_lines)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month, counted in every later month."""
    return sales.customer_retention_cohorts(read_shop(spark, data_dir).order_lines)


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories stored in several spellings."""
    return quality.category_variants(read_shop(spark, data_dir).products)


def product_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product's customers who came back for it in another month."""
    return sales.product_repeat_purchase_rate(read_shop(spark, data_dir).order_lines)


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue at the prices of the time, beside revenue at today's prices.

    All order lines are first written with their sale prices, to a table in the shared folder.
    """
    s = read_shop(spark, data_dir)
    path = new_table_dir(spark, "lines-with-sale-prices")
    (history.lines_with_sale_prices(s.order_lines, s.products, read_table(spark, data_dir, "price_changes"))
     .write.parquet(path))
    return history.monthly_revenue_restatement(spark.read.parquet(path))


def next_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that most often follow each product in customers' histories."""
    return history.next_product_purchases(read_shop(spark, data_dir).order_lines)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering customers graded by recency, frequency and spend."""
    s = read_shop(spark, data_dir)
    shared_dir(spark)  # checkpoints need it
    return history.customer_rfm_scores(s.customers, s.order_lines, s.products)


def customer_buying_sessions(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Load order_feed as a stream and group each customer's accepted lines into buying sessions."""
    found = sessions.BuyingSessions.open(spark, _unique("sessions"), _folder(spark, state, "sessions"))
    products = read_shop(spark, data_dir).products
    _stream_load(spark, data_dir, loading.order_spec(), state,
                 lambda decision, segment: found.add(decision.rows, products, segment))
    return found.read()


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and triples of products that at least one in 200 customers has bought."""
    return baskets.frequent_product_sets(read_shop(spark, data_dir).order_lines, one_in=200)


def line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of order amounts per month and category, from stored summaries."""
    shop = read_shop(spark, data_dir)
    path = new_table_dir(spark, "amount-summaries")
    quantiles.amount_summaries(shop.order_lines, shop.products).write.parquet(path)
    return quantiles.amount_quantiles(spark.read.parquet(path), "month", "category")


def monthly_sales_corrections(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Apply order_changes to the stored order lines and tell which months' revenue that corrects."""
    shop = read_shop(spark, data_dir)
    corrected = corrections.CorrectedSales.open(spark, _unique("corrected_sales"), _folder(spark, state, "corrected_sales"))
    return corrected.apply(shop.order_lines, read_table(spark, data_dir, "order_changes"), shop.products)


def table_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order_lines before and after order_changes, and list what differs between the two tables."""
    lines = read_shop(spark, data_dir).order_lines
    versions = []
    for version in (lines, corrections.corrected_lines(lines, read_table(spark, data_dir, "order_changes"))):
        path = new_table_dir(spark, "order-lines-version")
        version.write.parquet(path)
        versions.append(spark.read.parquet(path))
    return corrections.version_changes(*versions, key="order_id")


def product_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much further buying each product leads to, directly or through the products bought after it."""
    return history.product_influence(read_shop(spark, data_dir).order_lines)


def likely_double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of the partner shop that seem to belong to customers, by similar names and e-mails."""
    return matching.likely_double_registrations(read_table(spark, data_dir, "partner_customers"),
                                                read_shop(spark, data_dir).customers)
