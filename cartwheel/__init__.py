"""cartwheel: order analytics for an online shop on Apache Spark.

The library works on three stored tables (customers, products, order_lines) and
three raw insert feeds (customer_feed, product_feed, order_feed).  It provides:

* ``cartwheel.plans.reports`` – the shop's reports (multi-product customers,
  monthly sales, per-category leaders, ...), as DataFrame-to-DataFrame functions;
* ``cartwheel.plans.feed_checks`` – distributed integrity checks of the raw feeds;
* ``cartwheel.plans.constraints`` – primary key, unique, not null, check, foreign key and
  length checks on any DataFrame, and an audit of the stored tables;
* ``cartwheel.plans.quality`` – repeated order submissions and e-mails differing by case;
* ``cartwheel.plans.loading`` – whole-batch validation and loading of the feeds, and
  ``create_table`` / ``insert_rows`` for INSERT-style loading;
* ``cartwheel.plans.layout`` – a customer-keyed (bucketed) layout of order lines;
* ``cartwheel.streaming`` – the same loads and reports as Structured Streaming jobs;
* ``cartwheel.jobs`` – one ``(spark, data_dir)`` entry point per job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs", "session"]
