"""Declared schemas and column rules of the shop tables and their insert feeds.

The three stored tables follow the shop's database rules:

* customers(customer_id serial primary key, name varchar(100), email varchar(150) unique not null,
  created_at timestamp default now)
* products(product_id serial primary key, name varchar(100), category varchar(150),
  price numeric(10,2) check (price > 0))
* orders(order_id serial primary key, customer_id references customers, product_id references
  products, quantity int check (quantity > 0), order_date timestamp default now)

Keys are widened to 64 bits for scale.  Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

# The log of all prices a product has had; the latest is the one in products.
PRICE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

# Later changes to stored order lines; each row is the whole line as it is from then on.
ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    *ORDER_LINES.fields,
])

# Accounts of a partner shop, keyed by the partner.
PARTNER_CUSTOMERS = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

# Columns every feed row carries in front of the target table's columns.
FEED_HEADER = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("supplied", T.ArrayType(T.StringType())),
]

CUSTOMER_FEED = T.StructType(FEED_HEADER + list(CUSTOMERS.fields))
# Incoming prices carry a third decimal and may be out of range; they are coerced on load.
PRODUCT_FEED = T.StructType(
    FEED_HEADER + [f for f in PRODUCTS.fields if f.name != "price"]
    + [T.StructField("price", T.DecimalType(14, 3))])
ORDER_FEED = T.StructType(FEED_HEADER + list(ORDER_LINES.fields))

SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "price_changes": PRICE_CHANGES,
    "order_changes": ORDER_CHANGES,
    "partner_customers": PARTNER_CUSTOMERS,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_feed": ORDER_FEED,
}

# Character limits of the varchar columns.
TEXT_LIMITS = {
    "customers": {"name": 100, "email": 150},
    "products": {"name": 100, "category": 150},
}

# Which feed loads which table, and the table's serial key.
FEED_TARGET = {
    "customer_feed": ("customers", "customer_id"),
    "product_feed": ("products", "product_id"),
    "order_feed": ("order_lines", "order_id"),
}
