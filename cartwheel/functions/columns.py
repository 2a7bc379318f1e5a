"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact money amount of an order line: decimal(10,2) price times int quantity.

    The product is decimal(21,2); it is null when either input is null.
    """
    return F.col(price) * F.col(quantity) if isinstance(price, str) else price * quantity


def month_start(ts: Column | str) -> Column:
    """Midnight on the first day of the timestamp's month, as timestamp_ntz.

    Goes through ``date`` so that no session time zone takes part; a null stays null.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(col.cast("date"), "month").cast("timestamp_ntz")


def coerce_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """The value as a numeric(precision, scale) column stores it.

    Rounded to ``scale`` places, half away from zero (1.005 -> 1.01, -0.005 -> -0.01); null
    when the input is null or the rounded magnitude needs more than precision - scale digits
    before the point.
    """
    col = F.col(value) if isinstance(value, str) else value
    rounded = F.round(col, scale)
    return F.when(F.abs(rounded) < F.lit(10 ** (precision - scale)),
                  rounded.try_cast(f"decimal({precision},{scale})"))


def decimal_overflows(value: Column | str, precision: int, scale: int) -> Column:
    """True when the rounded value does not fit numeric(precision, scale); false for null."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.abs(F.round(col, scale)) >= F.lit(10 ** (precision - scale)),
                      F.lit(False))


def round_to_cents(price: Column | str) -> Column:
    """A price as numeric(10,2) stores it (see ``coerce_decimal``)."""
    return coerce_decimal(price, 10, 2)


def price_overflows(price: Column | str) -> Column:
    """True when the price rounded to cents is 100,000,000 or more in magnitude; false for null."""
    return decimal_overflows(price, 10, 2)


def fits_after_cut(text: Column | str, limit: int) -> Column:
    """True when the value is within ``limit`` characters once trailing plain spaces are cut.

    Characters are Unicode code points.  Only U+0020 counts as cuttable; tabs and other white
    space are text.  Null is treated as fitting.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.char_length(F.rtrim(col)) <= F.lit(limit), F.lit(True))


def cut_to_limit(text: Column | str, limit: int) -> Column:
    """The value as stored in a varchar(limit) column: its first ``limit`` characters."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(F.char_length(col) > F.lit(limit), F.substring(col, 1, limit)).otherwise(col)


def supplies(column: str) -> Column:
    """True for feed rows whose batch names ``column`` in its supplied list."""
    return F.array_contains(F.col("supplied"), F.lit(column))
