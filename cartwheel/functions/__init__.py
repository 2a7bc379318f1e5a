"""Column expressions shared by the reports and the loaders (all built-in, JVM-side)."""

from cartwheel.functions.columns import (
    coerce_decimal,
    cut_to_limit,
    decimal_overflows,
    fits_after_cut,
    line_amount,
    month_start,
    round_to_cents,
    price_overflows,
    supplies,
)

__all__ = ["coerce_decimal", "decimal_overflows", "cut_to_limit", "fits_after_cut", "line_amount", "month_start", "round_to_cents",
           "price_overflows", "supplies"]
