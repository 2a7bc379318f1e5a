"""Structured Streaming versions of the feed loads and of the reports kept current by them."""

from cartwheel.streaming.loaders import (
    RunningAggregate,
    customer_spend_partials,
    latest_order_partials,
    monthly_revenue_partials,
    run_stream_load,
)

__all__ = ["RunningAggregate", "customer_spend_partials", "latest_order_partials",
           "monthly_revenue_partials", "run_stream_load"]
