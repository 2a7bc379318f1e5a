"""Reusable DataFrame operators built from Spark's public API."""

from cartwheel.operators.prefix import dense_sequence, exclusive_running_totals, running_total
from cartwheel.operators.ranking import peer_rank, top_n_per_group
from cartwheel.operators.lookup import present_values

__all__ = ["dense_sequence", "exclusive_running_totals", "peer_rank", "present_values",
           "running_total", "top_n_per_group"]
