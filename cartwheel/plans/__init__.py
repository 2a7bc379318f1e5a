"""Query plans: reports, feed checks, batch loading and table layout."""
