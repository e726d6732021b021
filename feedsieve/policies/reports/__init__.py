"""Data quality reports on the feeds: validation failures, sender metrics and trends."""
