"""Business aggregates over views, members and the catalog."""
