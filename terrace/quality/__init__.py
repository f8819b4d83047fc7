"""Data quality checks for landed files, raw rows and downstream tables."""
