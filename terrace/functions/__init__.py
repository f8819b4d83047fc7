"""Column expressions for casting raw text, normalising labels and handling dates and times."""
