"""Readers for landing files and exported feeds, and the ledger of processed files."""
