"""Erase accounts from silver, update gold, and filter those accounts out of later loads.

Requests are persisted first and kept permanently. Every other step works from the stored requests
and is idempotent, so an erasure interrupted at any point can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from terrace.operators.columns import filter_not_null
from terrace.operators.joins import Key, key_join
from terrace.tables.history import seal_history
from terrace.tables.table import Table
from terrace.tables.writes import delete_keys, insert_new

ACCOUNT_KEY = Key.of("user_id")


class ErasureRequests:
    """Account erasure requests, stored in the `requests` table."""

    def __init__(self, requests: Table) -> None:
        self.requests = requests

    def request(self, accounts_df: DataFrame) -> None:
        """Record an erasure request for each non-null `user_id`, so that `screen` filters it out."""
        insert_new(
            self.requests,
            filter_not_null(accounts_df, "user_id").select("user_id"),
            ACCOUNT_KEY,
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Drop accounts that requested erasure, keeping null `user_id`s. Use as a step in every load."""
        if not self.requests.exists():
            return df
        return key_join(df, self.requests.read(), ACCOUNT_KEY, "left_anti")

    def carry_out(
        self, silver_tables: Sequence[Table], update_gold: Callable[[], None]
    ) -> None:
        """Delete the accounts' rows, update gold, and seal the versions that still contain them.

        Gold is updated before sealing because incremental tables need to subtract the deleted rows.
        Files of sealed versions remain until retention deletes them (see `list_expired_folders`).
        """
        existing_tables = [table for table in silver_tables if table.exists()]
        for table in existing_tables:
            delete_keys(table, self.requests.read(), ACCOUNT_KEY)
        update_gold()
        for table in existing_tables:
            seal_history(table)
