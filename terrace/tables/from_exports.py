"""Keyed tables built directly from a folder of exported feeds.

Tables are written under `lake_path`, or a new scratch path by default, and read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.operators.dedupe import drop_duplicates, keep_latest
from terrace.operators.joins import Key
from terrace.operators.merge import find_duplicate_keys
from terrace.session import new_scratch_path
from terrace.sources.backfill import TWO_RUNS, BackfillRun
from terrace.sources.exports import read_export, read_member_records, cast_settings
from terrace.sources.feed import read_table
from terrace.tables.table import Table
from terrace.tables.writes import AmbiguousUpsertError, upsert

USER_KEY = Key.of("user_id")


def stored_member_records(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Load all member records into a table keyed by user. The initial write skips key checks."""
    table = _get_silver_table(spark, lake_path, "member_records")
    upsert(table, read_member_records(spark, data_dir), USER_KEY)
    return table.read()


def stored_player_reports(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Write deduplicated player reports, including nested columns, and read them back by path."""
    table = _get_silver_table(spark, lake_path, "player_reports")
    key = Key.of("report_id")
    reports_df = drop_duplicates(
        read_export(spark, data_dir, "player_views"), key.columns
    )
    upsert(table, reports_df, key, unique=True)
    return read_table(spark, table.path)


def upserted_settings(
    spark: SparkSession,
    data_dir: str,
    lake_path: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Upsert each user's latest settings per run. Later runs overwrite values, even with nulls."""
    table = _get_silver_table(spark, lake_path, "member_settings")
    settings_df = cast_settings(read_export(spark, data_dir, "raw_member_settings"))
    for run in runs:
        latest_df = _get_latest_records(
            run.rows_of(settings_df), "newsletter", "playback_speed"
        )
        upsert(table, latest_df, USER_KEY, unique=True, batch=run.batch)
    return table.read()


def members_with_settings(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Upsert settings into members. Schema evolution adds two columns and keeps age and salary."""
    table = _get_silver_table(spark, lake_path, "members_with_settings")
    members_df = read_member_records(spark, data_dir)
    upsert(
        table,
        _get_latest_records(members_df, "age", "updated_date", "salary", "plan_name"),
        USER_KEY,
        unique=True,
    )
    settings_df = cast_settings(read_export(spark, data_dir, "raw_member_settings"))
    latest_df = _get_latest_records(
        settings_df, "updated_date", "plan_name", "newsletter", "playback_speed"
    )
    upsert(table, latest_df, USER_KEY, unique=True)
    return table.read()


def conflicting_plan_updates(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Try to upsert member plans from the settings feed and return users with duplicate keys.

    Each result has the user's `source_rows` count and unchanged `stored_plan_name`. If there are
    no conflicts, the upsert succeeds and the result is empty.
    """
    table = _get_silver_table(spark, lake_path, "plans")
    members_df = read_export(spark, data_dir, "raw_members")
    upsert(table, _get_latest_records(members_df, "plan_name"), USER_KEY, unique=True)
    updates_df = read_export(spark, data_dir, "raw_member_settings").select(
        "user_id", "plan_name"
    )
    try:
        upsert(table, updates_df, USER_KEY)
        conflicts_df = find_duplicate_keys(updates_df, USER_KEY).limit(0)
    except AmbiguousUpsertError as error:
        conflicts_df = error.keys
    stored_df = table.read().select(
        "user_id", col("plan_name").alias("stored_plan_name")
    )
    return conflicts_df.join(stored_df, "user_id")


def _get_silver_table(spark: SparkSession, lake_path: str | None, name: str) -> Table:
    return Table(spark, f"{lake_path or new_scratch_path(spark)}/silver/{name}")


def _get_latest_records(df: DataFrame, *value_columns: str) -> DataFrame:
    projected_df = df.select("user_id", "record_id", *value_columns)
    return keep_latest(projected_df, USER_KEY.columns, "record_id").drop("record_id")
