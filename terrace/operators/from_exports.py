"""Run individual transformation steps on a directory of exported feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.functions.text import fold_label, null_if_empty
from terrace.operators.columns import (
    cast_columns,
    empty_to_null,
    stamp_load_time,
    with_part_of_day,
)
from terrace.operators.dedupe import drop_duplicates
from terrace.operators.steps import apply_steps
from terrace.sources.backfill import FIRST_LOAD_TIME
from terrace.sources.exports import (
    MEMBER_TYPES,
    SETTING_TYPES,
    VIEW_COLUMNS,
    VIEW_TYPES,
    read_export,
)


def typed_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read member records, casting numbers, dates and timestamps and leaving other text as is."""
    return cast_columns(
        read_export(spark, data_dir, "raw_members").drop("landed_at"), MEMBER_TYPES
    )


def typed_setting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read settings records, casting the date, boolean and double columns."""
    settings = read_export(spark, data_dir, "raw_member_settings")
    return cast_columns(settings.drop("landed_at"), SETTING_TYPES)


def distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the view feed and drop exact duplicates."""
    return drop_duplicates(read_export(spark, data_dir, "raw_views"))


def distinct_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate player reports on `report_id`, since some were written twice."""
    return drop_duplicates(read_export(spark, data_dir, "player_views"), ["report_id"])


def stamped_setting_records(
    spark: SparkSession, data_dir: str, at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Read settings records and add the load timestamp."""
    return stamp_load_time(read_export(spark, data_dir, "raw_member_settings"), at)


def labelled_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player report with its part of the day."""
    reports = read_export(spark, data_dir, "player_views")
    return with_part_of_day(reports.select("report_id", "timestamp"))


def cleaned_views(
    spark: SparkSession, data_dir: str, at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Apply the standard silver steps to the view feed: cast, deduplicate, add load metadata."""
    steps = [{"data_type_converter": VIEW_TYPES}, "drop_duplicates", "add_metadata"]
    return apply_steps(_read_raw_views(spark, data_dir), steps, at)


def views_by_spelling(
    spark: SparkSession, data_dir: str, at: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Normalize platform labels in the view feed and deduplicate on the uncast values.

    Deduplication runs before casting, so both `7` and `007` are kept. The first step shows how to
    combine a plain function with declarative steps.
    """

    def normalize_platforms(df: DataFrame) -> DataFrame:
        return df.withColumn("platform", null_if_empty(fold_label(col("platform"))))

    steps = [
        normalize_platforms,
        {"drop_duplicates": {"columns": VIEW_COLUMNS}},
        {"data_type_converter": VIEW_TYPES},
        "add_part_of_day",
        "add_metadata",
    ]
    return apply_steps(_read_raw_views(spark, data_dir), steps, at)


def _read_raw_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_to_null(
        read_export(spark, data_dir, "raw_views").select(*VIEW_COLUMNS)
    )
