"""Readers for the service's feeds and catalog, each exported to one folder as `<name>.parquet`.

Raw feeds store their values as strings and record each row's arrival time in `landed_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.columns import cast_columns, empty_to_null, cast_ntz_to_timestamp
from terrace.operators.dedupe import drop_duplicates
from terrace.session import configure, scale_shuffle_partitions

# View events have no ID, so these five columns form the natural key.
VIEW_COLUMNS = ("timestamp", "user_id", "platform", "course_id", "chapter_id")

# Target types for each raw feed's string columns. Unlisted columns remain strings.
VIEW_TYPES = {"timestamp": "timestamp", "course_id": "int", "chapter_id": "int"}
MEMBER_TYPES = {
    "age": "int",
    "created_date": "date",
    "updated_date": "date",
    "salary": "decimal(10,2)",
    "last_login": "timestamp",
}
SETTING_TYPES = {
    "updated_date": "date",
    "newsletter": "boolean",
    "playback_speed": "double",
}

# Raw feed schemas for streaming reads, which can't infer them.
RAW_VIEW_SCHEMA = (
    "timestamp string, user_id string, platform string, course_id string, chapter_id string, "
    "file_id bigint, landed_at timestamp"
)
RAW_MEMBER_SCHEMA = (
    "record_id bigint, user_id string, age string, created_date string, updated_date string, "
    "salary string, last_login string, plan_name string, time_zone string, landed_at timestamp"
)


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
    return cast_ntz_to_timestamp(scale_shuffle_partitions(df))


def cast_views(raw_views: DataFrame) -> DataFrame:
    return empty_to_null(cast_columns(raw_views, VIEW_TYPES))


def cast_members(raw_members: DataFrame) -> DataFrame:
    return empty_to_null(cast_columns(raw_members, MEMBER_TYPES))


def cast_settings(raw_settings: DataFrame) -> DataFrame:
    return empty_to_null(cast_columns(raw_settings, SETTING_TYPES))


def read_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed view events without deduplicating, for jobs that are unaffected by duplicates."""
    return cast_views(read_export(spark, data_dir, "raw_views"))


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated view events."""
    return drop_duplicates(read_view_rows(spark, data_dir).select(*VIEW_COLUMNS))


def read_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all typed member records. A higher `record_id` indicates a newer record."""
    return cast_members(read_export(spark, data_dir, "raw_members"))
