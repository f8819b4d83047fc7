"""Entry points that run the reports on a directory of exported feeds.

Reports that count users rather than views skip view deduplication to avoid a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.reports import activity, courses, estimates, journeys, members
from terrace.session import new_scratch_path
from terrace.sources.exports import (
    read_export,
    read_member_records,
    read_view_rows,
    read_views,
)
from terrace.tables.table import Table
from terrace.tables.writes import overwrite


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per platform and part of day."""
    return activity.platform_counts(read_views(spark, data_dir))


def course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per course and part of day."""
    return activity.course_counts(read_views(spark, data_dir))


def platform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct users per platform and part of day."""
    return activity.platform_users(read_views(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and users by platform, course and part of day, with all subtotals."""
    return activity.activity_cube(read_views(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over rolling 1-, 7- and 28-day windows."""
    return activity.rolling_active_users(read_view_rows(spark, data_dir))


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed courses per part of day."""
    return courses.top_courses(
        read_views(spark, data_dir), read_export(spark, data_dir, "courses")
    )


def trending_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten fastest-growing courses."""
    return courses.trending_courses(read_view_rows(spark, data_dir))


def chapter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer drop-off by chapter for each course."""
    chapters = read_export(spark, data_dir, "chapters")
    return courses.chapter_funnel(read_view_rows(spark, data_dir), chapters)


def courses_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's ten most similar courses by audience overlap."""
    return courses.courses_viewed_together(read_view_rows(spark, data_dir))


def category_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly watch time per category."""
    feeds = ("player_views", "courses", "chapters")
    return courses.category_watch_time(
        *(read_export(spark, data_dir, feed) for feed in feeds)
    )


def views_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views by the member's plan as of the view date."""
    return members.views_by_plan(
        read_views(spark, data_dir), read_member_records(spark, data_dir)
    )


def views_by_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per part of day in each member's local time zone."""
    records = read_member_records(spark, data_dir)
    return members.views_by_local_time(read_views(spark, data_dir), records)


def course_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience size, mean age and median salary per course."""
    records = read_member_records(spark, data_dir)
    return members.course_audiences(read_view_rows(spark, data_dir), records)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly sign-up cohort."""
    records = read_member_records(spark, data_dir)
    return members.weekly_retention(read_view_rows(spark, data_dir), records)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views."""
    return journeys.viewing_sessions(read_views(spark, data_dir))


def platform_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between platforms."""
    return journeys.platform_switches(read_views(spark, data_dir))


def course_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score courses by PageRank over course-to-course transitions."""
    return journeys.course_flow_rank(read_views(spark, data_dir))


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared devices."""
    return journeys.device_groups(read_export(spark, data_dir, "player_views"))


def audience_estimates(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Write a sketch per course and day, then use them to estimate weekly and all-time viewers."""
    sketch_table = Table(
        spark, f"{lake or new_scratch_path(spark)}/gold/audience_sketches"
    )
    overwrite(
        sketch_table, estimates.daily_audience_sketches(read_view_rows(spark, data_dir))
    )
    return estimates.estimate_audience(sketch_table.read())


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per platform."""
    return estimates.arrival_delays(read_view_rows(spark, data_dir))


def heavy_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that generate a disproportionate share of a course's views."""
    return estimates.heavy_viewers(read_views(spark, data_dir))
