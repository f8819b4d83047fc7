"""View activity by user, platform, course and time. `views` always has one row per view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_trunc,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from terrace.operators.columns import (
    LOAD_TIMESTAMP_COLUMN,
    PART_OF_DAY_COLUMN,
    with_part_of_day,
    filter_not_null,
)
from terrace.session import estimate_task_count

ACTIVE_WINDOW_DAYS = (1, 7, 28)
# Measured in on-disk view bytes: about 200,000 rows, each contributing to up to eight cube cells.
CUBE_BYTES_PER_TASK = 2 << 20


def count_by_part_of_day(views: DataFrame, dimension: str, name: str) -> DataFrame:
    """Count rows per `dimension` value (including null) and part of day, as the column `name`."""
    return (
        with_part_of_day(views)
        .groupBy(dimension, PART_OF_DAY_COLUMN)
        .agg(count("*").alias(name))
    )


def platform_counts(views: DataFrame) -> DataFrame:
    """Count rows per platform and part of day. Despite its name, `users_count` is a row count."""
    return count_by_part_of_day(views, "platform", "users_count")


def course_counts(views: DataFrame) -> DataFrame:
    """Count rows per course and part of day, without ranking or limiting the result."""
    return count_by_part_of_day(views, "course_id", "views_count")


def daily_course_counts(views: DataFrame) -> DataFrame:
    """Count rows per date, course and part of day, using the input's `view_date` if present."""
    day = col("view_date" if "view_date" in views.columns else "timestamp").cast("date")
    grouped = with_part_of_day(views).groupBy(
        day.alias("view_date"), "course_id", PART_OF_DAY_COLUMN
    )
    return grouped.agg(count("*").alias("views_count"))


def union_counts(platforms: DataFrame, courses: DataFrame) -> DataFrame:
    """Union the two gold count tables for a dashboard, with `gold_table` identifying the source.

    Both inputs must have the load timestamp column.
    """

    def align_schema(
        df: DataFrame, name: str, dimension: str, count_col: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("gold_table"),
            col(dimension).cast("string").alias("dimension"),
            PART_OF_DAY_COLUMN,
            col(count_col).alias("row_count"),
            LOAD_TIMESTAMP_COLUMN,
        )

    by_platform = align_schema(platforms, "users_platforms", "platform", "users_count")
    return by_platform.union(
        align_schema(courses, "most_viewed_courses", "course_id", "views_count")
    )


def count_views_and_users(views: DataFrame, *by: str) -> DataFrame:
    """Compute `views_count` and exact `distinct_users` per group.

    Spark first aggregates by group and user, so a large group is spread over many tasks.
    """
    distinct_users = count_distinct("user_id").alias("distinct_users")
    return views.groupBy(*by).agg(count("*").alias("views_count"), distinct_users)


def platform_users(views: DataFrame) -> DataFrame:
    """Count views, exact distinct users and anonymous views per platform and part of day."""
    grouped = _count_views_per_user(views, "platform").groupBy(
        "platform", PART_OF_DAY_COLUMN
    )
    return grouped.agg(
        F.sum("views").alias("views_count"),
        count("user_id").alias("distinct_users"),
        F.sum(when(isnull("user_id"), col("views")).otherwise(0)).alias(
            "anonymous_views"
        ),
    )


def activity_cube(views: DataFrame) -> DataFrame:
    """Build a cube of views and exact distinct users over platform, course and part of day.

    `rolled_up` is a bitmask of the omitted dimensions (4, 2 and 1 respectively), which
    distinguishes a subtotal from a group whose value is null.

    `cube` with a distinct count would shuffle every user eight times. Instead, each user's
    pre-aggregated rows (at most one per result row) are repartitioned once and rolled up locally.
    The partition count is explicit because Spark would size it on the data before the explode.
    """
    dimension_bits = {"platform": 4, "course_id": 2, PART_OF_DAY_COLUMN: 1}
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        _count_views_per_user(views, "platform", "course_id")
        .repartition(estimate_task_count(views, CUBE_BYTES_PER_TASK), "user_id")
        .withColumn("rolled_up", explode(lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits, "user_id")
        .agg(F.sum("views").alias("views"))
        .groupBy("rolled_up", *dimension_bits)
        .agg(
            F.sum("views").alias("views_count"),
            count("user_id").alias("distinct_users"),
        )
    )


def daily_activity(views: DataFrame) -> DataFrame:
    """Count views and distinct users per date, platform and part of day; skip null timestamps."""
    dated_views = filter_not_null(views, "timestamp").withColumn(
        "view_date", to_date("timestamp")
    )
    return count_views_and_users(
        with_part_of_day(dated_views), "view_date", "platform", PART_OF_DAY_COLUMN
    )


def hourly_category_activity(views: DataFrame, courses: DataFrame) -> DataFrame:
    """Count views and distinct users per hour and course category; skip null timestamps."""
    hour = date_trunc("hour", "timestamp")
    with_hour = filter_not_null(views, "timestamp").withColumn("hour_start", hour)
    with_category = with_hour.join(
        courses.select("course_id", "category"), "course_id", "left"
    )
    return count_views_and_users(with_category, "hour_start", "category")


def rolling_active_users(views: DataFrame) -> DataFrame:
    """Count exact distinct users over the trailing 1, 7 and 28 days, for dates with active users.

    Within a window, a user is counted on their last active day, so only the gap to their next
    active day matters. Rows are aggregated by day and gap before being exploded over the dates
    they cover. Duplicate views do not affect the result.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    valid_views = filter_not_null(views, "user_id", "timestamp")
    active_days = valid_views.select(
        "user_id", to_date("timestamp").alias("day")
    ).distinct()
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_days = least(datediff(next_active_day, "day"), lit(max_window_days)).alias(
        "away"
    )
    exploded_counts = (
        active_days.select("day", gap_days)
        .groupBy("day", "away")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("away") - 1)))
    )
    user_counts = [
        F.sum(when(col("age") < window_days, col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ACTIVE_WINDOW_DAYS
    ]
    per_date = exploded_counts.groupBy(date_add("day", "age").alias("view_date")).agg(
        *user_counts
    )
    return filter_not_null(per_date, "users_1d")


def _count_views_per_user(views: DataFrame, *dimensions: str) -> DataFrame:
    grouped = with_part_of_day(views).groupBy(
        *dimensions, PART_OF_DAY_COLUMN, "user_id"
    )
    return grouped.agg(count("*").alias("views"))
