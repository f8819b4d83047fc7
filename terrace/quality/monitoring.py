"""Referential integrity, volume anomaly and cross-layer reconciliation checks for views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    explode,
    isnull,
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
from terrace.operators.joins import Key, key_join
from terrace.operators.merge import stack
from terrace.session import cut_lineage
from terrace.sources.exports import VIEW_COLUMNS

WEEK_DAYS = 7


def unknown_catalog_ids(
    views: DataFrame, courses: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Count the views and users of each (course, chapter) pair that is null or not in the catalog.

    `views` may contain duplicates. Valid rows are filtered out map-side, so only invalid rows are
    shuffled.
    """
    course_keys_df = courses.select("course_id", lit(True).alias("course_known"))
    chapter_keys_df = chapters.select(
        "course_id", "chapter_id", lit(True).alias("chapter_known")
    )
    joined_df = key_join(views, course_keys_df, Key.of("course_id"))
    joined_df = key_join(joined_df, chapter_keys_df, Key.of("course_id", "chapter_id"))
    problem = (
        when(isnull("course_id"), "no_course")
        .when(isnull("course_known"), "unknown_course")
        .when(isnull("chapter_id"), "no_chapter")
        .when(isnull("chapter_known"), "unknown_chapter")
    )
    invalid_df = filter_not_null(
        joined_df.select(*VIEW_COLUMNS, problem.alias("problem")), "problem"
    )
    return (
        invalid_df.distinct()
        .groupBy("course_id", "chapter_id", "problem")
        .agg(
            F.count("*").alias("views_count"),
            count_distinct("user_id").alias("distinct_users"),
            F.min("timestamp").alias("first_seen"),
        )
    )


def volume_alerts(views: DataFrame, factor: int = 2) -> DataFrame:
    """Compare each platform's daily view count with its average over the previous seven days.

    The alert is `drop` or `spike` if they differ by a ratio above `factor`, `new` after a week
    without views, and `none` otherwise. Days with no views are included if the previous week has
    any, up to the latest view date across all platforms.
    """
    daily_df = cut_lineage(
        filter_not_null(views, "timestamp", "platform")
        .groupBy("platform", to_date("timestamp").alias("day"))
        .count()
    )
    age, count = col("age"), col("count")
    weekly_rate = col("views_count") * WEEK_DAYS
    prior_week_views = col("prior_week_views")
    alert = (
        when(prior_week_views == 0, "new")
        .when(weekly_rate * factor < prior_week_views, "drop")
        .when(weekly_rate > prior_week_views * factor, "spike")
        .otherwise("none")
    )
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS))))
        .groupBy("platform", date_add("day", age).alias("view_date"))
        .agg(
            F.sum(when(age == 0, count).otherwise(0)).alias("views_count"),
            F.sum(when(age > 0, count).otherwise(0)).alias("prior_week_views"),
        )
        .filter(col("view_date") <= daily_df.agg(F.max("day")).scalar())
        .withColumn("alert", alert)
    )


def reconcile_layers(
    raw_views: DataFrame,
    silver_views: DataFrame,
    platforms: DataFrame,
    courses: DataFrame,
) -> DataFrame:
    """Compare the distinct view count with each layer's total, by part of day.

    The raw count also includes duplicates. The silver count also includes views reinserted because
    of a null key, and each gold total exceeds silver by the stale rows of its null-key groups.
    """
    raw_counts_df = with_part_of_day(raw_views.groupBy(*VIEW_COLUMNS).count())
    layer_dfs = [
        raw_counts_df.selectExpr(
            PART_OF_DAY_COLUMN, "count AS raw_rows", "1 AS distinct_views"
        ),
        with_part_of_day(silver_views).select(
            PART_OF_DAY_COLUMN, lit(1).alias("silver_rows")
        ),
        platforms.select(
            PART_OF_DAY_COLUMN, col("users_count").alias("platform_total")
        ),
        courses.select(PART_OF_DAY_COLUMN, col("views_count").alias("course_total")),
    ]
    combined_df = reduce(stack, layer_dfs)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in combined_df.columns[1:]
    ]
    return combined_df.groupBy(PART_OF_DAY_COLUMN).agg(*totals)


def get_table_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` and `last_load`, which is null for an empty table.

    Every table must have the load timestamp column.
    """
    metrics = F.count("*").alias("row_count"), F.max(LOAD_TIMESTAMP_COLUMN).alias(
        "last_load"
    )
    summary_dfs = (
        df.agg(lit(name).alias("table_name"), *metrics) for name, df in tables.items()
    )
    return reduce(DataFrame.union, summary_dfs)
