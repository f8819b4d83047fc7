"""Course-level reports.

Catalog joins have no broadcast hint: Spark broadcasts the catalog when its measured size allows,
and otherwise handles skew from popular courses with adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    size,
    try_divide,
    when,
)

from terrace.functions.times import week_start
from terrace.operators.columns import PART_OF_DAY_COLUMN, filter_not_null
from terrace.operators.overlap import find_similar_items
from terrace.operators.ranking import top_k
from terrace.reports.activity import course_counts
from terrace.sources.exports import VIEW_COLUMNS


def top_courses(views: DataFrame, courses: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most viewed courses per part of day, with their titles and view shares.

    Courses missing from the catalog are still ranked, with a null title.
    """
    counts = course_counts(filter_not_null(views, "course_id"))
    totals = counts.groupBy(PART_OF_DAY_COLUMN).agg(F.sum("views_count").alias("total"))
    sort_order = [desc("views_count"), asc("course_id")]
    view_share = (col("views_count") / col("total")).alias("view_share")
    return (
        top_k(counts, PART_OF_DAY_COLUMN, sort_order, k, "course_rank")
        .join(totals, PART_OF_DAY_COLUMN)
        .join(courses.select("course_id", "title"), "course_id", "left")
        .select(
            PART_OF_DAY_COLUMN,
            "course_rank",
            "course_id",
            "title",
            "views_count",
            view_share,
        )
    )


def trending_courses(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top `k` courses by week-over-week gain in distinct viewers."""
    weekly_viewers = (
        filter_not_null(views, "user_id", "timestamp", "course_id")
        .groupBy(week_start("timestamp").alias("week_start"), "course_id")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    course_window = Window.partitionBy("course_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(course_window)) == 7
    )
    previous_viewers = when(
        is_consecutive_week, lag("viewers").over(course_window)
    ).otherwise(0)
    growing_courses = (
        weekly_viewers.withColumn("previous_viewers", previous_viewers)
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter(col("gain") > 0)
    )
    ranked = top_k(
        growing_courses, "week_start", [desc("gain"), asc("course_id")], k, "trend_rank"
    )
    return ranked.select(
        "week_start", "trend_rank", "course_id", "viewers", "previous_viewers", "gain"
    )


def chapter_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Count each catalog chapter's viewers and those who also viewed every preceding chapter.

    A user counts toward `unbroken_viewers` if the chapter's position among those they viewed
    equals its catalog position. `unbroken_share` divides that count by the first chapter's viewers.
    """
    chapter_keys = ["course_id", "chapter_id"]
    course_window = Window.partitionBy("course_id").orderBy("chapter_id")
    catalog_positions = chapters.select(
        *chapter_keys, row_number().over(course_window).alias("place")
    )
    viewed_chapters = (
        filter_not_null(views, "user_id").select("user_id", *chapter_keys).distinct()
    )
    # Window partitions are bounded: even a heavy user has at most one row per catalog chapter.
    user_position = row_number().over(
        Window.partitionBy("user_id", "course_id").orderBy("place")
    )
    counts = (
        viewed_chapters.join(catalog_positions, chapter_keys)
        .withColumn("unbroken", user_position == col("place"))
        .groupBy(*chapter_keys)
        .agg(
            count("*").alias("viewers"), count_if("unbroken").alias("unbroken_viewers")
        )
    )
    share = try_divide("unbroken_viewers", first("viewers").over(course_window))
    funnel = chapters.select(*chapter_keys).join(counts, chapter_keys, "left")
    return funnel.fillna(0, ["viewers", "unbroken_viewers"]).withColumn(
        "unbroken_share", share
    )


def courses_viewed_together(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each course's `k` most similar courses by Jaccard similarity of their audiences."""
    return find_similar_items(views, "user_id", "course_id", k).toDF(
        "course_id", "pair_rank", "other_course_id", "shared_users", "similarity"
    )


def category_watch_time(
    reports: DataFrame, courses: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Aggregate player reports into views, watch time and captioned views per week and category.

    Reports are deduplicated to the latest per view. Seconds watched are clamped between 0 and the
    chapter duration, since players report negative and implausibly large values.
    """
    has_captions = size(array_compact("captions")) > 0
    latest_reports = reports.groupBy(*VIEW_COLUMNS).agg(
        max_by(coalesce("seconds_watched", lit(0)), "report_id").alias("seconds"),
        max_by(has_captions, "report_id").alias("captioned"),
    )
    durations = chapters.select("course_id", "chapter_id", "duration_seconds")
    clamped_seconds = greatest(least("seconds", "duration_seconds"), lit(0))
    return (
        latest_reports.join(durations, ["course_id", "chapter_id"], "left")
        .join(courses.select("course_id", "category"), "course_id", "left")
        .groupBy(week_start("timestamp").alias("week_start"), "category")
        .agg(
            count("*").alias("views_count"),
            F.sum(clamped_seconds).alias("watched_seconds"),
            count_if("captioned").alias("captioned_views"),
        )
    )
