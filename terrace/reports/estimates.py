"""Metrics computed from sketches and histograms, whose size is bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    to_date,
    unix_micros,
    when,
)

from terrace.functions.times import week_start
from terrace.operators.columns import filter_not_null
from terrace.operators.ranking import exact_percentiles

# 2^13 registers: at most about 4 KB per sketch, for a standard error of 1.2 percent.
AUDIENCE_PRECISION = 13
DELAY_BUCKET_SECONDS = 86_400
# Tracking this many accounts per course bounds the count error to 0.25 percent of its views.
TRACKED_ACCOUNTS = 1500
# Merge sketches in groups of this many tasks first, to limit the fan-in of any single task.
TASKS_PER_MERGE = 1024


def daily_audience_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of viewers per course and day. Duplicate views have no effect."""
    return (
        filter_not_null(views, "user_id", "timestamp", "course_id")
        .groupBy("course_id", to_date("timestamp").alias("view_date"))
        .agg(hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("audience"))
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Estimate weekly (grain `week`) and all-time (`all`) course viewers from daily sketches."""
    with_week = sketches.withColumn("week_start", week_start("view_date"))
    grouped = with_week.groupingSets(
        [["course_id", "week_start"], ["course_id"]], "course_id", "week_start"
    )
    return grouped.agg(
        when(grouping("week_start") == 1, "all").otherwise("week").alias("grain"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("approx_users"),
    ).select("course_id", "grain", "week_start", "approx_users")


def arrival_delays(
    rows: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute arrival delay percentiles per platform from typed rows.

    The delay runs from `timestamp` to `landed_at`, floored to seconds. The percentiles show the
    lookback window needed to capture a given share of late-arriving views. Rows are counted per
    second of delay, so shuffle size is bounded by the time range and the percentiles are exact.
    """
    delay_us = unix_micros("landed_at") - unix_micros("timestamp")
    us_per_second = lit(1_000_000)
    delay_seconds = call_function(
        "div", delay_us - pmod(delay_us, us_per_second), us_per_second
    )
    valid_rows = filter_not_null(rows, "timestamp", "landed_at")
    histogram = valid_rows.groupBy(
        "platform", delay_seconds.alias("delay_seconds")
    ).count()
    return exact_percentiles(
        histogram,
        "platform",
        "delay_seconds",
        "count",
        DELAY_BUCKET_SECONDS,
        percentiles,
    ).withColumnRenamed("total", "row_count")


def heavy_viewers(views: DataFrame, share: float = 0.05) -> DataFrame:
    """Find heavy hitters: accounts that each generate at least `share` of a course's views.

    Uses one frequent-items sketch per course instead of exact counts per course and account. The
    threshold is 90 percent of `share`, so that sketch error never causes a false negative.
    """
    threshold = 0.9 * share
    max_tracked = lit(TRACKED_ACCOUNTS)
    sketch = call_function("approx_top_k_accumulate", col("user_id"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_users = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(1 / threshold) + 1)
    )
    per_course = (
        filter_not_null(views, "user_id", "course_id")
        .withColumn("team", floor(spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("course_id", "team")
        .agg(sketch.alias("sketch"), count("*").alias("views"))
        .groupBy("course_id")
        .agg(top_users.alias("leaders"), F.sum("views").alias("course_views"))
    )
    candidates = per_course.select(
        "course_id", inline("leaders").alias("user_id", "approx_views"), "course_views"
    )
    return candidates.filter(col("approx_views") >= threshold * col("course_views"))
