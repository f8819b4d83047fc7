"""Test that estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from terrace.reports import estimates, from_exports
from tests.support import query_duckdb, utc

NON_NULL_IDS_FILTER = "user_id IS NOT NULL AND course_id IS NOT NULL"


def test_audience_estimates_cover_every_course_and_week(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT course_id, date_trunc('week', "timestamp")::DATE AS week, count(DISTINCT user_id)
        FROM views WHERE {NON_NULL_IDS_FILTER} AND "timestamp" IS NOT NULL GROUP BY course_id, ROLLUP (week)""",
    )
    actual = from_exports.audience_estimates(spark, data_dir).collect()
    assert all((row.grain == "all") == (row.week_start is None) for row in actual)
    estimated_counts = {
        (row.course_id, row.week_start): row.approx_users for row in actual
    }
    assert estimated_counts == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_large_audience_sketches_stay_small_and_deduplicate_users_across_days(spark):
    views = spark.range(600_000).selectExpr(
        "1 AS course_id",
        "string(id DIV 2) AS user_id",
        "timestamp_seconds(id % 3 * 86400) AS timestamp",
    )
    sketches = estimates.daily_audience_sketches(views)
    assert max(len(row.audience) for row in sketches.collect()) < 10_000
    actual = [
        row.approx_users for row in estimates.estimate_audience(sketches).collect()
    ]
    assert actual == pytest.approx([300_000, 300_000], rel=0.05)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = dict(
        query_duckdb(
            data_dir,
            """SELECT platform, list_sort(list(floor((epoch_us(landed_at) - epoch_us("timestamp"))
                ::DECIMAL(30, 0) * 0.000001)::BIGINT))
            FROM view_rows WHERE "timestamp" IS NOT NULL GROUP BY platform""",
        )
    )
    actual = from_exports.arrival_delays(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 4 * len(delays)
    for platform, percentile, count, delay in actual:
        min_rank = bisect_left(delays[platform], delay) + 1
        max_rank = bisect_right(delays[platform], delay)
        tolerance = 0.002 * count + 1
        assert count == len(delays[platform]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_delay_percentiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    views = spark.range(200_000).select(
        lit("web").alias("platform"),
        lit(utc("1970-01-01 00:00:00.5")).alias("timestamp"),
        timestamp_seconds(col("id") * 7919 % 200_000).alias("landed_at"),
    )
    actual = {
        row.percentile: row.delay_seconds
        for row in estimates.arrival_delays(views).collect()
    }
    assert actual == pytest.approx({p: 2000 * p for p in (50, 90, 95, 99)}, abs=400)


def test_heavy_viewers_has_no_false_negatives(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT course_id, user_id, count(*), sum(count(*)) OVER (PARTITION BY course_id)
        FROM views WHERE {NON_NULL_IDS_FILTER} GROUP BY course_id, user_id""",
    )
    actual = set(map(tuple, from_exports.heavy_viewers(spark, data_dir).collect()))
    viewers_by_threshold = {
        pct: {row for row in exact_counts if 100 * row[2] >= pct * row[3]}
        for pct in (4, 5)
    }
    assert viewers_by_threshold[5] <= actual <= viewers_by_threshold[4]


def test_heavy_viewers_are_detected_when_user_count_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    user_id = (
        when(bucket < 50, "heavy")
        .when(bucket < 89, "light")
        .otherwise(expr("string(id)"))
    )
    views = spark.range(300_000).select(
        lit(1).alias("course_id"), user_id.alias("user_id")
    )
    ((_, actual_user_id, approx_views, course_views),) = estimates.heavy_viewers(
        views
    ).collect()
    assert (actual_user_id, course_views) == ("heavy", 300_000)
    assert approx_views == pytest.approx(15_000, abs=3000)


def test_course_flow_rank_matches_exact_pagerank(spark, data_dir):
    transitions = query_duckdb(
        data_dir,
        f"""SELECT course_id,
            lag(course_id) OVER (PARTITION BY user_id ORDER BY "timestamp", course_id)
        FROM views WHERE {NON_NULL_IDS_FILTER} AND "timestamp" IS NOT NULL""",
    )
    course_index = {
        course: index
        for index, course in enumerate(sorted({row[0] for row in transitions}))
    }
    n_courses = len(course_index)
    transition_counts = np.zeros((len(course_index), len(course_index)))
    for course, previous in transitions:
        if previous not in (None, course):
            transition_counts[course_index[previous], course_index[course]] += 1
    out_degree = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, transition_counts / np.maximum(out_degree, 1), 1 / n_courses
    )
    expected = np.linalg.solve(
        np.eye(n_courses) - 0.85 * transition_matrix.T,
        np.full(n_courses, 0.15 / n_courses),
    )

    ranked = from_exports.course_flow_rank(spark, data_dir)
    courses, in_degree, scores = zip(*sorted(ranked.collect()))
    assert courses == tuple(course_index) and in_degree == tuple(
        transition_counts.sum(axis=0)
    )
    assert scores == pytest.approx(expected, abs=1e-9)
