"""Tests that scoring parallelism scales with the number of recommendation candidates."""

from terrace.models import recommendations
from tests.support import make_df, make_views, rows_of


def test_partition_count_scales_with_candidates_without_changing_results(
    spark, monkeypatch
):
    num_users = 2 * spark.sparkContext.defaultParallelism
    views_df = make_views(
        spark, *(("2025-05-01", f"user {n}", "web", n % 7) for n in range(num_users))
    )
    courses_df = make_df(
        spark, [(n, "ab"[n % 2]) for n in range(20)], "course_id long, category string"
    )
    expected = rows_of(
        recommendations.recommend_courses(views_df, courses_df, strength=2.0)
    )
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 23)
    result_df = recommendations.recommend_courses(views_df, courses_df, strength=2.0)
    assert result_df.rdd.getNumPartitions() >= num_users
    assert rows_of(result_df) == expected and len(expected) == 10 * num_users
