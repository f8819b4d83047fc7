"""Tests that models beat baselines on held-out weeks, avoid data leakage and handle sparse data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from terrace.models import from_exports
from terrace.models.forecast import forecast_traffic
from terrace.models.from_exports import CUTOFF, FORECAST_START_DATE
from terrace.models.lapse import lapse_scores
from terrace.models.recommendations import AUDIENCE_SMOOTHING, recommend_courses
from terrace.models.segments import SHARE_COLUMNS, daypart_segments
from terrace.sources.exports import read_export, read_member_records, read_views
from tests.support import assert_rows, query_duckdb, make_views, rows_of, sample_dir


@pytest.fixture(scope="module")
def spring():
    return sample_dir("sf0.01")


def get_courses_by_user(data_dir: str, time_predicate: str) -> dict[str, set[int]]:
    rows = query_duckdb(
        data_dir,
        f"""SELECT user_id, list(course_id) FROM views JOIN courses USING (course_id)
        WHERE user_id IS NOT NULL AND "timestamp" {time_predicate} GROUP BY user_id""",
    )
    return {user: set(courses) for user, courses in rows}


def get_recommendations_by_user(df) -> dict[str, list]:
    recommendations = defaultdict(list)
    for row in sorted(df.collect()):
        recommendations[row.user_id].append(row)
    return recommendations


def area_under_curve(scores, labels) -> float:
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return rank_sum / num_positives / (len(labels) - num_positives)


def test_recommendations_beat_popularity_baseline(spark, spring):
    history, holdout = (
        get_courses_by_user(spring, f"{op} '2025-05-12'") for op in ("<", ">=")
    )
    audience_sizes = Counter(
        course for courses in history.values() for course in courses
    )
    popular = sorted(
        audience_sizes, key=lambda course: (-audience_sizes[course], course)
    )
    recommendations = get_recommendations_by_user(
        from_exports.course_recommendations(spark, spring)
    )
    model_hits = baseline_hits = 0
    for user, seen in history.items():
        new_courses = holdout.get(user, set()) - seen
        model_hits += bool(
            new_courses & {row.course_id for row in recommendations[user]}
        )
        baseline_hits += bool(
            new_courses.intersection([c for c in popular if c not in seen][:10])
        )
    assert baseline_hits > 50 and model_hits >= 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    history = get_courses_by_user(data_dir, "< '2025-05-12'")
    categories = dict(query_duckdb(data_dir, "SELECT course_id, category FROM courses"))
    audience = {
        c: sum(c in seen for seen in history.values()) + AUDIENCE_SMOOTHING
        for c in categories
    }
    category_audience = {
        cat: sum(audience[c] for c in categories if categories[c] == cat)
        for cat in categories.values()
    }
    total = sum(audience.values())
    prior_strength = 2.0

    views_df = read_views(spark, data_dir)
    courses_df = read_export(spark, data_dir, "courses")
    recommendations = get_recommendations_by_user(
        recommend_courses(views_df, courses_df, CUTOFF, strength=prior_strength)
    )
    assert set(recommendations) <= set(history)
    for user, seen in history.items():
        seen_counts = Counter(categories[course] for course in seen)
        affinity = {
            cat: (seen_counts[cat] + prior_strength * size / total)
            / (len(seen) + prior_strength)
            for cat, size in category_audience.items()
        }
        unseen = {c: cat for c, cat in categories.items() if c not in seen}
        scores = {
            c: affinity[cat] * audience[c] / category_audience[cat]
            for c, cat in unseen.items()
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [row.pick_rank for row in recommendations[user]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [
            scores[row.course_id] for row in recommendations[user]
        ] == pytest.approx(top_scores)
        assert [row.score for row in recommendations[user]] == pytest.approx(top_scores)
        assert len({row.course_id for row in recommendations[user]}) == len(top_scores)


def test_lapse_scores_meet_recency_baseline_auc_and_are_calibrated(spark, spring):
    ground_truth = query_duckdb(
        spring,
        """SELECT user_id, count(*) FILTER ("timestamp" < '2025-05-12') AS recent,
            max("timestamp") FILTER ("timestamp" < '2025-05-12'), max("timestamp") < '2025-05-12'
        FROM views
        WHERE user_id IS NOT NULL AND "timestamp" >= '2025-04-14' AND "timestamp" < '2025-05-26'
        GROUP BY user_id HAVING recent > 0""",
    )
    users = pd.DataFrame(
        ground_truth, columns=["user_id", "recent", "last_view", "lapsed"]
    )
    users = users.merge(
        from_exports.lapse_scores(spark, spring).toPandas(), how="outer"
    )
    assert (users.recent == users.recent_views).all() and users.lapse_score.between(
        0, 1
    ).all()
    recency_auc = 1 - area_under_curve(users.last_view, users.lapsed)
    assert area_under_curve(users.lapse_score, users.lapsed) >= recency_auc
    assert users.lapse_score.mean() == pytest.approx(users.lapsed.mean(), abs=0.05)


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(spark, spring):
    users = from_exports.daypart_segments(spark, spring).toPandas()
    expected_shares = query_duckdb(
        spring,
        """SELECT user_id, avg((part_of_the_day = 'afternoon')::INT) FROM views
        WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id""",
    )
    assert dict(zip(users.user_id, users.afternoon_share)) == pytest.approx(
        dict(expected_shares)
    )
    points = users[SHARE_COLUMNS].to_numpy()
    centroids = users.groupby("segment")[SHARE_COLUMNS].mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.morning_share.is_monotonic_decreasing
    )
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.99
    inertia = squared_distances[np.arange(len(users)), users.segment].sum()
    assert inertia <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark):
    view_times = {"a": "2025-05-01 08:00", "b": "2025-05-02", "c": "2025-05-01 20:00"}
    segments_df = daypart_segments(
        make_views(spark, *((time, user) for user, time in view_times.items()))
    )
    assert_rows(
        segments_df.select("user_id", "segment"), [("a", 0), ("b", 0), ("c", 1)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, spring):
    counts = query_duckdb(
        spring,
        """SELECT platform, part_of_the_day, "timestamp"::DATE, count(*) FROM views
        WHERE platform IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL""",
    )
    actual = Counter({row[:3]: row[3] for row in counts})
    days = [FORECAST_START_DATE + timedelta(days=offset) for offset in range(7)]
    forecast = from_exports.traffic_forecast(spark, spring).collect()
    groups = {key[:2] for key in actual if key[2] < FORECAST_START_DATE}
    assert sorted(row[:3] for row in forecast) == sorted(
        (*g, day) for g in groups for day in days
    )
    for *group, day, last_week_views, _ in forecast:
        assert last_week_views == actual[(*group, day - timedelta(days=7))]
    naive_error, model_error = (
        sum(abs(row[i] - actual[row[:3]]) for row in forecast) for i in (3, 4)
    )
    assert model_error < 0.9 * naive_error


def make_views_before_cutoff(spark, *views):
    """Build views from (days before cutoff, user, platform) tuples. Trailing fields are optional."""
    return make_views(
        spark, *((f"{CUTOFF - timedelta(days):%F}", *rest) for days, *rest in views)
    )


def test_forecast_uses_old_history_and_ignores_outlier_timestamps(spark):
    daily_views = [
        (days, "ann", "web" if days < 100 else "tv") for days in range(1, 120)
    ] * 10
    outliers = [(20_000 + days, "ann", "web") for days in range(200)]
    forecast_df = forecast_traffic(
        make_views_before_cutoff(spark, *daily_views, *outliers), CUTOFF.date()
    )
    means = dict(forecast_df.groupBy("platform").avg("predicted_views").collect())
    assert 0.1 < means["tv"] < 1 and means["web"] + means["tv"] == pytest.approx(10)


def test_lapse_model_trains_on_five_positives_and_uses_old_views(spark, awkward_dir):
    lapsed_views = [(days, f"gone{n}") for n in range(5) for days in (20 + n, 40)]
    active_views = [
        (days, f"here{n}") for n in range(20) for days in range(1 + n % 3, 60, 3)
    ]
    same_recency_views = [(5, "new"), (5, "old"), (90, "old")]
    views_df = make_views_before_cutoff(
        spark, *lapsed_views, *active_views, *same_recency_views
    )
    scores_df = lapse_scores(views_df, read_member_records(spark, awkward_dir), CUTOFF)
    scores = dict(scores_df.select("user_id", "lapse_score").collect())
    assert scores["gone0"] > 0.5 > scores["here0"] and scores["old"] < scores["new"]


def test_models_do_not_leak_data_after_cutoff(spark):
    data_dir = sample_dir("sf0.001")
    views_df = read_views(spark, data_dir)
    members_df = read_member_records(spark, data_dir)
    pre_cutoff_inputs = views_df.where(col("timestamp") < CUTOFF), members_df.where(
        col("landed_at") < CUTOFF
    )
    courses_df = read_export(spark, data_dir, "courses")
    models = [
        lambda views_df, _: recommend_courses(views_df, courses_df, CUTOFF),
        lambda views_df, members_df: lapse_scores(views_df, members_df, CUTOFF),
        lambda views_df, _: forecast_traffic(views_df, CUTOFF.date()),
    ]
    for model in models:
        full_predictions, pre_cutoff_predictions = (
            {row[:-1]: row[-1] for row in rows_of(model(*inputs))}
            for inputs in ((views_df, members_df), pre_cutoff_inputs)
        )
        assert full_predictions == pytest.approx(pre_cutoff_predictions, rel=1e-9)


def test_edge_case_and_empty_inputs_give_finite_results(spark, awkward_dir):
    members_df = read_member_records(spark, awkward_dir)
    courses_df = read_export(spark, awkward_dir, "courses")
    for views_df in read_views(spark, awkward_dir), make_views(spark):
        results = [
            recommend_courses(views_df, courses_df, CUTOFF),
            lapse_scores(views_df, members_df, CUTOFF),
            daypart_segments(views_df),
            forecast_traffic(views_df, FORECAST_START_DATE),
        ]
        for rows in (df.collect() for df in results):
            assert bool(rows) != views_df.isEmpty()
            assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
