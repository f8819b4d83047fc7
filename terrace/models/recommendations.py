"""Recommendations of unseen courses based on each user's category affinity.

A course's score is the probability that it is the user's next course:

    score = P(category | user) * P(course | category)
    P(category | user) = (courses seen in it + strength * P(category)) / (courses seen + strength)

This is a Dirichlet-multinomial model. The prior `strength` is fitted to how concentrated users'
histories are by category, so short histories shrink towards global popularity more than long ones.

The top `k` is exact without cross joining users and the catalog. Within a category, the ranking is
the same for all users, and courses in a user's unseen categories rank by global popularity. The
candidates are therefore the most popular courses in the user's own categories and overall, with
each list extended just enough to allow for the courses that the user has already seen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    try_divide,
)

from terrace.functions.times import truncate_to_utc_second
from terrace.operators.columns import filter_not_null
from terrace.operators.joins import broadcast_if_small
from terrace.operators.ranking import top_k
from terrace.session import cut_lineage

# Additive smoothing of viewer counts, so that unviewed courses have a nonzero probability.
AUDIENCE_SMOOTHING = 0.01
PRIOR_STRENGTH_RANGE = (0.1, 1000.0)
CANDIDATES_PER_TASK = 2_000_000


def recommend_courses(
    views: DataFrame,
    courses: DataFrame,
    before: datetime | None = None,
    k: int = 10,
    strength: float | None = None,
) -> DataFrame:
    """Return each user's top `k` catalog courses not yet viewed as of `before` (default: now).

    The prior `strength` is fitted from the data if not provided.
    """
    past_views = filter_not_null(views, "user_id").filter(
        col("timestamp") < truncate_to_utc_second(before)
    )
    # Null categories form their own genre. The prefix prevents collisions with real categories.
    genre = coalesce(concat(lit("="), "category"), lit("")).alias("genre")
    course_genres = courses.select("course_id", genre)
    history = cut_lineage(
        course_genres.join(
            past_views.select("user_id", "course_id").distinct(), "course_id"
        )
    )
    catalog = broadcast_if_small(cut_lineage(_rank_catalog(course_genres, history)))
    # All remaining work is per user, and each user has at most one row per catalog course.
    history = history.repartition(_estimate_scoring_partitions(history, k), "user_id")
    user_genre_counts = history.groupBy("user_id", "genre").agg(
        count("*").alias("seen_in_genre")
    )
    strength = strength or _fit_prior_strength(user_genre_counts, catalog)

    total_seen = F.sum("seen_in_genre").over(Window.partitionBy("user_id"))
    candidates = _generate_candidates(
        user_genre_counts.withColumn("seen", total_seen), catalog, k
    )
    normalized_count = col("seen_in_genre") / col("genre_share")
    affinity = (normalized_count + strength) / (col("seen") + strength)
    scored = (
        candidates.select(
            "user_id", "course_id", (affinity * col("share")).alias("score")
        )
        .unionByName(history.select("user_id", "course_id"), allowMissingColumns=True)
        .groupBy("user_id", "course_id")
        .agg(F.max("score").alias("score"), every(isnotnull("score")).alias("unseen"))
        .filter("unseen")
    )
    recommendations = top_k(
        scored, "user_id", [desc("score"), asc("course_id")], k, "pick_rank"
    )
    return recommendations.select("user_id", "pick_rank", "course_id", "score")


def _estimate_scoring_partitions(history: DataFrame, k: int) -> int:
    """Estimate the partition count for the candidates, since Spark can't predict their fan-out.

    Each history row yields itself and at most `k + 1` candidates from each of the genre and overall
    rankings.
    """
    num_partitions = history.count() * (2 * k + 3) // CANDIDATES_PER_TASK + 1
    return max(num_partitions, history.sparkSession.sparkContext.defaultParallelism)


def _rank_catalog(course_genres: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each course's audience share, its genre's share, and its overall and genre ranks."""
    audience = coalesce("count", lit(0)) + AUDIENCE_SMOOTHING
    viewer_counts = course_genres.join(
        history.groupBy("course_id").count(), "course_id", "left"
    )
    # These windows hold one narrow row per catalog course, regardless of user and view counts.
    global_window = Window.partitionBy(isnull("course_id"))
    genre_window = Window.partitionBy("genre")
    sort_order = audience.desc(), asc("course_id")
    total = F.sum(audience).over(global_window)
    return viewer_counts.select(
        "course_id",
        "genre",
        (audience / total).alias("share"),
        (F.sum(audience).over(genre_window) / total).alias("genre_share"),
        row_number().over(global_window.orderBy(*sort_order)).alias("overall_place"),
        row_number().over(genre_window.orderBy(*sort_order)).alias("genre_place"),
    )


def _fit_prior_strength(user_genre_counts: DataFrame, catalog: DataFrame) -> float:
    """Fit the prior by the method of moments, from users' rates of same-genre course pairs."""
    seen_in_genre = col("seen_in_genre")
    total_seen = col("seen")
    user_stats = user_genre_counts.groupBy("user_id").agg(
        F.sum(seen_in_genre).alias("seen"),
        F.sum(seen_in_genre * (seen_in_genre - 1)).alias("alike"),
    )
    expected_subquery = catalog.agg(F.sum(col("share") * col("genre_share"))).scalar()
    observed_df = user_stats.agg(
        avg(try_divide("alike", total_seen * (total_seen - 1))).alias("observed")
    )
    observed_rate, expected_rate = observed_df.select(
        "observed", expected_subquery
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if observed_rate is None or observed_rate <= expected_rate:
        return max_strength
    # Round so that Spark's floating-point summation order doesn't affect the scores.
    return float(
        f"{min(max((1 - observed_rate) / (observed_rate - expected_rate), min_strength), max_strength):.4g}"
    )


def _generate_candidates(
    user_genre_counts: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    def explode_ranks(df: DataFrame, rank_column: str, seen_column: str) -> DataFrame:
        ranks = sequence(lit(1), (col(seen_column) + k).cast("int"))
        return df.withColumn(rank_column, explode(ranks))

    genre_candidates = explode_ranks(
        user_genre_counts, "genre_place", "seen_in_genre"
    ).join(catalog, ["genre", "genre_place"])
    # Score overall candidates as if their genre were unseen. If the user has seen the genre,
    # `genre_candidates` supplies the correct, higher score.
    users = user_genre_counts.select(
        "user_id", "seen", lit(0).alias("seen_in_genre")
    ).distinct()
    return genre_candidates.unionByName(
        explode_ranks(users, "overall_place", "seen").join(catalog, "overall_place")
    )
