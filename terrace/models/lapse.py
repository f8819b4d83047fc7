"""Lapse (churn) prediction for recent viewers.

Outcomes after the cutoff are unknown, so the model is trained on the latest labeled period. Labels
come from the last `HORIZON_DAYS`, and features are computed as of the start of that period. The
model then scores viewers using their features as of the cutoff.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    every,
    explode,
    lit,
    log1p,
    unix_micros,
    when,
    zeroifnull,
)

from terrace.functions.times import to_microseconds, truncate_to_utc_second
from terrace.operators.columns import filter_not_null
from terrace.operators.dedupe import keep_latest
from terrace.session import cut_lineage

RECENT_DAYS = 28
HORIZON_DAYS = 14
PLANS = ("trial", "annual", "family")
# Activity before the recent window decays exponentially, so that it is comparable at both cutoffs
# regardless of history length.
HALF_LIFE_DAYS = 14


def lapse_scores(
    views: DataFrame, members: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Predict each recent viewer's probability of having no views in the two weeks from the cutoff.

    Only views timestamped, and member records landed, before the cutoff (default: now) are used. If
    the training data has fewer than two classes, every user gets the smoothed base rate.
    """
    cutoff = truncate_to_utc_second(cutoff)
    profiles = cut_lineage(
        _aggregate_activity(views, cutoff).join(
            _get_latest_plans(members, cutoff), ["user_id", "shift"], "left"
        )
    )
    features = _build_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(profiles.withColumns(features))
    training_df, scoring_df = (
        examples.filter(col("shift") == shift) for shift in (HORIZON_DAYS, 0)
    )

    num_examples, num_lapsed = training_df.agg(
        count("*"), count_if(col("lapsed") == 1)
    ).first()
    if num_lapsed in (0, num_examples):
        predictions = scoring_df.withColumn(
            "lapse_score", lit((num_lapsed + 1) / (num_examples + 2))
        )
    else:
        estimator = GeneralizedLinearRegression(
            family="binomial",
            labelCol="lapsed",
            predictionCol="lapse_score",
            regParam=0.01,
        )
        predictions = estimator.fit(training_df).transform(scoring_df)
    return predictions.select("user_id", "recent_views", "lapse_score")


def _build_features() -> dict[str, Column]:
    idle_days = col("idle_days")
    active_days = col("active_days")
    count_columns = (
        "idle_days",
        "recent_views",
        "active_days",
        "active_last_week",
        "active_earlier",
    )
    return {
        **{f"log_{name}": log1p(name) for name in count_columns},
        **{
            f"is_{plan}": col("plan_name").eqNullSafe(plan).cast("double")
            for plan in PLANS
        },
        "idle_share": idle_days / RECENT_DAYS,
        # Expected active days missed in the current idle period, at the user's prior activity rate.
        "log_days_missed": log1p(
            idle_days * active_days / (RECENT_DAYS + 1 - idle_days)
        ),
    }


def _days_before(cutoff: datetime, timestamp_column: str) -> Column:
    return (unix_micros(lit(cutoff)) - unix_micros(timestamp_column)) / to_microseconds(
        timedelta(days=1)
    )


def _expand_cutoffs(df: DataFrame) -> DataFrame:
    """Duplicate each row for scoring and training. `shift` is the days the cutoff is moved back."""
    return df.withColumn("shift", explode(lit([0, HORIZON_DAYS])))


def _aggregate_activity(views: DataFrame, cutoff: datetime) -> DataFrame:
    days_ago = _days_before(cutoff, "timestamp")
    daily_views = (
        filter_not_null(views, "user_id")
        .filter(col("timestamp") < cutoff)
        .groupBy("user_id", ceil(days_ago).alias("day"))
        .agg(count("*").alias("views"), F.min(days_ago).alias("ago"))
    )
    shifted_day = col("day") - col("shift")
    is_recent = shifted_day.between(1, RECENT_DAYS)
    decay_weight = when(
        shifted_day > RECENT_DAYS,
        F.pow(0.5, (shifted_day - RECENT_DAYS) / HALF_LIFE_DAYS),
    )
    activity = (
        _expand_cutoffs(daily_views)
        .groupBy("user_id", "shift")
        .agg(
            F.sum(when(is_recent, col("views"))).alias("recent_views"),
            F.min(when(is_recent, col("ago") - col("shift"))).alias("idle_days"),
            count_if(is_recent).alias("active_days"),
            count_if(shifted_day.between(1, 7)).alias("active_last_week"),
            zeroifnull(F.sum(decay_weight)).alias("active_earlier"),
            every(shifted_day > 0).cast("double").alias("lapsed"),
        )
    )
    return filter_not_null(activity, "recent_views")


def _get_latest_plans(members: DataFrame, cutoff: datetime) -> DataFrame:
    records = _expand_cutoffs(filter_not_null(members, "user_id"))
    landed_records = records.filter(_days_before(cutoff, "landed_at") > col("shift"))
    plans = landed_records.select("user_id", "shift", "record_id", "plan_name")
    return keep_latest(plans, ["user_id", "shift"], "record_id")
