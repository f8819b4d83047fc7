"""Entry points that fit the models to a directory of exported feeds.

The default dates hold out the last weeks of the spring 2025 export, so that predictions can be
backtested against actuals.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.models import forecast, lapse, recommendations, segments
from terrace.sources.exports import (
    read_export,
    read_member_records,
    read_view_rows,
    read_views,
)

CUTOFF = datetime(2025, 5, 12, tzinfo=UTC)
FORECAST_START_DATE = date(2025, 5, 19)


def course_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unseen courses for each user."""
    courses = read_export(spark, data_dir, "courses")
    return recommendations.recommend_courses(
        read_view_rows(spark, data_dir), courses, cutoff
    )


def lapse_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each recent viewer's probability of not returning within two weeks."""
    records = read_member_records(spark, data_dir)
    return lapse.lapse_scores(read_views(spark, data_dir), records, cutoff)


def daypart_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by the time of day of their views."""
    return segments.daypart_segments(read_views(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast a week of daily views per platform and part of the day."""
    return forecast.forecast_traffic(read_views(spark, data_dir), first_day)
