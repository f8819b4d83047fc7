"""Registry of gold jobs, and functions to run a job from its spec."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from terrace.functions.times import truncate_to_utc_second
from terrace.models import forecast, lapse, recommendations, segments
from terrace.operators.columns import PART_OF_DAY_COLUMN, stamp_load_time
from terrace.plans.specs import GoldSpec, SpecError
from terrace.quality import monitoring, profile
from terrace.reports import activity, courses, estimates, journeys, members
from terrace.tables.table import Table


@dataclass(frozen=True)
class GoldJob:
    """A transformation of source DataFrames into one result. `grain` is the result's unique key."""

    compute: Callable[..., DataFrame]
    grain: tuple[str, ...] = ()
    stamped: bool = True


GOLD_JOBS: Mapping[str, GoldJob] = {
    "users_platforms": GoldJob(
        activity.platform_counts, ("platform", PART_OF_DAY_COLUMN)
    ),
    "most_viewed_courses": GoldJob(
        activity.course_counts, ("course_id", PART_OF_DAY_COLUMN)
    ),
    "daily_course_views": GoldJob(activity.daily_course_counts),
    "fact_views": GoldJob(members.fact_views, stamped=False),
    "platform_users": GoldJob(activity.platform_users),
    "activity_cube": GoldJob(activity.activity_cube),
    "rolling_active_users": GoldJob(activity.rolling_active_users),
    "top_courses": GoldJob(courses.top_courses),
    "trending_courses": GoldJob(courses.trending_courses),
    "chapter_funnel": GoldJob(courses.chapter_funnel),
    "courses_viewed_together": GoldJob(courses.courses_viewed_together),
    "category_watch_time": GoldJob(courses.category_watch_time),
    "views_by_plan": GoldJob(members.views_by_plan),
    "views_by_local_time": GoldJob(members.views_by_local_time),
    "course_audiences": GoldJob(members.course_audiences),
    "weekly_retention": GoldJob(members.weekly_retention),
    "viewing_sessions": GoldJob(journeys.viewing_sessions),
    "platform_switches": GoldJob(journeys.platform_switches),
    "course_flow_rank": GoldJob(journeys.course_flow_rank),
    "device_groups": GoldJob(journeys.device_groups),
    "arrival_delays": GoldJob(estimates.arrival_delays),
    "heavy_viewers": GoldJob(estimates.heavy_viewers),
    "unknown_catalog_ids": GoldJob(monitoring.unknown_catalog_ids),
    "volume_alerts": GoldJob(monitoring.volume_alerts),
    "column_profile": GoldJob(profile.profile_text_columns),
    "course_recommendations": GoldJob(recommendations.recommend_courses),
    "lapse_scores": GoldJob(lapse.lapse_scores),
    "daypart_segments": GoldJob(segments.daypart_segments),
    "traffic_forecast": GoldJob(forecast.forecast_traffic),
}


def run_gold(
    spark: SparkSession,
    spec: GoldSpec,
    at: datetime | None = None,
    full: bool = False,
    jobs: Mapping[str, GoldJob] = GOLD_JOBS,
) -> Table:
    """Run the spec's job on all source data, add the load time if `stamped`, and write its table.

    A merge never deletes, so a group that no longer exists in the sources remains until a `full`
    run overwrites the table. Pass `jobs` to run custom jobs.
    """
    job, at, table = (
        find_job(spec, jobs),
        truncate_to_utc_second(at),
        spec.target.table(spark),
    )
    inputs = {name: feed.read_all(spark, at) for name, feed in spec.sources.items()}
    result_df = _call_with_inputs(job.compute, inputs, spec.parameters)
    if job.stamped:
        result_df = stamp_load_time(result_df, at)
    key = spec.target.key
    has_unique_keys = bool(key and job.grain) and set(job.grain) <= set(key.columns)
    spec.target.write(table, result_df, has_unique_keys, afresh=full)
    return table


def find_job(spec: GoldSpec, jobs: Mapping[str, GoldJob] = GOLD_JOBS) -> GoldJob:
    """Return the spec's job. Raise SpecError if it is unknown or the spec doesn't fit its signature."""
    if spec.job not in jobs:
        raise SpecError(f"unknown etl_name {spec.job!r}; the jobs are {sorted(jobs)}")
    signature = inspect.signature(jobs[spec.job].compute)
    try:
        _call_with_inputs(signature.bind, spec.sources, spec.parameters)
    except TypeError as error:
        raise SpecError(
            f"{spec.job} takes {list(signature.parameters)}: {error}"
        ) from None
    return jobs[spec.job]


def _call_with_inputs(
    function: Callable, inputs: Mapping[str | None, Any], parameters: Mapping[str, Any]
):
    args = [value for name, value in inputs.items() if name is None]
    kwargs = {name: value for name, value in inputs.items() if name is not None}
    return function(*args, **kwargs, **parameters)
