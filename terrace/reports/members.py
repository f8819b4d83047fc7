"""Reports that join views to member attributes.

`members` holds one or more typed member records per user; a higher `record_id` is newer. Member
data grows with the service, so it never gets a broadcast hint. To avoid skew, views are either
pre-aggregated per user or joined through a lookup that salts hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    from_utc_timestamp,
    isnotnull,
    lit,
    to_date,
    try_divide,
    try_make_timestamp,
)

from terrace.functions.times import part_of_day, week_start
from terrace.operators.columns import (
    PART_OF_DAY_COLUMN,
    with_part_of_day,
    filter_not_null,
)
from terrace.operators.dedupe import keep_latest
from terrace.operators.joins import Key, key_join, join_dimension
from terrace.operators.ranking import lower_median
from terrace.operators.sequences import as_of_join
from terrace.session import cut_lineage
from terrace.sources.exports import VIEW_COLUMNS

USER_KEY = Key.of("user_id")
# Splits a decimal(10,2) into at most 200,000 buckets of 100,000 values each.
SALARY_BAND_WIDTH = 1000


def current_members(members: DataFrame, *attributes: str) -> DataFrame:
    """Return the given attributes from the latest record for each user."""
    records = filter_not_null(members, "user_id").select(
        "user_id", "record_id", *attributes
    )
    return keep_latest(records, ["user_id"], "record_id").drop("record_id")


def fact_views(
    views: DataFrame, courses: DataFrame, chapters: DataFrame, members: DataFrame
) -> DataFrame:
    """Enrich views with date, part of day, category, chapter duration and member attributes.

    `member_days` is the number of days from sign-up to the view. Unmatched lookups yield nulls.
    """
    member_dim = current_members(members, "plan_name", "created_date")
    facts = join_dimension(views.select(*VIEW_COLUMNS), member_dim, USER_KEY)
    facts = key_join(
        facts, courses.select("course_id", "category"), Key.of("course_id")
    )
    durations = chapters.select("course_id", "chapter_id", "duration_seconds")
    facts = key_join(facts, durations, Key.of("course_id", "chapter_id"))
    view_date = to_date("timestamp")
    return with_part_of_day(facts).select(
        *VIEW_COLUMNS,
        view_date.alias("view_date"),
        PART_OF_DAY_COLUMN,
        "category",
        "duration_seconds",
        "plan_name",
        datediff(view_date, "created_date").alias("member_days"),
    )


def views_by_plan(views: DataFrame, members: DataFrame) -> DataFrame:
    """Count views and distinct users per part of day and plan as of the view date.

    `has_record` distinguishes a member with a null plan from a view with no matching record.
    """
    daily_views = (
        with_part_of_day(views)
        .groupBy("user_id", to_date("timestamp").alias("day"), PART_OF_DAY_COLUMN)
        .agg(count("*").alias("views"))
    )
    records = members.selectExpr(
        "user_id", "updated_date AS day", "record_id", "plan_name"
    )
    plan_history = keep_latest(records, ["user_id", "day"], "record_id")
    with_plan = as_of_join(daily_views, plan_history, "user_id", "day", "held")
    grouped = with_plan.groupBy(
        isnotnull("held").alias("has_record"), "held.plan_name", PART_OF_DAY_COLUMN
    )
    return grouped.agg(
        F.sum("views").alias("views_count"),
        count_distinct("user_id").alias("distinct_users"),
    )


def views_by_local_time(views: DataFrame, members: DataFrame) -> DataFrame:
    """Count views per time zone, platform and part of day in the member's local time.

    Falls back to UTC for unknown users and members whose time zone is not an IANA region name.
    """
    member_zones = current_members(members, "time_zone").filter(
        _is_iana_region_zone(col("time_zone"))
    )
    with_zone = join_dimension(
        views.select("timestamp", "user_id", "platform"), member_zones, USER_KEY
    )
    zone = coalesce("time_zone", lit("UTC"))
    local_part_of_day = part_of_day(from_utc_timestamp("timestamp", zone)).alias(
        PART_OF_DAY_COLUMN
    )
    grouped = with_zone.groupBy(zone.alias("time_zone"), "platform", local_part_of_day)
    return grouped.agg(count("*").alias("views_count"))


def course_audiences(views: DataFrame, members: DataFrame) -> DataFrame:
    """Compute viewer count, member count, and members' mean age and median salary per course.

    Each user counts once per course. For an even number of salaries, the lower median is used.
    """
    audience = (
        filter_not_null(views, "user_id", "course_id")
        .select("user_id", "course_id")
        .distinct()
    )
    profiles = current_members(members, "age", "salary").withColumn("known", lit(True))
    by_salary = cut_lineage(
        audience.join(profiles, "user_id", "left")
        .groupBy("course_id", "salary")
        .agg(
            count("*").alias("viewers"),
            count("known").alias("known"),
            F.sum("age").alias("age_sum"),
            count("age").alias("ages"),
        )
    )
    totals = by_salary.groupBy("course_id").agg(
        F.sum("viewers").alias("viewers"),
        F.sum("known").alias("known_members"),
        try_divide(F.sum("age_sum"), F.sum("ages")).alias("mean_age"),
    )
    medians = lower_median(
        by_salary, "course_id", "salary", "viewers", SALARY_BAND_WIDTH
    )
    return totals.join(medians.toDF("course_id", "median_salary"), "course_id", "left")


def weekly_retention(views: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week since sign-up.

    Week 0 is always included; later weeks appear only if they have at least one active member.
    """
    cohorts = (
        filter_not_null(members, "user_id", "created_date")
        .groupBy("user_id")
        .agg(week_start(F.min("created_date")).alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_weeks = views.select(
        "user_id", week_start("timestamp").alias("week")
    ).distinct()
    week_number = (datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    cohort_activity = (
        active_weeks.join(cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .select("cohort_week", week_number, lit(1).alias("active"))
    )
    return (
        cohort_activity.union(cohort_sizes.select("cohort_week", lit(0), lit(0)))
        .groupBy("cohort_week", "week_number")
        .agg(F.sum("active").alias("active_members"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_number", "cohort_size", "active_members")
        .withColumn("retention", col("active_members") / col("cohort_size"))
    )


def _is_iana_region_zone(zone: Column) -> Column:
    """Check for an IANA zone name with a slash, excluding the JVM's non-IANA `SystemV/` zones."""
    probe_timestamp = try_make_timestamp(*map(lit, (2000, 1, 1, 0, 0, 0)), zone)
    return (
        zone.contains("/") & ~zone.startswith("SystemV/") & probe_timestamp.isNotNull()
    )
