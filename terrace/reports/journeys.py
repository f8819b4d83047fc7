"""User journey reports: sessions, transitions between views and accounts linked by device."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    posexplode_outer,
    when,
)

from terrace.operators.columns import (
    PART_OF_DAY_COLUMN,
    empty_to_null,
    with_part_of_day,
    filter_not_null,
)
from terrace.operators.graphs import connected_components, page_rank
from terrace.operators.joins import Key, join_dimension
from terrace.operators.sequences import (
    assign_session_numbers,
    aggregate_event_spans,
    find_value_changes,
)
from terrace.session import cut_lineage, estimate_task_count

SESSION_GAP = timedelta(minutes=30)
# Measured in on-disk view bytes. Spans have a similarly small shuffle size, but need twenty times
# as much memory to sort and aggregate.
SESSION_BYTES_PER_TASK = 4 << 20
# Break ties between a user's views with the same timestamp.
VIEW_TIEBREAKERS = ("course_id", "chapter_id", "platform")


def viewing_sessions(views: DataFrame) -> DataFrame:
    """Sessionize each user's views, starting a new session after a gap of 30 minutes or more."""
    # Each time bucket stores a course id only once, regardless of its view count.
    course_ids = collect_set("course_id").alias("courses")
    spans = aggregate_event_spans(
        views, "user_id", "timestamp", SESSION_GAP, course_ids
    )
    spans = spans.repartition(
        estimate_task_count(views, SESSION_BYTES_PER_TASK), "user_id"
    )
    sessionized = assign_session_numbers(spans, "user_id", SESSION_GAP)
    per_course = sessionized.select(
        "*", posexplode_outer("courses").alias("place", "course_id")
    )
    events_once_per_span = when(col("place") > 0, 0).otherwise(col("events"))
    sessions = per_course.groupBy("user_id", "session_number").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum(events_once_per_span).alias("views_count"),
        count_distinct("course_id").alias("distinct_courses"),
    )
    return with_part_of_day(sessions, "session_start")


def platform_switches(views: DataFrame) -> DataFrame:
    """Count switches and distinct users per source platform, target platform and part of day."""
    switches = find_value_changes(
        views, "user_id", "timestamp", VIEW_TIEBREAKERS, "platform"
    )
    platform_pair = col("previous").alias("from_platform"), col("platform").alias(
        "to_platform"
    )
    return (
        with_part_of_day(switches)
        .groupBy(*platform_pair, PART_OF_DAY_COLUMN)
        .agg(
            count("*").alias("switches"),
            count_distinct("user_id").alias("distinct_users"),
        )
    )


def course_flow_rank(views: DataFrame) -> DataFrame:
    """Compute weighted in-degree (`moves_in`) and PageRank (`score`) over course transitions."""
    transitions = cut_lineage(
        find_value_changes(
            views,
            "user_id",
            "timestamp",
            VIEW_TIEBREAKERS,
            "course_id",
            with_first=True,
        )
        .groupBy(col("previous").alias("source"), col("course_id").alias("target"))
        .agg(count("previous").alias("weight"))
    )
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = page_rank(nodes.select("node"), filter_not_null(transitions, "source"))
    return nodes.join(scores, "node").withColumnRenamed("node", "course_id")


def device_groups(reports: DataFrame) -> DataFrame:
    """Find connected components of accounts sharing devices; `group_id` is the minimum user id.

    Each account gets an edge to the minimum user id on each of its devices, which yields the same
    components as generating all pairwise edges.
    """
    reported_pairs = empty_to_null(reports.select("user_id", "device.device_id"))
    distinct_pairs = cut_lineage(filter_not_null(reported_pairs, "user_id").distinct())
    user_devices = filter_not_null(distinct_pairs, "device_id")
    shared_devices = (
        user_devices.groupBy("device_id")
        .agg(F.min("user_id").alias("lowest"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = filter_not_null(
        join_dimension(user_devices, shared_devices, Key.of("device_id")), "lowest"
    )
    non_root_users = connected_components(edges.select("user_id", "lowest")).toDF(
        "user_id", "group_id"
    )
    group_sizes = non_root_users.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    linked_users = join_dimension(
        non_root_users, group_sizes, Key.of("group_id")
    ).unionByName(group_sizes.withColumn("user_id", col("group_id")))
    singleton_defaults = {"group_id": col("user_id"), "group_size": lit(1)}
    users = (
        distinct_pairs.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
    )
    return users.withColumns(
        {name: coalesce(name, value) for name, value in singleton_defaults.items()}
    )
