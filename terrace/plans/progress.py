"""Maintain each user's course progress incrementally, without rereading earlier views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    map_values,
    struct,
    when,
)

from terrace.operators.columns import filter_not_null
from terrace.operators.joins import Key, key_join, prepare_join_keys
from terrace.session import cut_lineage
from terrace.tables.table import Table
from terrace.tables.writes import upsert

ENROLMENT_KEY = Key.of("user_id", "course_id")
CHAPTER_KEY = Key.of("course_id", "chapter_id")
# Maps each chapter to its first view time, with at most one entry per catalog chapter. Together
# with the other columns, this is all the state a later run needs about earlier views.
FIRST_VIEWS_COLUMN = "chapter_first_views"


def update_progress(
    progress: Table, views_df: DataFrame, chapters_df: DataFrame
) -> None:
    """Upsert progress for the user and course pairs in `views_df`.

    Late-arriving and duplicate views are handled, so the update is idempotent. Views with a null
    user or timestamp, and views of chapters missing from the catalog, are ignored.
    """
    valid_df = key_join(
        filter_not_null(views_df, "user_id", "timestamp"),
        chapters_df,
        CHAPTER_KEY,
        "left_semi",
    )
    time_columns = {"first_view": col("timestamp"), "last_view": col("timestamp")}
    visits_df = _aggregate_by_chapter(valid_df.withColumns(time_columns))
    if progress.exists():
        visits_df = cut_lineage(visits_df)
        stored_df = progress.read()
        affected_df = key_join(
            stored_df,
            prepare_join_keys(visits_df, stored_df, ENROLMENT_KEY),
            ENROLMENT_KEY,
            "left_semi",
        )
        visits_df = _aggregate_by_chapter(
            visits_df.unionByName(_reconstruct_visits(affected_df))
        )
    upsert(
        progress,
        _summarise_progress(visits_df, chapters_df),
        ENROLMENT_KEY,
        unique=True,
    )


def read_progress(progress: Table) -> DataFrame:
    """Return each enrolment's first and last view, resume chapter, chapters seen and completion time."""
    return progress.read().drop(FIRST_VIEWS_COLUMN)


def _aggregate_by_chapter(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy(*ENROLMENT_KEY.columns, "chapter_id").agg(
        F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view")
    )


def _reconstruct_visits(progress_df: DataFrame) -> DataFrame:
    """Reconstruct chapter visits that aggregate back to exactly these progress rows."""
    exploded_df = progress_df.select(
        "*", explode(FIRST_VIEWS_COLUMN).alias("chapter_id", "seen_at")
    )
    is_resume_chapter = col("chapter_id") == col("resume_chapter")
    return exploded_df.select(
        *ENROLMENT_KEY.columns,
        "chapter_id",
        col("seen_at").alias("first_view"),
        when(is_resume_chapter, col("last_view"))
        .otherwise(col("seen_at"))
        .alias("last_view"),
    )


def _summarise_progress(visits_df: DataFrame, chapters_df: DataFrame) -> DataFrame:
    chapter_counts_df = chapters_df.groupBy("course_id").agg(
        count("*").alias("chapters_total")
    )
    summary_df = visits_df.groupBy(*ENROLMENT_KEY.columns).agg(
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
        F.max(struct("last_view", "chapter_id"))["chapter_id"].alias("resume_chapter"),
        count("*").alias("chapters_seen"),
        map_from_entries(collect_list(struct("chapter_id", "first_view"))).alias(
            FIRST_VIEWS_COLUMN
        ),
    )
    is_complete = col("chapters_seen") == col("chapters_total")
    completed_at = when(is_complete, array_max(map_values(FIRST_VIEWS_COLUMN)))
    return key_join(summary_df, chapter_counts_df, Key.of("course_id")).withColumn(
        "completed_at", completed_at
    )
