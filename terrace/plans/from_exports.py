"""Backfill tables from a directory of exported feeds.

Each backfill loads its feed one run at a time, as the daily job would have, and returns the stored
result. Tables are written under `lake`, which defaults to a new path in the shared scratch folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from terrace.operators.columns import (
    LOAD_TIMESTAMP_COLUMN,
    empty_to_null,
    empty_dataframe,
    filter_not_null,
)
from terrace.operators.dedupe import keep_latest
from terrace.operators.joins import Key
from terrace.operators.merge import stack
from terrace.plans.followers import follow
from terrace.plans.gold import run_gold
from terrace.plans.incremental import (
    BY_VIEW_MONTH,
    distinct_views_table,
    insert_new_views,
    restate_days,
    update_counts,
)
from terrace.plans.members import (
    TRACKED_COLUMNS,
    update_change_feed,
    update_member_history,
)
from terrace.plans.progress import read_progress, update_progress
from terrace.plans.silver import SilverLoad, run_silver
from terrace.plans.specs import read_bundled_gold_spec, read_bundled_silver_spec
from terrace.reports.activity import platform_counts
from terrace.session import cut_lineage, new_scratch_path, gather_results
from terrace.sources.backfill import FIRST_LOAD_TIME, THREE_RUNS, TWO_RUNS, BackfillRun
from terrace.sources.exports import (
    VIEW_COLUMNS,
    read_export,
    read_member_records,
    read_view_rows,
    read_views,
)
from terrace.sources.published import read_published
from terrace.tables.history import roll_back, find_version_for_batch
from terrace.tables.table import Table
from terrace.tables.writes import overwrite, upsert

DAILY_GOLD_TABLES = ("users_platforms", "most_viewed_courses")
INCREMENTAL_GOLD_SCHEMA = (
    "gold_table string, dimension string, part_of_the_day string, view_date date, "
    "session_start timestamp, session_end timestamp, views_count bigint, distinct_users bigint"
)


def backfill_layers(
    spark: SparkSession,
    data_dir: str,
    gold_names: Sequence[str],
    lake: str | None,
    runs: Sequence[BackfillRun],
) -> dict[str, Table]:
    """Upsert each run into `views` and refresh the named gold tables. Return all tables by name."""
    lake = lake or new_scratch_path(spark)
    load = SilverLoad(spark, read_bundled_silver_spec("views", lake))
    raw_df = read_export(spark, data_dir, "raw_views")
    tables = {"views": load.table}
    specs = {name: read_bundled_gold_spec(name, lake) for name in gold_names}
    for run in runs:
        load.store(_to_source_rows(run.rows_of(raw_df)), run.at, run.batch)
        jobs = {
            name: partial(run_gold, spark, spec, run.at) for name, spec in specs.items()
        }
        tables.update(gather_results(spark, jobs))
    return tables


def platform_gold_table(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Count silver rows by platform and part of day. A null platform gets a new row on every run."""
    name = "users_platforms"
    return backfill_layers(spark, data_dir, [name], lake, runs)[name].read()


def course_gold_table(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Count silver rows by course and part of day. A null course gets a new row on every run."""
    name = "most_viewed_courses"
    return backfill_layers(spark, data_dir, [name], lake, runs)[name].read()


def silver_partitions(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Return each silver date partition's row count, last load time and rows written by that load."""
    views_df = backfill_layers(spark, data_dir, [], lake, runs)["views"].read(
        with_partition=True
    )
    load_counts_df = views_df.groupBy("view_date", LOAD_TIMESTAMP_COLUMN).count()
    return load_counts_df.groupBy("view_date").agg(
        F.sum("count").alias("row_count"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias("last_load"),
        max_by("count", LOAD_TIMESTAMP_COLUMN).alias("last_load_rows"),
    )


def published_views(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Return silver as an external reader sees it after each run, labelled with `after_run`."""
    lake = lake or new_scratch_path(spark)
    snapshot_dfs = []
    for run in runs:
        path = backfill_layers(spark, data_dir, [], lake, [run])["views"].path
        run_number = lit(run.number).alias("after_run")
        snapshot_dfs.append(
            read_published(spark, path).select(
                run_number, *VIEW_COLUMNS, "view_date", LOAD_TIMESTAMP_COLUMN
            )
        )
    return reduce(DataFrame.union, snapshot_dfs)


def counts_around_parallel_loads(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Load the first run, then load the rest concurrently while a report reads the table.

    Returns the report's platform counts and the counts after the loads, each labelled with its
    `table_version`. The report sees exactly the snapshot it opened, and the final version
    includes every load.
    """
    load = SilverLoad(
        spark, read_bundled_silver_spec("views", lake or new_scratch_path(spark))
    )
    raw_df = read_export(spark, data_dir, "raw_views")
    initial_load, *remaining_loads = (
        partial(load.store, _to_source_rows(run.rows_of(raw_df)), run.at)
        for run in runs
    )

    def build_report() -> DataFrame:
        version = load.table.version()
        counts_df = platform_counts(load.table.read(version))
        return counts_df.select(lit(version).alias("table_version"), "*")

    initial_load()
    load_jobs = {
        f"load {number}": job for number, job in enumerate(remaining_loads, start=2)
    }
    report_df = gather_results(
        spark, {**load_jobs, "report": partial(cut_lineage, build_report())}
    )["report"]
    return report_df.unionByName(build_report())


def user_courses(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    at: datetime = FIRST_LOAD_TIME,
) -> DataFrame:
    """Load all views, then derive one view per user and course in a run dated one day later."""
    lake = lake or new_scratch_path(spark)
    backfill_layers(spark, data_dir, [], lake, [BackfillRun(1, None, None, at)])
    spec = read_bundled_silver_spec("user_courses", lake)
    return run_silver(spark, spec, at + timedelta(days=1)).table.read()


def fact_views(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Write the views, members and catalog tables, then build the fact table from its spec."""
    spec = read_bundled_gold_spec("fact_views", lake or new_scratch_path(spark))
    source_dfs = {
        "views": read_views(spark, data_dir),
        "members": keep_latest(
            read_member_records(spark, data_dir), ["user_id"], "record_id"
        ),
        "courses": read_export(spark, data_dir, "courses"),
        "chapters": read_export(spark, data_dir, "chapters"),
    }
    write_jobs = {
        name: partial(overwrite, Table(spark, source.path), source_dfs[name])
        for name, source in spec.sources.items()
    }
    gather_results(spark, write_jobs)
    return run_gold(spark, spec).read()


def incremental_course_counts(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Count views by course and part of day, incrementally adding each run's new views.

    The last run is replayed to simulate a retry; the replay is a no-op.
    """
    lake = lake or new_scratch_path(spark)
    views = distinct_views_table(spark, f"{lake}/silver/distinct_views")
    gold = Table(spark, f"{lake}/gold/course_counts")
    source_df = read_view_rows(spark, data_dir)
    for run in (*runs, runs[-1]):
        insert_new_views(views, run.rows_of(source_df), run.batch)
        update_counts(views, gold, "course_id", "views_count", run.at)
    return gold.read()


def restated_daily_activity(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Return daily views and distinct users, timestamped by the last run to add views for that day."""
    lake = lake or new_scratch_path(spark)
    views = distinct_views_table(spark, f"{lake}/silver/distinct_views")
    gold = Table(spark, f"{lake}/gold/daily_activity", BY_VIEW_MONTH)
    source_df = read_view_rows(spark, data_dir)
    for run in runs:
        insert_new_views(views, run.rows_of(source_df), run.batch)
        restate_days(views, gold, run.at)
    return gold.read()


def gold_after_rollback(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
    bad_run: int = 2,
) -> DataFrame:
    """Backfill with `bad_run` rolled back, then union the gold counts, daily activity and sessions.

    No special repair is needed: the regular update handles a silver rollback like any other change.
    """
    lake = lake or new_scratch_path(spark)
    views = distinct_views_table(spark, f"{lake}/silver/distinct_views")
    job_names = {
        "counts": "course_counts",
        "days": "daily_activity",
        "sessions": "sessions",
    }
    update_jobs = {
        name: partial(follow, spark, job_name, views.path, f"{lake}/gold/{job_name}")
        for name, job_name in job_names.items()
    }
    source_df = read_view_rows(spark, data_dir)
    for run in runs:
        insert_new_views(views, run.rows_of(source_df), run.batch)
        gold_tables = gather_results(spark, update_jobs)
        if (
            run.number == bad_run
            and find_version_for_batch(views, run.batch) == views.version()
        ):
            roll_back(views, views.version() - 1)
            gold_tables = gather_results(spark, update_jobs)

    combined_df = empty_dataframe(spark, StructType.fromDDL(INCREMENTAL_GOLD_SCHEMA))
    for name, dimension in zip(job_names, ("course_id", "platform", "user_id")):
        labels = {"gold_table": lit(name), "dimension": col(dimension)}
        combined_df = stack(
            combined_df, gold_tables[name].read().withColumns(labels)
        ).select(*combined_df.columns)
    return combined_df


def course_progress(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Backfill and return each user's progress in each course."""
    progress = Table(spark, f"{lake or new_scratch_path(spark)}/gold/course_progress")
    views_df = read_view_rows(spark, data_dir)
    chapters_df = read_export(spark, data_dir, "chapters")
    for run in runs:
        update_progress(progress, run.rows_of(views_df), chapters_df)
    return read_progress(progress)


def member_history(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Backfill and return the SCD Type 2 history of each member's plan and time zone."""
    dimension = Table(spark, f"{lake or new_scratch_path(spark)}/gold/member_history")
    records_df = read_member_records(spark, data_dir)
    for run in runs:
        update_member_history(dimension, run.rows_of(records_df))
    return dimension.read()


def member_changes(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Return the plans and time zones that each run inserted or updated, with their old values."""
    members = Table(spark, f"{lake or new_scratch_path(spark)}/silver/member_plans")
    change_feed = Table(spark, f"{members.path}_changes")
    records_df = read_member_records(spark, data_dir)
    for run in runs:
        _upsert_members(members, records_df, run, TRACKED_COLUMNS)
        update_change_feed(members, change_feed)
    return change_feed.read()


def member_versions(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    runs: Sequence[BackfillRun] = THREE_RUNS,
) -> DataFrame:
    """Load members for each run, roll back the last run, and return the rows of every version."""
    members = Table(spark, f"{lake or new_scratch_path(spark)}/silver/member_plans")
    records_df = read_member_records(spark, data_dir)
    for run in runs:
        _upsert_members(members, records_df, run, ["plan_name"])
    latest_version = roll_back(members, members.version() - 1).version
    version_dfs = (
        members.read(version).select(lit(version).alias("table_version"), "*")
        for version in range(1, latest_version + 1)
    )
    return reduce(DataFrame.unionByName, version_dfs)


def _to_source_rows(raw_df: DataFrame) -> DataFrame:
    """Select the view columns and convert empty strings to null, matching the feed's CSV files."""
    return empty_to_null(raw_df.select(*VIEW_COLUMNS))


def _upsert_members(
    members: Table,
    records_df: DataFrame,
    run: BackfillRun,
    value_columns: Sequence[str],
) -> None:
    valid_df = filter_not_null(run.rows_of(records_df), "user_id").select(
        "user_id", "record_id", *value_columns
    )
    latest_df = keep_latest(valid_df, ["user_id"], "record_id")
    upsert(members, latest_df, Key.of("user_id"), unique=True, batch=run.batch)
