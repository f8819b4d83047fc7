"""Tests for gold jobs, the daily refresh and incrementally updated gold tables."""

import inspect
from dataclasses import replace
from datetime import date

import pytest

from terrace.operators.steps import resolve_steps
from terrace.plans.gold import GOLD_JOBS, GoldJob, run_gold
from terrace.plans.incremental import (
    distinct_views_table,
    insert_new_views,
    restate_audience_sketches,
    restate_days,
    update_counts,
)
from terrace.plans.members import update_change_feed, update_member_history
from terrace.plans.progress import read_progress, update_progress
from terrace.plans.refresh import RefreshError, refresh
from terrace.plans.sessions import read_sessions, sessions_table, update_sessions
from terrace.plans.silver import SilverLoad
from terrace.plans.specs import (
    SpecError,
    parse_gold_spec,
    read_bundled_gold_spec,
    read_bundled_silver_spec,
)
from terrace.reports.estimates import estimate_audience
from terrace.sources.exports import MEMBER_TYPES, VIEW_COLUMNS, VIEW_TYPES
from terrace.tables.history import roll_back
from terrace.tables.table import Table
from terrace.tables.writes import overwrite
from tests.support import (
    Stopped,
    assert_rows,
    make_df,
    land_views_file,
    make_views,
    stop,
    utc,
    write_file,
)

DAY_1, DAY_2, DAY_3 = (utc(f"2025-06-0{day}") for day in (1, 2, 3))
MAY_1, MAY_2, MAY_3 = (date(2025, 5, day) for day in (1, 2, 3))
GOLD_TABLES = ["users_platforms", "most_viewed_courses"]


@pytest.fixture
def views(spark, lake):
    return distinct_views_table(spark, f"{lake}/silver/views")


@pytest.fixture
def gold(spark, lake):
    return Table(spark, f"{lake}/gold/table")


def test_stale_group_is_retained_until_full_refresh(spark, lake, views):
    spec = read_bundled_gold_spec("users_platforms", lake)
    overwrite(views, make_views(spark, ("2025-05-01",), ("2025-05-01", "ann", "tv")))
    run_gold(spark, spec, DAY_1)
    overwrite(views, make_views(spark, ("2025-05-01",), ("2025-05-02",)))
    current_row = ("web", "morning", 2, DAY_2)
    assert_rows(
        run_gold(spark, spec, DAY_2).read(), [current_row, ("tv", "morning", 1, DAY_1)]
    )
    assert_rows(run_gold(spark, spec, DAY_2, full=True).read(), [current_row])


def test_custom_job_is_resolved_by_name(spark, lake, views):
    overwrite(views, make_views(spark, (None,)))
    spec = replace(
        read_bundled_gold_spec("users_platforms", lake),
        job="mine",
        parameters={"part": "x"},
    )
    with pytest.raises(SpecError, match="unknown etl_name 'mine'"):
        run_gold(spark, spec)
    job = GoldJob(
        lambda rows, part: rows.selectExpr("platform", f"'{part}' AS part_of_the_day")
    )
    assert_rows(
        run_gold(spark, spec, DAY_1, jobs={"mine": job}).read(), [("web", "x", DAY_1)]
    )


@pytest.mark.parametrize("job", GOLD_JOBS)
def test_every_job_runs_from_spec_with_named_sources(spark, lake, awkward_dir, job):
    view_cast_steps = ["empty_to_null", {"data_type_converter": VIEW_TYPES}]
    inputs = {
        "views": (
            "raw_views",
            [*view_cast_steps, {"drop_duplicates": {"columns": VIEW_COLUMNS}}],
        ),
        "rows": ("raw_views", view_cast_steps),
        "raw": ("raw_members", []),
        "members": (
            "raw_members",
            ["empty_to_null", {"data_type_converter": MEMBER_TYPES}],
        ),
        "reports": ("player_views", []),
        "courses": ("courses", []),
        "chapters": ("chapters", []),
    }
    sources = {
        name: {
            "source_path": f"{awkward_dir}/{export}.parquet",
            "file_type": "parquet",
            "transformers": steps,
        }
        for name, (export, steps) in inputs.items()
        if name in inspect.signature(GOLD_JOBS[job].compute).parameters
    }
    write_config = {"write_path": lake, "table_name": job, "writer_type": "overwrite"}
    spec = parse_gold_spec(
        {"etl_name": job, "sources": sources, "write_config": write_config}
    )
    assert run_gold(spark, spec).version() == 1


def test_bundled_specs_compute_lapse_scores_from_landed_files(spark, lake):
    land_views_file(lake, "1.csv", "2025-05-30 08:00:00,ann,web,7,1")
    write_file(f"{lake}/bronze/members/1.csv", "record_id,user_id", "1,ann")
    for name in "distinct_views", "member_records":
        SilverLoad(spark, read_bundled_silver_spec(name, lake)).run()
    spec = replace(
        read_bundled_gold_spec("lapse_scores", lake),
        parameters={"cutoff": DAY_1.date()},
    )
    assert_rows(run_gold(spark, spec, DAY_1).read(), [("ann", 1, 0.5, DAY_1)])


def test_refresh_isolates_failures_and_resumes_on_retry(spark, lake):
    silver_spec = read_bundled_silver_spec("views", lake)
    platforms_spec, courses_spec = (
        read_bundled_gold_spec(name, lake) for name in GOLD_TABLES
    )
    land_views_file(lake, "1.csv", "2025-05-01 08:00:00,ann,web,7,1")

    def get_versions():
        return [
            spec.target.table(spark).version()
            for spec in (silver_spec, platforms_spec, courses_spec)
        ]

    with pytest.raises(RefreshError) as exc_info:
        failing_spec = replace(silver_spec, steps=resolve_steps([stop]))
        refresh(spark, failing_spec, [platforms_spec, courses_spec], run_id="a")
    assert isinstance(
        exc_info.value.failures["silver"], Stopped
    ) and get_versions() == [0, 0, 0]

    with pytest.raises(RefreshError, match="^users_platforms failed: unknown etl_name"):
        refresh(
            spark,
            silver_spec,
            [replace(platforms_spec, job="?"), courses_spec],
            run_id="a",
        )
    assert get_versions() == [1, 0, 1]

    assert refresh(spark, silver_spec, [platforms_spec, courses_spec], run_id="a") == [
        "users_platforms"
    ]
    assert refresh(
        spark, silver_spec, [platforms_spec, courses_spec], run_id="2 June, 00:00"
    ) == ["silver", *GOLD_TABLES]
    assert get_versions() == [1, 2, 2]


def test_counts_catch_up_on_skipped_versions_and_timestamp_only_changed_rows(
    spark, views, gold
):
    insert_new_views(views, make_views(spark, ("2025-05-01",), (None, None, None)))
    update_counts(views, gold, "platform", "n", DAY_1)
    insert_new_views(views, make_views(spark, ("2025-05-02",), (None, None, None)))
    insert_new_views(views, make_views(spark, ("2025-05-03",), ("2025-05-02",)))
    update_counts(views, gold, "platform", "n", DAY_2)
    update_counts(views, gold, "platform", "n", DAY_3)
    assert_rows(
        gold.read(), [("web", "morning", 3, DAY_2), (None, "evening", 1, DAY_1)]
    )


def test_source_rollback_propagates_to_downstream_tables(spark, lake, views, gold):
    daily = Table(spark, f"{lake}/daily")
    sessions = sessions_table(spark, f"{lake}/sessions")

    def update_downstream_tables():
        update_counts(views, gold, "platform", "n")
        restate_days(views, daily)
        update_sessions(views, sessions)

    insert_new_views(views, make_views(spark, ("2025-05-01",)))
    insert_new_views(views, make_views(spark, ("2025-05-02", "ann", "tv")))
    update_downstream_tables()
    roll_back(views, 1)
    update_downstream_tables()
    assert_rows(gold.read().select("platform", "n"), [("web", 1)])
    assert_rows(daily.read().select("view_date"), [(MAY_1,)])
    assert_rows(sessions.read().select("session_end"), [(utc("2025-05-01"),)])


def test_rolled_back_downstream_table_catches_up_with_source(spark, views, gold):
    for day in "2025-05-01", "2025-05-02":
        insert_new_views(views, make_views(spark, (day,)))
        update_counts(views, gold, "platform", "n")
    roll_back(gold, 1)
    update_counts(views, gold, "platform", "n")
    assert_rows(gold.read().select("n"), [(2,)])


def test_day_is_not_restated_when_only_load_metadata_changes(spark, lake, gold):
    load = SilverLoad(spark, read_bundled_silver_spec("views", lake))
    for load_time, user in (DAY_1, "ann"), (DAY_2, "bo"):
        land_views_file(
            lake, f"{user}.csv", "2025-05-01,ann,web,1,1", f"2025-05-02,{user},web,1,1"
        )
        load.run(load_time)
        restate_days(load.table, gold, load_time)
    restated_df = gold.read().select("view_date", "distinct_users", "load_at_utc")
    assert_rows(restated_df, [(MAY_1, 1, DAY_1), (MAY_2, 2, DAY_2)])


def test_update_counts_rejects_target_not_built_incrementally(spark, views, gold):
    insert_new_views(views, make_views(spark, (None,)))
    overwrite(gold, spark.range(1))
    with pytest.raises(ValueError, match="was not built by following"):
        update_counts(views, gold, "platform", "n")


def test_audience_sketches_include_late_arriving_views(spark, views, gold):
    for batch in [("2025-05-01",), ("2025-05-08",)], [
        ("2025-05-01", "bo"),
        ("2025-05-02",),
    ]:
        insert_new_views(views, make_views(spark, *batch))
        restate_audience_sketches(views, gold)
    estimates_df = estimate_audience(gold.read()).select("week_start", "approx_users")
    assert_rows(
        estimates_df, [(date(2025, 4, 28), 2), (date(2025, 5, 5), 1), (None, 2)]
    )


def test_late_views_merge_sessions_across_midnight_and_extend_long_sessions(
    spark, lake, views
):
    sessions = sessions_table(spark, f"{lake}/gold/sessions")
    long_session_views = [
        (f"2025-05-0{day} {hour:02}:{minute:02}", "kiosk")
        for day in range(1, 7)
        for hour in range(24)
        for minute in (0, 20, 40)
    ]
    batches = [
        [
            *long_session_views,
            ("2025-05-10 23:50",),
            ("2025-05-11 00:30",),
            ("2025-05-20 12:00",),
        ],
        [("2025-05-07 00:09", "kiosk"), ("2025-05-11 00:10",), ("2025-05-11 01:00",)],
    ]
    for batch in batches:
        insert_new_views(views, make_views(spark, *batch))
        update_sessions(views, sessions)
    expected = [
        (
            "kiosk",
            utc("2025-05-01 00:00"),
            utc("2025-05-07 00:09"),
            len(long_session_views) + 1,
        ),
        ("ann", utc("2025-05-10 23:50"), utc("2025-05-11 00:30"), 3),
        ("ann", utc("2025-05-11 01:00"), utc("2025-05-11 01:00"), 1),
        ("ann", utc("2025-05-20 12:00"), utc("2025-05-20 12:00"), 1),
    ]
    assert_rows(read_sessions(sessions), expected)
    (unchanged_folder,) = set(sessions.snapshot(1).folders) & set(
        sessions.snapshot(2).folders
    )
    assert unchanged_folder.endswith("2025-05-20")


def test_late_record_splits_validity_period_and_correction_merges_it(spark, gold):
    def merge_records(*records):
        schema = "user_id string, record_id int, updated_date date, plan string"
        updates_df = make_df(spark, [("ann", *row) for row in records], schema)
        update_member_history(gold, updates_df, ["plan"])
        return gold.read().drop("user_id")

    single_period = [(MAY_1, None, None, True)]
    assert_rows(merge_records((1, MAY_1, None), (3, MAY_3, None)), single_period)
    closed_periods = [(MAY_1, MAY_2, None, False), (MAY_2, MAY_3, "annual", False)]
    split_periods = [*closed_periods, (MAY_3, None, None, True)]
    assert_rows(merge_records((2, MAY_2, "annual")), split_periods)
    assert_rows(merge_records((4, MAY_2, None), (2, MAY_2, "annual")), single_period)


def test_change_feed_records_each_version_exactly_once(spark, lake, gold):
    members = Table(spark, f"{lake}/silver/members")
    for snapshot_rows in (
        [("ann", None), ("bo", "trial")],
        [("ann", None), ("bo", None)],
        [("bo", None)],
    ):
        overwrite(members, make_df(spark, snapshot_rows, "user_id string, plan string"))
    for _ in range(2):
        update_change_feed(members, gold, tracked=["plan"])
    expected = [
        (1, "ann", "insert", None, None),
        (1, "bo", "insert", None, "trial"),
        (2, "bo", "update", "trial", None),
        (3, "ann", "delete", None, None),
    ]
    assert_rows(gold.read(), expected)


def test_late_view_backdates_completion_and_replay_is_idempotent(spark, gold):
    chapters_df = make_df(
        spark, [(1, 1), (1, 2)], "course_id bigint, chapter_id bigint"
    )
    initial_df = make_views(spark, ("2025-05-02",), ("2025-05-05", "ann", "web", 1, 2))
    late_df = make_views(
        spark, ("2025-05-01", "ann", "web", 1, 2), ("2025-05-09", "ann", "web", 1, 3)
    )
    for batch_df in initial_df, late_df, late_df:
        update_progress(gold, batch_df, chapters_df)
    times = [utc(f"2025-05-0{day}") for day in (1, 5, 2)]
    assert_rows(
        read_progress(gold), [("ann", 1, times[0], times[1], 2, 2, 2, times[2])]
    )
