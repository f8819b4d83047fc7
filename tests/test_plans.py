"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from terrace.operators.joins import Key
from terrace.operators.merge import upsert_rows
from terrace.plans.incremental import distinct_views_table, insert_new_views
from terrace.reports import activity, courses, estimates, journeys, members
from terrace.sources.backfill import TWO_RUNS
from terrace.sources.exports import (
    VIEW_COLUMNS,
    read_export,
    read_member_records,
    read_view_rows,
)
from terrace.tables.table import Table
from terrace.tables.writes import replace_groups, upsert, upsert_with_combiner
from tests.support import make_views, physical_plan


@pytest.fixture(scope="module")
def stored_views(spark, tmp_path_factory):
    table = distinct_views_table(spark, str(tmp_path_factory.mktemp("views")))
    insert_new_views(table, make_views(spark, ("2025-05-01",), ("2025-05-02",)))
    return table.read()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", physical_plan(df)))


def test_daily_gold_reads_two_columns_and_shuffles_only_partial_counts(stored_views):
    counts_df = activity.platform_counts(stored_views)
    assert "ReadSchema: struct<timestamp:timestamp,platform:string>" in physical_plan(
        counts_df
    )
    assert (
        "partial_count" in physical_plan(counts_df) and count_shuffles(counts_df) == 1
    )


def test_small_batch_is_upserted_without_shuffling_target(spark, stored_views):
    source_df = make_views(spark, ("2025-05-01",))
    assert (
        count_shuffles(
            upsert_rows(stored_views, source_df, Key(VIEW_COLUMNS), unique=True)
        )
        == 0
    )


def test_upsert_with_schema_evolution_uses_one_scan_and_one_join(
    spark, as_if_large, stored_views
):
    source_df = make_views(spark, ("2025-05-01",)).withColumnRenamed(
        "platform", "device"
    )
    plan = physical_plan(
        upsert_rows(stored_views, source_df, Key.of("timestamp"), unique=True)
    )
    assert plan.count("FileScan") == 1 and len(re.findall(r"\w+Join\b", plan)) == 1


@pytest.mark.parametrize(
    "write",
    [
        lambda table, df: upsert(table, df, Key.of("id"), unique=True),
        lambda table, df: upsert_with_combiner(
            table, df, ["id"], lambda union_df: union_df.distinct()
        ),
        lambda table, df: replace_groups(table, df, ["id"]),
    ],
)
def test_small_batch_does_not_shuffle_unmatched_target_rows(
    spark, as_if_large, lake, write
):
    table, plans = Table(spark, lake), []
    upsert(table, spark.range(1000), Key.of("id"), unique=True)
    write_files = table._write_files
    table._write_files = lambda rewrite: plans.append(
        physical_plan(rewrite.rows)
    ) or write_files(rewrite)
    write(table, spark.range(998, 1002))
    assert re.search(
        r"Union\n.*BroadcastHashJoin.*LeftAnti.*\n.*\n.*FileScan", plans[0]
    )
    assert "SortMergeJoin" not in plans[0] and table.read().count() == 1002


def test_sketches_and_histograms_do_not_coalesce_input_partitions(spark, awkward_dir):
    views_df = read_view_rows(spark, awkward_dir)
    for report_df in estimates.arrival_delays(views_df), estimates.heavy_viewers(
        views_df
    ):
        assert "Coalesce" not in physical_plan(report_df)


def test_run_period_filter_is_pushed_down_to_scan(spark, awkward_dir):
    first_run_df = TWO_RUNS[0].rows_of(read_view_rows(spark, awkward_dir))
    assert "LessThan(landed_at" in physical_plan(first_run_df)


def test_rankings_apply_window_group_limit_before_shuffle(stored_views):
    plan = physical_plan(courses.trending_courses(stored_views))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_cube_explodes_rows_only_after_last_large_shuffle(stored_views):
    plan_after_explode = physical_plan(activity.activity_cube(stored_views)).partition(
        "Generate"
    )[0]
    (exchange,) = re.findall(r"Exchange .*", plan_after_explode)
    assert "user_id" not in exchange


def test_sessions_preaggregate_by_time_bucket_before_shuffling_by_user(stored_views):
    plan = physical_plan(journeys.viewing_sessions(stored_views))
    user_exchange, bucket_exchange = re.findall(r"Exchange .*", plan)
    assert re.search(r"\(user_id#\d+, \d+\)", user_exchange)
    assert re.search(r"\(user_id#\d+, \w+#\d+L, \d+\)", bucket_exchange)


def test_reports_avoid_python_udfs_cross_joins_and_forced_member_broadcasts(
    spark, as_if_large, awkward_dir, stored_views
):
    members_df = read_member_records(spark, awkward_dir)
    catalog_dfs = [
        read_export(spark, awkward_dir, name) for name in ("courses", "chapters")
    ]
    reports = [
        activity.rolling_active_users(stored_views),
        courses.top_courses(stored_views, catalog_dfs[0]),
        courses.chapter_funnel(stored_views, catalog_dfs[1]),
        journeys.platform_switches(stored_views),
        members.fact_views(stored_views, *catalog_dfs, members_df),
        members.views_by_plan(stored_views, members_df),
        members.views_by_local_time(stored_views, members_df),
        members.weekly_retention(stored_views, members_df),
    ]
    for plan in map(physical_plan, reports):
        assert not re.search(
            r"EvalPython|Cartesian|NestedLoop|BroadcastHashJoin \[user_id", plan
        )
