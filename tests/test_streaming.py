"""Tests that streaming output matches batch output across micro-batches, failures and replays."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from terrace.operators.columns import filter_not_null
from terrace.operators.dedupe import keep_latest
from terrace.plans.incremental import distinct_views_table
from terrace.plans.sessions import read_sessions, sessions_table
from terrace.plans.silver import SilverLoad
from terrace.plans.specs import read_bundled_silver_spec
from terrace.reports.activity import (
    course_counts,
    hourly_category_activity,
    platform_counts,
)
from terrace.reports.journeys import viewing_sessions
from terrace.sources import exports
from terrace.streaming import gold, silver
from terrace.streaming.runner import read_file_stream
from terrace.tables.table import Table
from tests.support import (
    VIEW_HEADER,
    assert_rows,
    make_df,
    land_views_file,
    rows_of,
    stop,
    utc,
    write_file,
)


def make_three_batch_stream(spark, df, lake, schema=exports.RAW_VIEW_SCHEMA):
    """Stream the rows in three unordered micro-batches to simulate late-arriving data."""
    df.repartition(3).write.parquet(f"{lake}/bronze")
    return read_file_stream(
        spark, f"{lake}/bronze", "parquet", schema, {"maxFilesPerTrigger": 1}
    )


def run_with_one_crash(start_query, table):
    """Fail the query while it commits table version 2, then restart it and run to completion."""
    publish = table.publish
    table.publish = lambda snapshot: (
        stop() if snapshot.version == 2 else publish(snapshot)
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    table.publish = publish
    start_query().awaitTermination()


@pytest.fixture
def raw_views(spark, lake, awkward_dir):
    return make_three_batch_stream(
        spark, exports.read_export(spark, awkward_dir, "raw_views"), lake
    )


@pytest.fixture
def all_views(spark, awkward_dir):
    return exports.read_views(spark, awkward_dir)


@pytest.fixture
def views(spark, lake):
    return distinct_views_table(spark, f"{lake}/views")


def test_streaming_counts_match_batch(spark, lake, raw_views, views, all_views):
    platforms = Table(spark, f"{lake}/platforms")
    courses = Table(spark, f"{lake}/courses")
    run_with_one_crash(
        lambda: gold.start_counts_stream(raw_views, views, platforms, courses), courses
    )
    assert rows_of(views.read()) == rows_of(all_views)
    assert rows_of(platforms.read().drop("load_at_utc")) == rows_of(
        platform_counts(all_views)
    )
    assert rows_of(courses.read().drop("load_at_utc")) == rows_of(
        course_counts(all_views)
    )


def test_streaming_hourly_activity_matches_batch(
    spark, lake, awkward_dir, raw_views, views, all_views
):
    hourly = Table(spark, f"{lake}/hourly")
    courses_df = exports.read_export(spark, awkward_dir, "courses")
    run_with_one_crash(
        lambda: gold.start_hourly_stream(raw_views, views, hourly, courses_df), hourly
    )
    assert rows_of(hourly.read()) == rows_of(
        hourly_category_activity(all_views, courses_df)
    )


def test_streaming_sessions_match_batch(spark, lake, raw_views, views, all_views):
    sessions = sessions_table(spark, f"{lake}/sessions")
    run_with_one_crash(
        lambda: gold.start_sessions_stream(raw_views, views, sessions), sessions
    )
    stored_df = read_sessions(sessions)
    assert rows_of(stored_df) == rows_of(
        viewing_sessions(all_views).select(stored_df.columns)
    )


def test_older_member_record_never_overwrites_newer_record(spark, lake, awkward_dir):
    raw_df = exports.read_export(spark, awkward_dir, "raw_members")
    members = Table(spark, f"{lake}/m")
    stream_df = make_three_batch_stream(spark, raw_df, lake, exports.RAW_MEMBER_SCHEMA)
    run_with_one_crash(
        lambda: silver.start_current_members_stream(stream_df, members), members
    )
    valid_df = filter_not_null(exports.cast_members(raw_df), "user_id")
    latest_df = keep_latest(valid_df, ["user_id"], "record_id")
    assert rows_of(members.read()) == rows_of(
        latest_df.select(*silver.CURRENT_MEMBER_COLUMNS)
    )


def test_rows_are_routed_by_arrival_delay(spark, lake, views):
    times = [
        "soon",
        "2025-05-10 00:00:01",
        "2025-05-10",
        "2025-05-07",
        "2025-05-06 23:59:59",
    ]
    rows = [(time, None, "web", "1", "1", 1, utc("2025-05-10")) for time in times * 3]
    stream_df = make_three_batch_stream(
        spark, make_df(spark, rows, exports.RAW_VIEW_SCHEMA), lake
    )
    side_output = Table(spark, f"{lake}/side")
    run_with_one_crash(
        lambda: silver.start_routing_stream(stream_df, views, side_output), side_output
    )
    routes_df = silver.count_routes(views, side_output).selectExpr(
        "day(view_date)", "route", "row_count"
    )
    on_time = [(10, "on_time", 1), (7, "on_time", 1)]
    assert_rows(
        routes_df, [(None, "undated", 3), (10, "future", 3), (6, "late", 3), *on_time]
    )


def test_silver_stream_ingests_each_file_once_regardless_of_age(spark, lake):
    spec = replace(read_bundled_silver_spec("view_rows", lake), run_log=True)
    land_views_file(lake, "file_id=1/a.csv", "2025-05-01,ann,web,1,1")
    silver.start_silver_stream(spark, spec).awaitTermination()
    os.utime(
        land_views_file(lake, "file_id=2/a.csv", "2025-05-01,bo,web,1,1"), (0, 86400)
    )
    query = silver.start_silver_stream(spark, spec, every="1 second")
    query.processAllAvailable()
    query.stop()
    load = SilverLoad(spark, spec)
    assert_rows(load.read().select("user_id", "file_id"), [("ann", 1), ("bo", 2)])
    assert_rows(
        load.run_log.read().select("files_read", "table_rows"), [(1, 1), (1, 2)]
    )


def test_silver_stream_rejects_multiline_csv_with_unclosed_quote(spark, lake):
    spec = read_bundled_silver_spec("partner_views", lake)
    folder = f"{lake}/bronze/partner_views"
    unclosed_row = '2025-05-01,"ann,web,1,1'
    unclosed_header = f'"{VIEW_HEADER}'
    write_file(
        f"{folder}/a+b 1.csv", VIEW_HEADER, unclosed_row, "2025-05-01,bo,web,1,1"
    )
    write_file(f"{folder}/header.csv", unclosed_header, "2025-05-01,di,web,1,1")
    write_file(f"{folder}/sound.csv", VIEW_HEADER, '2025-05-01,"c\ny",web,1,1')
    silver.start_silver_stream(spark, spec).awaitTermination()
    load = SilverLoad(spark, spec)
    assert_rows(load.read().select("user_id"), [("c\ny",)])
    expected_rejections = [
        ("unclosed quote", line) for line in (unclosed_row, unclosed_header)
    ]
    assert_rows(load.rejected.read().select("reason", "content"), expected_rejections)


def test_silver_stream_rejects_unsupported_spec(spark, lake):
    with pytest.raises(ValueError, match="one CSV source"):
        silver.start_silver_stream(spark, read_bundled_silver_spec("site_views", lake))
