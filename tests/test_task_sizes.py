"""Tests that task count scales with input size while task size stays bounded."""

import re

import pytest

from terrace import session
from terrace.operators.from_exports import distinct_raw_rows
from terrace.reports import activity, journeys
from terrace.reports.from_exports import viewing_sessions
from terrace.sources.exports import read_views
from tests.support import physical_plan, rows_of

VIEW_COUNT = 3000


@pytest.fixture(scope="module")
def export_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    views_df = spark.range(VIEW_COUNT, numPartitions=1).selectExpr(
        "string(timestamp_seconds(1746057600 + id * 600)) AS timestamp",
        "concat('user ', id div 3) AS user_id",
        "'web' AS platform",
        "string(id % 2) AS course_id",
        "'1' AS chapter_id",
    )
    views_df.union(views_df).write.parquet(f"{folder}/raw_views.parquet")
    return str(folder)


def test_activity_cube_task_count_scales_with_input_size(
    spark, monkeypatch, export_dir
):
    views_df = read_views(spark, export_dir)
    min_tasks = 3 * spark.sparkContext.defaultParallelism
    expected = rows_of(activity.activity_cube(views_df))
    monkeypatch.setattr(
        activity,
        "CUBE_BYTES_PER_TASK",
        session.estimate_input_bytes(views_df) // min_tasks,
    )
    cube_df = activity.activity_cube(views_df)
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(cube_df))[1])
        >= min_tasks
    )
    assert rows_of(cube_df) == expected


def test_deduplication_uses_bounded_input_splits_and_partitions(
    spark, monkeypatch, export_dir
):
    input_bytes = session.estimate_input_bytes(read_views(spark, export_dir))
    monkeypatch.setattr(session, "SCANNED_BYTES_PER_PARTITION", input_bytes // 20)
    try:
        distinct_df = distinct_raw_rows(spark, export_dir)
        assert ", 20), ENSURE_REQUIREMENTS" in physical_plan(distinct_df)
        assert distinct_df.count() == VIEW_COUNT
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS_KEY)
    assert (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() <= 16 << 20
    )


def test_sessionization_uses_bounded_partitions(spark, monkeypatch, export_dir):
    input_bytes = session.estimate_input_bytes(read_views(spark, export_dir))
    min_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(journeys, "SESSION_BYTES_PER_TASK", input_bytes // min_tasks)
    sessions_df = viewing_sessions(spark, export_dir)
    assert sessions_df.rdd.getNumPartitions() >= min_tasks
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (
        spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(advisory_size)
        <= 32 << 20
    )
    assert rows_of(sessions_df.select("views_count", "distinct_courses")) == {
        (3, 2): VIEW_COUNT // 3
    }
