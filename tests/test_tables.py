"""Tests for table versioning, partitioning, concurrency and maintenance."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, timestamp_seconds, when

from terrace.operators.joins import Key
from terrace.session import gather_results
from terrace.sources.feed import Feed
from terrace.sources.published import read_published
from terrace.tables.compaction import compact
from terrace.tables.filesystem import Folder
from terrace.tables.history import changes_between, list_expired_folders, roll_back
from terrace.tables.snapshot import Batch, Partitioning
from terrace.tables.table import ConcurrentWriteError, Table, TableNotFoundError
from terrace.tables.writes import append, insert_new, overwrite, replace_groups, upsert
from tests.support import (
    Stopped,
    assert_rows,
    make_df,
    make_views,
    physical_plan,
    rows_of,
    stop,
)

BY_DAY = Partitioning("view_date", "timestamp")
TIMESTAMP_USER_KEY = Key.of("timestamp", "user_id", null_safe=True)
ID_KEY = Key.of("id")


@pytest.fixture
def table(spark, lake):
    return Table(spark, f"{lake}/table")


@pytest.fixture
def daily(spark, lake):
    table = Table(spark, f"{lake}/daily", BY_DAY)
    upsert(
        table,
        make_views(spark, ("2025-05-01",), ("2025-05-02",), (None,)),
        TIMESTAMP_USER_KEY,
        True,
    )
    return table


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_read_raises_for_missing_table_or_version(spark, table):
    with pytest.raises(TableNotFoundError, match="no table"):
        table.read()
    append(table, spark.range(1))
    with pytest.raises(TableNotFoundError, match="no version 2"):
        table.read(2)


def test_version_returns_latest_after_each_commit(table):
    for expected_version in range(1, 20):
        table.commit(lambda snapshot: snapshot)
        assert table.version() == expected_version


def test_append_rejects_existing_delta_table(spark, table):
    Path(table.path, "_delta_log").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="Delta"):
        append(table, spark.range(1))


def test_table_path_is_not_treated_as_glob(spark, lake):
    table = Table(spark, f"{lake}/table[1]")
    append(table, spark.range(2))
    assert collect_ids(table.read()) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, table):
    append(table, spark.range(3))
    failing_df = spark.range(0, 1000, 1, 4).where(assert_true(col("id") < 999).isNull())
    with pytest.raises(PySparkException):
        overwrite(table, failing_df)
    assert (table.version(), collect_ids(table.read())) == (1, [0, 1, 2])
    append(table, spark.range(3, 4))
    assert collect_ids(table.read()) == [0, 1, 2, 3]


def test_audit_receives_written_rows_and_can_abort_commit(spark, table):
    audited_ids = []
    append(table, spark.range(2))
    append(
        table, spark.range(5, 7), audit=lambda df: audited_ids.extend(collect_ids(df))
    )
    with pytest.raises(Stopped):
        append(table, spark.range(9, 10), audit=stop)
    assert (audited_ids, collect_ids(table.read())) == ([5, 6], [0, 1, 5, 6])


def test_reads_use_snapshot_isolation(spark, table):
    append(table, spark.range(2))
    snapshot_df = table.read()
    overwrite(table, spark.range(7, 8))
    assert (collect_ids(snapshot_df), collect_ids(table.read())) == ([0, 1], [7])


def test_concurrent_upserts_all_commit(spark, table):
    upsert(table, spark.range(1), ID_KEY, unique=True)
    writers = {
        str(start): partial(
            upsert, table, spark.range(start, start + 2), ID_KEY, unique=True
        )
        for start in (0, 10, 20, 30)
    }
    gather_results(spark, writers)
    assert (table.version(), collect_ids(table.read())) == (
        5,
        [0, 1, 10, 11, 20, 21, 30, 31],
    )


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, lake):
    folder = Folder(spark, lake)
    with ThreadPoolExecutor(8) as pool:
        for trial in range(10):
            name = f"races/{trial}/winner"
            created = list(pool.map(partial(folder.create_once, name), "abcdefgh"))
            assert (
                created.count(True) == 1
                and folder.read_text(name) == "abcdefgh"[created.index(True)]
            )
    assert len(folder.names("races")) == 10


def test_batch_appends_are_idempotent_per_origin(spark, table):
    for batch in (
        Batch("a", 1),
        Batch("a", 1),
        Batch("b", 1),
        Batch("a", 2),
        Batch("a", 1),
    ):
        append(table, spark.range(1), batch)
    assert table.read().count() == 3
    with pytest.raises(ConcurrentWriteError):
        append(table, spark.range(1), Batch("a", 3, follows=1))


def test_rollback_creates_new_version_and_preserves_history(spark, table):
    append(table, spark.range(1))
    append(table, spark.range(1, 2).withColumn("mistake", lit(True)))
    assert roll_back(table, 1).version == 3
    assert_rows(table.read(), [(0,)])
    assert_rows(table.read(2), [(0, None), (1, True)])


def test_folders_expire_only_when_unreferenced_by_retained_versions(spark, table):
    first_snapshot = overwrite(table, spark.range(1))
    overwrite(table, spark.range(2))
    append(table, spark.range(3))
    assert list_expired_folders(table, keep_versions=3) == []
    (expired_folder,) = list_expired_folders(table, keep_versions=1)
    assert (
        expired_folder == table.data_path(first_snapshot.folders[0])
        and Path(expired_folder).exists()
    )


def test_aborted_write_folder_expires_after_grace_period(spark, table):
    append(table, spark.range(1))
    with pytest.raises(Stopped):
        append(table, spark.range(5, 7), audit=stop)
    assert list_expired_folders(table, 1) == []
    (orphan_folder,) = list_expired_folders(table, 1, abandoned_after=timedelta(0))
    assert collect_ids(spark.read.parquet(orphan_folder)) == [5, 6]


def test_external_readers_return_current_rows_or_raise(spark, daily):
    upsert(
        daily,
        make_views(spark, ("2025-05-02", "ann", "tv")),
        TIMESTAMP_USER_KEY,
        unique=True,
    )
    expected = [(date(2025, 5, 1), "web"), (date(2025, 5, 2), "tv"), (None, "web")]
    manifest_query = (
        f"SELECT arg_max(files, version) FROM '{daily.path}/_versions/*/files.json'"
    )
    files = [
        f"{daily.path}/{pattern}"
        for pattern in duckdb.sql(manifest_query).fetchall()[0][0]
    ]
    scan = f"read_parquet({files}, hive_partitioning = true)"
    rows = duckdb.sql(
        f"SELECT TRY_CAST(view_date AS DATE), platform FROM {scan}"
    ).fetchall()
    assert Counter(rows) == Counter(expected)
    assert_rows(
        read_published(spark, daily.path).select("view_date", "platform"), expected
    )
    assert rows_of(Feed(daily.path, "parquet").read_all(spark)) == rows_of(daily.read())
    with pytest.raises(duckdb.Error):
        duckdb.sql(f"FROM '{daily.path}/**/*.parquet'").fetchall()
    with pytest.raises(ValueError, match="Parquet"):
        pd.read_parquet(daily.path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.read.parquet(daily.path).collect()


def test_upsert_does_not_rewrite_folders_without_matching_keys(spark, daily):
    files_before = set(daily.read().inputFiles())
    key = Key.of("timestamp", "user_id")
    source_rows = [
        ("2025-05-01", "bo"),
        ("2025-05-02", "ann", "tv"),
        (None, "ann", "tv"),
    ]
    upsert(daily, make_views(spark, *source_rows), key, unique=True)
    (replaced_file,) = files_before - set(daily.read().inputFiles())
    assert "view_date=2025-05-02" in replaced_file
    assert rows_of(daily.read()) == rows_of(
        make_views(spark, ("2025-05-01",), (None,), *source_rows)
    )


def test_upsert_does_not_rewrite_unaffected_partitions(spark, daily):
    files_before = set(daily.read().inputFiles())
    source_df = make_views(
        spark, ("2025-05-02", "ann", "tv"), (None, "ann", "tv"), ("1500-01-01",)
    )
    upsert(daily, source_df, TIMESTAMP_USER_KEY, unique=True)
    (unchanged_file,) = files_before & set(daily.read().inputFiles())
    assert "view_date=2025-05-01" in unchanged_file
    expected = {
        date(2025, 5, 1): "web",
        date(2025, 5, 2): "tv",
        None: "tv",
        date(1500, 1, 1): "web",
    }
    assert_rows(
        daily.read(with_partition=True).select("view_date", "platform"),
        expected.items(),
    )


def test_upsert_can_move_rows_when_key_does_not_determine_partition(spark, daily):
    upsert(daily, make_views(spark, ("2025-06-01",)), Key.of("user_id"))
    assert_rows(
        daily.read(with_partition=True).select("view_date"), [(date(2025, 6, 1),)] * 3
    )


def test_partition_column_is_hidden_but_supports_pruning(spark, daily):
    assert "view_date" not in Table(spark, daily.path).read().columns
    filtered_df = daily.read(with_partition=True).where("view_date = '2025-05-01'")
    assert filtered_df.count() == 1
    assert "PartitionFilters: [isnotnull(view_date" in physical_plan(filtered_df)


def test_skewed_partition_is_split_into_files_sorted_by_timestamp(
    spark, set_conf, lake
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    seconds = when(col("id") % 100 == 0, 86400).otherwise(col("id") * 7919 % 86400)
    table = Table(spark, lake, BY_DAY)
    append(
        table,
        spark.range(0, 90_000, 1, 8).withColumn(
            "timestamp", timestamp_seconds(seconds)
        ),
    )
    files = [Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()]
    files_per_day = Counter(file.parent.name for file in files)
    assert (
        files_per_day["view_date=1970-01-01"] >= 4
        and files_per_day["view_date=1970-01-02"] == 1
    )
    assert all(
        pd.read_parquet(file).timestamp.is_monotonic_increasing for file in files
    )


def test_untouched_partitions_read_new_columns_as_null(spark, daily):
    source_df = make_views(spark, ("2025-05-02",)).withColumn("captions", lit(["en"]))
    upsert(daily, source_df, TIMESTAMP_USER_KEY, unique=True)
    assert_rows(daily.read().select("captions"), [(("en",),), (None,), (None,)])


def test_insert_new_does_not_rewrite_existing_rows(spark, daily):
    source_df = make_views(spark, (None,), ("2025-05-01",), *[("2025-05-01", "bo")] * 2)
    insert_new(daily, source_df, TIMESTAMP_USER_KEY)
    changes = changes_between(daily, 1, 2)
    assert changes.before.isEmpty()
    assert rows_of(changes.after) == rows_of(make_views(spark, ("2025-05-01", "bo")))


def test_replace_groups_deletes_old_rows_even_without_replacements(spark, table):
    schema = "g int, v string"
    replace_groups(
        table,
        make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema),
        ["g"],
    )
    replace_groups(table, make_df(spark, [(1, "e")], schema), ["g"])
    replace_groups(
        table, make_df(spark, [], schema), ["g"], make_df(spark, [(None,)], "g int")
    )
    assert_rows(table.read(), [(1, "e"), (2, "c")])


def test_compaction_clusters_rows_and_splits_skewed_key(spark, table):
    course = when(col("id") % 2 == 0, 50).otherwise(col("id") % 100)
    append(table, spark.range(0, 8000, 1, 40).withColumn("course", course))
    compact(table, ["course"], rows_per_file=1000)
    assert rows_of(table.read()) == rows_of(table.read(1))
    grouped_by_file = table.read().groupBy(col("_metadata.file_name"))
    file_stats_df = grouped_by_file.agg(F.min("course"), F.max("course"), count("*"))
    file_stats = sorted(row[1:] for row in file_stats_df.collect())
    assert (
        len(file_stats) < 40 and max(row_count for _, _, row_count in file_stats) < 3000
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))


def test_compaction_preserves_partitions_and_recovers_from_failed_commit(spark, daily):
    append(daily, make_views(spark, ("2025-05-01", "bo")))
    failing_table = Table(spark, daily.path)
    failing_table.publish = stop
    with pytest.raises(Stopped):
        compact(failing_table, ["course_id"])
    assert len(daily.read().inputFiles()) == 4
    files_before = set(daily.read().inputFiles())
    compact(daily, ["course_id"], only_fragmented=True)
    files_after = set(daily.read().inputFiles())
    assert (len(files_after), len(files_after & files_before)) == (3, 2)
    assert rows_of(daily.read(with_partition=True)) == rows_of(
        daily.read(2, with_partition=True)
    )
