"""Tests that upserts too large to broadcast minimize shuffling of the target table."""

import re
from dataclasses import replace

import pytest

from terrace.operators import joins
from terrace.operators.joins import Key
from terrace.operators.merge import upsert_rows
from terrace.plans.silver import SilverLoad
from terrace.plans.specs import read_bundled_silver_spec
from terrace.sources.exports import VIEW_COLUMNS
from terrace.tables import writes
from terrace.tables.snapshot import Partitioning
from terrace.tables.table import Table
from tests.support import (
    assert_rows,
    make_df,
    land_views_file,
    make_views,
    physical_plan,
    rows_of,
    utc,
)

BY_DAY = Partitioning("view_date", "timestamp")


@pytest.fixture
def beyond_broadcast(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.parametrize("words", [1, 1024])
def test_prefilter_finds_matches_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    matched_df = joins.prefilter_by_keys(
        spark.range(2000), spark.range(0, 4000, 4), Key.of("id")
    )
    assert_rows(matched_df, [(n,) for n in range(0, 2000, 4)])


@pytest.mark.parametrize("null_safe", [False, True])
def test_finds_matching_folders_without_shuffling_keys(
    spark, beyond_broadcast, monkeypatch, lake, null_safe
):
    table = Table(spark, lake, BY_DAY)
    key = Key(VIEW_COLUMNS, null_safe)
    plans = []
    find_folders = writes._folders_holding
    monkeypatch.setattr(
        writes,
        "_folders_holding",
        lambda candidates, matches: plans.append(physical_plan(matches))
        or find_folders(candidates, matches),
    )
    target_df = make_views(spark, ("2025-05-01",), ("2025-05-02",), (None,))
    source_df = make_views(spark, ("2025-05-01",), ("2025-05-02", "bob"), (None,))
    before, after = (
        writes.upsert(table, df, key, unique=True) for df in (target_df, source_df)
    )
    assert len({*before.folders} & {*after.folders}) == (1 if null_safe else 2)
    assert table.read().count() == (4 if null_safe else 5)
    assert not re.search(r"Exchange hashpartitioning\([^)]*user_id", plans[0])


@pytest.mark.parametrize("null_safe", [False, True])
def test_upsert_with_schema_evolution_shuffles_once(
    spark, beyond_broadcast, lake, null_safe
):
    table = Table(spark, lake, BY_DAY)
    key = Key(("id", "timestamp"), null_safe)
    day = utc("2025-05-01")
    target_df = make_df(
        spark,
        [(n, day, f"kept {n}", "old", {"a": 1}) for n in (1, 2, None)]
        + [(1, None, "x", "old")],
        "id int, timestamp timestamp, own string, shared string, nested struct<a: int>",
    )
    source_df = make_df(
        spark,
        [(n, day, None, {"b": 2}, ["en", None]) for n in (2, 3, None)]
        + [(1, None, "new")],
        "id long, timestamp timestamp, SHARED string, nested struct<b: int>, added array<string>",
    )
    writes.upsert(table, target_df, key, unique=True)
    rewrites, write_files = [], table._write_files
    table._write_files = lambda rewrite: rewrites.append(rewrite) or write_files(
        rewrite
    )
    writes.upsert(table, source_df, key, unique=True)
    expected_df = upsert_rows(target_df, source_df, key, unique=True)
    assert table.read().dtypes == expected_df.dtypes and rows_of(
        table.read()
    ) == rows_of(expected_df)
    assert (
        rewrites[0].sort_by and physical_plan(rewrites[0].rows).count("Exchange") == 1
    )


def test_large_batch_is_shuffled_once_even_with_small_target(spark, set_conf, lake):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    table = Table(spark, lake, BY_DAY)
    key = Key.of("timestamp", "name", null_safe=True)
    df = spark.range(5000).selectExpr(
        "timestamp_seconds(id) timestamp", "md5(string(id)) name"
    )
    writes.upsert(table, df.limit(2), key, unique=True)
    rewrites, write_files = [], table._write_files
    table._write_files = lambda rewrite: rewrites.append(rewrite) or write_files(
        rewrite
    )
    writes.upsert(table, df, key, unique=True)
    assert rewrites[0].sort_by and rows_of(table.read()) == rows_of(df)


def test_run_log_records_metrics_for_range_partitioned_upsert(
    spark, beyond_broadcast, lake
):
    load = SilverLoad(
        spark, replace(read_bundled_silver_spec("views", lake), run_log=True)
    )
    keyed_row = "2025-05-01,ann,web,1,1"
    null_key_row = "2025-05-01,,web,1,1"
    land_views_file(lake, "a.csv", keyed_row, null_key_row, "2025-05-02,ann,web,1,1")
    load.run()
    rewrites = []
    write_files = load.table._write_files
    load.table._write_files = lambda rewrite: rewrites.append(rewrite) or write_files(
        rewrite
    )
    land_views_file(
        lake, "b.csv", keyed_row, keyed_row, null_key_row, "2025-05-02,bob,web,1,1"
    )
    load.run()
    metric_columns = (
        "repeats_dropped",
        "rows_updated",
        "rows_inserted",
        "null_key_rows",
        "table_rows",
    )
    assert_rows(
        load.run_log.read().select(*metric_columns), [(0, 0, 3, 1, 3), (1, 1, 2, 1, 5)]
    )
    assert rewrites[0].sort_by


@pytest.mark.parametrize(
    ("null_safe", "words"), [(False, 1024), (True, 1024), (False, 1)]
)
def test_unmatched_target_rows_bypass_shuffle(
    spark, beyond_broadcast, monkeypatch, lake, null_safe, words
):
    monkeypatch.setattr(writes, "BYTES_PER_FILE", 1)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    table = Table(spark, lake, BY_DAY)
    key = Key(("id", "timestamp"), null_safe)
    key_exprs = "nullif(id, 0) id", "timestamp_seconds(nullif(id, 10) * 400) timestamp"
    target_df = spark.range(1000).selectExpr(
        *key_exprs, "id own", "'old' shared", "struct(1 a) nested"
    )
    source_df = spark.range(-500, 500, 10).selectExpr(
        *key_exprs, "'new' shared", "struct(2 b) nested"
    )
    source_df = source_df.selectExpr("*", "true added")
    before = writes.upsert(table, target_df, key, unique=True)
    shuffled_counts = []
    upsert_in_ranges = writes.upsert_in_ranges
    monkeypatch.setattr(
        writes,
        "upsert_in_ranges",
        lambda target, *args: shuffled_counts.append(target.count())
        or upsert_in_ranges(target, *args),
    )
    after = writes.upsert(table, source_df, key, unique=True)
    expected_df = upsert_rows(target_df, source_df, key, unique=True)
    assert table.read().dtypes == expected_df.dtypes and rows_of(
        table.read()
    ) == rows_of(expected_df)
    assert len({*before.folders} & {*after.folders}) == (2 if null_safe else 3)
    # Of ~650 rewritten rows, 50 match the source. A one-word filter passes most others as false positives.
    assert shuffled_counts[0] > 325 if words == 1 else shuffled_counts[0] < 60


def test_next_upsert_compacts_small_files(
    spark, beyond_broadcast, set_conf, monkeypatch, lake
):
    table = Table(spark, lake, BY_DAY)
    key = Key.of("timestamp")
    df = spark.range(200).selectExpr("timestamp_seconds(id) timestamp")
    set_conf("spark.sql.files.maxRecordsPerFile", "5")
    folders = writes.upsert(table, df, key, unique=True).folders
    set_conf("spark.sql.files.maxRecordsPerFile", "0")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "true")
    monkeypatch.setattr(writes, "BYTES_PER_FILE", 10_000)
    assert not writes._is_compact(table.read(), folders)
    writes.upsert(table, df.filter("second(timestamp) = 0"), key, unique=True)
    assert len(table.read().inputFiles()) == 1 and rows_of(table.read()) == rows_of(df)
