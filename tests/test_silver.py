"""Tests for spec-driven silver loads, including failures, retries and full refreshes."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from terrace.operators.steps import resolve_steps
from terrace.plans import archive, silver
from terrace.plans.silver import SilverLoad, run_silver
from terrace.plans.spec_folder import load_spec_folder, summarise_spec_results
from terrace.plans.specs import (
    BUNDLED_SPECS_DIR,
    parse_silver_spec,
    read_bundled_silver_spec,
)
from terrace.sources import landing
from terrace.tables.table import ConcurrentWriteError
from tests.support import (
    VIEW_HEADER,
    Stopped,
    assert_rows,
    make_df,
    land_views_file,
    make_views,
    rows_of,
    stop,
    utc,
    write_file,
)

DAY_1, DAY_2, DAY_3 = (utc(f"2025-06-0{day}") for day in (1, 2, 3))
ANN_ROW = "2025-05-01 08:00:00,ann,web,7,1"
ANN_ROW_REFORMATTED = "2025-05-01T10:00:00+02:00,ann,web,007,1.0"
BO_ROW = "2025-05-02 13:00:00,bo,tv,8,2"
NULL_USER_ROW = "2025-05-01 09:00:00,,web,7,1"


@pytest.fixture
def views(spark, lake):
    return SilverLoad(spark, read_bundled_silver_spec("views", lake))


@pytest.fixture
def raw_rows(spark, lake):
    """Return an append-only load, so that ingesting a file twice produces duplicates."""
    return SilverLoad(spark, read_bundled_silver_spec("view_rows", lake))


def read_user_load_times(load):
    return load.read().select("user_id", "load_at_utc")


def read_user_ids(load) -> list[str]:
    return sorted(row.user_id for row in load.read().collect())


def test_runs_upsert_only_new_files(lake, views):
    assert views.run() == [] and views.read().isEmpty() and not Path(lake).exists()
    land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW_REFORMATTED, BO_ROW, NULL_USER_ROW)
    views.run(DAY_1)
    land_views_file(lake, "2.csv", ANN_ROW_REFORMATTED, NULL_USER_ROW)
    views.run(DAY_2)
    assert views.run(DAY_3) == [] and views.table.version() == 2
    expected = [("ann", DAY_2), ("bo", DAY_1), (None, DAY_1), (None, DAY_2)]
    assert_rows(read_user_load_times(views), expected)


def test_file_arriving_mid_run_is_deferred_to_next_run(lake, raw_rows):
    def land_second_file(df):
        land_views_file(lake, "2.csv", BO_ROW)
        return df

    land_views_file(lake, "1.csv", ANN_ROW)
    run_silver(
        raw_rows.spark, replace(raw_rows.spec, steps=resolve_steps([land_second_file]))
    )
    assert read_user_ids(raw_rows) == ["ann"]
    raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann", "bo"]
    consumed = raw_rows.ledger.consumed_files().collect()
    run_number_by_file = {Path(row.path).name: row.run_number for row in consumed}
    assert run_number_by_file == {"1.csv": 1, "2.csv": 2}


def test_overwritten_file_is_reloaded(lake, raw_rows):
    for line in ANN_ROW, BO_ROW:
        land_views_file(lake, "export.csv", line)
        raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann", "bo"]


def test_skips_touched_file_but_loads_same_size_content_change(
    monkeypatch, lake, raw_rows
):
    monkeypatch.setattr(landing, "MAX_LEDGER_FOLDERS", 2)
    for second, (user, expected_count) in enumerate(
        [("ann", 1), ("ann", 0), ("amy", 1), ("ann", 1)]
    ):
        os.utime(
            land_views_file(lake, "é+50% [1].csv", ANN_ROW.replace("ann", user)),
            (0, second + 1),
        )
        assert len(raw_rows.run()) == expected_count
    assert read_user_ids(raw_rows) == ["amy", "ann", "ann"]
    assert len(raw_rows.ledger.table.snapshot().folders) <= 2


def test_touched_files_are_skipped_among_changed_files(lake, raw_rows):
    for second, lines in enumerate(
        [(ANN_ROW, ANN_ROW, ANN_ROW, ANN_ROW), (BO_ROW, BO_ROW, ANN_ROW, ANN_ROW)]
    ):
        for file_index, line in enumerate(lines):
            os.utime(land_views_file(lake, f"{file_index}.csv", line), (0, second + 1))
        raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann"] * 4 + ["bo"] * 2


def test_unclosed_quote_affects_only_its_line_and_large_file_is_split(
    set_conf, lake, views
):
    set_conf("spark.sql.files.maxPartitionBytes", "10k")
    lines = [
        ANN_ROW.replace("ann", f'"u{n}' if n == 2 else f"u{n}") for n in range(1000)
    ]
    file = land_views_file(lake, "1.csv", *lines)
    views.run()
    assert views.read().count() == 1000
    assert (
        views.spec.feeds[0].read_files(views.spark, [file]).rows.rdd.getNumPartitions()
        > 2
    )


def test_multiline_csv_with_unclosed_quote_is_rejected(spark, lake):
    unclosed = ANN_ROW.replace("ann", '"ann')
    valid = ANN_ROW.replace("ann", '"a""\n,b\n"')
    files = {
        "one": [unclosed, BO_ROW],
        "two": [unclosed, BO_ROW, unclosed],
        "sound": [valid],
    }
    for name, lines in files.items():
        write_file(f"{lake}/bronze/partner_views/{name}", VIEW_HEADER, *lines)
    load = run_silver(spark, read_bundled_silver_spec("partner_views", lake))
    assert read_user_ids(load) == ['a"\n,b\n']
    rejected = {
        Path(row.source_file).name: row.content
        for row in load.rejected.read().collect()
    }
    assert rejected == {"one": unclosed, "two": unclosed}


@pytest.mark.parametrize(
    ("part", "method"),
    [
        ("table", "publish"),
        ("quarantine", "publish"),
        ("run_log", "publish"),
        ("ledger", "mark_consumed"),
    ],
)
def test_retry_is_idempotent_after_failure_at_any_commit(spark, lake, part, method):
    spec = read_bundled_silver_spec("view_rows", lake)
    spec = replace(spec, quarantine_nulls=("user_id",), run_log=True)
    land_views_file(lake, "1.csv", ANN_ROW, NULL_USER_ROW)
    failing_load = SilverLoad(spark, spec)
    setattr(getattr(failing_load, part), method, stop)
    with pytest.raises(Stopped):
        failing_load.run()
    assert failing_load.ledger.consumed_files().isEmpty()

    land_views_file(lake, "2.csv", BO_ROW)
    load = run_silver(spark, spec)
    assert read_user_ids(load) == ["ann", "bo"] and load.quarantine.read().count() == 1
    metrics_df = load.run_log.read().select(
        "run_number", "rows_read", "rows_inserted", "table_rows"
    )
    assert_rows(metrics_df, [(1, 2, 1, 1), (2, 1, 1, 2)])


def test_file_removed_after_failed_run_is_loaded_when_restored(
    tmp_path, lake, raw_rows
):
    land_views_file(lake, "1.csv", ANN_ROW)
    original_path = Path(land_views_file(lake, "2.csv", BO_ROW))
    with pytest.raises(Stopped):
        run_silver(raw_rows.spark, replace(raw_rows.spec, steps=resolve_steps([stop])))
    moved_path = original_path.rename(tmp_path / "2.csv")
    raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann"]
    moved_path.rename(original_path)
    raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann", "bo"]


def test_only_one_of_two_concurrent_runs_commits(spark, lake, raw_rows):
    land_views_file(lake, "1.csv", ANN_ROW)
    concurrent_load = SilverLoad(spark, raw_rows.spec)
    publish = raw_rows.ledger.table.publish

    def publish_after_concurrent_run(snapshot):
        concurrent_load.run()
        return publish(snapshot)

    raw_rows.ledger.table.publish = publish_after_concurrent_run
    with pytest.raises(ConcurrentWriteError):
        raw_rows.run()
    assert read_user_ids(raw_rows) == ["ann"]


def test_interrupted_full_refresh_rebuilds_from_all_files_on_retry(spark, lake, views):
    write_file(f"{lake}/bronze/views/processed/0.csv", VIEW_HEADER, BO_ROW)
    land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW.replace("web", "WEB"))
    views.run(DAY_1)
    steps = resolve_steps(
        [{"fold_labels": {"columns": ["platform"]}}, *views.spec.steps]
    )
    failing_load, retry_load = (
        SilverLoad(spark, replace(views.spec, steps=steps)) for _ in range(2)
    )
    failing_load.table.publish = stop
    with pytest.raises(Stopped):
        failing_load.run(DAY_2, full=True)
    assert_rows(read_user_load_times(views), [("ann", DAY_1), ("ann", DAY_1)])
    retry_load.run(DAY_2)
    assert_rows(read_user_load_times(views), [("ann", DAY_2), ("bo", DAY_2)])
    assert retry_load.run() == []


def test_schema_evolves_from_header_when_columns_are_undeclared(spark, lake):
    target = {"write_path": lake, "table_name": "plans", "primary_key": ["id"]}
    source = {"source_path": f"{lake}/in", "file_type": "csv"}
    spec = parse_silver_spec({**source, "write_config": target})
    write_file(f"{lake}/in/1.csv", "id,plan", "1,trial", "2,trial")
    run_silver(spark, spec)
    write_file(f"{lake}/in/2.csv", "id,zone", "2,UTC")
    assert_rows(
        run_silver(spark, spec).read(), [("1", "trial", None), ("2", "trial", "UTC")]
    )


def test_every_row_is_in_silver_or_in_quarantine(spark, lake):
    lines = [
        ANN_ROW,
        ANN_ROW,
        NULL_USER_ROW,
        NULL_USER_ROW,
        "soon,,tv,x,",
        "2025, ,tv,1,1",
    ]
    land_views_file(lake, "file_id=5/a.csv", *lines)
    load = run_silver(
        spark, replace(read_bundled_silver_spec("checked_views", lake), run_log=True)
    )
    assert read_user_ids(load) == [" ", "ann"]
    quarantine_df = load.quarantine.read().select(
        "file_id", "course_id", "bad_column", "reason"
    )
    missing_user = ("5", "7", "user_id", "missing")
    assert_rows(
        quarantine_df,
        [missing_user, missing_user, ("5", "x", "timestamp", "unreadable")],
    )
    assert_rows(load.run_log.read().drop("load_at_utc"), [(1, 1, 6, 3, 1, 0, 2, 0, 2)])


def test_run_log_counts_updates_null_keys_and_empty_runs(spark, lake, views):
    load = SilverLoad(spark, replace(views.spec, run_log=True))
    land_views_file(lake, "1.csv", ANN_ROW, BO_ROW, NULL_USER_ROW)
    load.run()
    land_views_file(lake, "2.csv", ANN_ROW, ANN_ROW_REFORMATTED)
    land_views_file(lake, "3.csv", NULL_USER_ROW)
    load.run()
    load.run()
    metrics_df = load.run_log.read().drop("rows_quarantined", "load_at_utc")
    expected = [
        (1, 1, 3, 0, 0, 3, 1, 3),
        (2, 2, 3, 1, 1, 1, 1, 4),
        (3, 0, 0, 0, 0, 0, 0, 4),
    ]
    assert_rows(metrics_df, expected)


@pytest.mark.parametrize(("writer", "full"), [("merge", True), ("overwrite", False)])
def test_run_log_does_not_cache_full_table_writes(
    spark, monkeypatch, lake, views, writer, full
):
    cached_dfs, cached = [], silver.cached
    monkeypatch.setattr(
        silver, "cached", lambda df: cached_dfs.append(df) or cached(df)
    )
    target = replace(views.spec.target, writer=writer)
    load = SilverLoad(spark, replace(views.spec, target=target, run_log=True))
    land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW_REFORMATTED, NULL_USER_ROW)
    load.run()
    land_views_file(lake, "2.csv", ANN_ROW, BO_ROW, NULL_USER_ROW, NULL_USER_ROW)
    load.run(full=full)
    expected_second_run = (2, 2, 7, 4, 0, 3, 1, 3) if full else (2, 1, 4, 1, 0, 3, 1, 3)
    metrics_df = load.run_log.read().drop("rows_quarantined", "load_at_utc")
    assert_rows(metrics_df, [(1, 1, 3, 1, 0, 2, 1, 2), expected_second_run])
    assert not cached_dfs


def test_run_log_counts_rows_merged_in_initial_write_as_updates(spark, lake, views):
    target = replace(views.spec.target, writer="merge_flags")
    steps = resolve_steps(["add_metadata"])
    land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW, BO_ROW)
    load = run_silver(
        spark, replace(views.spec, steps=steps, target=target, run_log=True)
    )
    metrics_df = load.run_log.read().select(
        "repeats_dropped", "rows_updated", "rows_inserted"
    )
    assert_rows(metrics_df, [(0, 1, 2)])


def test_feed_flags_accumulate_over_runs(spark, lake):
    load = SilverLoad(spark, read_bundled_silver_spec("all_views", lake))
    land_views_file(lake, "1.csv", ANN_ROW, BO_ROW)
    load.run()
    report_df = make_views(spark, ("2025-05-01 08:00", "ann", "web", 7, 1))
    report_df.write.parquet(f"{lake}/bronze/player_reports")
    write_file(f"{lake}/bronze/app_messages/1.json", '{"user_id":"cy"}', "not json")
    load.run()
    flags_df = load.read().select("user_id", "in_csv", "in_json", "in_parquet")
    expected = [
        ("ann", True, False, True),
        ("bo", True, False, False),
        ("cy", False, True, False),
    ]
    assert_rows(flags_df, expected)
    assert_rows(load.rejected.read().select("content"), [("not json",)])


def test_table_can_be_source_of_derived_table(spark, lake, views):
    land_views_file(
        lake, "1.csv", ANN_ROW, "2025-05-03 20:00:00,ann,tv,7,4", NULL_USER_ROW
    )
    views.run(DAY_1)
    derived = SilverLoad(spark, read_bundled_silver_spec("user_courses", lake))
    derived.run(DAY_2)
    derived.run(DAY_3)
    assert_rows(read_user_load_times(derived), [("ann", DAY_3), (None, DAY_3)])
    assert rows_of(derived.read().drop("load_at_utc")) < rows_of(
        views.read().drop("load_at_utc")
    )
    assert views.table.version() == 1


def test_spec_folder_isolates_invalid_specs_and_failed_loads(spark, tmp_path, lake):
    views_yaml, derived_yaml = (
        (BUNDLED_SPECS_DIR / f"silver/{name}.yaml").read_text()
        for name in ("views", "user_courses")
    )
    variants = {
        "views": f"{views_yaml}run_log: true",
        "a_derived": derived_yaml,
        "misnamed": views_yaml.replace("course_id: int", "course: int"),
        "stopping": views_yaml.replace("add_metadata", "stop"),
    }
    for name, text in variants.items():
        write_file(
            tmp_path / f"specs/{name}.yaml",
            text.replace("name: views", f"name: {name}"),
        )
    land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW, NULL_USER_ROW)
    results = load_spec_folder(
        spark, tmp_path / "specs", {"lake": lake}, None, {"stop": stop}
    )
    expected = [
        ("a_derived", "loaded", None, 2, 1),
        ("misnamed", "rejected", None, None, None),
        ("stopping", "failed", None, None, None),
        ("views", "loaded", 3, 2, 1),
    ]
    assert_rows(summarise_spec_results(spark, results), expected)
    assert not Path(f"{lake}/silver/misnamed").exists()


def test_archives_each_consumed_file_once(lake, views):
    os.utime(
        land_views_file(lake, "1.csv", ANN_ROW, ANN_ROW_REFORMATTED, ",,,,"),
        (0, DAY_2.timestamp()),
    )
    views.run()
    land_views_file(lake, "pending.csv", BO_ROW)
    for _ in range(2):
        archive_table = archive.archive_consumed_files(views, f"{lake}/archive")
    june = date(2025, 6, 1)
    archived_df = archive_table.read(with_partition=True).select(
        "course_id", "landed_month"
    )
    assert_rows(archived_df, [("7", june), ("007", june), (None, june)])


def test_archive_check_reports_file_with_missing_rows(spark):
    source_df, archived_df = (
        make_df(spark, [("a",)] * n + [("b",)], "source_file string") for n in (3, 1)
    )
    with pytest.raises(archive.ArchiveMismatchError, match="{'a': 2}"):
        archive.check_row_counts(source_df, archived_df)
