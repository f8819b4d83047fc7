"""Tests for reading landed files. All test data, including malformed input, is synthetic."""

from pathlib import Path

import pytest

from terrace.quality.files import audit_headers
from terrace.sources import csv_files, landing
from terrace.sources.csv_files import (
    read_csv,
    read_csv_by_name,
    read_file_contents,
    read_lenient_csv,
)
from terrace.sources.extract import PROVENANCE_COLUMNS
from terrace.sources.feed import Feed, read_table
from terrace.sources.json_lines import read_json_lines
from terrace.sources.landing import list_landed
from tests.support import assert_rows, utc, write_file


def collect_file_names(listing_df) -> set[str]:
    return {Path(row.path).name for row in listing_df.collect()}


def test_csv_fields_are_strings_and_ragged_rows_are_padded_or_truncated(spark, lake):
    lines = [',""', "", "  ", "3", "4,d,extra\r", '" 5 ","a,b"', "x,y"]
    write_file(f"{lake}/a.csv", "\N{BOM}x,y", *lines)
    write_file(f"{lake}/_unfinished.csv", "x,y", "6,hidden")
    df = read_csv(spark, lake).drop(*PROVENANCE_COLUMNS)
    assert df.dtypes == [("x", "string"), ("y", "string")]
    assert_rows(df, [(None, None), ("3", None), ("4", "d"), (" 5 ", "a,b"), ("x", "y")])


def test_csv_maps_columns_by_position_ignoring_header(spark, lake):
    write_file(f"{lake}/a.csv", "y,x", "b,2")
    assert_rows(read_csv(spark, lake, ["x", "y"]).select("x", "y"), [("b", "2")])


@pytest.mark.parametrize("max_layouts", [0, 10])
def test_csv_maps_columns_by_header_name_per_file(
    spark, as_if_large, monkeypatch, lake, max_layouts
):
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_LAYOUTS", max_layouts)
    files = [
        write_file(f"{lake}/plain.csv", "x,y", "1,a"),
        write_file(f"{lake}/drifted.csv", "", ' Y ,other,"x",x', "b,-,2,9"),
        write_file(f"{lake}/narrow.csv", "x", "3,not y"),
        write_file(f"{lake}/unusable.csv", "y,z", "c,4"),
    ]
    extract = read_csv_by_name(spark, files, ["x", "y"], required=["x"])
    assert_rows(extract.rows.select("x", "y"), [("1", "a"), ("2", "b"), ("3", None)])
    (rejected,) = extract.rejected.collect()
    assert rejected.source_file.endswith("/unusable.csv")
    assert (rejected.reason, rejected.content) == ("header lacks x", "y,z")


def test_header_applies_to_all_splits_of_large_file(spark, set_conf, lake):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    file = write_file(
        f"{lake}/large.csv", "y,x", *(f"y{number},{number}" for number in range(500))
    )
    df = read_csv_by_name(spark, [file], ["x", "y"]).rows
    assert_rows(
        df.select("x", "y"), [(str(number), f"y{number}") for number in range(500)]
    )


def test_malformed_csv_yields_one_row_per_audited_line(spark, lake):
    lines = [
        '"a\rb",c\r',
        "d\re",
        "\t",
        "wide" + ",x" * 21_000,
        '"say ""hi""",""',
        "x,y",
    ]
    file = write_file(f"{lake}/a.csv", "\N{BOM}\r", "  ", "x,y", *lines)
    expected = [
        ("a\rb", "c"),
        ("d\re", None),
        ("\t", None),
        ("wide", "x"),
        ('say "hi"', None),
    ]
    by_name_df = read_csv_by_name(spark, [file], ["x", "y"]).rows
    for df in read_lenient_csv(spark, lake, ["x", "y"]), by_name_df:
        assert_rows(df.select("x", "y"), [*expected, ("x", "y")])
    assert audit_headers(
        read_file_contents(spark, lake), ["x", "y"]
    ).first().data_lines == len(lines)


def test_plain_parquet_folder_preserves_partition_columns(spark, lake):
    df = spark.sql("SELECT * FROM VALUES (1, 7), (2, NULL) AS rows(id, site)")
    df.write.partitionBy("site").parquet(f"{lake}/unprocessed")
    assert_rows(read_table(spark, f"{lake}/unprocessed"), [(1, 7), (2, None)])
    df.write.partitionBy("site").parquet(f"{lake}/processed")
    assert_rows(Feed(lake, "parquet").read_all(spark), [(1, 7), (2, None)] * 2)


def test_large_file_listing_is_paginated(spark, monkeypatch, lake):
    pages, original_listing = [], landing._listing
    monkeypatch.setattr(landing, "FILES_PER_LISTING", 3)
    monkeypatch.setattr(
        landing,
        "_listing",
        lambda *args: pages.append(original_listing(*args)) or pages[-1],
    )
    names = [
        f"{prefix}{number}.csv"
        for prefix in ("loose", "big/big")
        for number in range(4)
    ]
    for name in *names, "small/one.csv", "_part.csv", "_temporary/part.csv":
        write_file(f"{lake}/{name}", "x")
    assert collect_file_names(list_landed(spark, lake)) == {
        "one.csv",
        *(Path(name).name for name in names),
    }
    assert max(len(page.inputFiles()) for page in pages) == 3


def test_json_lines_preserves_raw_values_and_captures_malformed_lines(spark, lake):
    valid_cases = {
        '{"id":1e2,"app":{"version":4.10}}': ("1e2", "4.10"),
        ' {"app":7, "id" : -0} ': ("-0", None),
        '{"id":"a\\": 1.5, \\u00e9","ID":2}': ('a": 1.5, é', None),
        '{"id":"","app":{"version":null}}': (None, None),
    }
    malformed = [
        '{"id":1',
        '{"id":1} x',
        '{"id":1},{}',
        '[{"id":1}]',
        "{'id':1}",
        "null",
        "{1.5:2}",
    ]
    file = write_file(f"{lake}/a.json", *valid_cases, "", " \t", *malformed)
    extract = read_json_lines(spark, [file], {"id": "id", "version": "app.version"})
    assert_rows(extract.rows.select("id", "version"), valid_cases.values())
    assert_rows(extract.rejected.select("content"), [(line,) for line in malformed])


def test_parquet_merges_schemas_and_reads_timestamp_ntz_as_utc(spark, lake):
    spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ '2025-05-01 08:00' AS at").write.parquet(
        f"{lake}/a"
    )
    spark.sql("SELECT 2 AS id, 'x' AS note").write.parquet(f"{lake}/b")
    df = Feed(lake, "parquet").read_all(spark).select("id", "at", "note")
    assert dict(df.dtypes)["at"] == "timestamp"
    assert_rows(df, [(1, utc("2025-05-01 08:00"), None), (2, None, "x")])


def test_file_paths_are_not_globbed_and_can_supply_columns(spark, lake):
    special_char_path = write_file(f"{lake}/site=7/a[1]{{x}}* 100%.csv", "x", "odd")
    write_file(f"{lake}/site=7/a1x 100%.csv", "x", "lookalike")
    feed = Feed(lake, "csv", {"x": "x"}, path_columns={"site": r"site=(\d+)"})
    assert_rows(
        feed.read_files(spark, [special_char_path]).rows.select("x", "site"),
        [("odd", "7")],
    )


def test_listing_skips_hidden_files_and_processed_folder(spark, lake):
    assert list_landed(spark, lake).isEmpty()
    write_file(f"{lake}/processed/old.csv", "x")
    assert list_landed(spark, lake).isEmpty()
    for name in (
        "new.csv",
        "deep/er.csv",
        "_part=1.csv",
        ".part.csv",
        "_temporary/a.csv",
    ):
        write_file(f"{lake}/unprocessed/{name}", "x")
    assert collect_file_names(list_landed(spark, lake)) == {"new.csv", "er.csv"}
    assert collect_file_names(list_landed(spark, lake, everything=True)) == {
        "new.csv",
        "er.csv",
        "old.csv",
    }


def test_audits_headers_of_files_on_disk(spark, lake):
    write_file(f"{lake}/a.csv", "x,y", "1,2")
    write_file(f"{lake}/b.csv", "y,x", "1", '"1,2",3')
    audit_df = audit_headers(read_file_contents(spark, lake), ["x", "y"])
    assert_rows(audit_df.drop("file_id"), [("ok", 1, 0), ("reordered", 2, 1)])
