"""Test that long file lists are read via their directory and return exactly the listed files' rows."""

import gzip
import uuid
from codecs import BOM_UTF8
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from terrace.sources import csv_files, landing
from terrace.sources.feed import Feed
from terrace.tables.filesystem import escape_glob_paths
from tests.support import assert_rows, physical_plan, rows_of, write_file

# Synthetic edge-case and malformed file contents.
EDGE_CASE_FILES = {
    "marked.csv": BOM_UTF8 + b'"x"\n' + BOM_UTF8 + b"1\n",
    "only a mark.csv": BOM_UTF8,
    "blank.csv": b"\n\n",
    "unended.csv": 'x\n\n"é\nà"'.encode(),
    "latin.csv": BOM_UTF8 + b"x\n\xe9\n\xff\x00\n",
    "returns.csv": b'x\r"1"\r"2"\r\n"3"\r\n',
    "it's open.csv": b'x\r\n"1\r\n2\r\n',
    "packed.csv.gz": gzip.compress(b'x\n"1\n'),
    "large.csv": b"x\n" * 200 + b'"1\n',
}


@contextmanager
def without_jobs(spark):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    assert not sc.statusTracker().getJobIdsForGroup(job_group_id)


def land_many_files(spark, lake) -> list[str]:
    for index in range(50):
        write_file(
            f"{lake}/{'day=1/' * (index < 5)}é [{index}]+%20.csv", "x", str(index)
        )
    write_file(f"{lake}/empty.csv")
    write_file(f"{lake}/_hidden.csv", "x", "hidden")
    write_file(f"{lake}/half.csv._COPYING_", "x", "half")
    return [row.path for row in landing.list_landed(spark, lake).collect()]


def test_reading_delivery_avoids_listing_job_and_excludes_late_files(spark, lake):
    files = land_many_files(spark, lake)
    write_file(f"{lake}/late é+%41.csv", "x", "late")
    with without_jobs(spark):
        by_position = Feed(lake, "csv", {"x": "x"}).read_files(spark, files)
        digests = landing.content_digests(spark, files)
    by_name = Feed(lake, "csv", {"x": "x"}, bind_by_name=True).read_files(spark, files)
    write_file(f"{lake}/later.csv", "x", "later")
    for extract in by_position, by_name:
        assert_rows(extract.rows.select("x"), [(str(index),) for index in range(50)])
    assert_rows(digests.select("path"), [(file,) for file in files])


def test_flat_directory_is_paginated_without_relisting_files(spark, monkeypatch, lake):
    land_many_files(spark, lake)
    expected = rows_of(landing.list_landed(spark, lake))
    monkeypatch.setattr(landing, "FILES_PER_LISTING", 45)
    with without_jobs(spark):
        for page in landing._paginate_listing(landing.Folder(spark, lake)):
            landing._listing(spark, page)
    assert rows_of(landing.list_landed(spark, lake)) == expected


def land_edge_case_files(spark, lake) -> list[str]:
    Path(lake).mkdir()
    for name, content in EDGE_CASE_FILES.items():
        Path(lake, name).write_bytes(content)
    return land_many_files(spark, lake)


def test_whole_file_digests_match_line_based_digests_for_small_files(
    spark, monkeypatch, lake
):
    digest_by_line = landing.content_digests
    files_read_by_line = []
    expected = rows_of(digest_by_line(spark, land_edge_case_files(spark, lake)))
    monkeypatch.setattr(landing, "SMALL_FILE_BYTES", 100)
    monkeypatch.setattr(
        landing,
        "content_digests",
        lambda spark, files: files_read_by_line.extend(files)
        or digest_by_line(spark, files),
    )
    ledger = landing.FileLedger(spark, f"{lake} ledger")
    for delivery in ledger.deliveries([partial(landing.list_landed, spark, lake)]):
        ledger.mark_consumed(delivery)
    digests = ledger.consumed_files().select("path", "digest")
    assert rows_of(digests.dropna()) == expected
    assert sorted(Path(file).name for file in files_read_by_line) == [
        "large.csv",
        "packed.csv.gz",
    ]


def test_whole_file_quote_check_matches_line_based_check_for_small_files(
    spark, monkeypatch, lake
):
    files = escape_glob_paths(land_edge_case_files(spark, lake))
    write_file(f"{lake}/it's late.csv", "x", '"1')
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", 100)
    whole_file_df = csv_files._find_files_with_unbalanced_quotes(
        spark, files, {"escape": '"'}
    )
    monkeypatch.setattr(csv_files, "FEW_PATHS", len(files))
    line_based_df = csv_files._find_files_with_unbalanced_quotes(
        spark, files, {"escape": '"'}
    )
    assert "binaryFile" in physical_plan(whole_file_df)
    assert (
        rows_of(whole_file_df) == rows_of(line_based_df) and whole_file_df.count() == 3
    )
