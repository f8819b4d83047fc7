"""Helpers for loading long file lists without a file system lookup per file."""

from __future__ import annotations

import os
import re
from codecs import BOM_UTF8
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    element_at,
    encode,
    is_valid_utf8,
    lit,
    size,
    split,
    startswith,
    substr,
    transform,
    when,
)

from terrace.tables.filesystem import Folder, escape_glob_paths

# Spark lists up to this many paths without launching a job.
FEW_PATHS = 32
MIN_SHARE_OF_FOLDER = 0.8
# Files up to this size may be read whole if their extension indicates they are uncompressed.
SMALL_FILE_BYTES = 2 << 20
PLAIN_TEXT_NAME = r"\.(csv|tsv|json|jsonl|txt)$"


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: str | list[str]
) -> DataFrame:
    """Return the same rows as `reader.load(paths)`. The reader must not use schema inference.

    Spark checks each path, then runs tasks to fetch each file's status again. When the files make
    up most of one folder, that folder is listed instead. The listing is fixed once created, so any
    other files in it, such as new arrivals, are excluded by path.
    """
    if isinstance(paths, str) or len(paths) <= FEW_PATHS:
        return reader.load(paths)
    requested_paths = {re.sub(r"\\(.)", r"\1", path) for path in paths}
    folder = os.path.commonprefix(list(requested_paths)).rpartition("/")[0]
    if _covers_most_of_folder(spark, folder, len(requested_paths)):
        df = reader.load(escape_glob_paths([folder]), recursiveFileLookup=True)
        listed_uris = _get_input_files(df)
        excluded_uris = [
            uri for uri in listed_uris if unquote(uri) not in requested_paths
        ]
        if len(listed_uris) - len(excluded_uris) == len(paths):
            return (
                df.filter(_build_file_exclusion_filter(excluded_uris))
                if excluded_uris
                else df
            )
    return reader.load(paths)


def load_text(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    return load_paths(spark, spark.read.format("text").options(**options), paths)


def load_small_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file with its `path` and `lines`, split on LF as the text reader would.

    For a small file, initializing the text reader costs more than reading the data.
    """
    files_df = load_paths(spark, spark.read.format("binaryFile"), paths)
    content = col("content")
    segments = col("pieces")
    without_bom = substr(content, lit(len(BOM_UTF8) + 1))
    body = when(startswith(content, lit(BOM_UTF8)), without_bom).otherwise(content)
    text = body.cast("string")
    # Splitting would replace invalid UTF-8 bytes. A Latin-1 round trip preserves them.
    bytewise_split = transform(
        split(decode(body, "ISO-8859-1"), "\n"),
        lambda line: encode(line, "ISO-8859-1").cast("string"),
    )
    split_lines = when(is_valid_utf8(text), split(text, "\n")).otherwise(bytewise_split)
    line_count = size(segments) - (element_at(segments, -1) == "").cast("int")
    return files_df.select("path", split_lines.alias("pieces"), "_metadata").select(
        "path", F.slice(segments, 1, line_count).alias("lines"), "_metadata"
    )


def _build_file_exclusion_filter(uris: list[str]) -> str:
    """Build a predicate excluding these files. Uses SQL because `isin` makes a JVM call per value."""
    quoted_uris = ", ".join("'{}'".format(uri.replace("'", r"\'")) for uri in uris)
    return f"_metadata.file_path NOT IN ({quoted_uris})"


def _covers_most_of_folder(spark: SparkSession, folder: str, file_count: int) -> bool:
    if not urlparse(folder).path.strip("/"):
        return False
    return file_count >= MIN_SHARE_OF_FOLDER * Folder(spark, folder).count_files()


def _get_input_files(scan_df: DataFrame) -> list[str]:
    """Return the scan's input files in `_metadata.file_path` format, fetched in one JVM call."""
    uris = scan_df.sparkSession._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    )
    return [
        uri.replace(":///", ":/", 1) for uri in uris.mkString("\n").split("\n") if uri
    ]
