"""Readers for CSV files with a header row. All columns are read as strings.

Spark's CSV reader supports any dialect, but it treats a lone CR as a line ending, skips tab-only
lines and fails on very wide lines. Irregular external files are therefore read as text and parsed
here. In both cases a large file is split across tasks, unless the `multiLine` option is set.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from terrace.functions.csv_lines import has_text, parse_header, split_fields
from terrace.functions.text import null_if_empty
from terrace.operators.joins import Key, broadcast_if_small, key_join, join_dimension
from terrace.operators.kernels import opens_run
from terrace.session import cut_lineage
from terrace.sources.extract import (
    PROVENANCE_COLUMNS,
    SOURCE_FILE,
    ExtractResult,
    build_rejects,
    with_provenance,
)
from terrace.sources.file_lists import (
    FEW_PATHS,
    PLAIN_TEXT_NAME,
    SMALL_FILE_BYTES,
    load_paths,
    load_small_files,
    load_text,
)
from terrace.tables.filesystem import escape_glob_paths

# Each file's column layout takes a few hundred bytes, mostly for the file path.
MAX_BROADCAST_LAYOUTS = 50_000
SOURCE_FILE_KEY = Key.of(SOURCE_FILE)


def build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read CSV files or folders, mapping fields to columns by position, and add provenance columns.

    The first line of each file is dropped. Column names come from `columns` if given, otherwise
    from one file's header. Missing and empty fields become null, extra fields are dropped, and
    blank lines are skipped.
    """
    reader = spark.read.format("csv").options(**{"header": True, **(options or {})})
    if columns:
        return with_provenance(
            load_paths(spark, reader.schema(build_string_schema(columns)), paths)
        )
    return with_provenance(reader.load(paths))


def reject_unclosed_quotes(
    rows: DataFrame, files: list[str], options: Mapping[str, object]
) -> ExtractResult:
    """Reject multiline CSV files with unbalanced quotes and remove their records from `rows`.

    An unclosed quote would pull the following lines into its field, so the entire file is
    rejected.
    """
    malformed_df = cut_lineage(
        _find_files_with_unbalanced_quotes(rows.sparkSession, files, options)
    )
    if not malformed_df.isEmpty():
        rows = key_join(
            rows,
            broadcast_if_small(malformed_df.select(SOURCE_FILE)),
            SOURCE_FILE_KEY,
            "left_anti",
        )
    return ExtractResult(
        rows, build_rejects(malformed_df, lit("unclosed quote"), col("line"))
    )


def read_lenient_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read comma-separated files by column position, returning one row per line after the header.

    Only LF and CRLF end a line, and only empty and space-only lines are skipped. Missing and empty
    fields become null, and extra fields are dropped regardless of how many there are.
    """
    field_cols = [
        _get_field(lit(index)).alias(name) for index, name in enumerate(columns)
    ]
    return _parse_data_lines(_read_lines(spark, paths)).select(
        *field_cols, *PROVENANCE_COLUMNS
    )


def read_csv_by_name(
    spark: SparkSession,
    files: list[str],
    columns: Sequence[str],
    required: Sequence[str] = (),
) -> ExtractResult:
    """Read files like `read_lenient_csv`, but map fields to columns using each file's header.

    Header matching ignores case and surrounding spaces. A column missing from the header is null,
    unless it is `required`, in which case the file is rejected. All files are parsed in one scan
    even if their headers differ, and each row's fields are then selected by its file's layout.
    """
    lines_df = _read_lines(spark, files)
    headers_df = cut_lineage(lines_df.filter("is_header").select(SOURCE_FILE, "line"))
    header_names = parse_header(col("line"))
    positions = array(
        *(array_position(header_names, name.lower()).cast("int") for name in columns)
    )
    missing_columns = array_except(
        lit([name.lower() for name in required]), header_names
    )
    layouts_df = headers_df.filter(size(missing_columns) == 0).select(
        SOURCE_FILE, positions.alias("places")
    )
    if len(files) <= MAX_BROADCAST_LAYOUTS:
        joined_df = key_join(
            _parse_data_lines(lines_df), broadcast(layouts_df), SOURCE_FILE_KEY
        )
    else:
        joined_df = join_dimension(
            _parse_data_lines(lines_df), layouts_df, SOURCE_FILE_KEY
        )

    positions_col = col("places")
    field_cols = [
        _get_field(positions_col[index] - 1).alias(name)
        for index, name in enumerate(columns)
    ]
    reason = concat(lit("header lacks "), array_join(missing_columns, ", "))
    return ExtractResult(
        joined_df.filter(positions_col.isNotNull()).select(
            *field_cols, *PROVENANCE_COLUMNS
        ),
        build_rejects(
            headers_df.filter(size(missing_columns) > 0), reason, col("line")
        ),
    )


def read_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of small files for auditing, one row each: `file_id` (path), `file_name`, `body`."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("body"),
    )


def get_option(options: Mapping[str, object], name: str, default: str) -> str:
    """Return a reader option as a string. The lookup is case-insensitive, as in Spark."""
    return {key.lower(): str(value) for key, value in options.items()}.get(
        name.lower(), default
    )


def _read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return each non-blank `line` with its provenance columns and an `is_header` flag.

    A task reads each input split in order, so the header is the first line of a file's first split.
    Detecting it needs no shuffle, only a per-line hash that identifies the split.
    """
    raw_line = col("value")
    metadata = col("_metadata")
    line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    split_start_udf = arrow_udf(opens_run, "boolean").asNondeterministic()
    is_split_start = split_start_udf(
        xxhash64(metadata.file_path, metadata.file_block_start)
    )
    return (
        with_provenance(load_text(spark, paths, lineSep="\n"))
        .withColumn("line", line)
        .filter(has_text(col("line")))
        .select(
            "line",
            *PROVENANCE_COLUMNS,
            (is_split_start & (metadata.file_block_start == 0)).alias("is_header"),
        )
    )


def _parse_data_lines(lines_df: DataFrame) -> DataFrame:
    fields = split_fields(col("line")).alias("fields")
    return lines_df.filter(~col("is_header")).select(fields, *PROVENANCE_COLUMNS)


def _get_field(index: Column) -> Column:
    return null_if_empty(get("fields", index))


def _find_lines_containing(
    spark: SparkSession, files: list[str], text: str
) -> DataFrame:
    """Return lines containing `text` as `value`, with their source file. Both CR and LF end a line."""

    def scan_lines(paths: list[str]) -> DataFrame:
        return with_provenance(load_text(spark, paths)).select(SOURCE_FILE, "value")

    contains_text = col("value").contains(text)
    if len(files) <= FEW_PATHS:
        return scan_lines(files).filter(contains_text)
    files_df = load_small_files(spark, files)
    is_plain_text = col("_metadata.file_name").rlike(PLAIN_TEXT_NAME)
    is_small = is_plain_text & (col("_metadata.file_size") <= SMALL_FILE_BYTES)
    matching_lines = F.filter("lines", lambda line: line.contains(text))
    value = explode(flatten(transform(matching_lines, lambda line: split(line, "\r"))))
    lines_df = with_provenance(files_df.filter(is_small)).select(
        SOURCE_FILE, value.alias("value")
    )
    if (
        remaining_paths := files_df.filter(~is_small)
        .select("path")
        .toArrow()["path"]
        .to_pylist()
    ):
        lines_df = lines_df.union(scan_lines(escape_glob_paths(remaining_paths)))
    return lines_df.filter(contains_text)


def _find_files_with_unbalanced_quotes(
    spark: SparkSession, files: list[str], options: Mapping[str, object]
) -> DataFrame:
    """Return files whose unescaped quotes cannot be paired into opening and closing field quotes."""
    quote = get_option(options, "quote", '"')
    quote_re = re.escape(quote)
    escape_re = re.escape(get_option(options, "escape", "\\"))
    delimiter_re = re.escape(
        get_option(options, "sep", get_option(options, "delimiter", ","))
    )
    line_without_escapes = regexp_replace(
        "value", f"{escape_re}(?:{quote_re}|{escape_re})", ""
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(line_without_escapes, lit(pattern))

    lines_df = _find_lines_containing(spark, files, quote)
    quote_counts_df = lines_df.groupBy(SOURCE_FILE).agg(
        F.sum(count_matches(quote_re)).alias("quotes"),
        F.sum(count_matches(f"(?:^|{delimiter_re}) *{quote_re}")).alias("opening"),
        F.sum(count_matches(f"{quote_re} *(?:{delimiter_re}|$)")).alias("closing"),
        F.min(when(count_matches(quote_re) % 2 == 1, col("value"))).alias("line"),
    )
    return quote_counts_df.filter(
        "quotes % 2 = 1 OR 2 * least(opening, closing) < quotes"
    )
