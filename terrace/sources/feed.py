"""Source feeds as configured in a spec, with reader dispatch by file type."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from terrace.functions.text import null_if_empty
from terrace.operators.columns import empty_dataframe, cast_ntz_to_timestamp
from terrace.operators.steps import Step, apply_steps
from terrace.sources.csv_files import (
    get_option,
    read_csv,
    read_csv_by_name,
    read_lenient_csv,
    reject_unclosed_quotes,
    build_string_schema,
)
from terrace.sources.extract import (
    PROVENANCE_COLUMNS,
    SOURCE_FILE,
    SOURCE_MODIFIED_AT,
    ExtractResult,
)
from terrace.sources.json_lines import read_json_lines
from terrace.sources.landing import list_landed, get_pending_folder
from terrace.sources.parquet_files import read_parquet_files
from terrace.tables.filesystem import escape_glob_paths
from terrace.tables.table import GUARD_FILE, Table

FILE_TYPES = ("csv", "json", "parquet")
TABLE_TYPES = ("table", "delta")
FILE_ID = "file_id"


@dataclass(frozen=True)
class Feed:
    """A data source: either landed files of a single format or a stored table.

    `columns` maps each declared column to its source field name. `path_columns` maps additional
    columns to a regex whose first group extracts their value from the file path. `steps` apply
    only to this feed, before it is unioned with other feeds.
    """

    path: str
    file_type: str
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, object] = field(default_factory=dict)
    untidy: bool = False
    bind_by_name: bool = False
    required_headers: tuple[str, ...] = ()
    path_columns: Mapping[str, str] = field(default_factory=dict)
    steps: tuple[Step, ...] = ()

    def __post_init__(self) -> None:
        supported_types = (*FILE_TYPES, *TABLE_TYPES)
        if self.file_type not in supported_types:
            raise ValueError(
                f"unknown file_type {self.file_type!r}; the types are {supported_types}"
            )
        if not self.columns and (self.file_type == "json" or self.is_split_as_text):
            raise ValueError(
                "JSON files, untidy and bind_by_name need declared columns"
            )
        if self.is_split_as_text and self.options:
            raise ValueError(
                "untidy and bind_by_name read comma-separated lines, without options"
            )

    @property
    def is_split_as_text(self) -> bool:
        return self.untidy or self.bind_by_name

    @property
    def has_line_breaks(self) -> bool:
        return get_option(self.options, "multiLine", "false").lower() == "true"

    @property
    def is_table(self) -> bool:
        return self.file_type in TABLE_TYPES

    def names_table(self, spark: SparkSession) -> bool:
        """Return whether this is a table feed, or a Parquet feed that points to a versioned table."""
        return self.is_table or (
            self.file_type == "parquet" and Table(spark, self.path).exists()
        )

    def read_files(self, spark: SparkSession, files: Sequence[str]) -> ExtractResult:
        """Read only the given files, using the reader for this feed's format."""
        paths = escape_glob_paths(files)
        column_names = list(self.columns)
        if self.file_type == "json":
            result = read_json_lines(spark, paths, self.columns)
        elif self.file_type == "parquet":
            result = ExtractResult(
                read_parquet_files(spark, self.path, files, self.options)
            )
        elif self.bind_by_name:
            result = read_csv_by_name(spark, paths, column_names, self.required_headers)
        elif self.untidy:
            result = ExtractResult(read_lenient_csv(spark, paths, column_names))
        elif self.has_line_breaks:
            df = read_csv(spark, paths, column_names, self.options)
            result = reject_unclosed_quotes(df, paths, self.options)
        else:
            result = ExtractResult(read_csv(spark, paths, column_names, self.options))
        return ExtractResult(self.with_path_columns(result.rows), result.rejected)

    def read_all(self, spark: SparkSession, at: datetime | None = None) -> DataFrame:
        """Read the table's current rows or all landed files, then apply the feed's steps."""
        if self.names_table(spark):
            return apply_steps(
                read_table(spark, get_pending_folder(spark, self.path)), self.steps, at
            )
        listing_df = list_landed(spark, self.path, everything=True)
        files = [row.path for row in listing_df.select("path").collect()]
        if not files:
            raise FileNotFoundError(f"there are no files at {self.path}")
        return apply_steps(self.read_files(spark, files).rows, self.steps, at).drop(
            *PROVENANCE_COLUMNS
        )

    def read_nothing(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the `read_files` schema for a feed with declared columns."""
        schema = build_string_schema([*self.columns, SOURCE_FILE]).add(
            SOURCE_MODIFIED_AT, "timestamp"
        )
        return self.with_path_columns(empty_dataframe(spark, schema))

    def with_path_columns(self, df: DataFrame) -> DataFrame:
        extracted_cols = {
            name: null_if_empty(regexp_extract(SOURCE_FILE, pattern, 1))
            for name, pattern in self.path_columns.items()
        }
        return df.withColumns(extracted_cols) if extracted_cols else df

    def count_files(self, files: Sequence[str]) -> int:
        """Count logical files. Part files with the same `file_id` in their paths count as one."""
        pattern = self.path_columns.get(FILE_ID)
        matches = (
            (path, re.search(pattern, path) if pattern else None) for path in files
        )
        return len({match[1] if match else path for path, match in matches})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned table, a Delta table or a plain Parquet folder.

    A plain folder keeps its `name=value` partition columns. Delta requires the Delta connector.
    """
    table = Table(spark, path)
    if table.is_delta():
        return spark.read.format("delta").load(path)
    if table.folder.exists() and not table.folder.exists(GUARD_FILE):
        return cast_ntz_to_timestamp(
            spark.read.parquet(*escape_glob_paths([table.path]))
        )
    return table.read()
