"""What reading landed files yields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Every reader adds these two columns. They cost nothing unless a later step keeps them.
SOURCE_FILE = "source_file"
SOURCE_MODIFIED_AT = "source_modified_at"
PROVENANCE_COLUMNS = (SOURCE_FILE, SOURCE_MODIFIED_AT)


@dataclass(frozen=True)
class ExtractResult:
    """The rows that were read, each with its provenance, and what could not be read as rows."""

    rows: DataFrame
    rejected: DataFrame | None = None


def with_provenance(scan: DataFrame) -> DataFrame:
    file = col("_metadata")
    return scan.withColumns(
        {SOURCE_FILE: file.file_path, SOURCE_MODIFIED_AT: file.file_modification_time}
    )


def build_rejects(rows: DataFrame, reason: Column, content: Column) -> DataFrame:
    """The common shape of rejected input: where it came from, why, and its text as it came."""
    return rows.select(SOURCE_FILE, reason.alias("reason"), content.alias("content"))
