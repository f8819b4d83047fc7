"""File-level data quality checks for landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    get,
    greatest,
    lit,
    min_by,
    regexp_extract,
    sha2,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from terrace.functions.csv_lines import (
    count_fields,
    parse_header,
    is_hidden,
    split_lines,
)
from terrace.operators.joins import Key, broadcast_if_small, join_dimension
from terrace.session import cut_lineage
from terrace.sources.exports import VIEW_COLUMNS


def audit_headers(
    files_df: DataFrame, expected_columns: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Check if each CSV file (`file_id`, `file_name`, `body`) is safe to read by column position.

    `status` is the first match among hidden, empty, no_header, missing_columns, extra_columns,
    reordered and ok. `ragged_lines` counts the `data_lines` whose field count differs from the
    header's.
    """
    expected_header = lit([name.lower() for name in expected_columns])
    header = col("names")
    matched_count = size(array_intersect(expected_header, header))
    status = (
        when(is_hidden(col("file_name")), "hidden")
        .when(size("lines") == 0, "empty")
        .when(matched_count == 0, "no_header")
        .when(matched_count < len(expected_columns), "missing_columns")
        .when(size(header) > len(expected_columns), "extra_columns")
        .when(header != expected_header, "reordered")
        .otherwise("ok")
    )
    ragged_lines = F.filter("lines", lambda line: count_fields(line) != size(header))
    return (
        files_df.withColumn("lines", split_lines(col("body")))
        .withColumn("names", parse_header(get("lines", 0)))
        .select(
            "file_id",
            status.alias("status"),
            greatest(size("lines") - 1, lit(0)).cast("bigint").alias("data_lines"),
            size(ragged_lines).cast("bigint").alias("ragged_lines"),
        )
    )


def count_rows_per_file(
    ledger_df: DataFrame, table_df: DataFrame, file_id_pattern: str
) -> DataFrame:
    """Return the run number and stored row count for each file in a ledger.

    `table_df` must have a `file_id` column. `file_id_pattern` extracts that id from a file path.
    """
    file_id = (
        regexp_extract("path", file_id_pattern, 1).try_cast("bigint").alias("file_id")
    )
    counts_df = table_df.groupBy("file_id").agg(count("*").alias("row_count"))
    files_df = ledger_df.select(file_id, "run_number").distinct()
    return files_df.join(counts_df, "file_id", "left").fillna({"row_count": 0})


def find_duplicate_files(
    df: DataFrame, columns: Sequence[str] = VIEW_COLUMNS
) -> DataFrame:
    """Find files with exactly the same rows, in any order, as a file that landed earlier.

    A file's fingerprint is the sum of its row hashes, which ignores order but not duplicates.
    Partial aggregation avoids shuffling the rows. A cheap hash first rules out nearly all files,
    then SHA-256 verifies the remaining candidates. Empty strings and nulls compare equal.
    """
    values = [coalesce(name, lit("")) for name in columns]
    candidates_df = cut_lineage(
        _find_fingerprint_matches(df, [xxhash64(*values)]).select("file_id")
    )
    digest = sha2(to_json(array(*values)), 256)
    hashed_df = df.join(broadcast_if_small(candidates_df), "file_id").withColumn(
        "digest", digest
    )
    digest_chunks = [
        conv(substring("digest", start, 16), 16, -10) for start in range(1, 64, 16)
    ]
    matches_df = _find_fingerprint_matches(hashed_df, digest_chunks)
    duplicates_df = matches_df.filter(col("file_id") != col("original_file_id"))
    return duplicates_df.select("file_id", "original_file_id", "row_count")


def _find_fingerprint_matches(df: DataFrame, row_hashes: Sequence[Column]) -> DataFrame:
    """Return files that share a fingerprint, each with the id of the earliest matching file."""
    hash_sums = (F.sum(row_hash.cast("decimal(28,0)")) for row_hash in row_hashes)
    files_df = cut_lineage(
        df.groupBy("file_id").agg(
            concat_ws(" ", count("*"), *hash_sums).alias("fingerprint"),
            count("*").alias("row_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    groups_df = files_df.groupBy("fingerprint").agg(
        min_by("file_id", struct("landed_at", "file_id")).alias("original_file_id"),
        count("*").alias("files"),
    )
    return join_dimension(files_df, groups_df, Key.of("fingerprint")).filter(
        col("files") > 1
    )
