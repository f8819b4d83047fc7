"""Deduplication operators that keep one row per key.

All are aggregations, so partial aggregation removes each task's duplicates before the shuffle and
skewed keys add no extra cost. Null keys compare as equal.

Ties are broken by row hash. Spark's default tie-breaking depends on input order, so a task retried
after executor loss could otherwise keep a different row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from terrace.functions.text import column


def drop_duplicates(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on `columns` (default: all columns), keeping one complete row per key."""
    if columns is None:
        return rows.dropDuplicates()
    if not columns:
        raise ValueError("an empty column list would reduce the table to a single row")
    non_key_df = rows.drop(*columns)
    if not non_key_df.columns:
        return rows.dropDuplicates(list(columns))
    agg_exprs = [
        min_by(column(name), "_hash").alias(name) for name in non_key_df.columns
    ]
    grouped = rows.withColumn("_hash", _row_hash(non_key_df)).groupBy(
        *map(column, columns)
    )
    return grouped.agg(*agg_exprs).select(*map(column, rows.columns))


def keep_latest(rows: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on `columns`, keeping the row with the highest `order_by`; nulls sort lowest."""
    non_key_df = rows.drop(*columns)
    sort_key = struct(column(order_by), _row_hash(non_key_df))
    latest = max_by(struct(*map(column, non_key_df.columns)), sort_key).alias("_latest")
    output_columns = [
        col("_latest")[name].alias(name) if name in non_key_df.columns else column(name)
        for name in rows.columns
    ]
    return rows.groupBy(*map(column, columns)).agg(latest).select(*output_columns)


def merge_duplicate_flags(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge duplicates on `columns`, using logical OR for booleans and max for other types."""
    agg_exprs = [
        F.max(
            column(name).eqNullSafe(True) if dtype == "boolean" else column(name)
        ).alias(name)
        for name, dtype in rows.drop(*columns).dtypes
    ]
    return rows.groupBy(*map(column, columns)).agg(*agg_exprs)


def _row_hash(rows: DataFrame) -> Column:
    # Spark can't hash maps, so cast them to strings first.
    hashable_columns = (
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in rows.dtypes
    )
    return xxhash64(*hashable_columns)
