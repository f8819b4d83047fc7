"""Validate raw rows and separate invalid ones for quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, when

from terrace.functions.casts import cast_value, find_field, parse_type
from terrace.functions.text import column, null_if_empty
from terrace.operators.columns import require_columns


def split_invalid_rows(
    raw_df: DataFrame, required_columns: Sequence[str], types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether all required columns have a value after casting.

    Both outputs keep their raw values, and every row appears in exactly one. Invalid rows also get
    `bad_column` (the first required column that failed) and `reason` (`missing` or `unreadable`).
    """
    require_columns(raw_df, required_columns)

    def build_error_expr(name: str) -> Column:
        value = column(name)
        source_type = find_field(raw_df.schema, name).dataType
        target_type = parse_type(types[name]) if name in types else source_type
        is_missing = null_if_empty(value.cast("string")).isNull()
        reason = when(is_missing, "missing").otherwise("unreadable")
        error = struct(lit(name).alias("bad_column"), reason.alias("reason"))
        return when(
            is_missing | cast_value(value, source_type, target_type).isNull(), error
        )

    first_error = coalesce(*map(build_error_expr, required_columns))
    invalid_df = raw_df.filter(first_error.isNotNull()).withColumn(
        "_fault", first_error
    )
    return raw_df.filter(first_error.isNull()), invalid_df.select("*", "_fault.*").drop(
        "_fault"
    )
