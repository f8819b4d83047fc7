"""Profile raw string columns for the data catalog and to help choose types for a new spec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, when
from pyspark.sql.types import DecimalType, IntegerType

from terrace.functions.casts import parse_text
from terrace.functions.text import column, null_if_empty
from terrace.operators.columns import get_string_columns


def profile_text_columns(raw: DataFrame) -> DataFrame:
    """Return one row per string column with its completeness, cardinality and numeric parse counts.

    Nulls and empty strings count as missing. All metrics come from value counts computed in a
    single scan, so each distinct value is parsed once. Ties for `top_value` go to the lowest value.
    """
    string_columns = get_string_columns(raw)
    unpivoted_df = raw.unpivot(
        [], [column(name) for name in string_columns], "column_name", "value"
    )
    counts_df = unpivoted_df.groupBy(
        "column_name", null_if_empty(col("value")).alias("value")
    ).count()
    # Zero-count placeholders keep every column in the output even if the table is empty.
    placeholder_df = raw.sparkSession.range(1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))
    return (
        counts_df.union(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            count_rows_where(parse_text(value, IntegerType()).isNotNull()).alias(
                "int_count"
            ),
            count_rows_where(parse_text(value, DecimalType(10, 2)).isNotNull()).alias(
                "decimal_count"
            ),
        )
    )
