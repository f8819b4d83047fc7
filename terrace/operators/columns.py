"""Row-level transformations that need no shuffle and collapse into one projection when chained."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from terrace.functions.casts import cast_value, find_field, parse_type
from terrace.functions.text import column, fold_label, null_if_empty
from terrace.functions.times import part_of_day, truncate_to_utc_second

LOAD_TIMESTAMP_COLUMN = "load_at_utc"
PART_OF_DAY_COLUMN = "part_of_the_day"


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any of the given columns that are missing."""
    missing = [name for name in names if find_field(rows.schema, name) is None]
    if missing:
        raise ValueError(f"unknown columns {missing}; the data has {rows.columns}")


def get_string_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize out of joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to Spark DDL types; invalid values become null."""
    require_columns(rows, types)
    cast_exprs = {}
    for name, type_name in types.items():
        field = find_field(rows.schema, name)
        cast_exprs[field.name] = cast_value(
            column(name), field.dataType, parse_type(type_name)
        )
    return rows.withColumns(cast_exprs)


def empty_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in `columns` (default: all string columns)."""
    names = get_string_columns(rows) if columns is None else columns
    return rows.withColumns({name: null_if_empty(column(name)) for name in names})


def fold_labels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize label variants such as `Web` and `web `; blank labels become null."""
    return rows.withColumns(
        {name: null_if_empty(fold_label(column(name))) for name in columns}
    )


def stamp_load_time(rows: DataFrame, at: datetime | None = None) -> DataFrame:
    """Set `load_at_utc` on every row to `at` (default: now), truncated to the second."""
    return rows.withColumn(LOAD_TIMESTAMP_COLUMN, lit(truncate_to_utc_second(at)))


def with_part_of_day(
    rows: DataFrame, time_column: str = "timestamp", name: str = PART_OF_DAY_COLUMN
) -> DataFrame:
    """Add a morning, afternoon or evening label derived from `time_column`."""
    return rows.withColumn(name, part_of_day(column(time_column)))


def add_constants(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return rows.withColumns({name: lit(value) for name, value in values.items()})


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*map(column, columns))


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    require_columns(rows, names)
    return rows.withColumnsRenamed(dict(names))


def drop_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.drop(*columns)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for name in columns:
        rows = rows.filter(column(name).isNotNull())
    return rows


def cast_ntz_to_timestamp(rows: DataFrame) -> DataFrame:
    """Cast `timestamp_ntz` columns to `timestamp` in the session time zone (UTC)."""
    ntz_casts = {
        name: "timestamp" for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
    }
    return cast_columns(rows, ntz_casts) if ntz_casts else rows
