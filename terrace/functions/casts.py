"""Casts that return null for invalid values, regardless of the session's ANSI setting.

Text is validated against a regex before it is cast. This rejects formats that Spark accepts but
that are invalid in a feed: non-ASCII digits, `1.5f`, a short epoch number parsed as a year, or a
time of day that would silently get today's date. Regex matching costs as much as casting, so common
formats take a fast path that uses a simple comparison.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, struct, substring_index, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# `\z` rather than `$`, which would also match before a trailing Unicode line separator.
INTEGER_PATTERN = r"^\s*[+-]?\d+(?:\.\d*)?\s*\z"
BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{1,4})?\s*\z"
YEAR_PREFIX_PATTERN = r"^\s*\d{4}(?:-|\s*\z)"


def parse_type(name: str) -> DataType:
    """The type with this name in Spark's DDL, such as `int` or `decimal(10,2)`."""
    try:
        return DataType.fromDDL(name)
    except ParseException:
        raise ValueError(f"unknown type {name!r}") from None


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`. Integer types truncate the fraction; decimals round half up."""
    parsed = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        starts_with_digit = (text >= "0") & (text < ":")
        return (
            when(starts_with_digit & ~text.contains("."), parsed)
            .when(
                text.rlike(INTEGER_PATTERN),
                substring_index(text, ".", 1).try_cast(data_type),
            )
            .when(text.rlike(BARE_FRACTION_PATTERN), lit(0).cast(data_type))
        )
    if isinstance(data_type, FractionalType):
        return when(text.rlike(NUMBER_PATTERN), parsed)
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        dash_after_year = instr(text, "-") == 5
        return when(dash_after_year | text.rlike(YEAR_PREFIX_PATTERN), parsed)
    return parsed


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value of any type. Struct fields are matched by name; missing fields become null."""
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return when(
            value.isNotNull(), _cast_struct_fields(value, source_type, target_type)
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        element_types = source_type.elementType, target_type.elementType
        return transform(value, lambda element: cast_value(element, *element_types))
    return value.try_cast(target_type)


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a field case-insensitively, matching Spark's name resolution."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def _cast_struct_fields(
    value: Column, source_type: StructType, target_type: StructType
) -> Column:
    def cast_field(field: StructField) -> Column:
        source_field = find_field(source_type, field.name)
        if source_field is None:
            return lit(None).cast(field.dataType)
        return cast_value(
            value[source_field.name], source_field.dataType, field.dataType
        )

    return struct(*(cast_field(field).alias(field.name) for field in target_type))
