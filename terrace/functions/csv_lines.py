"""Column expressions for inspecting raw CSV text without the CSV reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from terrace.functions.text import fold_label

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUOTED_PATTERN = r'"[^"]*"'
CSV_FIELD_PATTERN = rf"((?:{QUOTED_PATTERN}|[^,])*+),"


def is_hidden(file_name: Column) -> Column:
    """Return whether a file name indicates an incomplete upload or a metadata file."""
    return file_name.startswith("_") | file_name.startswith(".")


def has_text(line: Column) -> Column:
    return trim(line) != ""


def split_lines(content: Column) -> Column:
    """Split file content into lines, dropping a leading byte order mark and blank lines."""
    return F.filter(
        split(regexp_replace(content, f"^{BYTE_ORDER_MARK}", ""), r"\r?\n"), has_text
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside double quotes."""
    return size(split(regexp_replace(line, QUOTED_PATTERN, ""), ","))


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
        return when(is_quoted, unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into unquoted, trimmed, lowercase column names."""
    return transform(split_fields(line), fold_label)
