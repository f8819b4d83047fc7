"""Strict reader for JSON Lines files. Declared columns are read as strings.

Spark's JSON reader is too permissive for a feed: it accepts an object with trailing garbage, and
the elements of an array, as records. `from_json` also accepts trailing garbage, and it reformats
numbers (`1e2` becomes `100.0`). Lines are therefore read as text and parsed here, still using
built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from terrace.functions.text import null_if_empty
from terrace.sources.csv_files import build_string_schema
from terrace.sources.extract import (
    PROVENANCE_COLUMNS,
    ExtractResult,
    build_rejects,
    with_provenance,
)
from terrace.sources.file_lists import load_text

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "_end_of_line_7f3a"

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Resumes at the end of the previous match and skips strings and punctuation up to the next number.
NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{STRING_PATTERN})*+)({NUMBER_PATTERN})(?=\s*[,}}\]])'
)
# Plain integers are not reformatted, so most lines need no quoting.
REFORMATTABLE_NUMBER_PATTERN = r":\s*+(?:-0|-?\d++[.eE])"


def read_json_lines(
    spark: SparkSession, files: list[str], fields: Mapping[str, str]
) -> ExtractResult:
    return parse_json_lines(with_provenance(load_text(spark, files)), fields)


def parse_json_lines(lines_df: DataFrame, fields: Mapping[str, str]) -> ExtractResult:
    """Parse the `value` column. `fields` maps each output column to a key or path like `app.version`.

    Strings are returned as text and numbers keep their original formatting. Missing keys, nulls and
    empty strings become null. Non-blank lines that are not exactly one valid object are rejected.
    """
    line = col("value")
    field_paths = {name: path.split(".") for name, path in fields.items()}
    with_quoted_numbers = regexp_replace(line, NEXT_NUMBER_PATTERN, '$1"$2"')
    prepared_line = when(
        line.rlike(REFORMATTABLE_NUMBER_PATTERN), with_quoted_numbers
    ).otherwise(line)
    objects = _parse_object_as_array(
        prepared_line, sorted({path[0] for path in field_paths.values()})
    )
    field_cols = [
        null_if_empty(_get_nested_value(col("_object"), path)).alias(name)
        for name, path in field_paths.items()
    ]
    malformed_df = lines_df.filter(size(_parse_object_as_array(line, [])) == 0).filter(
        line.rlike(r"\S")
    )
    return ExtractResult(
        lines_df.withColumn("_object", explode(objects)).select(
            *field_cols, *PROVENANCE_COLUMNS
        ),
        build_rejects(malformed_df, lit("not one JSON object"), line),
    )


def _parse_object_as_array(line: Column, keys: list[str]) -> Column:
    """Return the line's JSON object in a one-element array, or an empty array for any other input.

    The line is wrapped in a JSON array and followed by a sentinel. The parser finds the sentinel
    as the second and last element only if the line is exactly one complete value.
    """
    json_array = concat(lit("["), line, lit(f',{{"{END_SENTINEL}":"."}}]'))
    parsed = from_json(
        json_array,
        ArrayType(build_string_schema([*keys, END_SENTINEL])),
        STRICT_JSON_OPTIONS,
    )

    def is_complete(items: Column) -> Column:
        has_sentinel = get(items, 1)[END_SENTINEL].isNotNull()
        return (size(items) == 2) & get(items, 0).isNotNull() & has_sentinel

    return transform(F.filter(array(parsed), is_complete), lambda items: items[0])


def _get_nested_value(record: Column, path: list[str]) -> Column:
    value = record[path[0]]
    for key in path[1:]:
        value = get_json_object(value, f"$['{key}']")
    return value
