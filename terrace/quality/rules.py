"""Declarative row-level data quality rules, with results aggregated per landing date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    struct,
    to_date,
)

from terrace.operators.columns import cast_columns, empty_to_null
from terrace.sources.exports import VIEW_TYPES
from terrace.tables.table import Table
from terrace.tables.writes import replace_groups


@dataclass(frozen=True)
class Rule:
    """A named row-level data quality rule.

    `fails_when` is a SQL predicate over the typed columns; their original strings are available
    as `raw.<column>`. Empty strings are null in both. A row passes if the predicate is null.
    """

    name: str
    fails_when: str


KNOWN_PLATFORMS = ("web", "ios", "android", "tv", "tablet", "console")

VIEW_RULES = (
    Rule("timestamp_missing", "raw.timestamp IS NULL"),
    Rule("timestamp_unreadable", "raw.timestamp IS NOT NULL AND timestamp IS NULL"),
    Rule("timestamp_future", "timestamp > landed_at"),
    Rule("user_id_missing", "user_id IS NULL"),
    Rule("platform_missing", "platform IS NULL"),
    Rule("platform_unknown", f"platform NOT IN {KNOWN_PLATFORMS}"),
    Rule("course_id_invalid", "coalesce(course_id, 0) < 1"),
    Rule("chapter_id_invalid", "coalesce(chapter_id, 0) < 1"),
)


def check_rules(
    raw_df: DataFrame,
    rules: Sequence[Rule] = VIEW_RULES,
    types: Mapping[str, str] = VIEW_TYPES,
) -> DataFrame:
    """Count checked and failed rows per `landed_at` date and rule, in a single scan."""
    typed_df = cast_columns(empty_to_null(raw_df).withColumn("raw", struct("*")), types)
    failure_counts = [count_if(expr(rule.fails_when)) for rule in rules]
    failure_map = map_from_arrays(
        lit([rule.name for rule in rules]), array(*failure_counts)
    )
    return (
        typed_df.groupBy(to_date("landed_at").alias("landed_date"))
        .agg(count("*").alias("rows_checked"), failure_map.alias("failures"))
        .select("*", explode("failures").alias("rule_name", "rows_failed"))
        .select("landed_date", "rule_name", "rows_checked", "rows_failed")
        .withColumn("failed_share", col("rows_failed") / col("rows_checked"))
    )


def record_rule_results(
    results_table: Table,
    raw_df: DataFrame,
    rules: Sequence[Rule] = VIEW_RULES,
    types: Mapping[str, str] = VIEW_TYPES,
) -> None:
    """Evaluate the rules on complete landing dates and overwrite the results for those dates."""
    replace_groups(results_table, check_rules(raw_df, rules, types), ["landed_date"])
