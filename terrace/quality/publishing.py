"""Write-audit-publish: readers see a day's data only after it passes an audit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, to_date, when

from terrace.operators.columns import (
    PART_OF_DAY_COLUMN,
    with_part_of_day,
    filter_not_null,
)
from terrace.operators.joins import Key, key_join
from terrace.session import cached
from terrace.tables.table import Table
from terrace.tables.writes import replace_groups


class AuditedTable:
    """A `published` table with its `staging` table and an `audits` table of audit results."""

    def __init__(
        self,
        published: Table,
        group_column: str,
        audit: Callable[[DataFrame], DataFrame],
    ) -> None:
        """`audit` maps staged rows to one row per `group_column` value with a boolean `passed`."""
        self.published = published
        self.staging = Table(
            published.spark, f"{published.path}_staging", published.partitioning
        )
        self.audits = Table(published.spark, f"{published.path}_audits")
        self.unit = Key.of(group_column, null_safe=True)
        self.audit = audit

    def submit(self, df: DataFrame) -> None:
        """Stage `df`, audit the staged rows, and publish the passing groups in a single commit.

        A failing group stays in staging, and its previously published rows are left unchanged.
        """
        group_columns = self.unit.columns
        with cached(df), cached(
            df.select(*group_columns).distinct()
        ) as submitted_keys_df:
            replace_groups(self.staging, df, group_columns, submitted_keys_df)
            staged_df = key_join(
                self.staging.read(), submitted_keys_df, self.unit, "left_semi"
            )
            with cached(self.audit(staged_df)) as audit_results_df:
                replace_groups(self.audits, audit_results_df, group_columns)
                passed_keys_df = audit_results_df.filter("passed").select(
                    *group_columns
                )
                approved_df = key_join(
                    self.staging.read(), passed_keys_df, self.unit, "left_semi"
                )
                replace_groups(
                    self.published, approved_df, group_columns, passed_keys_df
                )

    def report(self) -> DataFrame:
        """Return each group's stored audit result and published row count."""
        published_counts_df = self.published.read().groupBy(*self.unit.columns).count()
        joined_df = key_join(self.audits.read(), published_counts_df, self.unit)
        return joined_df.fillna({"count": 0}).withColumnRenamed(
            "count", "published_rows"
        )


def daily_course_counts(views: DataFrame) -> DataFrame:
    """Count views with a non-null timestamp by date, course (including null) and part of day."""
    valid_df = with_part_of_day(filter_not_null(views, "timestamp"))
    grouped = valid_df.groupBy(
        to_date("timestamp").alias("view_date"), "course_id", PART_OF_DAY_COLUMN
    )
    return grouped.agg(count("*").alias("views_count"))


def audit_course_ids(counts: DataFrame, max_percent: int = 5) -> DataFrame:
    """Fail a date in `daily_course_counts` if over `max_percent` of its views lack a course id."""
    null_course_count = when(isnull("course_id"), col("views_count")).otherwise(0)
    total_views = F.sum("views_count")
    null_course_views = F.sum(null_course_count)
    return counts.groupBy("view_date").agg(
        total_views.alias("views_count"),
        null_course_views.alias("null_course_views"),
        (null_course_views * 100 <= total_views * max_percent).alias("passed"),
        count("*").alias("staged_rows"),
    )
