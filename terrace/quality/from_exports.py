"""Entry points that run the data quality checks on a folder of exported feeds.

Checks that write tables put them under `lake_path`, or under a new shared scratch path by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terrace.plans.from_exports import DAILY_GOLD_TABLES, backfill_layers
from terrace.plans.incremental import BY_VIEW_MONTH
from terrace.quality import files, monitoring, profile, publishing, rules
from terrace.session import new_scratch_path
from terrace.sources.backfill import TWO_RUNS, BackfillRun
from terrace.sources.exports import read_export, read_view_rows, read_views
from terrace.tables.table import Table


def view_rule_results(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Validate the view feed against its rules and return the stored results per landing day."""
    results_table = Table(
        spark, f"{lake_path or new_scratch_path(spark)}/quality/view_rules"
    )
    rules.record_rule_results(results_table, read_export(spark, data_dir, "raw_views"))
    return results_table.read()


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and per-line field counts of each file from external sites."""
    return files.audit_headers(read_export(spark, data_dir, "view_files"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the view feed that duplicate an earlier file."""
    return files.find_duplicate_files(read_export(spark, data_dir, "raw_views"))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the member feed."""
    return profile.profile_text_columns(read_export(spark, data_dir, "raw_members"))


def unknown_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course and chapter ids that appear in views but not in the catalog."""
    catalog_dfs = (
        read_export(spark, data_dir, name) for name in ("courses", "chapters")
    )
    return monitoring.unknown_catalog_ids(read_view_rows(spark, data_dir), *catalog_dfs)


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view counts per platform, flagging drops and spikes."""
    return monitoring.volume_alerts(read_views(spark, data_dir))


def audited_course_counts(
    spark: SparkSession, data_dir: str, lake_path: str | None = None
) -> DataFrame:
    """Publish course counts for the days that pass the course id audit, and report on all days."""
    path = f"{lake_path or new_scratch_path(spark)}/gold/daily_course_counts"
    published_table = Table(spark, path, BY_VIEW_MONTH)
    audited_table = publishing.AuditedTable(
        published_table, "view_date", publishing.audit_course_ids
    )
    audited_table.submit(publishing.daily_course_counts(read_views(spark, data_dir)))
    return audited_table.report()


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    lake_path: str | None = None,
    runs: Sequence[BackfillRun] = TWO_RUNS,
) -> DataFrame:
    """Backfill silver and both daily gold tables, then reconcile counts across layers."""
    tables = backfill_layers(spark, data_dir, DAILY_GOLD_TABLES, lake_path, runs)
    layer_dfs = (tables[name].read() for name in ("views", *DAILY_GOLD_TABLES))
    return monitoring.reconcile_layers(read_view_rows(spark, data_dir), *layer_dfs)
