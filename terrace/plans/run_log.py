"""Run log for monitoring silver loads, with one row of metrics per run.

Metrics are computed from the source files and table versions instead of Spark task metrics, which
double-count when tasks are retried after an executor is lost.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from terrace.operators.columns import stamp_load_time
from terrace.operators.joins import Key
from terrace.session import gather_results
from terrace.tables.history import changes_between
from terrace.tables.snapshot import Batch, Snapshot
from terrace.tables.table import Rewrite, Table


@dataclass(frozen=True)
class RunMetrics:
    """File and row counts for one silver run.

    `rows_read` is the sum of the quarantined, dropped, updated and inserted rows.
    `null_key_rows` counts the updated or inserted rows with a null in any key column.
    """

    files_read: int = 0
    rows_read: int = 0
    rows_quarantined: int = 0
    repeats_dropped: int = 0
    rows_updated: int = 0
    rows_inserted: int = 0
    null_key_rows: int = 0
    table_rows: int = 0


def compute_run_metrics(
    table: Table,
    version: int,
    key: Key | None,
    files_read: int,
    source_df: DataFrame,
    quarantined_df: DataFrame | None,
    written_df: DataFrame,
) -> RunMetrics:
    """Compute the metrics for the run that committed `written_df` as `version`."""
    changes = changes_between(table, version - 1, version)
    has_null_key = key.has_null() if key else lit(False)
    counts = gather_results(
        table.spark,
        {
            "read": source_df.count,
            "written": written_df.agg(F.count("*"), count_if(has_null_key)).first,
            "before": changes.before.count,
            "after": changes.after.count,
            "table": table.read(version).count,
            "quarantined": (
                quarantined_df.count if quarantined_df is not None else lambda: 0
            ),
        },
    )
    rows_written, null_key_rows = counts["written"]
    is_overwrite = changes.snapshot.operation == "overwrite"
    rows_inserted = counts["after"] - (0 if is_overwrite else counts["before"])
    return RunMetrics(
        files_read=files_read,
        rows_read=counts["read"],
        rows_quarantined=counts["quarantined"],
        repeats_dropped=counts["read"] - counts["quarantined"] - rows_written,
        rows_updated=rows_written - rows_inserted,
        rows_inserted=rows_inserted,
        null_key_rows=null_key_rows,
        table_rows=counts["table"],
    )


def get_idle_run_metrics(table: Table) -> RunMetrics:
    return RunMetrics(table_rows=table.read().count() if table.exists() else 0)


def log_run(
    run_log: Table, metrics: RunMetrics, load_time: datetime, batch: Batch | None = None
) -> None:
    """Append the metrics with the next `run_number`. The write is idempotent per batch."""
    metric_cols = [
        lit(count).cast("bigint").alias(name) for name, count in asdict(metrics).items()
    ]

    def plan_rewrite(base: Snapshot) -> Rewrite:
        run_number = lit(base.version + 1).alias("run_number")
        metrics_df = run_log.spark.range(0, 1, numPartitions=1).select(
            run_number, *metric_cols
        )
        return Rewrite("append", stamp_load_time(metrics_df, load_time), None)

    run_log.write(plan_rewrite, batch)
