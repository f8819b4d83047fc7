"""Load every silver table defined in a folder of specs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, max_by
from pyspark.sql.types import StructType

from terrace.functions.times import truncate_to_utc_second
from terrace.operators.columns import add_constants, empty_dataframe
from terrace.operators.merge import stack
from terrace.operators.steps import StepFunction
from terrace.plans.silver import SilverLoad, dry_run, run_silver
from terrace.plans.specs import SilverSpec, SpecError, read_silver_spec
from terrace.session import run_concurrently

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name string, status string, rows_read bigint, rows_stored bigint, null_key_rows bigint"


@dataclass(frozen=True)
class SpecResult:
    """The result of one spec: `loaded`, `rejected` (invalid spec) or `failed` (runtime error)."""

    name: str
    status: str
    load: SilverLoad | None = None
    error: BaseException | None = None


def load_spec_folder(
    spark: SparkSession,
    folder: str | Path,
    variables: Mapping[str, str] | None = None,
    load_time: datetime | None = None,
    custom_steps: Mapping[str, StepFunction] | None = None,
) -> list[SpecResult]:
    """Run every YAML spec in a folder. An invalid or failing spec doesn't affect the others.

    Specs that read landed files run concurrently. Specs that read tables then run sequentially in
    name order, so they see the newly loaded data.
    """
    load_time = truncate_to_utc_second(load_time)
    specs, results = {}, []
    for path in sorted(Path(folder).iterdir()):
        if path.suffix in (".yaml", ".yml"):
            try:
                specs[path.stem] = read_silver_spec(path, variables, custom_steps)
            except SpecError as error:
                results.append(_error_result(path.stem, error))

    def validate_and_run(spec: SilverSpec) -> SilverLoad:
        if spec.declares_columns:
            dry_run(spark, spec)
        return run_silver(spark, spec, load_time)

    derived_names = [name for name, spec in specs.items() if spec.feeds[0].is_table]
    phases = [
        [name for name in specs if name not in derived_names],
        *([name] for name in derived_names),
    ]
    for phase in phases:
        tasks = {name: partial(validate_and_run, specs[name]) for name in phase}
        for name, future in run_concurrently(spark, tasks).items():
            error = future.exception()
            result = (
                _error_result(name, error)
                if error
                else SpecResult(name, "loaded", future.result())
            )
            results.append(result)
    return sorted(results, key=lambda result: result.name)


def summarise_spec_results(
    spark: SparkSession, results: Sequence[SpecResult]
) -> DataFrame:
    """Return each spec's status and, if it loaded, its table's total and null-key row counts.

    `rows_read` comes from the latest run, for specs with a run log.
    """
    summary_df = empty_dataframe(spark, StructType.fromDDL(SUMMARY_SCHEMA))
    for result in results:
        load = result.load
        metrics_df = spark.range(0, 1, numPartitions=1).drop("id")
        if load and load.table.exists():
            key = load.spec.target.key
            null_key_count = count_if(key.has_null() if key else lit(False)).alias(
                "null_key_rows"
            )
            metrics_df = load.table.read().agg(
                count("*").alias("rows_stored"), null_key_count
            )
        if load and load.spec.run_log:
            rows_read_df = load.run_log.read().agg(max_by("rows_read", "run_number"))
            metrics_df = metrics_df.withColumn("rows_read", rows_read_df.scalar())
        labels = {"table_name": result.name, "status": result.status}
        summary_df = stack(summary_df, add_constants(metrics_df, labels))
    return summary_df


def _error_result(name: str, error: BaseException) -> SpecResult:
    status = "rejected" if isinstance(error, SpecError) else "failed"
    log.error("%s %s: %s", name, status, error)
    return SpecResult(name, status, error=error)
