"""Orchestrate the daily refresh: one silver load, then its downstream gold jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import SparkSession

from terrace.functions.times import truncate_to_utc_second
from terrace.plans.gold import run_gold
from terrace.plans.silver import run_silver
from terrace.plans.specs import GoldSpec, SilverSpec
from terrace.session import run_concurrently
from terrace.tables.filesystem import Folder

log = logging.getLogger(__name__)

SILVER_TASK = "silver"


class RefreshError(RuntimeError):
    """Raised when refresh tasks fail. `failures` maps each failed task's name to its exception."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def refresh(
    spark: SparkSession,
    silver_spec: SilverSpec,
    gold_specs: Sequence[GoldSpec],
    at: datetime | None = None,
    full: bool = False,
    run_id: str | None = None,
) -> list[str]:
    """Load silver and, only if that succeeds, run the gold jobs concurrently.

    Returns the names of the tasks that ran. A failing gold job doesn't stop the others; once all
    have finished, RefreshError reports every failure. Retrying with the same `run_id`, such as
    the run date, runs only the tasks that have not yet succeeded. `full` rebuilds every table.
    """
    at = truncate_to_utc_second(at)
    task_names = [SILVER_TASK, *(spec.target.name for spec in gold_specs)]
    if len(set(task_names)) < len(task_names):
        raise ValueError(
            f"the tasks of a refresh need different names, not {task_names}"
        )
    marker_folder = Folder(spark, f"{silver_spec.target.path}/_refreshes")

    def run_once(name: str, task: Callable[[], object]) -> bool:
        success_marker = (
            f"{quote(run_id, safe='')}/{name}/succeeded_at" if run_id else None
        )
        if success_marker and marker_folder.exists(success_marker):
            log.info("%s already succeeded in refresh %s", name, run_id)
            return False
        task()
        if success_marker:
            marker_folder.create_once(
                success_marker, truncate_to_utc_second().isoformat()
            )
        return True

    layers = [
        {SILVER_TASK: partial(run_silver, spark, silver_spec, at, full)},
        {
            spec.target.name: partial(run_gold, spark, spec, at, full)
            for spec in gold_specs
        },
    ]
    executed_tasks = []
    for layer in layers:
        tasks = {name: partial(run_once, name, task) for name, task in layer.items()}
        futures = run_concurrently(spark, tasks)
        if failures := {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }:
            raise RefreshError(failures) from next(iter(failures.values()))
        executed_tasks += [name for name, future in futures.items() if future.result()]
    return executed_tasks
