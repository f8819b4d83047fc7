"""Backfill an exported feed in arrival order, with one run per time interval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terrace.tables.snapshot import Batch


@dataclass(frozen=True)
class BackfillRun:
    """A run over a `landed_at` interval, with load timestamp `at`. Either end may be unbounded."""

    number: int
    landed_from: datetime | None
    landed_before: datetime | None
    at: datetime

    @property
    def batch(self) -> Batch:
        """The batch identifier that makes this run's writes idempotent if the backfill restarts."""
        return Batch("backfill", self.number)

    def rows_of(self, feed: DataFrame) -> DataFrame:
        if self.landed_from:
            feed = feed.filter(col("landed_at") >= self.landed_from)
        if self.landed_before:
            feed = feed.filter(col("landed_at") < self.landed_before)
        return feed


def split_into_runs(
    cutoffs: Sequence[datetime], first_load_time: datetime
) -> tuple[BackfillRun, ...]:
    """Split the full time range into runs at the cutoffs, with load timestamps one day apart."""
    intervals = pairwise([None, *sorted(cutoffs), None])
    return tuple(
        BackfillRun(index + 1, start, end, first_load_time + timedelta(days=index))
        for index, (start, end) in enumerate(intervals)
    )


# Default backfills: the backlog up to mid-May 2025, then the remaining data in one or two runs.
FIRST_LOAD_TIME = datetime(2025, 6, 1, tzinfo=UTC)
CUTOFFS = (datetime(2025, 5, 15, tzinfo=UTC), datetime(2025, 5, 22, tzinfo=UTC))
TWO_RUNS = split_into_runs(CUTOFFS[:1], FIRST_LOAD_TIME)
THREE_RUNS = split_into_runs(CUTOFFS, FIRST_LOAD_TIME)
