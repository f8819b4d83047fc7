"""Copy consumed landing files into a compacted Parquet archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from terrace.plans.silver import SilverLoad
from terrace.sources.extract import SOURCE_FILE, SOURCE_MODIFIED_AT
from terrace.sources.landing import FILE_IDENTITY_COLUMNS, FileLedger, list_landed
from terrace.tables.snapshot import Partitioning
from terrace.tables.table import Table
from terrace.tables.writes import append

LANDED_ON_COLUMN = "landed_on"
BY_LANDED_MONTH = Partitioning("landed_month", LANDED_ON_COLUMN, "month")
MAX_FILES_IN_MESSAGE = 5


class ArchiveMismatchError(RuntimeError):
    """Raised when a file's archived row count differs from its source row count."""


def archive_consumed_files(load: SilverLoad, path: str, feed_index: int = 0) -> Table:
    """Archive the files that a load has consumed from one feed, skipping those already archived.

    Rows keep their raw values and their `source_file`, and are partitioned by the month of
    `landed_on`: the feed's path column of that name if present, otherwise the file's modification
    date. Nothing is published unless every file's row count matches. Source files are not deleted.
    """
    feed = load.spec.feeds[feed_index]
    archive = Table(load.spark, path, BY_LANDED_MONTH)
    ledger = FileLedger(load.spark, f"{archive.path}/_ledgers/archived")
    consumed_df = load.ledger.consumed_files().filter(col("feed") == feed_index)
    landed_df = list_landed(load.spark, feed.path, everything=True)
    archivable_df = landed_df.join(consumed_df, FILE_IDENTITY_COLUMNS, "left_semi")
    for delivery in ledger.deliveries([lambda _: archivable_df]):
        source_df = feed.read_files(load.spark, delivery.files[0]).rows
        landed_on = col(
            LANDED_ON_COLUMN
            if LANDED_ON_COLUMN in feed.path_columns
            else SOURCE_MODIFIED_AT
        ).try_cast("date")
        archive_df = source_df.withColumn(LANDED_ON_COLUMN, landed_on).drop(
            SOURCE_MODIFIED_AT
        )
        append(
            archive,
            archive_df,
            delivery.batch,
            audit=partial(check_row_counts, source_df),
        )
        ledger.mark_consumed(delivery)
    return archive


def check_row_counts(source: DataFrame, archived: DataFrame) -> None:
    """Raise ArchiveMismatchError if the source and archived row counts differ for any file."""
    signed_df = source.select(SOURCE_FILE, lit(1).alias("missing")).union(
        archived.select(SOURCE_FILE, lit(-1))
    )
    count_diffs_df = signed_df.groupBy(SOURCE_FILE).agg(
        F.sum("missing").alias("missing")
    )
    if mismatches := count_diffs_df.filter(col("missing") != 0).take(
        MAX_FILES_IN_MESSAGE
    ):
        raise ArchiveMismatchError(f"rows missing from the archive: {dict(mismatches)}")
