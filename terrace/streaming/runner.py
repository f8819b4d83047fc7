"""Helpers for streaming files into tables with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from terrace.session import configure
from terrace.tables.snapshot import Batch
from terrace.tables.table import Table

# By default the file source ignores files a week older than the newest; late files must load too.
MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_type: str,
    schema: StructType | str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a folder as a file stream. Set `maxFilesPerTrigger` in `options` to limit batch size.

    The source tracks processed files by path, so every file needs a unique name.
    """
    reader = configure(spark).readStream.format(file_type).schema(schema)
    defaults = {"recursiveFileLookup": True, "maxFileAge": MAX_FILE_AGE}
    return reader.options(**{**defaults, **(options or {})}).load(folder)


def start_batch_writer_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` on each micro-batch.

    `every` is a trigger interval such as `"1 minute"`. Without it, the query processes all
    available data and stops.

    On restart, Spark replays the in-flight batch with the same `Batch`, so tables that already
    committed it skip it. A new checkpoint produces a new origin, so its batches are not mistaken
    for replays.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(f"stream {query_id.result()}", batch_id + 1))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint_path).start()
    query_id.set_result(query.id)
    return query


def get_checkpoint_path(table: Table) -> str:
    """Return the stream's checkpoint path, under its target table so the two stay together."""
    return f"{table.path}/_stream"
