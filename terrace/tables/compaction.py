"""Compaction of a table's small files into fewer, sorted files."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from terrace.functions.text import column
from terrace.tables.snapshot import Snapshot, partition_of
from terrace.tables.table import Rewrite, Table, TableNotFoundError

ROWS_PER_FILE = 5_000_000


def compact(
    table: Table,
    cluster_by: Sequence[str],
    keep_partitions: bool = True,
    only_fragmented: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> Snapshot:
    """Rewrite the table so that each file covers a narrow range of the `cluster_by` columns.

    Filters on those columns can then skip most files using Parquet statistics. To handle skew, the
    input partition ID is part of the range key, so a hot key is spread over several files instead
    of one huge file. The result is committed only if the output row count matches the input.

    `only_fragmented` limits compaction to partitions with data from multiple writes, which is
    enough for routine maintenance of a large table.
    """

    def plan_rewrite(base: Snapshot) -> Rewrite:
        if not base.exists:
            raise TableNotFoundError(f"there is no table at {table.path}")
        partitioning = base.partitioning if keep_partitions else None
        folders = (
            _find_fragmented_folders(base)
            if only_fragmented and partitioning
            else base.folders
        )
        df = table.scan(base, folders)
        expected_count = df.count()
        range_columns = [
            *([partitioning.value()] if partitioning else []),
            *map(column, cluster_by),
        ]
        # Use idle cores as long as files stay at least a quarter of the target size.
        parallelism = min(
            table.spark.sparkContext.defaultParallelism,
            4 * expected_count // rows_per_file,
        )
        num_files = max(1, parallelism, math.ceil(expected_count / rows_per_file))
        clustered_df = (
            df.withColumn("_origin", spark_partition_id())
            .repartitionByRange(num_files, *range_columns, "_origin")
            .drop("_origin")
        )

        def validate_row_count(written_df: DataFrame) -> None:
            if (actual_count := written_df.count()) != expected_count:
                raise RuntimeError(
                    f"compaction of {table.path} wrote {actual_count} of {expected_count} rows"
                )

        return Rewrite(
            "compact",
            clustered_df,
            partitioning,
            folders,
            base.unique_key,
            validate_row_count,
            tuple(cluster_by),
        )

    return table.write(plan_rewrite)


def _find_fragmented_folders(snapshot: Snapshot) -> tuple[str, ...]:
    write_counts = Counter(map(partition_of, snapshot.folders))
    return snapshot.folders_in(
        {partition for partition, count in write_counts.items() if count > 1}
    )
