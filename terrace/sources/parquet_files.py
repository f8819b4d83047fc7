"""Reader for selected Parquet files, including their Hive-style `name=value` partition columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.columns import cast_ntz_to_timestamp
from terrace.operators.merge import stack
from terrace.sources.extract import with_provenance
from terrace.tables.filesystem import escape_glob_paths


def read_parquet_files(
    spark: SparkSession, root: str, files: Sequence[str], options: Mapping[str, object]
) -> DataFrame:
    """Read the given files under `root`, merging their schemas and adding provenance columns.

    Partition discovery supports only one base path per scan, so each base is scanned separately.
    """
    root_parts = root.split("/")
    files_by_layout = defaultdict(list)
    for file in files:
        folders = file.split("/")[:-1]
        partition_folders = list(
            takewhile(
                lambda name: "=" in name and name not in root_parts, reversed(folders)
            )
        )
        base_path = "/".join(folders[: -len(partition_folders)])
        files_by_layout[
            base_path, *(name.partition("=")[0] for name in partition_folders)
        ].append(file)

    def scan_files(base_path: str, paths: list[str]) -> DataFrame:
        reader_options = {
            "mergeSchema": True,
            **({"basePath": base_path} if base_path else {}),
            **options,
        }
        df = spark.read.options(**reader_options).parquet(*escape_glob_paths(paths))
        return cast_ntz_to_timestamp(with_provenance(df))

    return reduce(
        stack,
        (
            scan_files(base_path, paths)
            for (base_path, *_), paths in files_by_layout.items()
        ),
    )
