"""Metadata describing a single table version."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, trunc
from pyspark.sql.types import StructType

from terrace.functions.text import column
from terrace.operators.joins import Key

GRAINS = ("day", "week", "month", "year")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: one `name=<date>` folder per day, week, month or year.

    The partition value is derived from the date or timestamp column `source` on every write, so it
    is always consistent with the row. It is not a table column, so partitioning a table doesn't
    change its schema.
    """

    name: str
    source: str
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"unknown grain {self.grain!r}; the grains are {GRAINS}")
        if self.name.lower() == self.source.lower():
            raise ValueError(
                f"a partition needs another name than its column {self.source!r}"
            )

    def value(self) -> Column:
        source_date = column(self.source).try_cast("date")
        return source_date if self.grain == "day" else trunc(source_date, self.grain)

    def label(self) -> Column:
        """Return the partition value as it appears in the folder name."""
        return coalesce(self.value().cast("string"), lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`. The date range bounds the result size."""
        return {row[0] for row in df.select(self.label()).distinct().collect()}


@dataclass(frozen=True)
class Batch:
    """Identifies a write so that retrying it after a crash is idempotent.

    `number` increases with each batch from the same `origin`. An incremental batch sets `follows`
    to the batch number it builds on, and can only be applied to a table at exactly that offset.
    """

    origin: str
    number: int
    follows: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 represents a table that doesn't exist yet.

    `table_id` distinguishes the table from an earlier one at the same path. `unique_key` is a key
    known to be unique across stored rows, and `progress` maps each origin to its last committed
    batch number. Versions before `readable_from` can no longer be read.
    """

    table_id: str = ""
    version: int = 0
    operation: str = ""
    written_at: str = ""
    schema: StructType = field(default_factory=StructType)
    folders: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    unique_key: Key | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    readable_from: int = 0

    @property
    def exists(self) -> bool:
        return self.version > 0

    def position(self, origin: str) -> int:
        return self.progress.get(origin, 0)

    def includes(self, batch: Batch | None) -> bool:
        return batch is not None and self.position(batch.origin) >= batch.number

    def folders_in(self, partitions: Collection[str]) -> tuple[str, ...]:
        return tuple(
            folder for folder in self.folders if partition_of(folder) in partitions
        )

    def folders_matching(
        self, df: DataFrame, join_columns: Collection[str]
    ) -> tuple[str, ...]:
        """Return folders that may match `df` on `join_columns`, pruning partitions if possible."""
        if (
            self.folders
            and self.partitioning
            and self.partitioning.source in join_columns
        ):
            return self.folders_in(self.partitioning.partitions_of(df))
        return self.folders

    def to_json(self) -> str:
        return json.dumps({**asdict(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        metadata = json.loads(text)
        partitioning = metadata["partitioning"]
        key = metadata["unique_key"]
        metadata.update(
            schema=StructType.fromJson(metadata["schema"]),
            folders=tuple(metadata["folders"]),
            partitioning=partitioning and Partitioning(**partitioning),
            unique_key=key and Key(tuple(key["columns"]), key["null_safe"]),
        )
        return cls(**metadata)


def partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]
