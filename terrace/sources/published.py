"""Standalone table reader that uses only the published JSON manifests and Parquet files.

It has no dependencies on the rest of this library, so other applications can copy it as is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

MANIFEST_SCHEMA = (
    "version long, columns array<struct<name: string, type: string>>, "
    "base string, files array<string>"
)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest published version of the table at `path`, including its partition column."""
    escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path.rstrip("/"))
    manifests_df = spark.read.schema(MANIFEST_SCHEMA).json(
        f"{escaped_root}/_versions/*/files.json"
    )
    manifest = manifests_df.orderBy(desc("version")).first()
    quoted_names = ["`" + name.replace("`", "``") + "`" for name, _ in manifest.columns]
    schema = ", ".join(
        f"{name} {column.type}" for name, column in zip(quoted_names, manifest.columns)
    )
    if not manifest.files:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", f"{path}/{manifest.base}")
    return reader.parquet(
        *(f"{escaped_root}/{pattern}" for pattern in manifest.files)
    ).select(*quoted_names)
