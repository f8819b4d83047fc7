"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.session import build_session
from terrace.sql import TYPED_EXPORT_CTES

EXPORTS = (
    "raw_views",
    "view_files",
    "view_deliveries",
    "app_messages",
    "player_views",
    "raw_members",
    "raw_member_settings",
    "courses",
    "chapters",
)
VIEW_HEADER = "timestamp,user_id,platform,course_id,chapter_id"
VIEW_SCHEMA = "timestamp timestamp, user_id string, platform string, course_id int, chapter_id int"


def get_local_session(scratch_dir: Path) -> SparkSession:
    """Get or create the shared local SparkSession. Only the first call's `scratch_dir` is used."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On small data, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    spark = build_session("terrace-tests", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_views(spark: SparkSession, *views: tuple) -> DataFrame:
    """Build a views DataFrame from (ISO timestamp, user, platform, course, chapter) tuples.

    Omitted trailing fields are filled with defaults.
    """
    defaults = (None, "ann", "web", 1, 1)
    rows = [
        (view[0] and utc(view[0]), *view[1:], *defaults[len(view) :]) for view in views
    ]
    return make_df(spark, rows, VIEW_SCHEMA)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so its rows stay in the JVM and need no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_file(path: str | Path, *lines: str) -> str:
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def land_views_file(lake: str, name: str, *lines: str) -> str:
    return write_file(f"{lake}/bronze/views/unprocessed/{name}", VIEW_HEADER, *lines)


class Stopped(Exception):
    """Raised to simulate a killed process."""


def stop(*_):
    raise Stopped


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view named after each export in `data_dir`."""
    connection = duckdb.connect()
    for name in EXPORTS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the typed export CTEs (`views`, `member_records`, etc.) in scope."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {TYPED_EXPORT_CTES} SELECT * FROM ({sql})")
        .fetchall()
    )


def rows_of(result: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    return Counter(_arrow_to_tuples(result.toArrow()))


def assert_rows(result: DataFrame, expected) -> None:
    assert rows_of(result) == Counter(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual_table = result.toArrow()
    expected_table = pa.table(connect_duckdb(data_dir).sql(sql))
    assert _describe_schema(actual_table) == _describe_schema(
        expected_table
    ), f"{_describe_schema(actual_table)} != {_describe_schema(expected_table)}"
    actual = Counter(_arrow_to_tuples(actual_table))
    expected = Counter(_arrow_to_tuples(expected_table))
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def _arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalise_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.12g}") if math.isfinite(value) else str(value)
    if isinstance(value, (list, dict)):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def _describe_schema(table: pa.Table) -> list[str]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [f"{field.name} {describe_type(field.type)}" for field in table.schema]
