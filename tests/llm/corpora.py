"""Test corpus helpers. All words and texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sample_dir

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "\x00", "été à 😀 ÉTÉ", "12 34 ?!"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash row rest spans start end count size score label rank part removed position epoch "
    "taken words weight first n_removed n_lines best_lang statistics token word copy component_id"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate words of one to seven letters, so short words repeat often and long ones rarely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


def generate_text(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, count, alphabet))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text, ...) rows plus CONFLICTING_COLUMNS."""
    df = make_df(spark, list(rows), f"doc_id long, text string{extra_fields}")
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(query, scale: str = "sf0.001") -> list[tuple]:
    """Run the SQL file next to the query's module against the sample corpus in DuckDB."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{sample_dir(scale)}/{table}.parquet'"
        )
    path = Path(query.__code__.co_filename).with_name(f"{query.__name__}.sql")
    return connection.sql(path.read_text()).fetchall()
