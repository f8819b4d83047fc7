"""Upsert a source DataFrame into a target, returning the merged DataFrame.

| Case                                 | Outcome                                            |
| ------------------------------------ | -------------------------------------------------- |
| Key on both sides                    | Every source column overwrites, including nulls    |
| Key only in the source               | Inserted, including duplicates                     |
| Key only in the target               | Kept                                               |
| Duplicate key in the target          | All matching rows are updated                      |
| Duplicate source key matches target  | Ambiguous; see `find_ambiguous_keys`               |
| Null in the key                      | Never matches, unless the key is null-safe         |
| Column only in the source            | Appended; null on untouched rows                   |
| Column only in the target            | Kept on matched rows; null on inserted ones        |
| Column on both sides                 | Keeps the target's type; a struct may gain fields  |
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from terrace.functions.casts import cast_value, find_field
from terrace.functions.text import column
from terrace.operators.joins import Key, key_join, join_dimension


def widen_type(target_type: DataType, source_type: DataType) -> DataType:
    """Recursively extend the target type with struct fields found only in the source type."""
    if isinstance(target_type, ArrayType) and isinstance(source_type, ArrayType):
        return ArrayType(widen_type(target_type.elementType, source_type.elementType))
    if not (
        isinstance(target_type, StructType) and isinstance(source_type, StructType)
    ):
        return target_type
    widened = StructType()
    for field in target_type:
        source_field = find_field(source_type, field.name) or field
        widened.add(field.name, widen_type(field.dataType, source_field.dataType))
    for field in source_type:
        if find_field(target_type, field.name) is None:
            widened.add(field.name, field.dataType)
    return widened


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align column names and types with `schema`, leaving extra columns unchanged."""
    widened = widen_type(schema, df.schema)
    output_columns = []
    for field in df.schema:
        target_field = find_field(widened, field.name)
        value = cast_value(column(field.name), field.dataType, target_field.dataType)
        output_columns.append(value.alias(target_field.name))
    return df.select(*output_columns)


def stack(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union both DataFrames, extending the target schema with any new source fields."""
    source = conform_to_schema(source, target.schema)
    return target.unionByName(source, allowMissingColumns=True)


def find_duplicate_keys(df: DataFrame, key: Key) -> DataFrame:
    """Return duplicate keys with their `source_rows` count, ignoring keys that can't match."""
    matchable = df.filter(key.can_match())
    key_counts = matchable.groupBy(*map(column, key.columns)).agg(
        count("*").alias("source_rows")
    )
    return key_counts.filter(col("source_rows") > 1)


def find_ambiguous_keys(target: DataFrame, source: DataFrame, key: Key) -> DataFrame:
    """The keys for which several source rows compete to update one target row."""
    duplicate_keys = find_duplicate_keys(conform_to_schema(source, target.schema), key)
    return key_join(
        duplicate_keys, _select_keys(target, key).distinct(), key, "left_semi"
    )


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key: Key,
    unique: bool = False,
    broadcast_keys: bool = False,
) -> DataFrame:
    """Upsert the source into the target. The source must have no ambiguous keys.

    Set `unique` only if neither side has duplicate keys. That rules out hot keys, so one join is
    enough: an anti join if the source has every target column and replaces matched rows entirely,
    otherwise a full outer join. Set `broadcast_keys` if the source key set is small enough to
    broadcast.
    """
    source = conform_to_schema(source, target.schema)
    if unique and set(target.columns) <= set(source.columns):
        keys = (
            broadcast(_select_keys(source, key))
            if broadcast_keys
            else _select_keys(source, key)
        )
        return stack(key_join(target, keys, key, "left_anti"), source)

    widened_target = stack(target, source.limit(0))
    source_struct = struct(*map(column, source.columns)).alias("_arriving")
    packed_source = source.select(*map(column, key.columns), source_struct)
    has_source_row = col("_arriving").isNotNull()
    updates = {
        name: when(has_source_row, col("_arriving")[name]).otherwise(column(name))
        for name in source.columns
    }
    if unique:
        # Salt unmatchable null keys: they may repeat and would otherwise skew one partition.
        salt = when(key.can_match(), 0).otherwise(spark_partition_id())
        sides = (
            side.withColumn("_salt", salt) for side in (widened_target, packed_source)
        )
        joined = key_join(
            *sides, Key((*key.columns, "_salt"), key.null_safe), "full_outer"
        )
        return joined.withColumns(updates).drop("_arriving", "_salt")

    # Matched keys are unique in the source, so this join can't fan out and Spark can split skew.
    updated = (
        key_join(widened_target, packed_source, key)
        .withColumns(updates)
        .drop("_arriving")
    )
    target_keys = _select_keys(target, key).distinct().withColumn("_known", lit(True))
    inserted = (
        join_dimension(source, target_keys, key)
        .filter(col("_known").isNull())
        .drop("_known")
    )
    return stack(updated, inserted)


def upsert_in_ranges(
    target: DataFrame, source: DataFrame, key: Key, by: str
) -> DataFrame:
    """Upsert like `upsert_rows` with `unique=True`, range-partitioning the result on `by`.

    `by` must be a key column, so a single shuffle both co-locates matching target and source rows
    and lays them out for writing to a table partitioned on that column.
    """
    source, is_source = conform_to_schema(source, target.schema), col("_arrives")
    tagged_target = target.withColumn("_arrives", lit(False))
    tagged_source = source.withColumn("_arrives", lit(True))
    # Salt unmatchable null keys: they may repeat and would otherwise skew one partition.
    salt = when(key.can_match(), 0).otherwise(spark_partition_id())
    partition_columns = [
        column(name) for name in dict.fromkeys((by, *key.columns, "_salt"))
    ]
    key_window = Window.partitionBy(*partition_columns).orderBy(is_source)
    is_replaced = key.can_match() & lead(is_source).over(key_window).isNotNull()
    target_only_columns = {
        name: when(
            is_source & key.can_match(), lag(column(name)).over(key_window)
        ).otherwise(column(name))
        for name in target.columns
        if name not in source.columns
    }
    return (
        stack(tagged_target, tagged_source)
        .withColumn("_salt", salt)
        .repartitionByRange(*partition_columns)
        .withColumns({**target_only_columns, "_replaced": is_replaced})
        .filter(~col("_replaced"))
        .drop("_arrives", "_salt", "_replaced")
    )


def _select_keys(df: DataFrame, key: Key) -> DataFrame:
    return df.select(*map(column, key.columns))
