"""Helpers for running NumPy functions on a corpus as text UDFs or per-partition aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from terrace.llm.words import text_slices

MIN_STRIPES, MAX_STRIPE_BYTES = 32, 1 << 17
TASKS_PER_REDUCE_GROUP = 1024
STRIPE_SCHEMA = "stripe int, team int, values binary"


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to blocks of valid UTF-8 texts."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Nondeterministic so that Spark doesn't evaluate it for a filter and again for the projection.
    text_udf = arrow_udf(apply_in_blocks, return_type).asNondeterministic()
    return lambda text: text_udf(make_valid_utf8(text))


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the fixed-shape arrays that `accumulate(array, batches)` fills in place per partition.

    Executors tree-reduce the arrays in stripes, first within groups of tasks and then across
    groups, so the driver collects only the final array regardless of the number of partitions.
    """
    size = int(np.prod(shape))
    stripe_size = min(
        -(-size // MIN_STRIPES), MAX_STRIPE_BYTES // np.dtype(dtype).itemsize
    )

    def encode_stripe(
        stripe_id: int, group_id: int, values: np.ndarray
    ) -> pa.RecordBatch:
        key_arrays = [pa.array([key], pa.int32()) for key in (stripe_id, group_id)]
        compressed = pa.array([zstandard.compress(values.tobytes(), 1)])
        return pa.record_batch([*key_arrays, compressed], ["stripe", "team", "values"])

    def decode_values(compressed: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(compressed), dtype)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, dtype)
        accumulate(partial_sum, batches)
        group_id = TaskContext.get().partitionId() // TASKS_PER_REDUCE_GROUP
        for start in range(0, size, stripe_size):
            if (values := partial_sum.ravel()[start : start + stripe_size]).any():
                yield encode_stripe(start // stripe_size, group_id, values)

    def sum_stripes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            decode_values(values.as_py())
            for batch in batches
            for values in batch["values"]
        )
        yield encode_stripe(key[0].as_py(), 0, sum(partial_sums))

    group_sums = (
        df.mapInArrow(aggregate_partition, STRIPE_SCHEMA)
        .groupBy("stripe", "team")
        .applyInArrow(sum_stripes, STRIPE_SCHEMA)
    )
    total = np.zeros(shape, dtype)
    for stripe_id, _, values in (
        group_sums.groupBy("stripe").applyInArrow(sum_stripes, STRIPE_SCHEMA).collect()
    ):
        total.ravel()[stripe_id * stripe_size : (stripe_id + 1) * stripe_size] = (
            decode_values(values)
        )
    return total
