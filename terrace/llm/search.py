"""Exact top-k inner-product search using MaxScore (Turtle and Flood, 1995).

Every dimension is a term, and its posting list holds the vectors' integer components. Each
partition of the stored vectors is a shard and is searched locally. Queries are broadcast in blocks
of bounded size, and only each shard's top matches are shuffled for the final merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    count,
    desc,
    floor,
    forall,
    pmod,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from terrace.llm.arrays import counts_to_parent_indices, concat_ranges, runs
from terrace.operators.ranking import top_k
from terrace.session import cut_lineage, new_scratch_path

FIRST_STRETCH, LONGEST_STRETCH = 32, 1024
QUERIES_PER_MATMUL = 256
# The upper bounds of non-essential terms may sum to at most the threshold divided by this value.
# With the full threshold, half of the vectors of a signed embedding would remain candidates, and
# probing a posting list costs far more than traversing it.
THRESHOLD_DIVISOR = 8
LONG_RANGE = (-(1 << 63), (1 << 63) - 1)
MATCH_SCHEMA = "query_id long, vec_id long, score long, size double"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to a `vector` of floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Duplicate
    ids keep the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # Doubles represent these integers exactly, even where a long would overflow.
    floored = transform(
        scaled, lambda x: when(F.abs(x) < 2.0**53, floor(x)).otherwise(x)
    )
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"), floored.alias("vector")
    )
    return cut_lineage(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def find_top_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_values: int = 1 << 22
) -> DataFrame:
    """Find each query's top `k` vectors by inner product. Both inputs use the `quantise` format.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the lower id, self-matches
    by id are excluded, and with fewer than `k` vectors all are returned. Shorter vectors are
    zero-padded. Ranks are exact for any values, but reported scores are clamped to the range of a
    long. The result is empty if either input is empty.

    A block of queries and their matches holds about `block_values` numbers. Each block scans the
    vectors once, and its result is written out before the next block starts.
    """
    if k < 1:
        raise ValueError("at least one match must be asked for")
    spark, paths = vectors.sparkSession, []
    shards = vectors.select("vec_id", "vector").sortWithinPartitions("vec_id")
    order_by = [desc("score"), desc("size"), asc("vec_id")]
    for block in _iter_query_blocks(
        queries.select("vec_id", "vector"), k, block_values
    ):
        broadcast_queries = spark.sparkContext.broadcast(block)
        shard_matches = shards.mapInArrow(
            partial(_search_shard, asked=broadcast_queries, k=k), MATCH_SCHEMA
        )
        paths.append(new_scratch_path(spark))
        top_k(shard_matches, "query_id", order_by, k, "rank").drop(
            "size"
        ).write.parquet(paths[-1])
        broadcast_queries.destroy()
    if not paths:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(*paths)


def max_score_search(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, vector indices, scores) for pairs scoring above the query's threshold.

    `weights` has a row per query and `postings` a row per term. Embeddings have nearly every term,
    so posting lists are stored densely, with 0 for no posting. Terms whose upper bounds sum to well
    under the threshold are non-essential: their lists are never traversed, only probed in
    descending order of bound for the candidates that could still exceed the threshold.
    """
    extremes = (
        weights * extreme for extreme in (postings.max(axis=1), postings.min(axis=1))
    )
    upper_bounds = np.maximum(np.maximum(*extremes), 0)
    term_order = np.argsort(upper_bounds, axis=1, kind="stable")
    bound_sums = np.cumsum(np.take_along_axis(upper_bounds, term_order, axis=1), axis=1)
    is_essential = np.empty(term_order.shape, bool)
    np.put_along_axis(
        is_essential,
        term_order,
        THRESHOLD_DIVISOR * bound_sums > thresholds[:, None],
        axis=1,
    )
    bound_sums = np.column_stack([np.zeros(len(weights), bound_sums.dtype), bound_sums])

    num_unscored = (~is_essential).sum(axis=1)
    partial_scores = np.where(is_essential, weights, 0) @ postings
    partial_thresholds = thresholds - bound_sums[np.arange(len(weights)), num_unscored]
    query_idx, vector_idx = np.nonzero(partial_scores > partial_thresholds[:, None])
    scores = partial_scores[query_idx, vector_idx]
    num_unscored = num_unscored[query_idx]
    active_pairs = np.flatnonzero(num_unscored)
    while len(active_pairs):
        num_unscored[active_pairs] -= 1
        active_queries = query_idx[active_pairs]
        num_remaining = num_unscored[active_pairs]
        term_idx = term_order[active_queries, num_remaining]
        scores[active_pairs] += (
            weights[active_queries, term_idx]
            * postings[term_idx, vector_idx[active_pairs]]
        )
        is_competitive = (
            scores[active_pairs] + bound_sums[active_queries, num_remaining]
            > thresholds[active_queries]
        )
        active_pairs = active_pairs[is_competitive & (num_remaining > 0)]
    is_match = (num_unscored == 0) & (scores > thresholds[query_idx])
    return query_idx[is_match], vector_idx[is_match], scores[is_match]


def _iter_query_blocks(
    queries: DataFrame, k: int, block_values: int
) -> Iterator[pa.Table]:
    """Yield the queries in blocks, hash-partitioned by their unique ids."""
    num_queries, width = queries.agg(
        count("*"), zeroifnull(F.max(array_size("vector")))
    ).first()
    num_blocks = min(-(-num_queries * (width + 2 * k) // block_values), num_queries)
    for block_idx in range(num_blocks):
        if block := queries.filter(
            pmod(xxhash64("vec_id"), num_blocks) == block_idx
        ).toArrow():
            yield block.combine_chunks()


def _search_shard(
    batches: Iterator[pa.RecordBatch], asked: Broadcast[pa.Table], k: int
) -> Iterator[pa.RecordBatch]:
    """Scan the shard in id order, raising each query's threshold after every batch.

    In this order a vector tied with the k-th best loses the tie-break, so duplicates are pruned too.
    """
    width = max(pc.max(pc.list_value_length(asked.value["vector"])).as_py(), 1)
    collectors = [
        _TopKMatches(queries, width, k)
        for queries in asked.value.to_batches(QUERIES_PER_MATMUL)
    ]
    for batch in _iter_growing_batches(batches):
        vec_ids = batch["vec_id"].to_numpy()
        postings = _to_dense_matrix(batch["vector"], width).T.copy()
        max_magnitude = np.abs(postings).max()
        for collector in collectors:
            collector.offer(vec_ids, postings, max_magnitude)
    return (collector.matches() for collector in collectors)


def _iter_growing_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of growing size, starting small while the thresholds are too low to prune."""
    rows_seen = 0
    for batch in batches:
        while len(batch):
            length = min(max(rows_seen, FIRST_STRETCH), LONGEST_STRETCH, len(batch))
            yield batch[:length]
            batch = batch[length:]
            rows_seen = rows_seen + length


class _TopKMatches:
    """The running top `k` matches of a query batch, one row per query; empty slots score -inf."""

    def __init__(self, queries: pa.RecordBatch, width: int, k: int) -> None:
        self.query_ids = queries["vec_id"].to_numpy()
        self.weights = _to_dense_matrix(queries["vector"], width)
        self.gain = np.abs(self.weights).sum(axis=1).max()
        self.scores = np.full((len(queries), k), -np.inf)
        self.vec_ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, vec_ids: np.ndarray, postings: np.ndarray, max_magnitude: float
    ) -> None:
        """Update the top matches with a batch of vectors.

        Ids must exceed all previous ids, and `max_magnitude` must bound each component's magnitude.
        """
        operands = self.weights, postings, self.scores[:, -1]
        if self.gain * max_magnitude < 2.0**51:
            operands = (operand.astype(np.float64, copy=False) for operand in operands)
        else:
            operands, self.scores = map(_to_python_ints, operands), _to_python_ints(
                self.scores
            )
        query_idx, vector_idx, scores = max_score_search(*operands)
        not_self_match = self.query_ids[query_idx] != vec_ids[vector_idx]
        if not_self_match.any():
            self._merge(
                query_idx[not_self_match],
                vec_ids[vector_idx[not_self_match]],
                scores[not_self_match],
            )

    def matches(self) -> pa.RecordBatch:
        query_idx, slot_idx = np.nonzero(self.scores > -np.inf)
        scores = self.scores[query_idx, slot_idx]
        return pa.record_batch(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.vec_ids[query_idx, slot_idx],
                "score": scores.clip(*LONG_RANGE).astype(np.int64),
                "size": scores.astype(np.float64),
            }
        )

    def _merge(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new matches into the top `k`.

        The sorts are stable and existing matches come first, so ties go to the lower id.
        """
        rows = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(rows, k), query_idx)
        vec_ids = np.append(self.vec_ids[rows], vec_ids)
        scores = np.append(self.scores[rows], scores)
        order = np.argsort(-scores, kind="stable")
        order = order[np.argsort(query_idx[order], kind="stable")]
        top_idx = order[runs(query_idx[order])[0][:, None] + np.arange(k)]
        self.vec_ids[rows], self.scores[rows] = vec_ids[top_idx], scores[top_idx]


def _to_dense_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded or truncated to `width`.

    Truncation is safe because components beyond the widest query would be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    row_idx = counts_to_parent_indices(lengths)
    term_idx = concat_ranges(0, lengths)
    matrix = np.zeros((len(vectors), width))
    in_bounds = term_idx < width
    matrix[row_idx[in_bounds], term_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert to Python integers, keeping -inf, for products too large to be exact in a double."""
    return np.frompyfunc(lambda value: value if value == -np.inf else int(value), 1, 1)(
        values
    )
