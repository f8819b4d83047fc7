"""NumPy kernels that run on executors, each over one partition's Arrow batches.

They are pickled by value, so executors need numpy, pandas and pyarrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

MEMBERS_PER_MATMUL = 2048


def tile_products(
    batches: Iterable[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Count shared members per item pair by multiplying member-by-item indicator matrices.

    Each row holds one member's item offsets: `places` in `tile` and `other_places` in `other_tile`.
    Rows must be sorted by tile pair, so only one count matrix is held in memory at a time.
    """
    for (tile, other_tile), chunks in groupby(_chunks(batches), key=_get_tile_pair):
        counts = np.zeros((tile_size, tile_size), np.int64)
        for chunk in chunks:
            offsets, left = _build_indicator_matrix(chunk["places"])
            other_offsets, right = _build_indicator_matrix(chunk["other_places"])
            counts[np.ix_(offsets, other_offsets)] += (left.T @ right).astype(np.int64)
        row_indices, col_indices = np.nonzero(counts)
        yield pa.record_batch(
            {
                "index": tile * tile_size + row_indices,
                "other_index": other_tile * tile_size + col_indices,
                "shared": counts[row_indices, col_indices],
            }
        )


def collapse_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite edges (`high`, `low`) to link each node to its local component's minimum node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    high, low = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("high", "low")
    )
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = node_indices[root != node_indices]
    yield pa.record_batch({"high": nodes.take(leaves), "low": nodes.take(root[leaves])})


def opens_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each number that differs from the previous one in its partition."""
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[:1] != previous, values[1:] != values[:-1]))
        previous = values[-1] if len(values) else previous


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded-length slices that each cover a single tile pair."""
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        other_tiles = batch["other_tile"].to_numpy()
        tile_changes = np.flatnonzero(np.diff(tiles) | np.diff(other_tiles)) + 1
        boundaries = {
            *tile_changes.tolist(),
            *range(0, len(batch), MEMBERS_PER_MATMUL),
            len(batch),
        }
        for start, end in pairwise(sorted(boundaries)):
            yield batch.slice(start, end - start)


def _get_tile_pair(chunk: pa.RecordBatch) -> tuple[int, int]:
    return chunk["tile"][0].as_py(), chunk["other_tile"][0].as_py()


def _build_indicator_matrix(baskets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct item offsets and a basket-by-offset indicator matrix."""
    offsets, col_indices = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(baskets), len(offsets)), np.float32)
    matrix[
        np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy()),
        col_indices,
    ] = 1
    return offsets, matrix


cloudpickle.register_pickle_by_value(sys.modules[__name__])
