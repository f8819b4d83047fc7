"""Build shingle sets and prefix-filtering signatures from blocks of texts for a similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from terrace.llm.arrays import (
    RollingHash,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from terrace.llm.words import TokenizedTexts, iter_blocks

LEVELS_PER_DOUBLING = 3
PARITY_WORDS = 4
SIGNATURE_SCHEMA = (
    "doc_id long, size int, digest binary, parity array<long>, "
    "group binary, prefix array<long>, levels array<byte>"
)


@dataclass(frozen=True)
class Shingling:
    """Shingling with `words` words per shingle and a Jaccard similarity threshold of `percent`."""

    words: int
    percent: int

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 63-bit tokens, and the offsets of the sets.

        A token's high bits sort long shingles first, since those rarely recur by chance.
        """
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.words)
        counts = (words.counts - widths + 1) * (widths > 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        shingle_ends = shingle_starts + np.repeat(widths, counts)
        byte_offsets = counts_to_offsets(words.ends - words.starts)
        tokens = (
            mix64(RollingHash(words.hashes()).between(shingle_starts, shingle_ends))
            >> 7
        ).view(np.int64)
        tokens |= (
            np.maximum(
                63 - byte_offsets[shingle_ends] + byte_offsets[shingle_starts], 0
            )
            << 57
        )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        distinct_idx, _ = runs(tokens, counts_to_parent_indices(counts))
        return tokens[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def count(self, sketch: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        """Count each set's tokens in the hash buckets of `sketch`, updating it in place."""
        for block in iter_blocks(batches):
            np.add.at(
                sketch, self.sets(block["text"])[0] % len(sketch), sketch.dtype.type(1)
            )

    def signatures(
        self, batches: Iterator[pa.RecordBatch], levels: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one `SIGNATURE_SCHEMA` row per document.

        Any two sets that meet the threshold share a token in their `prefix`, which is sorted rarest
        first. The `levels` column holds those tokens' frequency levels. `digest` is a hash of the
        whole set, and `group` is a hash of its size and prefix.
        """
        for block in iter_blocks(batches):
            tokens, offsets = self.sets(block["text"])
            sizes = np.diff(offsets)
            row_idx = counts_to_parent_indices(sizes)
            token_levels = levels[tokens % len(levels)]
            order = (
                np.sort((row_idx << 8 | token_levels) << 32 | np.arange(len(tokens)))
                & 0xFFFFFFFF
            )
            prefix_lengths = np.minimum(
                sizes + (-sizes * self.percent // 100) + 1, sizes
            )
            prefix_idx = order[concat_ranges(offsets[:-1], prefix_lengths)]
            prefix_offsets = counts_to_offsets(prefix_lengths)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": sizes.astype(np.int32),
                    "digest": _compute_digests(tokens, offsets, sizes),
                    "parity": _compute_parity_bitmaps(tokens, row_idx, len(block)),
                    "group": _compute_digests(
                        tokens[prefix_idx], prefix_offsets, sizes
                    ),
                    "prefix": pa.ListArray.from_arrays(
                        prefix_offsets.astype(np.int32), tokens[prefix_idx]
                    ),
                    "levels": pa.ListArray.from_arrays(
                        prefix_offsets.astype(np.int32), token_levels[prefix_idx]
                    ),
                }
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pairs whose `text` and `other_text` meet the threshold, with their `similarity`."""
        for block in iter_blocks(batches):
            left_sets, right_sets = (
                self._set_of_each(block[name]) for name in ("text", "other_text")
            )
            overlaps = np.array(
                [
                    len(np.intersect1d(*pair, True))
                    for pair in zip(left_sets, right_sets)
                ]
            )
            union_sizes = (
                np.array(
                    [
                        len(left) + len(right)
                        for left, right in zip(left_sets, right_sets)
                    ]
                )
                - overlaps
            )
            pairs = block.select(["doc_id", "other_id"])
            pairs = pairs.append_column(
                "similarity", pa.array(overlaps / np.maximum(union_sizes, 1))
            )
            yield pairs.filter(
                (100 * overlaps >= self.percent * union_sizes) & (overlaps > 0)
            )

    def _set_of_each(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, computed only once per distinct text."""
        encoded = texts.dictionary_encode(null_encoding="encode")
        tokens, offsets = self.sets(encoded.dictionary)
        sets = np.split(tokens, offsets[1:-1])
        return [sets[index] for index in encoded.indices.to_pylist()]


def compute_frequency_levels(sketch: np.ndarray) -> np.ndarray:
    """Return how far each bucket's count exceeds the median count, on a logarithmic scale."""
    excess = np.maximum(sketch - max(float(np.median(sketch)), 1.0), 0)
    return np.ceil(LEVELS_PER_DOUBLING * np.log2(1 + excess)).astype(np.int8)


def _compute_digests(
    tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    segments = zip(pairwise(offsets.tolist()), sizes.tolist())
    digests = [
        xxhash.xxh3_128_digest(tokens[start:end], size)
        for (start, end), size in segments
    ]
    return pa.array(digests, pa.binary())


def _compute_parity_bitmaps(
    tokens: np.ndarray, row_idx: np.ndarray, count: int
) -> pa.Array:
    """Return a bitmap per set, in which each token toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    num_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount(
        row_idx * num_bits + (tokens >> 32) % num_bits, minlength=count * num_bits
    )
    offsets = np.arange(count + 1, dtype=np.int32) * PARITY_WORDS
    return pa.ListArray.from_arrays(
        offsets, np.packbits(flip_counts % 2 == 1).view(np.int64)
    )
