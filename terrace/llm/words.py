"""Vectorized word tokenization of Arrow strings, without creating per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.arrays import (
    ROLLING_HASH_BASE,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
    segment_sums,
)

# To bound memory, tasks process about this many bytes at a time, or a single longer text.
BLOCK_BYTES = 1 << 19
ROW_BYTES = 64


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, BLOCK_BYTES
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that hold about `BLOCK_BYTES` in the given string or binary column."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack a flat numeric array into a binary array, with `counts[i]` elements in row `i`."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def remove_byte_ranges(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove disjoint byte ranges from the given rows. Returns a binary array, preserving nulls."""
    data, offsets = flatten_bytes(texts)
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(offsets[row_indices] + starts, ends - starts)] = False
    removed_counts = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return pc.if_else(
        texts.is_valid(),
        pack_binary(data[keep_mask], np.diff(offsets) - removed_counts),
        None,
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at `data[origins[t]]` and has the words
    from `offsets[t]` up to `offsets[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = _pad_texts(texts)
        return cls._of(data, offsets, ~is_space(data))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase and tokenize, dropping ASCII, Latin-1 and general punctuation and symbols."""
        data, offsets = _pad_texts(pc.utf8_lower(texts))
        word_mask = (
            is_between(data, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
        )
        # Exclude U+0080 to U+00BF and U+2000 to U+2FFF by their UTF-8 lead byte and length.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return cls._of(data, offsets, word_mask)

    @classmethod
    def _of(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> TokenizedTexts:
        bounds = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts, ends = bounds[::2] + 1, bounds[1::2] + 1
        return cls(
            data, starts, ends, offsets[:-1] + 1, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._chunks(self.starts, lengths) + lengths.view(
            np.uint64
        ) * np.uint64(ROLLING_HASH_BASE)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        chunk_offsets = concat_ranges(1, tail_counts) * 8
        word_indices = np.repeat(long_words, tail_counts)
        tail_chunks = self._chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        tail_chunks = mix64(
            tail_chunks + chunk_offsets.view(np.uint64) * np.uint64(ROLLING_HASH_BASE)
        )
        hashes[long_words] += segment_sums(
            tail_chunks, counts_to_offsets(tail_counts), np.uint64
        )
        return mix64(hashes)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read `lengths` bytes (at most eight) from each start offset as a uint64."""
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        return sliding_uint64_view(self.data)[starts] & masks[np.minimum(lengths, 8)]


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with one leading and eight trailing spaces to keep reads within its bounds."""
    prefix, suffix, separator = (
        pa.scalar(b" " * size, pa.large_binary()) for size in (1, 8, 0)
    )
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return flatten_bytes(pc.binary_join_element_wise(prefix, texts, suffix, separator))
