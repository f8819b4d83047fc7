"""Latent semantic retrieval using TF-IDF passage vectors, randomised SVD and cosine similarity.

The matrix has one row per corpus passage and per probe (search query), and one column per key term
of the probes; other words only contribute to a passage's norm. It is never materialised: each pass
of the SVD (Halko, Martinsson and Tropp, 2011) computes its products inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from terrace.llm.tasks import sum_over_partitions
from terrace.llm.words import TokenizedTexts, iter_blocks

TERM_BITS = 20
PASSAGE_WORDS = 32
# Key terms are the rarest terms in each segment of a probe, so any part of it can be retrieved.
KEY_TERMS, STRETCH_WORDS = 6, 16
# Floor on term counts for IDF. Without it, the rarest terms would be exactly those that haven't
# leaked into the corpus.
MIN_COUNT = 10
OVERSAMPLING = 8
ENTRIES_PER_MATMUL = 2048
PASSAGES_PER_MATMUL = 1024


@dataclass(frozen=True)
class Passages:
    """Spans of word hashes, where passage `i` is `words[firsts[i]:afters[i]]` in text `rows[i]`."""

    words: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    afters: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, stride: int = PASSAGE_WORDS) -> Passages:
        """Split texts into passages that cover every word.

        The last passage of each text is shifted back so that it is full length.
        """
        words = TokenizedTexts.folded(texts)
        max_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        counts = (1 - (-max_start // stride)) * (words.counts > 0)
        rows = counts_to_parent_indices(counts)
        starts = words.offsets[rows] + np.minimum(
            concat_ranges(0, counts) * stride, max_start[rows]
        )
        ends = np.minimum(starts + PASSAGE_WORDS, words.offsets[rows + 1])
        return cls(words.hashes(), words.offsets, rows, starts, ends)

    @classmethod
    def whole(cls, texts: Sequence[Sequence[int]]) -> Passages:
        words = np.array([word for text in texts for word in text], np.uint64)
        offsets = counts_to_offsets([len(text) for text in texts])
        return cls(words, offsets, np.arange(len(texts)), offsets[:-1], offsets[1:])

    @property
    def terms(self) -> np.ndarray:
        return (self.words >> (64 - TERM_BITS)).view(np.int64)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self) -> SparseMatrix:
        order = np.sort(self.columns << 32 | np.arange(len(self.columns))) & 0xFFFFFFFF
        return SparseMatrix(self.columns[order], self.rows[order], self.values[order])

    def add_product(self, dense: np.ndarray, acc: np.ndarray) -> np.ndarray:
        """Add `self @ dense` to `acc` in place, batching rows with the same number of entries."""
        starts, lengths = runs(self.rows)
        order = np.argsort(lengths, kind="stable")
        for run_start, n_rows in zip(*runs(lengths[order])):
            length = lengths[order[run_start]]
            step = ENTRIES_PER_MATMUL // length + 1
            for offset in range(run_start, run_start + n_rows, step):
                row_starts = starts[
                    order[offset : min(offset + step, run_start + n_rows)]
                ]
                entries = row_starts[:, None] + np.arange(length)
                product = self.values[entries][:, None] @ dense.take(
                    self.columns[entries], axis=0
                )
                acc[self.rows[row_starts]] += product[:, 0]
        return acc


@dataclass(frozen=True)
class IdfStats:
    """The passage-level IDF of every term, and its root mean square over the corpus (`usual`)."""

    idf: np.ndarray
    usual: float


@dataclass(frozen=True)
class TermWeights:
    """Per-term IDF weights and the key terms that form the matrix columns.

    `idf` is stored in half precision because it is sent to every task.
    """

    idf: np.ndarray
    is_key: np.ndarray
    keys: np.ndarray

    @classmethod
    def for_probes(cls, stats: IdfStats, probes: Passages) -> TermWeights:
        """Select and weight the key terms of each probe.

        A probe that occurs throughout the corpus lowers the IDF of its own terms. They are boosted
        to the corpus RMS weight; otherwise, the more a probe had leaked, the more the surrounding
        words would outweigh it.
        """
        idf = stats.idf.copy()
        is_key = np.zeros(len(stats.idf), bool)

        def select_rarest(terms: np.ndarray) -> np.ndarray:
            return terms[stats.idf[terms] >= np.sort(stats.idf[terms])[-KEY_TERMS:][0]]

        for probe in np.split(probes.terms, probes.offsets[1:-1]):
            segments = np.array_split(probe, max(round(len(probe) / STRETCH_WORDS), 1))
            keys = np.concatenate(
                [select_rarest(np.unique(segment)) for segment in segments]
            )
            boosted_idf = (
                stats.idf[keys] * stats.usual / np.sqrt(np.mean(stats.idf[keys] ** 2))
            )
            idf[keys], is_key[keys] = np.maximum(idf[keys], boosted_idf), True
        return cls(idf.astype(np.float16), is_key, np.flatnonzero(is_key))

    def matrix(self, passages: Passages) -> SparseMatrix:
        """Build sqrt(count) * idf rows of key terms, L2-normalised over all words in a passage."""
        terms = passages.terms
        weights = self.idf[terms].astype(np.float32)
        cum_squares = np.append(0, np.cumsum(weights * weights, dtype=np.float64))
        norms = np.sqrt(cum_squares[passages.afters] - cum_squares[passages.firsts])
        key_idx = np.flatnonzero(self.is_key[terms])
        starts, ends = (
            np.searchsorted(key_idx, pos) for pos in (passages.firsts, passages.afters)
        )
        coords = (
            counts_to_parent_indices(ends - starts) << 32
            | terms[key_idx[concat_ranges(starts, ends - starts)]]
        )
        coords.sort()
        run_starts, counts = runs(coords)
        rows = coords[run_starts] >> 32
        terms = coords[run_starts] & 0xFFFFFFFF
        values = (np.sqrt(counts) * self.idf[terms] / norms[rows]).astype(np.float32)
        return SparseMatrix(rows, np.searchsorted(self.keys, terms), values)

    def unit_matrix(self, probes: Passages) -> SparseMatrix:
        """Build TF-IDF rows that are L2-normalised over the key terms only."""
        matrix = self.matrix(probes)
        norms = np.sqrt(np.bincount(matrix.rows, matrix.values**2)).astype(np.float32)
        return SparseMatrix(
            matrix.rows, matrix.columns, matrix.values / norms[matrix.rows]
        )


@dataclass(frozen=True)
class LatentIndex:
    """The right singular vectors (`basis`), and the `probes` projected onto them."""

    weighting: TermWeights
    basis: np.ndarray
    probes: np.ndarray

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (passage, probe, cosine) with a cosine of at least `min_cosine`.

        A passage's norm is clamped to at least the probe's norm. Otherwise a passage with a single
        incidental key term would align with that term's probe, since only key terms are projected.
        """
        vectors = _project(
            self.weighting.matrix(passages), self.basis, len(passages.rows)
        )
        passage_norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        probe_norms = np.linalg.norm(self.probes, axis=1).clip(min=1e-9)
        candidates = np.flatnonzero(passage_norms >= min_cosine * probe_norms.min())
        for start in range(0, len(candidates), PASSAGES_PER_MATMUL):
            batch = candidates[start : start + PASSAGES_PER_MATMUL]
            products = vectors[batch] @ self.probes.T
            row, probe = np.nonzero(products >= min_cosine * probe_norms**2)
            norms = (
                np.maximum(passage_norms[batch[row]], probe_norms[probe])
                * probe_norms[probe]
            )
            cosines = products[row, probe] / norms
            mask = cosines >= min_cosine
            yield from zip(
                batch[row[mask]].tolist(), probe[mask].tolist(), cosines[mask].tolist()
            )

    def cosines(
        self, passages: Passages, indices: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Return the cosine of each passage `indices[i]` with probe `probes[i]`, as in `search`."""
        distinct, inverse = np.unique(indices, return_inverse=True)
        bounds = {
            "firsts": passages.firsts[distinct],
            "afters": passages.afters[distinct],
        }
        selected = replace(passages, rows=passages.rows[distinct], **bounds)
        vectors = _project(self.weighting.matrix(selected), self.basis, len(distinct))
        products = np.array(
            [vectors[row] @ self.probes[n] for row, n in zip(inverse, probes)]
        )
        probe_norms = np.linalg.norm(self.probes, axis=1).clip(min=1e-9)[probes]
        return products / (
            np.maximum(np.linalg.norm(vectors, axis=1)[inverse], probe_norms)
            * probe_norms
        )


def compute_idf(texts: DataFrame) -> IdfStats:
    """Compute IDF statistics from the number of passages containing each term."""

    def count_passages(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in iter_blocks(batches):
            passages = Passages.cut(block["text"])
            lengths = passages.afters - passages.firsts
            coords = (
                counts_to_parent_indices(lengths) << 32
                | passages.terms[concat_ranges(passages.firsts, lengths)]
            )
            coords.sort()
            np.add.at(acc, coords[runs(coords)[0]] & 0xFFFFFFFF, 1)
            acc[-1] += len(lengths)

    counts = sum_over_partitions(texts, count_passages, (1 << TERM_BITS) + 1, np.int64)
    counts, n_passages = counts[:-1], counts[-1]
    idf = np.log((n_passages + 2 * MIN_COUNT) / np.maximum(counts, MIN_COUNT))
    return IdfStats(
        idf.astype(np.float32), ((counts * idf**2).sum() / max(counts.sum(), 1)) ** 0.5
    )


def fit_index(
    texts: DataFrame,
    stats: IdfStats,
    probes: Passages,
    rank: int,
    passes: int = 2,
    seed: int = 0,
) -> LatentIndex:
    """Fit a randomised SVD of the corpus passages and the probes, in `passes` scans of the texts.

    The probes get the same total weight as the whole corpus. Otherwise the corpus's most frequent
    terms would dominate the latent space, leaving too few dimensions to distinguish the probes.
    """
    weighting = TermWeights.for_probes(stats, probes)
    probe_matrix = weighting.unit_matrix(probes)
    n_probes = len(probes.rows)
    n_terms = len(weighting.keys)
    sketch = np.random.default_rng(seed).standard_normal((n_terms, rank + OVERSAMPLING))
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        sketch = n_probes * _mean_gram_product(texts, weighting, basis)
        probe_matrix.transposed().add_product(
            _project(probe_matrix, basis, n_probes), sketch
        )
    basis = (
        np.linalg.svd(sketch, full_matrices=False)
        .U[:, :rank]
        .astype(np.float32, order="C")
    )
    return LatentIndex(weighting, basis, _project(probe_matrix, basis, n_probes))


def _mean_gram_product(
    texts: DataFrame, weighting: TermWeights, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the passage matrix A, divided by the number of passages."""

    def multiply(acc: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for block in iter_blocks(batches):
            passages = Passages.cut(block["text"])
            matrix = weighting.matrix(passages)
            n_passages = len(passages.rows)
            matrix.transposed().add_product(_project(matrix, basis, n_passages), acc)
            acc[-1] += n_passages

    total = sum_over_partitions(
        texts, multiply, (len(basis) + 1, basis.shape[1]), np.float32
    )
    return total[:-1] / np.maximum(total[-1], 1)


def _project(matrix: SparseMatrix, basis: np.ndarray, count: int) -> np.ndarray:
    return matrix.add_product(basis, np.zeros((count, basis.shape[1]), np.float32))
