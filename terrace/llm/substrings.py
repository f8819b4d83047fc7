"""Deduplicate passages across documents using Rabin-Karp hashes of word windows.

Every window is hashed and counted. One row per window would be many times the corpus size, so
windows are shuffled in runs, as in k-mer counting. A window's route (its shuffle key) is its
minimizer: the lowest hash of the short n-grams in it. Equal windows have equal routes, as do most
adjacent windows, which then share one row. Two windows are treated as equal when they have the
same route and the same 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.llm.arrays import (
    RollingHash,
    mix64,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    sliding_extreme,
    segment_sums,
)
from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    SPAN_SCHEMA,
    select_keyed_documents,
    merge_spans,
    build_span_batch,
    with_spans,
)
from terrace.llm.tasks import sum_over_partitions
from terrace.llm.words import (
    TokenizedTexts,
    pack_binary,
    iter_blocks,
    flatten_bytes,
    remove_byte_ranges,
)
from terrace.operators.joins import SHUFFLE_PARTITIONS_CONF

PHRASE_WORDS = 8
ROUTE_BUCKETS = 1 << 18
WINDOW_RUN_SCHEMA = (
    "route long, doc_id long, text_hash int, start int, windows int, hashes binary"
)
RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly; windows are matched on the original
    input. Returns, for every row, `doc_id`, the remaining `text`, `n_words`, `n_removed` and the
    maximal removed `spans` as half-open ranges of word indices. Whitespace outside them is preserved.

    A null text stays null and has no words. A row with a null id matches nothing and is returned
    unchanged. Rows with the same id aren't deduplicated against each other. Other columns are ignored.
    """
    texts = select_keyed_documents(documents)
    build_runs = partial(
        _build_window_runs, window=window, busy=_find_hot_routes(texts, window)
    )
    # Sort so that a task retried after an executor loss marks the same windows as local duplicates.
    window_runs = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        build_runs, WINDOW_RUN_SCHEMA
    )
    sorted_runs = window_runs.repartition("route").sortWithinPartitions(
        "route", "doc_id"
    )
    spans = sorted_runs.mapInArrow(
        partial(_find_duplicate_spans, window=window), SPAN_SCHEMA
    )
    return with_spans(documents, spans).mapInArrow(_remove_spans, RESULT_SCHEMA)


class _FirstOccurrenceTracker:
    """Tracks the lowest document id per window hash, including hashes kept from earlier blocks."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.firsts = np.zeros(0, np.int64)

    def first_documents(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        num_retained = len(self.hashes)
        hashes = np.append(self.hashes, hashes)
        first_doc_ids = np.append(self.firsts, doc_ids)
        order = np.argsort(hashes)
        starts, counts = runs(hashes[order])
        first_doc_ids[order] = np.repeat(
            np.minimum.reduceat(first_doc_ids[order], starts), counts
        )
        return first_doc_ids[num_retained:]

    def keep(
        self, hashes: np.ndarray, first_doc_ids: np.ndarray, earlier_too: bool = False
    ) -> None:
        if earlier_too:
            hashes = np.append(hashes, self.hashes)
            first_doc_ids = np.append(first_doc_ids, self.firsts)
        self.hashes, distinct_idx = np.unique(hashes, return_index=True)
        self.firsts = first_doc_ids[distinct_idx]


def _hash_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count of each text, and the hash and route of each window."""
    words = TokenizedTexts.split(texts)
    counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    rolling_hash = RollingHash(words.hashes())
    ngram_size = min(PHRASE_WORDS, window)
    routes = sliding_extreme(
        np.minimum, rolling_hash.windows(ngram_size), window - ngram_size + 1
    )
    return counts, rolling_hash.windows(window)[starts], routes[starts]


def _find_hot_routes(texts: DataFrame, window: int) -> np.ndarray:
    """Flag the buckets of hot routes, which would hold over half an average shuffle partition's rows."""

    def accumulate_run_counts(
        acc: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for block in iter_blocks(batches):
            counts, _, routes = _hash_windows(block["text"], window)
            np.add.at(
                acc,
                routes[runs(routes, counts_to_parent_indices(counts))[0]]
                % ROUTE_BUCKETS,
                1,
            )

    bucket_counts = sum_over_partitions(
        texts.select("text"), accumulate_run_counts, ROUTE_BUCKETS, np.int64
    )
    num_partitions = int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    return bucket_counts > 2 * bucket_counts.mean() + bucket_counts.sum() / (
        2 * num_partitions
    )


def _build_window_runs(
    batches: Iterator[pa.RecordBatch], window: int, busy: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group the windows into runs, detecting duplicates map-side first.

    A window found in an earlier document of the same task is a local duplicate and is emitted
    without its hash, so even a passage in a third of all documents is shuffled about once per task.
    The distinct windows around it share a hot route, flagged in `busy`, and are routed by their own
    hashes to avoid skew.
    """
    tracker = _FirstOccurrenceTracker()
    for block in iter_blocks(batches):
        counts, hashes, routes = _hash_windows(block["text"], window)
        row_idx = counts_to_parent_indices(counts)
        doc_ids = block["doc_id"].to_numpy()[row_idx]
        first_doc_ids = tracker.first_documents(hashes, doc_ids)
        is_local_duplicate = first_doc_ids < doc_ids
        tracker.keep(hashes[is_local_duplicate], first_doc_ids[is_local_duplicate])
        routes = np.where(busy[routes % ROUTE_BUCKETS], hashes, routes)
        routes[is_local_duplicate] = mix64(doc_ids[is_local_duplicate].view(np.uint64))
        starts, lengths = runs(row_idx, routes, is_local_duplicate)
        yield pa.record_batch(
            {
                "route": routes[starts].view(np.int64),
                "doc_id": doc_ids[starts],
                "text_hash": block["text_hash"].take(row_idx[starts]),
                "start": concat_ranges(0, counts)[starts].astype(np.int32),
                "windows": lengths.astype(np.int32),
                "hashes": pack_binary(
                    hashes[~is_local_duplicate], lengths * ~is_local_duplicate[starts]
                ),
            }
        )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows, given runs sorted by route and document id."""
    tracker = _FirstOccurrenceTracker()
    previous_route = None
    for block in iter_blocks(batches, "hashes"):
        data, offsets = flatten_bytes(block["hashes"])
        hashes = data.copy().view(np.uint64)
        counts = np.diff(offsets) // 8
        row_idx = counts_to_parent_indices(counts)
        routes = block["route"].to_numpy()
        doc_ids = block["doc_id"].to_numpy()[row_idx]
        first_doc_ids = tracker.first_documents(hashes, doc_ids)
        in_last_route = routes[row_idx] == routes[-1]
        tracker.keep(
            hashes[in_last_route],
            first_doc_ids[in_last_route],
            earlier_too=routes[-1] == previous_route,
        )
        previous_route = routes[-1]

        is_duplicate = first_doc_ids < doc_ids
        starts, lengths = runs(row_idx, is_duplicate)
        starts, lengths = starts[is_duplicate[starts]], lengths[is_duplicate[starts]]
        span_starts = starts - offsets[row_idx[starts]] // 8
        yield build_span_batch(
            block, row_idx[starts], span_starts, span_starts + lengths + window - 1
        )
        local_duplicate_idx = np.flatnonzero(counts == 0)
        yield build_span_batch(
            block,
            local_duplicate_idx,
            0,
            block["windows"].to_numpy()[local_duplicate_idx] + window - 1,
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span from its text, together with the whitespace up to the next word."""
    for block in iter_blocks(batches):
        words, spans = TokenizedTexts.split(block["text"]), merge_spans(block["spans"])
        offsets = spans.offsets.to_numpy()
        row_idx = counts_to_parent_indices(np.diff(offsets))
        span_starts, span_ends = (
            words.offsets[row_idx] + bound.to_numpy()
            for bound in spans.values.flatten()
        )
        at_text_end = span_ends == words.offsets[row_idx + 1]
        byte_ends = np.where(
            at_text_end,
            words.ends[span_ends - 1],
            words.starts[span_ends - at_text_end],
        )
        text_starts = words.origins[row_idx]
        cleaned_texts = remove_byte_ranges(
            block["text"],
            row_idx,
            words.starts[span_starts] - text_starts,
            byte_ends - text_starts,
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": cleaned_texts.view(pa.string()),
                "n_words": words.counts,
                "n_removed": segment_sums(span_ends - span_starts, offsets),
                "spans": spans,
            }
        )
