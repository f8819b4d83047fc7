"""Exact substring deduplication using partitioned suffix arrays.

A global suffix array would be many times the size of the corpus, and most of its ordering is not
needed. Instead, suffixes are partitioned by their anchor (minimizer): the minimum hash of the byte
n-grams in their first `min_length` bytes. Suffixes that share this prefix have the same anchor, as
do most adjacent suffixes, which are grouped into one segment of text.

1. Shuffle only segment positions, and drop anchors that occur once, since they cannot match.
2. Deduplicate identical segments before shuffling any text, regardless of the number of copies.
3. Sort the suffixes of the remaining segments per anchor, and use their longest previous factors
   to identify later occurrences and their sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from terrace.llm.arrays import (
    ROLLING_HASH_BASE,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    slice_by_size,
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
from terrace.llm.suffix_arrays import longest_previous_factors
from terrace.llm.words import iter_blocks, flatten_bytes, remove_byte_ranges
from terrace.session import cut_lineage

SUFFIXES_PER_SCAN = 1 << 15
SUFFIXES_PER_SORT = 1 << 14
POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]
CONTENT_KEY_COLUMNS = ["anchor", "digest", "suffixes"]
# `recurs` flags a segment whose anchor occurs again nearby, so it may contain a self-match.
SEGMENT_SCHEMA = "anchor long, digest long, suffixes int, recurs boolean, doc_id long, text_hash int, start int"
RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "spans array<struct<start: int, end: int>>"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    segments_per_anchor: int = 1 << 14,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes, ordered by `doc_id`. Matches are computed on the original
    input. They may overlap or occur within one document, but never cross a document boundary. If
    `keep_first` is false, the first occurrence is removed too. Returns, for every row, `doc_id`,
    the `kept` bytes (removal may split a character), `n_bytes`, `n_removed` and the maximal removed
    `spans` as half-open byte ranges.

    A null text has zero bytes and stays null. A row with a null id matches nothing and is returned
    unchanged. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored. `segments_per_anchor` bounds task memory and does not affect the result.
    """
    texts = select_keyed_documents(documents)
    segments = _filter_shared_anchors(
        texts.mapInArrow(partial(_extract_segments, length=min_length), SEGMENT_SCHEMA)
    )
    distinct_segments = _deduplicate_segments(segments)
    anchor_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = anchor_counts.filter(col("count") > segments_per_anchor).select(
        "anchor"
    )
    if skewed_anchors.count():
        skewed_anchors = cut_lineage(skewed_anchors)
        split_segments = _split_skewed_segments(
            segments.join(skewed_anchors, "anchor", "semi"), texts, min_length
        )
        segments = segments.join(skewed_anchors, "anchor", "anti").unionByName(
            _filter_shared_anchors(split_segments)
        )
        distinct_segments = _deduplicate_segments(segments)

    matches = (
        _with_segment_bytes(
            distinct_segments.select(*CONTENT_KEY_COLUMNS, "recurs", "first.*"),
            texts,
            min_length,
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor", *POSITION_COLUMNS)
        .mapInArrow(
            partial(_find_duplicate_spans, length=min_length, keep_first=keep_first),
            SPAN_SCHEMA,
        )
    )
    duplicate_keys = distinct_segments.filter(col("first") != col("last")).select(
        *CONTENT_KEY_COLUMNS, "first"
    )
    duplicates = segments.join(duplicate_keys, CONTENT_KEY_COLUMNS)
    if keep_first:
        duplicates = duplicates.filter(struct(*POSITION_COLUMNS) != col("first"))
    end = (col("start") + col("suffixes") + min_length - 1).alias("end")
    return with_spans(
        documents, matches.union(duplicates.select(*POSITION_COLUMNS, end))
    ).mapInArrow(_remove_spans, RESULT_SCHEMA)


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    Both sides of the join are materialized first so that Spark can split skewed partitions.
    """
    segments = cut_lineage(segments)
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("uses")
    )
    shared_anchors = cut_lineage(anchor_counts.filter("uses > 1").select("anchor"))
    return cut_lineage(segments.join(shared_anchors, "anchor", "semi"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    position = struct(*POSITION_COLUMNS)
    position_aggs = F.min(position).alias("first"), F.max(position).alias("last")
    return cut_lineage(
        segments.groupBy(*CONTENT_KEY_COLUMNS).agg(
            *position_aggs, F.max("recurs").alias("recurs")
        )
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    segment_list = collect_list(struct("anchor", "suffixes", "recurs", "start")).alias(
        "wanted"
    )
    segment_bytes = substring("bytes", col("start") + 1, col("suffixes") + length - 1)
    return (
        texts.join(
            segments.groupBy(*DOCUMENT_KEY_COLUMNS).agg(segment_list),
            DOCUMENT_KEY_COLUMNS,
        )
        .select(
            *DOCUMENT_KEY_COLUMNS, "wanted", col("text").cast("binary").alias("bytes")
        )
        .select(*DOCUMENT_KEY_COLUMNS, "bytes", inline(array_distinct("wanted")))
        .withColumn("bytes", segment_bytes)
    )


def _split_skewed_segments(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Reduce skew by emitting one segment per suffix, keyed by a hash of its `length`-byte prefix."""
    suffix_offsets = explode(sequence(lit(0), col("suffixes") - 1))
    prefix = substring("bytes", col("skip") + 1, length)
    return (
        _with_segment_bytes(segments, texts, length)
        .withColumn("skip", suffix_offsets)
        .select(
            xxhash64(prefix).alias("anchor"),
            xxhash64(lit(1), prefix).alias("digest"),
            lit(1).alias("suffixes"),
            lit(False).alias("recurs"),
            *DOCUMENT_KEY_COLUMNS,
            (col("start") + col("skip")).alias("start"),
        )
    )


def _hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes by repeatedly doubling the window size."""
    window_size = 8 if length >= 8 else 1
    hashes = (
        sliding_uint64_view(data) if window_size == 8 else data.astype(np.uint64)
    ) * np.uint64(ROLLING_HASH_BASE)
    hashes ^= hashes >> 32
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = (
            hashes[:-step] * np.uint64(pow(ROLLING_HASH_BASE, window_size + 1, 1 << 64))
            + hashes[step:]
        )
        window_size += step
    return hashes


def _extract_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        data, offsets = flatten_bytes(block["text"])
        chunk_results = [
            _scan_chunk(data, offsets, chunk, length)
            for chunk in _iter_scan_chunks(offsets, length)
        ]
        if not chunk_results:
            continue
        starts, counts, anchors, recurs = map(np.concatenate, zip(*chunk_results))
        row_indices, view = np.searchsorted(offsets, starts, "right") - 1, memoryview(
            data
        )
        bounds = zip(starts.tolist(), (starts + counts + length - 1).tolist())
        digests = b"".join(
            [xxhash.xxh3_64_digest(view[start:end]) for start, end in bounds]
        )
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "digest": np.frombuffer(digests, np.int64),
                "suffixes": counts.astype(np.int32),
                "recurs": recurs,
                **{
                    name: block[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "start": (starts - offsets[row_indices]).astype(np.int32),
            }
        )


def _iter_scan_chunks(offsets: np.ndarray, length: int) -> Iterator[slice]:
    """Yield overlapping, cache-sized chunks of a block. Equal texts split at the same offsets."""
    split_counts = -(-np.diff(offsets) // SUFFIXES_PER_SCAN)
    bounds = (
        np.repeat(offsets[:-1], split_counts)
        + concat_ranges(0, split_counts) * SUFFIXES_PER_SCAN
    )
    bounds = np.append(bounds, offsets[-1])
    for group in slice_by_size(np.diff(bounds), SUFFIXES_PER_SCAN):
        if bounds[group.start] + length <= offsets[-1]:
            yield slice(bounds[group.start], bounds[group.stop] + length - 1)


def _scan_chunk(
    data: np.ndarray, offsets: np.ndarray, chunk: slice, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, suffix count, anchor and `recurs` flag of each segment in a chunk."""
    chunk_start = chunk.start
    ngram_size = max(length // 3, 1)
    window_size = length - ngram_size + 1
    hashes = _hash_byte_windows(data[chunk], ngram_size)
    anchors = sliding_extreme(np.minimum, hashes, window_size)
    minimizers = np.sort(
        hashes[
            hashes
            == sliding_extreme(
                np.maximum, np.pad(anchors, window_size - 1), window_size
            )
        ]
    )

    bounds = np.append(offsets, offsets - length + 1) - chunk_start
    bounds = np.union1d(runs(anchors)[0], bounds.clip(0, len(anchors)))
    split_counts = -(-np.diff(bounds) // length)
    starts = (
        np.repeat(bounds[:-1], split_counts) + concat_ranges(0, split_counts) * length
    )
    counts = np.diff(starts, append=len(anchors))
    anchors = anchors[starts]
    starts += chunk_start
    in_bounds = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    recurs = np.isin(anchors, minimizers[1:][minimizers[1:] == minimizers[:-1]])
    return starts[in_bounds], counts[in_bounds], anchors[in_bounds], recurs[in_bounds]


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove, given distinct segments sorted by anchor and position."""
    for segments in _rebatch_by_anchor(batches):
        data, offsets = flatten_bytes(segments["bytes"])
        counts = segments["suffixes"].to_numpy()
        is_repeated = _mark_repeated_suffixes(
            data, concat_ranges(offsets[:-1], counts), length, keep_first
        )
        row_indices = counts_to_parent_indices(counts)
        starts, run_lengths = runs(row_indices, is_repeated)
        starts, run_lengths = (
            starts[is_repeated[starts]],
            run_lengths[is_repeated[starts]],
        )
        span_starts = starts - counts_to_offsets(counts)[row_indices[starts]]
        yield build_span_batch(
            segments,
            row_indices[starts],
            span_starts,
            span_starts + run_lengths + length - 1,
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches, keeping each anchor's rows together."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = runs(batch["anchor"].to_numpy())[0][-1]
        yield from _filter_candidate_segments(batch[:last_group_start])
        pending = [batch[last_group_start:]]
    for batch in pending:
        yield from _filter_candidate_segments(batch)


def _filter_candidate_segments(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Drop duplicates caused by repeated input rows, and segments with no possible match."""
    segments = segments.take(
        runs(*(segments[name].to_numpy() for name in POSITION_COLUMNS))[0]
    )
    _, group_sizes = runs(segments["anchor"].to_numpy())
    recurs = segments["recurs"].to_numpy(zero_copy_only=False)
    segments = segments.filter(np.repeat(group_sizes > 1, group_sizes) | recurs)
    bounds = np.append(runs(segments["anchor"].to_numpy())[0], len(segments))
    suffix_counts = segment_sums(segments["suffixes"].to_numpy(), bounds)
    for anchor_slice in slice_by_size(suffix_counts, SUFFIXES_PER_SORT // 2):
        yield segments[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]


def _mark_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool
) -> np.ndarray:
    """Flag the suffixes whose longest previous factor is at least `length`.

    If `keep_first` is false, their sources are flagged too. Large anchor groups are partitioned,
    and each partition is sorted in chunks, together with the first occurrences found so far.
    """
    is_repeated = np.zeros(len(starts), bool)
    for partition in _partition_suffixes(data, starts, length):
        first_occurrences = partition[:0]
        for offset in range(0, len(partition), 2 * SUFFIXES_PER_SORT):
            candidates = np.append(
                first_occurrences, partition[offset : offset + 2 * SUFFIXES_PER_SORT]
            )
            factors, sources = longest_previous_factors(
                data, starts[candidates], length
            )
            has_earlier_match = factors >= length
            is_repeated[candidates[has_earlier_match]] = True
            if not keep_first:
                is_repeated[candidates[sources[has_earlier_match]]] = True
            first_occurrences = candidates[~has_earlier_match]
    return is_repeated


def _partition_suffixes(
    data: np.ndarray, starts: np.ndarray, length: int
) -> list[np.ndarray]:
    """Hash-partition suffixes by their `length`-byte prefix into groups small enough to sort."""
    num_partitions = -(-len(starts) // SUFFIXES_PER_SORT)
    partition_ids = np.zeros(len(starts), np.uint16)
    for offset in range(0, len(starts) if num_partitions > 1 else 0, SUFFIXES_PER_SORT):
        chunk_starts = starts[offset : offset + SUFFIXES_PER_SORT]
        hashes = _hash_byte_windows(
            data[chunk_starts[0] : chunk_starts[-1] + length], length
        )
        partition_ids[offset : offset + len(chunk_starts)] = (
            mix64(hashes[chunk_starts - chunk_starts[0]]) % num_partitions
        )
    return np.split(
        np.argsort(partition_ids, kind="stable"),
        np.cumsum(np.bincount(partition_ids))[:-1],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        spans = merge_spans(block["spans"])
        offsets = spans.offsets.to_numpy()
        starts, ends = (field.to_numpy() for field in spans.values.flatten())
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "kept": remove_byte_ranges(
                    block["text"],
                    counts_to_parent_indices(np.diff(offsets)),
                    starts,
                    ends,
                ),
                "n_bytes": np.diff(flatten_bytes(block["text"])[1]),
                "n_removed": segment_sums(ends - starts, offsets),
                "spans": spans,
            }
        )
