"""Deduplication of repeated line runs using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of `min_lines` lines is a fingerprint, so duplicate runs of
that length are guaranteed to share one. Positions are joined on their fingerprint, then expanded in
both directions to full windows. Each window is compared only with its first occurrence, not
pairwise, so even a line in a third of all documents has a cost linear in its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from terrace.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
)
from terrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    text_hash,
)
from terrace.llm.words import iter_blocks
from terrace.session import cut_lineage

# `hashes` and `numbers` are the line hashes and line numbers of the fingerprint's windows.
POSITION_SCHEMA = "fingerprint long, doc_id long, text_hash int, hashes array<long>, numbers array<int>"


def remove_repeated_lines(documents: DataFrame, min_lines: int = 3) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by line number, and are detected on the original
    input. Lines are split on LF and compared after trimming whitespace. Blank lines neither count
    towards a run nor interrupt it, and are removed only when they fall inside one.

    Returns every row with all its columns, the deduplicated `text`, and `n_lines` and `n_removed`,
    which overwrite existing columns of those names. A null text has no lines and stays null. Rows
    with a null id are left unchanged. Rows with the same id and text are treated as one document
    and all get the same result.
    """
    winnow = partial(_winnow, window=min_lines)
    positions = cut_lineage(
        select_keyed_documents(documents).mapInArrow(winnow, POSITION_SCHEMA)
    )
    fingerprint_counts = positions.groupBy("fingerprint").count()
    # Materialise both sides of these joins so Spark can split partitions skewed by a common line.
    shared = cut_lineage(fingerprint_counts.filter("count > 1").select("fingerprint"))
    windows = cut_lineage(
        _expand_to_line_windows(
            positions.join(shared, "fingerprint", "semi"), min_lines
        )
    )

    location = struct(*DOCUMENT_KEY_COLUMNS, "start")
    run_stats = windows.groupBy("run").agg(
        F.min(location).alias("first"), count("*").alias("copies")
    )
    first_occurrences = cut_lineage(run_stats.filter("copies > 1"))
    duplicates = windows.join(first_occurrences, "run").filter(location != col("first"))
    lines_to_remove = (
        duplicates.select(
            *DOCUMENT_KEY_COLUMNS, explode(sequence("start", "last")).alias("number")
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set("number").alias("removed"))
    )

    rows = documents.drop("n_lines", "n_removed")
    rows = rows.select("doc_id", text_hash(), struct("*").alias("row"))
    text = col("row.text")
    line_numbers = col("removed")
    cleaned_text = when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    return (
        rows.join(lines_to_remove, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            col("row").withField("text", cleaned_text).alias("row"),
            zeroifnull(array_size(F.split(text, "\n"))).cast("long").alias("n_lines"),
            zeroifnull(array_size(line_numbers)).cast("long").alias("n_removed"),
        )
        .select("row.*", "n_lines", "n_removed")
    )


def _winnow(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        split = pc.split_pattern(block["text"].fill_null(""), "\n")
        counts = split.value_lengths().to_numpy()
        lines = pc.ascii_trim_whitespace(split.flatten())
        non_blank = pc.binary_length(lines).to_numpy() > 0
        rows, line_numbers = counts_to_parent_indices(counts)[non_blank], concat_ranges(
            0, counts
        )[non_blank].astype(np.int32)
        line_bytes = lines.filter(non_blank).cast(pa.large_binary()).to_pylist()
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_64_digest, line_bytes)), np.int64
        )

        counts = np.bincount(rows, minlength=len(block))
        starts = concat_ranges(
            counts_to_offsets(counts)[:-1], np.maximum(counts - window + 1, 0)
        )
        minima = starts + hashes[starts[:, None] + np.arange(window)].argmin(axis=1)
        first_idx, n_windows = runs(minima)
        context_idx = concat_ranges(starts[first_idx], n_windows + window - 1)
        offsets = counts_to_offsets(n_windows + window - 1).astype(np.int32)
        yield pa.record_batch(
            {
                "fingerprint": hashes[minima[first_idx]],
                **{
                    name: block[name].take(rows[starts[first_idx]])
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "hashes": pa.ListArray.from_arrays(offsets, hashes[context_idx]),
                "numbers": pa.ListArray.from_arrays(offsets, line_numbers[context_idx]),
            }
        )


def _expand_to_line_windows(positions: DataFrame, length: int) -> DataFrame:
    """Explode each fingerprint into its surrounding windows (`run`) of `length` line hashes."""
    shifts = explode(sequence(lit(0), array_size("hashes") - length))
    shift = col("shift")
    line_numbers = col("numbers")
    return positions.withColumn("shift", shifts).select(
        F.slice("hashes", shift + 1, length).alias("run"),
        *DOCUMENT_KEY_COLUMNS,
        line_numbers[shift].alias("start"),
        line_numbers[shift + length - 1].alias("last"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda argument so it is split once, not once per retained line.
    return transform(array(F.split(text, "\n")), join_remaining_lines)[0]
