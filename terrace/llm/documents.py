"""Shared conventions and helpers for document tables (`doc_id`, `text`).

Lower ids are treated as earlier. A document is keyed by its id and a hash of its text, so rows that
match on both are the same document, while different texts that share an id remain distinct.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from terrace.llm.arrays import counts_to_parent_indices

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
SPAN_SCHEMA = "doc_id long, text_hash int, start int, end int"


def text_hash() -> Column:
    return F.hash("text").alias("text_hash")


def select_keyed_documents(documents: DataFrame) -> DataFrame:
    """Select the key columns and text of rows with a non-null id."""
    return _texts(documents.filter(col("doc_id").isNotNull()))


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text` and `spans` array, which is null if it has no spans."""
    spans_by_document = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    null_id_documents = _texts(documents.filter(col("doc_id").isNull()))
    joined = select_keyed_documents(documents).join(
        spans_by_document, DOCUMENT_KEY_COLUMNS, "left"
    )
    return joined.unionByName(null_id_documents, allowMissingColumns=True).drop(
        "text_hash"
    )


def merge_spans(spans: pa.ListArray) -> pa.ListArray:
    """Sort each list of half-open spans and merge overlapping or adjacent spans."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    row_prefix = counts_to_parent_indices(counts) << 32
    starts, ends = (
        np.sort(row_prefix + bound.to_numpy()) for bound in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_new_span], ends[np.roll(is_new_span, -1)]
    offsets = np.searchsorted(starts >> 32, np.arange(len(spans) + 1)).astype(np.int32)
    bounds = [bound.astype(np.int32) for bound in (starts, ends)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def build_span_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a `SPAN_SCHEMA` batch for the given rows, offsetting each span by its row's `start`."""
    base_offsets = batch["start"].to_numpy()[row_indices]
    bounds = {
        "start": (base_offsets + starts).astype(np.int32),
        "end": (base_offsets + ends).astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS} | bounds
    )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text_hash(), "text")
