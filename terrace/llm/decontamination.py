"""Detect verbatim or paraphrased benchmark items in a corpus.

Latent semantic retrieval generates candidate passages. Each candidate is verified against its item
by word-level longest common subsequence (LCS) and by searching for the item's answer. Retrieval can
miss short exact matches, so every word n-gram is also looked up in an index of the items' n-grams.
All steps run in the task that reads the document, so no text is shuffled, regardless of how many
documents contain the same item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from terrace.llm.arrays import RollingHash, counts_to_parent_indices, concat_ranges
from terrace.llm.documents import DOCUMENT_KEY_COLUMNS, text_hash
from terrace.llm.latent import (
    PASSAGE_WORDS,
    TERM_BITS,
    LatentIndex,
    Passages,
    fit_index,
    compute_idf,
)
from terrace.llm.words import TokenizedTexts, iter_blocks
from terrace.operators.joins import Key, broadcast_if_small, key_join
from terrace.session import cut_lineage

DOCUMENT_KEY = Key.of(*DOCUMENT_KEY_COLUMNS, null_safe=True)
MAX_ITEM_BYTES = 1 << 24
MIN_ITEM_WORDS = 5
MAX_PROBE_WORDS = 2 * PASSAGE_WORDS
# If an item has no answer, fall back to its last 20% of words (at least three).
ENDING_SHARE, MIN_ENDING_WORDS = 0.2, 3
LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "cosine": pa.float64(),
        "answer_found": pa.bool_(),
        "first_word": pa.int32(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a passage as a leak.

    A passage is an exact match if it shares `quoted_words` consecutive words with the item,
    regardless of cosine similarity. Otherwise it must reach `min_cosine`, and its context must
    contain `min_coverage` of the item's words, weighted by IDF. It is then a copy if `copy_overlap`
    of the words appear in order. A paraphrase needs only `paraphrase_overlap`, provided coverage
    reaches `paraphrase_coverage` and `answer_overlap` of the answer's words appear in order.
    """

    min_cosine: float = 0.25
    quoted_words: int = 13
    min_coverage: float = 0.5
    copy_overlap: float = 0.65
    paraphrase_overlap: float = 0.3
    paraphrase_coverage: float = 0.7
    answer_overlap: float = 0.75


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: LeakThresholds = LeakThresholds(),
    rank: int = 128,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row per document and benchmark item (`item_id`, `text`) it contains.

    `overlap` is the fraction of the item's words in the longest common subsequence, and
    `first_word` is the word offset of the retrieved passage. Case and punctuation are ignored. Long
    items are split into chunks, and a match on any chunk is a leak. A string column `answer` is
    used if the benchmark has one. Every exact n-gram match is found, even across chunk boundaries.

    The benchmark is processed in blocks of about `block_bytes`, with a full corpus scan per block.
    Items that are null or under five words are insufficient evidence and are skipped. Null texts
    never match, null ids are passed through, and duplicate rows in either table count once.
    """
    valid_text = make_valid_utf8("text").alias("text")
    texts = documents.select(col("doc_id").cast("long"), text_hash(), valid_text)
    idf_stats = compute_idf(texts.select("text"))
    leaks = documents.sparkSession.createDataFrame(LEAK_SCHEMA.empty_table())
    for items in _iter_item_blocks(benchmark, block_bytes):
        if probes := list(_probes(items, idf_stats.idf, evidence.quoted_words)):
            queries = Passages.whole([probe.words for probe in probes])
            index = fit_index(texts.select("text"), idf_stats, queries, rank)
            search = partial(
                _find_partition_leaks, index=index, probes=probes, evidence=evidence
            )
            block_leaks = texts.mapInArrow(search, from_arrow_schema(LEAK_SCHEMA))
            leaks = leaks.union(
                cut_lineage(
                    block_leaks.dropDuplicates([*DOCUMENT_KEY_COLUMNS, "item_id"])
                )
            )
    return leaks


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `contaminated` flag, matched item count and highest-overlap leak."""
    best_leak = F.max(struct("overlap", "cosine", "answer_found", "item_id")).alias(
        "best"
    )
    summary = leaks.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        count("*").alias("n_items"), best_leak
    )
    return key_join(
        documents.select("doc_id", text_hash()), summary, DOCUMENT_KEY
    ).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.*",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that have a leak and return the remaining rows unchanged."""
    keyed_documents = documents.select("doc_id", text_hash(), struct("*").alias("row"))
    contaminated_keys = broadcast_if_small(leaks.select(*DOCUMENT_KEY_COLUMNS))
    return key_join(keyed_documents, contaminated_keys, DOCUMENT_KEY, "anti").select(
        "row.*"
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := dp_row & match_masks.get(word, 0):
            dp_row = ((dp_row + matched) | (dp_row - matched)) & full_mask
    return len(left) - dp_row.bit_count()


@dataclass(frozen=True)
class _Probe:
    """A benchmark item, or a chunk of a long one, with normalised IDF weights in `shares`.

    `quotations` holds the hashes of the item's word n-grams that start in the chunk.
    """

    item_id: int | None
    words: list[int]
    shares: dict[int, float]
    answer: list[int]
    quotations: list[int]

    def judge(
        self, context: list[int], has_ngram_match: bool, evidence: LeakThresholds
    ) -> dict | None:
        coverage = sum(self.shares[word] for word in self.shares.keys() & context)
        if coverage < evidence.min_coverage and not has_ngram_match:
            return None
        overlap = lcs_length(self.words, context) / len(self.words)
        answer_overlap = lcs_length(self.answer, context) / len(self.answer)
        answer_found = answer_overlap >= evidence.answer_overlap
        is_similar = (
            overlap >= evidence.paraphrase_overlap
            and coverage >= evidence.paraphrase_coverage
        )
        if (
            has_ngram_match
            or overlap >= evidence.copy_overlap
            or (is_similar and answer_found)
        ):
            return {
                "item_id": self.item_id,
                "overlap": overlap,
                "answer_found": answer_found,
            }
        return None


class _NgramIndex:
    """Index of the probes' n-grams of `width` words, sorted by hash."""

    def __init__(self, probes: list[_Probe], width: int) -> None:
        hashes = np.array(
            [ngram_hash for probe in probes for ngram_hash in probe.quotations],
            np.uint64,
        )
        order = np.argsort(hashes)
        probe_indices = counts_to_parent_indices(
            [len(probe.quotations) for probe in probes]
        )
        self._hashes = hashes[order]
        self._probes = probe_indices[order]
        self._width = width
        # Prefilter on the hash prefix so that most corpus n-grams skip the binary search.
        self._leads = np.zeros(1 << TERM_BITS, bool)
        self._leads[hashes >> (64 - TERM_BITS)] = True

    def search(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (passage, probe) indices where a probe n-gram starts in the passage."""
        hashes = RollingHash(passages.words).windows(self._width)
        starts = np.flatnonzero(self._leads[hashes >> (64 - TERM_BITS)])
        passage_indices = np.searchsorted(passages.firsts, starts, "right") - 1
        within_document = (
            starts + self._width <= passages.offsets[passages.rows[passage_indices] + 1]
        )
        lower_bounds = np.searchsorted(self._hashes, hashes[starts])
        counts = (
            np.searchsorted(self._hashes, hashes[starts], "right") - lower_bounds
        ) * within_document
        pairs = np.unique(
            np.repeat(passage_indices, counts) << 32
            | self._probes[concat_ranges(lower_bounds, counts)]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF


def _iter_item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    answer = col("answer") if ("answer", "string") in benchmark.dtypes else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8("text").alias("text"),
        make_valid_utf8(answer).alias("answer"),
    ).distinct()
    items = cut_lineage(items)
    size = octet_length(concat_ws(" ", "item_id", "text", "answer"))
    total_bytes, max_bytes = items.agg(
        zeroifnull(F.sum(size)), zeroifnull(F.max(size))
    ).first()
    if max_bytes > MAX_ITEM_BYTES:
        raise ValueError(
            f"a benchmark item of {max_bytes} bytes must be split into several"
        )
    n_blocks = -(-total_bytes // block_bytes)
    for block_idx in range(n_blocks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()


def _probes(items: pa.Table, idf: np.ndarray, ngram_size: int) -> Iterator[_Probe]:
    def hash_words(column: pa.ChunkedArray) -> list[list[int]]:
        words = TokenizedTexts.folded(column.combine_chunks())
        hashes = words.hashes().tolist()
        return [hashes[start:end] for start, end in pairwise(words.offsets)]

    items = items.sort_by([(name, "ascending") for name in items.column_names])
    columns = (
        items["item_id"].to_pylist(),
        hash_words(items["text"]),
        hash_words(items["answer"]),
    )
    for item_id, words, answer in zip(*columns):
        n_chunks = (
            -(-len(words) // MAX_PROBE_WORDS) if len(words) >= MIN_ITEM_WORDS else 0
        )
        ngram_hashes = (
            RollingHash(np.array(words, np.uint64)).windows(ngram_size).tolist()
        )
        for chunk_idx in range(n_chunks):
            chunk_slice = slice(
                chunk_idx * len(words) // n_chunks,
                (chunk_idx + 1) * len(words) // n_chunks,
            )
            chunk = words[chunk_slice]
            idf_by_word = {word: float(idf[word >> (64 - TERM_BITS)]) for word in chunk}
            total_idf = sum(idf_by_word.values())
            fallback_answer = chunk[
                -max(round(ENDING_SHARE * len(chunk)), MIN_ENDING_WORDS) :
            ]
            weights = {word: value / total_idf for word, value in idf_by_word.items()}
            yield _Probe(
                item_id,
                chunk,
                weights,
                answer or fallback_answer,
                ngram_hashes[chunk_slice],
            )


def _find_partition_leaks(
    batches: Iterator[pa.RecordBatch],
    index: LatentIndex,
    probes: list[_Probe],
    evidence: LeakThresholds,
) -> Iterator[pa.RecordBatch]:
    ngram_index = _NgramIndex(probes, evidence.quoted_words)
    for block in iter_blocks(batches):
        passages = Passages.cut(block["text"], stride=PASSAGE_WORDS // 2)
        hits = index.search(passages, evidence.min_cosine)
        semantic_matches = {
            (passage_idx, probe_idx): cosine for passage_idx, probe_idx, cosine in hits
        }
        passage_indices, probe_indices = ngram_index.search(passages)
        cosines = index.cosines(passages, passage_indices, probe_indices).tolist()
        ngram_matches = dict(
            zip(zip(passage_indices.tolist(), probe_indices.tolist()), cosines)
        )
        leaks = []
        for (passage_idx, probe_idx), cosine in (
            semantic_matches | ngram_matches
        ).items():
            probe, row = probes[probe_idx], passages.rows[passage_idx]
            words = passages.words[passages.offsets[row] : passages.offsets[row + 1]]
            start = int(passages.firsts[passage_idx] - passages.offsets[row])
            margin = len(probe.words) + len(probe.answer)
            context = words[max(start - margin, 0) : start + PASSAGE_WORDS + margin]
            if leak := probe.judge(
                context.tolist(), (passage_idx, probe_idx) in ngram_matches, evidence
            ):
                document_key = {
                    name: block[name][row].as_py() for name in DOCUMENT_KEY_COLUMNS
                }
                leaks.append(
                    document_key | leak | {"cosine": cosine, "first_word": start}
                )
        leaks.sort(key=itemgetter("overlap", "cosine"))
        best_leaks = {
            itemgetter(*DOCUMENT_KEY_COLUMNS, "item_id")(leak): leak for leak in leaks
        }
        yield pa.RecordBatch.from_pylist(list(best_leaks.values()), LEAK_SCHEMA)
