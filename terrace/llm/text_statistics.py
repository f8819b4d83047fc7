"""Document-level statistics for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from terrace.llm.arrays import (
    RollingHash,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    segment_sums,
)
from terrace.llm.words import TokenizedTexts, flatten_bytes, is_between, is_space

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "non_ascii",
    "white_space",
    "stops_and_commas",
    "symbols",
    "short_words",
    "long_words",
    "words_led_by_symbols",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "commonest_pair",
    "repeated_phrases",
    "repeated_lines",
    "unfinished_lines",
)
SHORT_WORD, LONG_WORD, PHRASE_WORDS = 3, 20, 5
SENTENCE_ENDS = b".!?\"'"


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `STATISTIC_NAMES` order. Non-log values are ratios in [0, 1]."""
    words = TokenizedTexts.split(texts)
    rolling_hash = RollingHash(words.hashes())
    stats = (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(words, rolling_hash)
        | _compute_line_statistics(words, rolling_hash)
    )
    return np.column_stack([stats[name] for name in STATISTIC_NAMES])


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    class_masks = {
        "lower_case": is_between(data, "a", "z"),
        "upper_case": is_between(data, "A", "Z"),
        "digits": is_between(data, "0", "9"),
        "non_ascii": data >= 0x80,
        "white_space": is_space(data),
        "stops_and_commas": (data == ord(".")) | (data == ord(",")),
    }
    ratios = {name: _segment_means(mask, offsets) for name, mask in class_masks.items()}
    return ratios | {"symbols": (np.diff(offsets) > 0) - sum(ratios.values())}


def _compute_word_statistics(
    words: TokenizedTexts, rolling_hash: RollingHash
) -> dict[str, np.ndarray]:
    def compute_ngram_repetition(n: int) -> tuple[np.ndarray, np.ndarray]:
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        return _compute_repetition_ratios(
            rolling_hash.windows(n)[concat_ranges(words.offsets[:-1], ngram_counts)],
            ngram_counts,
        )

    lengths = words.ends - words.starts
    first_bytes = words.data[words.starts]
    starts_with_alnum = (
        is_between(first_bytes | 32, "a", "z")
        | is_between(first_bytes, "0", "9")
        | (first_bytes >= 0x80)
    )
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(_segment_means(lengths, words.offsets)),
        "short_words": _segment_means(lengths <= SHORT_WORD, words.offsets),
        "long_words": _segment_means(lengths >= LONG_WORD, words.offsets),
        "words_led_by_symbols": _segment_means(~starts_with_alnum, words.offsets),
        **dict(zip(("repeated_words", "commonest_word"), compute_ngram_repetition(1))),
        **dict(zip(("repeated_pairs", "commonest_pair"), compute_ngram_repetition(2))),
        "repeated_phrases": compute_ngram_repetition(PHRASE_WORDS)[0],
    }


def _compute_line_statistics(
    words: TokenizedTexts, rolling_hash: RollingHash
) -> dict[str, np.ndarray]:
    """Compute line statistics for each text, ignoring blank lines."""
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    bounds = np.union1d(line_starts, words.offsets)
    offsets = np.searchsorted(bounds, words.offsets)
    line_counts = np.diff(offsets)
    last_bytes = words.data[words.ends[bounds[1:] - 1] - 1]
    return {
        "log_line_length": np.log1p(words.counts / np.maximum(line_counts, 1)),
        "repeated_lines": _compute_repetition_ratios(
            rolling_hash.between(bounds[:-1], bounds[1:]), line_counts
        )[0],
        "unfinished_lines": _segment_means(
            ~np.isin(last_bytes, list(SENTENCE_ENDS)), offsets
        ),
    }


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio over all hashes and for its most frequent hash.

    First occurrences do not count as duplicates.
    """
    keys = np.sort(
        counts_to_parent_indices(counts) << 44 | (hashes >> 20).view(np.int64)
    )
    starts, lengths = runs(keys)
    text_indices = keys[starts[lengths > 1]] >> 44
    repeats = lengths[lengths > 1] - 1
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    total = np.maximum(counts, 1)
    return np.bincount(text_indices, repeats, len(counts)) / total, max_repeats / total


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets, np.int32) / np.maximum(np.diff(offsets), 1)
