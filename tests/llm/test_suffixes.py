from collections import defaultdict
from hashlib import sha256

import pytest

from terrace.llm import from_exports
from terrace.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, sample_dir


def brute_force(rows, length, keep_first):
    occurrences_by_ngram = defaultdict(list)
    removal_masks = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        data = text.encode()
        removal_masks[doc_id, text] = mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            occurrences_by_ngram[data[start : start + length]].append((mask, start))
    for occurrences in occurrences_by_ngram.values():
        for mask, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            mask[start : start + length] = b"\1" * length
    for doc_id, text in rows:
        data = (text or "").encode()
        mask = removal_masks.get((doc_id, text), bytes(len(data)))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        span_count = (b"\0" + mask).count(b"\0\1")
        yield doc_id, len(data), len(data) - len(retained_bytes), span_count, (
            None if text is None else retained_bytes
        )


def assert_matches_brute_force(spark, rows, length, keep_first, **options):
    result = remove_repeated_bytes(
        documents(spark, rows), length, keep_first, **options
    )
    actual = result.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    assert_rows(actual, brute_force(rows, length, keep_first))


@pytest.mark.parametrize(
    ("length", "keep_first"), [(2, True), (14, True), (14, False), (40, False)]
)
def test_edge_cases_and_random_duplicates_match_brute_force(spark, length, keep_first):
    passage = generate_text(1, 30, "éàxyz")
    repeated_text = generate_text(2, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, "ab") for seed in range(30)),
    ]
    texts += [
        passage,
        passage[:25],
        passage[25:],
        f"{repeated_text}{repeated_text}",
        "q" * 41,
        "rst" * 90,
        passage,
    ]
    rows = [
        *enumerate(texts, -5),
        (None, passage),
        *[(900, generate_text(3, 50) + passage)] * 3,
    ]
    assert_matches_brute_force(spark, rows, length, keep_first)


@pytest.mark.parametrize(
    ("keep_first", "limit"), [(True, 10_000), (False, 10_000), (True, 20)]
)
def test_frequent_passage_matches_brute_force(spark, as_if_large, keep_first, limit):
    passage = generate_text(1, 12) + "-" * 200
    texts = [
        f"{generate_text(seed, 9, 'ab')}{passage}{generate_text(-seed, 9, 'ab')}"
        for seed in range(900)
    ]
    rows = list(enumerate(texts + texts[:1] * 300))
    assert_matches_brute_force(spark, rows, 100, keep_first, segments_per_anchor=limit)


def test_long_texts_with_duplicate_rows_match_brute_force(spark):
    long_text = generate_text(2, 25_000)
    unrelated_text = generate_text(4, 20_000)
    rows = [
        *enumerate([long_text, replace_random_words(long_text, 60, 3), "z" * 600_000]),
        (7, unrelated_text),
        (7, unrelated_text),
        (7, unrelated_text),
    ]
    assert_matches_brute_force(spark, rows, 400, True)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark):
    expected = brute_force(
        read_sample_rows("documents", "doc_id", "text"), 400, keep_first=False
    )
    expected_with_digests = [
        (*row, sha256(retained_bytes or b"").hexdigest())
        for *row, retained_bytes in expected
    ]
    assert_rows(
        from_exports.repeated_bytes(spark, sample_dir("sf0.001")), expected_with_digests
    )
