import pytest

from terrace.llm import from_exports
from terrace.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    run_reference_sql,
    split_words,
)
from tests.support import assert_rows, rows_of, sample_dir


def brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, " ".join(retained_words), len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, window):
    result = rows_of(remove_repeated_passages(documents(spark, rows), window))
    actual = [
        (row[0], " ".join(split_words(row[1])), *row[2:4]) for row in result.elements()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@pytest.mark.parametrize("window", [1, 3, 12])
def test_edge_cases_and_random_duplicates_match_brute_force(spark, window):
    passage = generate_text(1, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, "a") for seed in range(40)),
    ]
    texts += [
        passage,
        f"{passage} {passage}",
        passage.replace(" ", "\n\t"),
        passage.upper(),
    ]
    rows = [*enumerate(texts, -5), (None, passage), (900, passage), (900, passage)]
    assert_matches_brute_force(
        spark, [*rows, (900, f"{generate_text(2, 9)} {passage}")], window
    )


def test_frequent_passage_and_long_texts_match_brute_force(spark, as_if_large):
    passage = generate_text(1, 45)
    long_text = generate_text(2, 150_000)
    texts = [
        f"{generate_text(seed, 4, 'a')} {passage} {generate_text(-seed, 4, 'a')}"
        for seed in range(900)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 500, 3),
        "x " * 80_000,
        "x " * 70_000,
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ty\n\na  b c  z \n"), (3, None)]
    result = remove_repeated_passages(documents(spark, rows), 3).select("text", "spans")
    assert_rows(result, [("a b c", ()), (" x\ty\n\nz \n", ((2, 5),)), (None, ())])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_data_matches_reference_sql(spark):
    query = from_exports.repeated_passages
    assert_rows(query(spark, sample_dir("sf0.001")), run_reference_sql(query))
