import re
from itertools import product

import pytest

from terrace.llm import from_exports
from terrace.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, sample_dir

BENCHMARK_ITEMS = [generate_text(-seed, 15 + seed % 40) for seed in range(1, 151)]


def benchmark(spark, rows, extra_fields=""):
    return with_conflicting_columns(
        make_df(spark, list(rows), f"item_id long, text string{extra_fields}")
    )


def hidden(text, seed):
    return f"{generate_text(seed, 60 + seed % 33)} {text} {generate_text(seed + 10_000, seed % 50)}"


def paraphrase(text, variant):
    words = text.split()
    return (
        text,
        text.upper().replace(" ", ",\n"),
        replace_random_words(text, len(words) // 6, variant),
        " ".join(
            f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[len(words) // 2 :] + words[: len(words) // 2]),
    )[variant % 5]


@pytest.mark.parametrize("block_bytes", [1 << 19, 15_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    contaminated = [
        hidden(paraphrase(item, n), n + 1000) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    short_quotes = [
        hidden(" ".join(item.split()[:4]), n + 2000)
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    corpus = documents(
        spark, enumerate([*contaminated, *short_quotes, *EDGE_CASE_TEXTS])
    )
    items = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            *enumerate(EDGE_CASE_TEXTS, 500),
        ],
    )
    leaks = find_leaks(corpus, items, block_bytes=block_bytes)
    assert_rows(
        leaks.select("doc_id", "item_id"), [(n, n) for n in range(len(BENCHMARK_ITEMS))]
    )


def test_reordered_question_is_flagged_only_with_its_answer(spark):
    words = BENCHMARK_ITEMS[20].split()
    question = " ".join(words[24:] + words[12:24] + words[:12])
    rows = [(1, hidden(f"{question} forty two", 1001)), (2, hidden(question, 1002))]
    items = benchmark(spark, [(7, BENCHMARK_ITEMS[20], "Forty-two")], ", answer string")
    leaks = find_leaks(documents(spark, rows), items)
    assert_rows(leaks.select("doc_id", "item_id", "answer_found"), [(1, 7, True)])


def test_detects_long_quotation_from_item(spark):
    words = BENCHMARK_ITEMS[38].split()
    rows = [
        (count, hidden(" ".join(words[10 : 10 + count]), 1000 + count))
        for count in (8, 22)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, [(7, BENCHMARK_ITEMS[38])])
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(22, 7)])


def test_flags_13_gram_overlap_at_any_offset_but_not_12_gram(spark):
    items = [*BENCHMARK_ITEMS, generate_text(-998, 64), generate_text(-999, 150)]
    rows = []
    expected = []
    for item_id in (150, 151):
        words = items[item_id].split()
        for start, count in product(range(len(words) - 12), (12, 13)):
            doc_id = len(rows)
            quotation = " ".join(words[start : start + count])
            rows.append((doc_id, hidden(f"quote {quotation} unquote", doc_id + 1000)))
            rows.append((doc_id + 1, quotation))
            expected += (
                [(doc_id, item_id), (doc_id + 1, item_id)] if count == 13 else []
            )
    leaks = find_leaks(documents(spark, rows), benchmark(spark, enumerate(items)))
    assert_rows(leaks.select("doc_id", "item_id"), expected)


def test_shared_ngram_matches_all_items_and_never_spans_documents(spark):
    words = generate_text(-997, 13).split()
    items = [(n, f"{generate_text(-990 - n, 45)} {' '.join(words)}") for n in range(3)]
    rows = [(1, " ".join(words[:6])), (2, " ".join(words[6:])), (3, " ".join(words))]
    corpus = make_df(spark, rows, "doc_id long, text string").coalesce(1)
    leaks = find_leaks(corpus, benchmark(spark, items))
    assert_rows(leaks.select("doc_id", "item_id"), [(3, n) for n in range(3)])


def test_detects_every_occurrence_of_frequent_item(spark):
    rows = [
        (n, hidden(BENCHMARK_ITEMS[39] if n % 2 else "", n + 1000)) for n in range(3000)
    ]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(BENCHMARK_ITEMS))
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(n, 39) for n in range(1, 3000, 2)])


def test_handles_long_texts_long_items_null_ids_and_duplicate_rows(spark):
    long_item = generate_text(-999, 400)
    contaminated = [
        (1, f"{generate_text(1001, 150_000)} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[0]),
        (2, long_item[500:1400]),
    ]
    clean = [
        (2, generate_text(1002, 90)),
        (None, generate_text(1003, 90)),
        (3, None),
        (3, None),
    ]
    corpus = documents(spark, contaminated * 2 + clean)
    leaks = find_leaks(
        corpus, benchmark(spark, [(None, BENCHMARK_ITEMS[0]), (1, long_item)])
    )
    report = build_contamination_report(corpus, leaks).select(
        "doc_id", "contaminated", "n_items"
    )
    expected = [(n, True, 1) for n, _ in contaminated * 2] + [
        (n, False, 0) for n, _ in clean
    ]
    assert_rows(report, expected)
    decontaminated = drop_contaminated(corpus, leaks)
    assert decontaminated.columns == corpus.columns
    assert_rows(decontaminated.select("doc_id", "text"), clean)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, BENCHMARK_ITEMS[0])]), ([(1, BENCHMARK_ITEMS[0])], [])],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    assert find_leaks(documents(spark, rows), benchmark(spark, items)).isEmpty()


def test_sample_report_matches_brute_force_search(spark):
    def read_normalized_texts(table, id_column):
        for row_id, text in read_sample_rows(table, id_column, "text", scale="sf0.01"):
            yield row_id, " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [text for _, text in read_normalized_texts("benchmark", "item_id")]
    texts = read_normalized_texts("documents", "doc_id")
    expected = [(n, any(item in text for item in items)) for n, text in texts]
    report = from_exports.contaminated_documents(spark, sample_dir("sf0.01"))
    assert_rows(report.select("doc_id", "contaminated"), expected)
