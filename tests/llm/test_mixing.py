from collections import Counter
from itertools import accumulate, cycle

import pytest

from terrace.llm import from_exports
from terrace.llm.mixing import compute_document_sizes, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, make_df, rows_of, sample_dir

SOURCE_FIELD = ", source string"


def compute_expected_targets(sizes):
    """Compute targets by iteratively capping over-limit sources and redistributing the remaining budget."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, remaining_budget, targets = (
        dict(zip(sources, cycle((3, 1, 2)))),
        1.5 * sum(sizes.values()),
        {},
    )
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * sizes[source],
                remaining_budget - 2 * sizes[source],
            )
            del weights[source]
    return targets


def assert_usage_matches_targets(usage, rows):
    sizes, selected_word_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    expected = [
        (doc_id, len(split_words(text)), sizes[source]) for doc_id, text, source in rows
    ]
    actual = usage.collect()
    targets = compute_expected_targets(sizes)
    assert Counter(
        (row.doc_id, row.size, row.source_size) for row in actual
    ) == Counter(expected)
    for row in actual:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        selected_word_counts[row.source] += row.taken
    assert all(
        abs(selected_word_counts[source] - targets[source]) <= 1024 for source in sizes
    )


@pytest.fixture(scope="module")
def rows():
    sources = cycle(["hot", "hot", "hot", "Zed", "é", None, "hot", "a"])
    texts = [
        *(generate_text(seed, 20 + seed % 90) for seed in range(800)),
        generate_text(0, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    generated_rows = [
        (doc_id, text, next(sources)) for doc_id, text in enumerate(texts)
    ]
    return [*generated_rows, (None, "no id", "a"), (5000, None, "silent")]


@pytest.fixture(scope="module")
def corpus(spark, rows):
    return documents(spark, rows + rows[:9], SOURCE_FIELD)


@pytest.fixture(scope="module")
def mix(corpus):
    return from_exports.plan_weighted_mix(corpus)


def test_source_usage_is_within_tolerance_of_capped_targets(mix, rows):
    assert_usage_matches_targets(mix.usage(), rows)


def test_schedule_is_contiguous_and_ordered_by_virtual_finish_time(mix):
    packets = sorted(mix.schedule.collect(), key=lambda packet: packet.position)
    assert [p.position for p in packets[1:]] == list(
        accumulate(p.words for p in packets)
    )[:-1]
    assert [p.finish for p in packets] == sorted(p.finish for p in packets)
    weights = dict(mix.targets.select("source", "weight").collect())
    cumulative_words = Counter()
    for packet in packets:
        cumulative_words[packet.source] += packet.words
        assert packet.finish == cumulative_words[packet.source] / weights[packet.source]


def test_mix_is_independent_of_partitioning(spark, as_if_large, mix, rows):
    repartitioned_mix = from_exports.plan_weighted_mix(
        documents(spark, rows[::-1], SOURCE_FIELD).repartition(5)
    )
    assert rows_of(repartitioned_mix.schedule) == rows_of(mix.schedule)


def test_high_cardinality_sources_are_weighted_across_range_partitions(
    spark, as_if_large
):
    rows = [
        (n, generate_text(n, n * 7 % 90), f"host{n}" if n else None) for n in range(600)
    ]
    assert_usage_matches_targets(
        from_exports.plan_weighted_mix(documents(spark, rows, SOURCE_FIELD)).usage(),
        rows,
    )


def test_output_texts_contain_exactly_the_selected_words(mix, corpus, rows):
    output_rows = mix.texts(corpus).collect()
    texts = {row[0]: row[1] for row in rows}
    selected_word_counts = Counter()
    for row in output_rows:
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(split_words(row.text)) == row.taken
        )
        assert row["size"] == "clash"
        selected_word_counts[row.doc_id] += row.taken
    assert_rows(
        mix.usage().filter("taken > 0").select("doc_id", "taken"),
        selected_word_counts.items(),
    )


def test_skips_sources_without_positive_weight_and_caps_usage_at_max_epochs(spark):
    sizes = compute_document_sizes(
        documents(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], SOURCE_FIELD)
    )
    weights = make_df(
        spark, [("x", 1.0), ("y", -1.0), ("w", 5.0)], "source string, weight double"
    )
    usage = plan_mix(sizes, weights, budget=100, max_epochs=3).usage()
    assert_rows(
        usage.select("doc_id", "target", "taken"), [(1, 6, 6), (2, 0, 0), (3, 0, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        from_exports.plan_weighted_mix(documents(spark, [], SOURCE_FIELD))
        .usage()
        .isEmpty()
    )


def test_sample_data_usage_matches_targets(spark):
    usage = from_exports.source_mix(spark, sample_dir("sf0.001"))
    assert_usage_matches_targets(
        usage, read_sample_rows("documents", "doc_id", "text", "source")
    )
