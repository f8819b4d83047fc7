from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from terrace.llm import from_exports, jaccard
from terrace.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, sample_dir


def get_shingles(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_edges(rows, shingle_size, threshold_percent):
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (doc_id, left), (other_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield doc_id, other_id


def brute_force_components(rows, shingle_size, threshold_percent):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in brute_force_edges(rows, shingle_size, threshold_percent):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(get_shingles(text, shingle_size)), min(components[doc_id]))
        for doc_id, text in rows
    ]


def make_mixed_rows():
    base = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    long_text = generate_text(3, 120_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", base, base.upper()]
    texts += [long_text, replace_random_words(long_text, 99, 0)]
    texts += [replace_random_words(base, 1 + seed % 4, seed) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text(seed, 14, "a") for seed in range(100)]
    rows = [(i * 37 % 1009 - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        (None, base),
        (2000, base),
        (2000, base),
        (2000, "one two"),
        (2000, None),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "buckets"), [(4, 85, 1 << 20), (2, 60, 1)]
)
def test_components_match_brute_force(spark, width, percent, buckets):
    rows = make_mixed_rows()
    join = JaccardJoin(documents(spark, rows), width, percent, buckets)
    assert_rows(join.components(), brute_force_components(rows, width, percent))


def test_links_between_classes_are_complete_and_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words[:count]) for count in (20, 17, 16, 20)]
    texts += [generate_text(seed, 60, "ab")[::2] for seed in range(80)]
    texts += [replace_random_words(texts[0], 1, seed) for seed in range(30)]
    canonical_ids = {
        get_shingles(text, 1): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    join = JaccardJoin(documents(spark, enumerate(texts)), 1, 85, sketch_buckets=1)
    expected = list(
        brute_force_edges(
            [(n, texts[n]) for n in sorted(canonical_ids.values())], 1, 85
        )
    )
    assert (0, 1) in expected and (0, 2) not in expected
    assert_rows(join.links().drop("similarity"), expected)
    expected_classes = [
        (doc_id, canonical_ids[get_shingles(text, 1)])
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(join.classes().drop("copies"), expected_classes)


def test_large_cluster_is_connected_without_all_pairs_comparison(
    spark, as_if_large, monkeypatch
):
    base = generate_text(1, 150)
    pair_counts = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: pair_counts.append(args[1].count()) or original_verify(*args),
    )
    texts = [
        *(replace_random_words(base, 2, seed) for seed in range(1500)),
        *[base] * 500,
    ]
    components = JaccardJoin(documents(spark, enumerate(texts)), 4, 85).components()
    assert_rows(components.select("component_id"), [(0,)] * 2000)
    assert sum(pair_counts) < 5 * 1500


@pytest.mark.parametrize("limit", [jaccard.MAX_BROADCAST_PAIRS, 0])
def test_skewed_pairs_are_verified_across_partitions(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_PAIRS", limit)
    base, hub_id = generate_text(1, 150), 600
    rows = [
        (n, base if n == hub_id else replace_random_words(base, 1, n))
        for n in range(1200)
    ]
    pairs = [tuple(sorted((n, hub_id))) for n, _ in rows if n != hub_id]
    join = JaccardJoin(documents(spark, rows), 4, 85)
    links = join._verify(spark.createDataFrame(pairs, "doc_id long, other_id long"))
    actual = links.select("doc_id", "other_id", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == sorted(pairs)
    assert max(Counter(row[2] for row in actual).values()) < 0.45 * len(pairs)


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    base = generate_text(1, 200)
    rows = [
        (5, replace_random_words(base, 1, 0)),
        (3, base),
        (3, base),
        (4, None),
        (6, None),
        (None, base),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(3, base), (4, None), (6, None), (None, base)],
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_sample_components_match_brute_force(spark):
    expected = brute_force_components(
        read_sample_rows("documents", "doc_id", "text"), 4, 85
    )
    assert_rows(from_exports.near_duplicates(spark, sample_dir("sf0.001")), expected)
