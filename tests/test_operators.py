"""Tests comparing skew-resistant operators with brute force, using the plans chosen for large data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
    when,
)

from terrace.operators import overlap
from terrace.operators.graphs import connected_components, page_rank
from terrace.operators.joins import Key, key_join, join_dimension
from terrace.operators.ranking import lower_median
from terrace.operators.sequences import find_value_changes
from tests.support import assert_rows, make_df, physical_plan, rows_of, utc

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_dimension_distributes_hot_key_and_matches_left_join(spark, hot_key):
    skewed_key = (
        when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 1000).cast("int")
    )
    fact_df = spark.range(0, 40_000, 1, 32).withColumn("k", skewed_key)
    dimension_df = spark.range(500).select(
        col("id").alias("k"), (col("id") * 2).alias("double")
    )
    joined_df = join_dimension(fact_df, dimension_df, Key.of("k"))
    assert rows_of(joined_df) == rows_of(key_join(fact_df, dimension_df, Key.of("k")))
    rows = joined_df.select(spark_partition_id(), "double").collect()
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    assert (
        "SortMergeJoin" in physical_plan(joined_df)
        and max(partition_sizes.values()) < 12_000
    )


def test_lower_median_is_exact_across_buckets(spark, chance):
    groups = {
        size: [chance.randint(-50, 50) for _ in range(size)]
        for size in (1, 2, 3, 10, 101)
    }
    counts = Counter(
        (group, value) for group, values in groups.items() for value in values
    )
    rows = [(*pair, weight) for pair, weight in counts.items()] + [
        (1, None, 9),
        (0, None, 9),
    ]
    medians_df = lower_median(
        make_df(spark, rows, "g int, v int, n bigint"), "g", "v", "n", 7
    )
    assert_rows(
        medians_df, [(group, median_low(values)) for group, values in groups.items()]
    )


def test_finds_value_changes_within_and_across_time_buckets(spark, chance):
    start = utc("1969-12-31 20:00")
    rows = [
        (
            chance.choice("ab"),
            start + timedelta(minutes=20 * chance.randrange(30)),
            chance.choice("xyz"),
        )
        for _ in range(80)
    ]
    expected = [
        (*current[:2], previous[2], current[2])
        for previous, current in pairwise(sorted(rows))
        if previous[0] == current[0] and previous[2] != current[2]
    ]
    rows_with_nulls = [(None, start, "x"), ("a", None, "x"), ("a", start, None)]
    events_df = make_df(
        spark, rows + rows_with_nulls, "who string, at timestamp, v string"
    )
    assert_rows(find_value_changes(events_df, "who", "at", ["v"], "v"), expected)


def test_event_burst_from_one_user_is_distributed_across_partitions(spark):
    user_col = lit("kiosk").alias("who")
    time_col = timestamp_millis(col("id") * 100).alias("at")
    events_df = spark.range(36_000).select(
        user_col, time_col, (col("id") % 2).alias("v")
    )
    changes_df = find_value_changes(events_df, "who", "at", ["v"], "v")
    rows = changes_df.select(
        spark_partition_id(), unix_millis("at"), "previous"
    ).collect()
    assert sorted(row[1:] for row in rows) == [
        (n * 100, 1 - n % 2) for n in range(1, 36_000)
    ]
    assert max(Counter(row[0] for row in rows).values()) < 12_000


@pytest.mark.parametrize(
    ("tile_size", "wide_members"), [(100, 63), (59, 63), (8, 63), (8, 2)]
)
def test_similar_items_match_brute_force_jaccard(
    spark, monkeypatch, chance, tile_size, wide_members
):
    monkeypatch.setattr(overlap, "WIDE_MEMBERS", wide_members)
    basket_sizes = [55, 40, 20, 12, *(chance.randint(1, 4) for _ in range(40))]
    baskets = [chance.sample(range(-5, 58), size) for size in basket_sizes]
    rows = [(f"m{i}", item) for i, basket in enumerate(baskets) for item in basket]
    members_by_item = defaultdict(set)
    for member, item in [*rows, ("loner", 99)]:
        members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        scored = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
            if other != item and members & other_members
        )
        expected += [
            (item, rank, *pair[1:]) for rank, pair in enumerate(scored[:3], start=1)
        ]
    edge_cases = [("loner", 99), (None, 1), ("m0", None), *rows[:9]]
    memberships_df = make_df(spark, rows + edge_cases, "member string, item int")
    similar_df = overlap.find_similar_items(
        memberships_df, "member", "item", 3, tile_size
    )
    assert_rows(similar_df.drop("similarity"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = [f"n{i:04}" for i in range(900)]
    chance.shuffle(nodes)
    chain = nodes[:600]
    star = sorted(nodes[600:850])
    cycle = nodes[850:]
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
    ]
    degenerate_edges = [*edges[:5], ("lone", "lone"), ("lone", None)]
    edges_df = make_df(spark, edges + degenerate_edges, "a string, b string")
    components = chain, star, cycle
    expected = [
        (node, min(group))
        for group in components
        for node in group
        if node != min(group)
    ]
    assert_rows(connected_components(edges_df), expected)


def test_page_rank_matches_linear_system_solution(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 2), (1, 0, 1)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * transition_matrix.T, np.full(5, 0.15 / 5)
    )
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores_df = page_rank(spark.range(5).toDF("node"), edges_df, tolerance=1e-7)
    assert (
        sum(abs(score - expected[node]) for node, score in scores_df.collect()) <= 1e-7
    )
    assert scores_df.count() == 5
