import math
import random

import pytest

from terrace.llm import from_exports
from terrace.llm.search import LONG_RANGE, quantise, find_top_matches
from tests.llm.corpora import run_reference_sql, with_conflicting_columns
from tests.support import assert_rows, make_df, sample_dir


def brute_force(rows, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda match_id: (-scores[match_id], match_id))[:k], 1
        ):
            yield query_id, rank, vec_id, min(
                max(scores[vec_id], LONG_RANGE[0]), LONG_RANGE[1]
            )


def assert_matches_brute_force(spark, rows, k, shards=1, **options):
    vectors = quantise(
        with_conflicting_columns(
            make_df(spark, rows, "vec_id long, embedding array<double>")
        )
    )
    actual = find_top_matches(
        vectors.filter("vec_id % 10 = 0"), vectors.repartition(shards), k, **options
    )
    assert_rows(actual, brute_force(rows, k))


@pytest.mark.parametrize("options", [{}, {"shards": 4, "block_values": 1500}])
def test_ties_duplicates_and_edge_case_vectors_match_brute_force(spark, options):
    rng = random.Random(0)
    vectors = [[rng.randint(-9, 9) / 3000 for _ in range(6)] for _ in range(700)]
    edge_cases = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [math.inf],
        [0.0] * 6,
        [1.0],
        [-0.5] * 9,
    ]
    rows = [
        *enumerate(vectors + vectors[:1] * 300, -30),
        *zip(range(2000, 2080, 10), edge_cases),
    ]
    assert_matches_brute_force(
        spark, [*rows, *rows[:20], (None, [9.0] * 6)], 10, **options
    )


def test_ranking_is_exact_with_large_components_and_fewer_than_k_vectors(spark):
    rows = [
        (0, [2.0**20, 1.0]),
        (1, [2.0**20, 0.0]),
        (2, [2.0**20, 2.0**-10]),
        (3, [-(2.0**21)]),
    ]
    assert_matches_brute_force(spark, [*rows, (4, [2.0**80]), (5, [2.0**90])], 10)


def test_ranking_is_exact_with_large_magnitude_outliers(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(1)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(3000)]
    vectors[101], vectors[1501] = [2.0**40, 1.0, 0.0, 0.0, 5.0], [
        2.0**40,
        1.0 + 2.0**-10,
    ]
    assert_matches_brute_force(spark, list(enumerate(vectors)), 3)


@pytest.mark.parametrize("rows", [[], [(10, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert_matches_brute_force(spark, rows, 10)


def test_sample_data_matches_reference_sql(spark):
    query = from_exports.nearest_vectors
    assert_rows(query(spark, sample_dir("sf0.001")), run_reference_sql(query))
