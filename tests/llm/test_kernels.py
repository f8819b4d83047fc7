import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.llm.arrays import RollingHash, mix64, sliding_extreme
from terrace.llm.decontamination import lcs_length
from terrace.llm.documents import merge_spans
from terrace.llm.latent import SparseMatrix
from terrace.llm.quality import fit_isotonic_curve
from terrace.llm.search import max_score_search
from terrace.llm.suffix_arrays import longest_previous_factors
from terrace.llm.tasks import sum_over_partitions
from terrace.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from terrace.llm.window_network import WindowNetwork
from terrace.llm.words import TokenizedTexts
from tests.llm.corpora import split_words

quick_settings = settings(max_examples=60, deadline=None, database=None)
TEXTS = st.lists(
    st.none() | st.text("aB \n\té\x00.", max_size=40), min_size=1, max_size=6
)


@quick_settings
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (70 - i) for i in range(71)]
    assert len(set(TokenizedTexts.split(pa.array(variants)).hashes())) == len(variants)


def test_folded_words_ignore_case_and_punctuation():
    words = TokenizedTexts.folded(pa.array(["“Été”, ¿QUÉ—tal?", "été qué tal"]))
    assert words.hashes()[:3].tolist() == words.hashes()[3:].tolist()


def test_rolling_hashes_depend_on_content_not_position():
    values = np.random.default_rng(0).integers(1, 4, 300).astype(np.uint64)
    hashes = RollingHash(mix64(values)).windows(4).tolist()
    windows = [tuple(values[start : start + 4]) for start in range(297)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )
    assert sliding_extreme(np.minimum, values, 4).tolist() == [
        min(window) for window in windows
    ]


def test_merges_adjacent_and_overlapping_spans():
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    spans = pa.array([[(5, 9), (0, 3), (3, 4), (6, 7)], None, [(0, 1)]], spans_type)
    expected = pa.array([[(0, 4), (5, 9)], [], [(0, 1)]], spans_type)
    assert merge_spans(spans).to_pylist() == expected.to_pylist()


@quick_settings
@given(st.text("ab\x00", min_size=6, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    def common_prefix_length(i, j):
        return max(n for n in range(7) if text[i : i + n] == text[j : j + n])

    starts = np.arange(len(text) - 5)
    lengths, sources = longest_previous_factors(
        np.frombuffer(text.encode(), np.uint8), starts, 6
    )
    for start, length, source in zip(starts, lengths, sources):
        assert length == max(
            (common_prefix_length(start, earlier) for earlier in range(start)),
            default=0,
        )
        assert length == 0 or (
            source < start and common_prefix_length(start, source) == length
        )


@quick_settings
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=12)
)
def test_lcs_length_matches_dynamic_programming(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = table[i, j] + (left[i] == right[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert lcs_length(left, right) == table[-1, -1]


@quick_settings
@given(st.integers(0, 1000))
def test_max_score_finds_exactly_the_scores_above_the_thresholds(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(-5, 6, (7, 9)) * 1.0
    postings = rng.integers(-5, 6, (9, 30)) * 1.0
    thresholds = rng.integers(-40, 70, 7) * 1.0
    scores = weights @ postings
    expected = {
        (q, v, scores[q, v]) for q, v in zip(*np.nonzero(scores > thresholds[:, None]))
    }
    assert set(zip(*max_score_search(weights, postings, thresholds))) == expected


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    dense = rng.random((400, 30)) * (rng.random((400, 30)) < 0.3)
    sparse = SparseMatrix(*np.nonzero(dense), dense[np.nonzero(dense)])
    right = rng.random((30, 5))
    left = rng.random((400, 5))
    assert np.allclose(sparse.add_product(right, np.zeros((400, 5))), dense @ right)
    assert np.allclose(
        sparse.transposed().add_product(left, np.zeros((30, 5))), dense.T @ left
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(6, 4, embedding=3, hidden=5)
    weights = rng.normal(size=len(network.initial_weights(np.ones(4), 0)))
    examples = rng.integers(0, 6, (9, 4)), rng.integers(0, 4, 9)
    steps = np.eye(len(weights)) * 1e-6
    losses = [
        -network.log_chances(weights + step, *examples).mean() for step in (0, *steps)
    ]
    numerical_gradient = (np.array(losses[1:]) - losses[0]) / 1e-6
    assert np.allclose(
        network.gradient(weights, *examples), numerical_gradient, atol=1e-4
    )


def test_isotonic_curve_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0.3, 1.0, 3), (0.1, 0.0, 2), (0.2, 1.0, 1), (0.9, 4.0, 4)]
    )
    assert knots.tolist() == [0.1, 0.2, 0.3, 0.9] and probabilities.tolist() == [
        0,
        0.5,
        0.5,
        1,
    ]


@quick_settings
@given(TEXTS)
def test_text_statistics_are_independent_of_batching(texts):
    unbatched = [
        compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        compute_text_statistics(pa.array(texts, pa.string())), unbatched
    )


def test_text_statistics_match_known_values():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["Go on.\nGo on.\n\n#1 go"]))[0],
        )
    )
    assert stats["upper_case"] == 2 / 20 and stats["repeated_words"] == 2 / 6
    assert stats["repeated_lines"] == stats["unfinished_lines"] == 1 / 3


def test_sums_multi_stripe_arrays_across_partitions(spark):
    def accumulate(total, batches):
        for batch in batches:
            np.add.at(total, batch["id"].to_numpy() % 3 * 140_000, 1)

    total = sum_over_partitions(
        spark.range(0, 100, 1, 5), accumulate, 280_001, np.int64
    )
    assert total[::140_000].tolist() == [34, 33, 33] and total.sum() == 100
