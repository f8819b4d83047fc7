import math
import random
from collections import Counter
from itertools import pairwise
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from terrace.llm import from_exports
from terrace.llm.masked_lm import fit_masked_model, score_documents
from terrace.llm.words import TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_rows, sample_dir


def generate_sequential_text(seed, count=300):
    """Generate a cyclic word sequence in which each word is predictable from its neighbours."""
    return [f"w{(seed + position) % 20}" for position in range(count)]


def is_repetitive(words):
    return 2 * sum(word == next_word for word, next_word in pairwise(words)) > len(
        words
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    corpus = documents(
        spark,
        [
            (seed, " ".join(generate_sequential_text(seed, 200 + seed)))
            for seed in range(900)
        ],
    )
    words = generate_sequential_text(7, 150)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scores = score_documents(documents(spark, rows), fit_masked_model(corpus))
    perplexity = dict(scores.select("doc_id", "perplexity").collect())
    assert perplexity[1] < 1.5 and perplexity[2] > 20


def test_log_likelihood_sums_over_all_words_using_exact_counts(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 60, "abc") for seed in range(40))]
    rows = [*enumerate(texts), (None, texts[-1]), (8, texts[8]), (9, "other words")]
    word_counts = Counter(word for _, text in rows for word in split_words(text))
    model = fit_masked_model(
        documents(spark, rows), frequent_words=300, embedded_words=5
    )
    vocabulary = model.vocabulary

    def get_rank(word):
        return vocabulary.ranks(
            TokenizedTexts.split(pa.array([word])).hashes().view(np.int64)
        )[0]

    class_counts = Counter({vocabulary.classes[-1]: 1})
    for word, count in word_counts.items():
        class_counts[vocabulary.classes[get_rank(word)]] += count
    assert any(count > 1 and get_rank(word) < 0 for word, count in word_counts.items())

    def compute_log_likelihood(words):
        input_ids = [0, 0, *(vocabulary.inputs[get_rank(word)] for word in words), 0, 0]
        total = 0.0
        for position, word in enumerate(words):
            context = np.array(
                [
                    input_ids[position : position + 2]
                    + input_ids[position + 3 : position + 5]
                ]
            )
            class_id = vocabulary.classes[get_rank(word)]
            total += float(
                model.network.log_chances(model.weights, context, np.array([class_id]))[
                    0
                ]
            )
            total += math.log(max(word_counts[word], 1) / class_counts[class_id])
        return total

    rows.append((99, "words never seen"))
    scored = score_documents(documents(spark, rows), model).collect()
    expected = {
        (doc_id, len(split_words(text))): compute_log_likelihood(split_words(text))
        for doc_id, text in rows
    }
    actual = {(row.doc_id, row.n_words): row.log_likelihood for row in scored}
    assert len(scored) == len(set(rows)) and actual == pytest.approx(expected, rel=1e-5)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in scored)


def test_long_text_is_scored_without_truncation(spark):
    corpus = documents(spark, [(1, generate_text(1, 150_000))])
    scores = score_documents(corpus, fit_masked_model(corpus, averagings=1))
    assert_rows(
        scores.selectExpr("n_words", "perplexity BETWEEN 16 AND 1e6"), [(150_000, True)]
    )


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_masked_model(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    assert_rows(score_documents(documents(spark, [(1, "a b")]), model), [(1, 2, 0, 1)])


def test_sample_prose_perplexity_is_between_repetitive_and_noisy_text(spark):
    rows = from_exports.pseudo_likelihoods(spark, sample_dir("sf0.01")).collect()
    texts = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert {row.doc_id: row.n_words for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts
    }
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    perplexity = {row.doc_id: row.perplexity for row in rows}
    prose_median = median(
        perplexity[doc_id] for doc_id, quality in labels.items() if quality == 1
    )
    low_quality_docs = [
        (perplexity[doc_id], text) for doc_id, text in texts if labels.get(doc_id) == 0
    ]
    noisy_median = median(
        score for score, text in low_quality_docs if text.count("###") > 10
    )
    repetitive_median = median(
        score for score, text in low_quality_docs if is_repetitive(text.split())
    )
    assert 2 * repetitive_median < prose_median < noisy_median / 2
