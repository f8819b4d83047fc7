"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The network predicts the
word's frequency class, and the word's probability within that class comes from exact corpus counts.
Frequent words are sent to tasks with the model; all other counts stay in a table and are joined.

Training is data-parallel and sees every word once per epoch: partitions train independently, and
their weights are averaged several times per epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from terrace.llm.arrays import counts_to_parent_indices, runs, segment_sums
from terrace.llm.documents import DOCUMENT_KEY_COLUMNS, text_hash
from terrace.llm.tasks import sum_over_partitions
from terrace.llm.window_network import Adam, WindowNetwork
from terrace.llm.words import TokenizedTexts, iter_blocks
from terrace.session import cut_lineage

WORDS_PER_COUNT_BATCH = 1 << 22
# Keeps a step's activations in the CPU cache. Not a power of two, to avoid cache conflict misses.
WORDS_PER_STEP = 1000
PARTIAL_SCORE_SCHEMA = (
    "doc_id long, text_hash int, word long, n_words int, known double"
)


@dataclass(frozen=True)
class Vocabulary:
    """The frequent `words` by descending count. Other arrays have an extra entry for rare words.

    `inputs` holds each word's embedding index (0 is padding at text boundaries). `log_shares` holds
    its log-probability within its class; the rare-word entry assumes a single occurrence.
    """

    words: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(
        cls, word_counts: pa.Table, total: int, classes: int, n_embedded: int
    ) -> Vocabulary:
        word_counts = word_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        counts = word_counts["count"].to_numpy()
        cum_counts = np.append(0, np.cumsum(counts))
        _, class_ids = np.unique(
            cum_counts * (classes - 1) // max(cum_counts[-1], 1), return_inverse=True
        )
        sizes = np.bincount(class_ids, np.append(counts, total - cum_counts[-1] + 1))
        ranks = np.arange(len(class_ids))
        inputs = 1 + np.where(
            ranks < min(n_embedded, len(counts)), len(sizes) + ranks, class_ids
        )
        log_probs = np.log(np.append(counts, 1) / sizes[class_ids])
        return cls(word_counts["word"].to_numpy(), inputs, class_ids, log_probs, sizes)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in the vocabulary arrays, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(words)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, and the `count` of each rare `word` that occurs more than once."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray
    rare_counts: DataFrame


def fit_masked_model(
    documents: DataFrame,
    epochs: int = 1,
    averagings: int = 3,
    rate: float = 0.02,
    classes: int = 64,
    embedded_words: int = 2048,
    frequent_words: int = 1 << 21,
    seed: int = 0,
) -> MaskedModel:
    """Count words and train on every `text`, including duplicates. Null texts have no words.

    Text is split on ASCII whitespace, preserving case and punctuation. A word is frequent if it
    makes up at least 1 / `frequent_words` of the corpus, which caps the vocabulary at that size.
    The top `embedded_words` words get their own embeddings; the rest share their class's embedding.
    Each epoch hashes the documents into `averagings` shards and averages the weights after each.
    The weights depend slightly on how the rows are partitioned.
    """
    texts = documents.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word long, count long")
    counts = cut_lineage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") >= total / frequent_words
    vocabulary = Vocabulary.of(
        counts.where(is_frequent).toArrow(), total, classes, embedded_words
    )

    network = WindowNetwork(
        int(vocabulary.inputs.max()) + 1, len(vocabulary.class_counts)
    )
    weights = network.initial_weights(vocabulary.class_counts, seed)
    n_rounds = epochs * averagings
    for round_idx in range(n_rounds):
        shard = texts.where(
            pmod(xxhash64("text"), averagings) == round_idx % averagings
        )
        decayed_rate = rate * (1 - round_idx / n_rounds) ** 2
        train = partial(
            _train_partition,
            vocabulary,
            network,
            weights,
            decayed_rate,
            seed + round_idx,
        )
        sums = sum_over_partitions(shard, train, len(weights) + 1)
        weights = (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else weights
    return MaskedModel(
        vocabulary, network, weights, counts.where(~is_frequent).where("count > 1")
    )


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, pseudo-`log_likelihood` (nats) and `perplexity`.

    Words unseen in training are treated as rare words with a count of 1. Null texts and texts
    without words have a log-likelihood of 0 and a null perplexity. Rows are deduplicated on id and
    text, with null treated like any other id. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), text_hash(), "text")
    score = partial(_score_partition, model.vocabulary, model.network, model.weights)
    partials = texts.mapInArrow(score, PARTIAL_SCORE_SCHEMA).join(
        model.rare_counts, "word", "left"
    )
    log_likelihood = F.sum(coalesce("known", log("count"))) / count("known")
    scored = partials.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.max("n_words").cast("long").alias("n_words"),
        log_likelihood.alias("log_likelihood"),
    )
    perplexity = exp(-try_divide("log_likelihood", "n_words"))
    return scored.withColumn("perplexity", perplexity).drop("text_hash")


class _MaskedExamples:
    """One (context window, target class) example for each word in a block of texts."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, radius: int) -> None:
        words = TokenizedTexts.split(texts)
        self.offsets = words.offsets
        self.rows = counts_to_parent_indices(words.counts)
        self.words = words.hashes().view(np.int64)
        self.ranks = vocabulary.ranks(self.words)
        self._targets = vocabulary.classes[self.ranks]
        self._places = np.arange(len(self.words)) + radius * (self.rows + 1)
        self._inputs = np.zeros(len(self.words) + radius * (len(texts) + 1), np.int64)
        self._inputs[self._places] = vocabulary.inputs[self.ranks]
        self._sides = np.delete(np.arange(-radius, radius + 1), radius)

    def steps(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(order), WORDS_PER_STEP):
            batch = order[start : start + WORDS_PER_STEP]
            yield self._inputs[self._places[batch, None] + self._sides], self._targets[
                batch
            ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)
        words.sort()
        starts, counts = runs(words)
        return pa.record_batch({"word": words[starts], "count": counts})

    buffer: list[np.ndarray] = []
    for block in iter_blocks(batches):
        buffer.append(TokenizedTexts.split(block["text"]).hashes())
        if sum(map(len, buffer)) >= WORDS_PER_COUNT_BATCH:
            yield count_hashes(buffer)
            buffer = []
    yield count_hashes(buffer)


def _train_partition(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    weights: np.ndarray,
    rate: float,
    seed: int,
    sums: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> None:
    """Train on one partition and add `n_words * [*weights, 1]` to `sums` for weighted averaging."""
    optimiser = Adam(weights, rate)
    rng = np.random.default_rng(seed)
    n_words = 0
    for block in iter_blocks(batches):
        examples = _MaskedExamples(block["text"], vocabulary, network.reach)
        for contexts, targets in examples.steps(rng.permutation(len(examples.words))):
            optimiser.step(network.gradient(optimiser.weights, contexts, targets))
        n_words += len(examples.words)
    sums += n_words * np.append(optimiser.weights, 1.0)


def _score_partition(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and one row per occurrence of a rare word.

    A document row's `known` is its partial log-likelihood, before rare-word counts are joined.
    """
    for block in iter_blocks(batches):
        examples = _MaskedExamples(block["text"], vocabulary, network.reach)
        steps = examples.steps(np.arange(len(examples.words)))
        log_probs = np.concatenate(
            [[], *(network.log_chances(weights, *step) for step in steps)]
        )
        log_probs += vocabulary.log_shares[examples.ranks]
        doc_columns = {
            # Placeholder join key: any value works, as long as it doesn't skew the join.
            "word": block["doc_id"].fill_null(0).to_numpy()
            ^ block["text_hash"].to_numpy(),
            "n_words": np.diff(examples.offsets).astype(np.int32),
            "known": segment_sums(log_probs, examples.offsets, np.float64),
        }
        yield pa.record_batch(
            {name: block[name] for name in DOCUMENT_KEY_COLUMNS} | doc_columns
        )
        rare_idx = np.flatnonzero(examples.ranks < 0)
        doc_keys = {
            name: block[name].take(examples.rows[rare_idx])
            for name in DOCUMENT_KEY_COLUMNS
        }
        word_columns = {
            "word": examples.words[rare_idx],
            "n_words": pa.nulls(len(rare_idx), pa.int32()),
            "known": pa.nulls(len(rare_idx), pa.float64()),
        }
        yield pa.record_batch(doc_keys | word_columns)
