"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary of sample text. A document is
assigned the language whose dictionary compresses it best, unless the runner-up is too close.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from terrace.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    segment_sums,
)
from terrace.llm.tasks import make_text_udf
from terrace.llm.words import TokenizedTexts
from terrace.session import cut_lineage

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_BYTES = 256 << 20
# Compress in chunks; otherwise a long text would match itself more than the dictionary.
CHUNK_BYTES = 4096
# A compressed size smaller by this many bytes makes a language e times as likely as another.
BYTES_PER_NAT = 2.0
PREDICTION_SCHEMA = (
    "best_lang string, score double, margin double, accepted_lang string"
)


def fit_dictionaries(
    examples: DataFrame, excerpts: int = 1000, excerpt_length: int = 400
) -> dict[str, bytes]:
    """Build one dictionary per `lang` from a sample of at most `excerpts` of its texts.

    Each sampled `text` contributes up to `excerpt_length` characters. Texts are bucketed by hash,
    and each bucket keeps the excerpt with the lowest text hash. As a result, no task processes a
    whole language, duplicates count once, and the output is deterministic. Rows with a null
    language or no letters are ignored.
    """
    text_hash = xxhash64("text")
    start = pmod(text_hash, greatest(length("text") - excerpt_length + 1, lit(1))) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), excerpt_length))
    sample = cut_lineage(
        examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", excerpt.alias("text"))
        .groupBy("lang", pmod(text_hash, excerpts).alias("slot"))
        .agg(min_by("text", text_hash).alias("text"))
    )
    if (sample.agg(F.sum(octet_length("text"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "the dictionaries are too large for a task; take fewer excerpts"
        )
    table = sample.toArrow().sort_by([("lang", "ascending"), ("slot", "ascending")])
    return {
        lang: _normalize_texts(
            table.filter(pc.field("lang") == lang)["text"].combine_chunks()
        )[0].tobytes()
        for lang in table["lang"].unique().to_pylist()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    min_score: float = 0.8,
) -> DataFrame:
    """Predict the language of each full `text`, adding or overwriting these columns.

    - `best_lang`: the language with the smallest compressed size. Ties are broken by the larger
      dictionary, then by name.
    - `score`: its probability from 0 to 1, treating compressed sizes as negative log-likelihoods.
    - `margin`: the bytes it saves as a fraction of the runner-up's compressed size.
    - `accepted_lang`: `best_lang`, or `und` if the margin or score is below its threshold.

    Every row is kept and classified by its text alone, without a shuffle. Null texts and texts with
    no letters get `und` with a score of 0, as does every text if `dictionaries` is empty.
    """
    classifier = _LanguageClassifier(dictionaries, min_margin, min_score)
    scored = documents.withColumn(
        "best_lang", make_text_udf(classifier, PREDICTION_SCHEMA)("text")
    )
    fields = scored.schema["best_lang"].dataType.names
    return scored.withColumns({name: col("best_lang")[name] for name in fields})


class _LanguageClassifier:
    """Classifies blocks of texts. Dictionaries are indexed lazily, once per task."""

    def __init__(
        self, dictionaries: Mapping[str, bytes], min_margin: float, min_score: float
    ) -> None:
        self.dictionaries = dict(
            sorted(dictionaries.items(), key=lambda d: (-len(d[1]), d[0]))
        )
        self.min_margin = min_margin
        self.min_score = min_score

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_build_compressor(content) for content in self.dictionaries.values()]

    def __call__(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self.dictionaries, UNDETERMINED_LANGUAGE], object)
        best = np.full(len(texts), -1)
        score, margin = np.zeros((2, len(texts)))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        if self.dictionaries and has_letters.true_count:
            mask = has_letters.to_numpy(zero_copy_only=False)
            sizes = self._sizes(texts.filter(has_letters))
            ordered = np.sort(sizes, axis=1)
            best[mask] = sizes.argmin(axis=1)
            score[mask] = 1 / np.exp((ordered[:, :1] - ordered) / BYTES_PER_NAT).sum(
                axis=1
            )
            margin[mask] = (
                1 - ordered[:, 0] / ordered[:, 1] if len(self.dictionaries) > 1 else 1
            )
        accepted = np.where(
            (margin >= self.min_margin) & (score >= self.min_score), best, -1
        )
        return pa.StructArray.from_arrays(
            [labels[best], score, margin, labels[accepted]],
            ["best_lang", "score", "margin", "accepted_lang"],
        )

    def _sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size of each text (row) under each dictionary (column)."""
        data, offsets = _normalize_texts(texts)
        n_chunks = np.maximum(-(-np.diff(offsets) // CHUNK_BYTES), 1)
        starts = (
            np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * CHUNK_BYTES
        )
        ends = np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], n_chunks))
        chunks = [data[start:end].tobytes() for start, end in zip(starts, ends)]
        sizes = [
            [len(codec.compress(chunk)) for chunk in chunks]
            for codec in self.compressors
        ]
        return np.column_stack(
            [segment_sums(row, counts_to_offsets(n_chunks)) for row in np.array(sizes)]
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # This strategy stores literals uncompressed. With entropy coding, a short match could cost more
    # than its literals, and the wrong dictionary would score best by having no matches at all.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        window_log=22,
        hash_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of lowercased words, each followed by a space, and the per-text offsets.

    Consecutive duplicate words add no information, so they are collapsed into one.
    """
    words = TokenizedTexts.folded(texts)
    run_starts, _ = runs(words.hashes(), counts_to_parent_indices(words.counts))
    lengths = (words.ends - words.starts + 1)[run_starts]
    data = words.data[concat_ranges(words.starts[run_starts], lengths)]
    offsets = counts_to_offsets(lengths)
    data[offsets[1:] - 1] = ord(" ")
    return data, offsets[np.searchsorted(run_starts, words.offsets)]
