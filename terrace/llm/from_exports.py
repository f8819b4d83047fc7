"""Jobs that run each operator with its production settings on a Parquet corpus directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from terrace.llm import (
    decontamination,
    jaccard,
    language,
    lines,
    masked_lm,
    mixing,
    quality,
    search,
    substrings,
    suffixes,
)
from terrace.llm.documents import WHITESPACE_CHARS
from terrace.sources.exports import read_export

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
QUALITY_THRESHOLD = 0.3
# Boilerplate appears as single lines, and one line can be a whole paragraph or document.
MIN_REPEATED_LINES = 1


def plan_weighted_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix with a budget of 1.5 times the corpus size, using each document at most twice."""
    sizes = mixing.compute_document_sizes(documents)
    budget = BUDGET_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), budget
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    usage = plan_weighted_mix(_read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with scores for the best match."""
    documents = _read_documents(spark, data_dir)
    leaks = decontamination.find_leaks(
        documents, read_export(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, leaks)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(1, of=3)
    )
    dictionaries = language.fit_dictionaries(documents.filter("NOT held_out"))
    scored = language.identify_languages(documents, dictionaries)
    predicted = col("best_lang").alias("lang_pred")
    return scored.select(
        "doc_id", "held_out", predicted, "score", "margin", "accepted_lang"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 400-byte substrings and summarise each document."""
    documents = _read_documents(spark, data_dir)
    return suffixes.remove_repeated_bytes(
        documents, min_length=400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        array_size("spans").cast("long").alias("n_spans"),
        sha2(ifnull("kept", lit(b"")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in earlier documents and summarise each document."""
    cleaned = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window=50
    )
    normalised_text = regexp_replace(
        ifnull("text", lit("")), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    cleaned = lines.remove_repeated_lines(
        _read_documents(spark, data_dir), min_lines=MIN_REPEATED_LINES
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity on 4-word shingles."""
    documents = _read_documents(spark, data_dir)
    return jaccard.JaccardJoin(documents, shingle_words=4, percent=85).components()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings, using every 100th `vec_id` as a query."""
    vectors = search.quantise(read_export(spark, data_dir, "embeddings"), scale=1024)
    return search.find_top_matches(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fit on the corpus."""
    documents = _read_documents(spark, data_dir)
    return masked_lm.score_documents(documents, masked_lm.fit_masked_model(documents))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality_model(
        documents, quality_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
