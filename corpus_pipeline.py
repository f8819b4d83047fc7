"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes the session, the previous stage's output, and the directory with the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from terrace.llm import decontamination, jaccard, lines, quality
from terrace.llm.documents import WORD_PATTERN
from terrace.llm.from_exports import (
    MIN_REPEATED_LINES,
    QUALITY_THRESHOLD,
    quality_labels,
    plan_weighted_mix,
)
from terrace.session import configure, cut_lineage
from terrace.sources.exports import read_export


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    If no documents are labelled, all documents are kept.
    """
    model = quality.fit_quality_model(docs, quality_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model, QUALITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    `n_chars` is recomputed for shortened texts. Texts that were already null or blank are kept.
    """
    configure(spark)
    packed = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    cleaned = lines.remove_repeated_lines(packed, min_lines=MIN_REPEATED_LINES)
    is_shortened = col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_shortened, length).otherwise(col("rest.n_chars"))
        cleaned = cleaned.withColumn("rest", col("rest").withField("n_chars", n_chars))
    columns = [
        name if name == "text" else col("rest")[name].alias(name)
        for name in docs.columns
    ]
    return cleaned.filter(~is_shortened | col("text").rlike(WORD_PATTERN)).select(
        *columns
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% Jaccard similarity on 5-word shingles).

    Texts with no words never match and are kept. Duplicate rows are reduced to one.
    """
    configure(spark)
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    leaks = decontamination.find_leaks(docs, read_export(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per sampled document and `epoch`, with its `position`.

    Documents with no words contribute nothing and are excluded.
    """
    configure(spark)
    return plan_weighted_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each to Parquet in the shared directory."""
    docs = read_export(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
