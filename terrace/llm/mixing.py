"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is `cumulative words of its source / weight`. The mix merges all queues by finish time and is
truncated at the budget, so any contiguous segment has the target proportions. When a source is
exhausted, its share is redistributed to the others by weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from terrace.llm.documents import WHITESPACE_CHARS, WORD_PATTERN, text_hash
from terrace.operators.joins import Key, key_join, join_dimension
from terrace.session import cut_lineage

SOURCE_KEY = Key.of("source", null_safe=True)
DOCUMENT_KEY = Key.of("doc_id", "text_hash", "source", null_safe=True)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    - `sizes`: one row per document, as returned by `compute_document_sizes`.
    - `targets`: `source`, `weight`, `source_size` and the `target` in words.
    - `schedule`: one row per scheduled packet, with its document key, `epoch`, `first_word`, number
      of `words` and starting `position` in the mix, as a word offset.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with its source's targets and the words `taken` across all epochs."""
        words_taken = self.schedule.groupBy(*DOCUMENT_KEY.columns).agg(
            F.sum("words").alias("taken")
        )
        documents = join_dimension(
            key_join(self.sizes, words_taken, DOCUMENT_KEY), self.targets, SOURCE_KEY
        )
        return documents.fillna({"taken": 0}).drop("text_hash")

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return one row per scheduled document and `epoch`; sort by `position` for training order.

        A `text` that crosses the budget (at most one per source) is truncated to `taken` words.
        Existing `epoch`, `position` and `taken` columns are replaced, and input rows are deduplicated.
        """
        # A struct key is null-safe and lets the window and the join share a shuffle.
        join_key = struct(*DOCUMENT_KEY.columns).alias("key")
        scheduled = self.schedule.groupBy(join_key, "size", "epoch").agg(
            F.min("position").alias("position"), F.sum("words").alias("taken")
        )
        added_columns = ("epoch", "position", "taken")
        keyed_documents = documents.drop(*added_columns).select(
            struct("doc_id", text_hash(), "source").alias("key"),
            struct("*").alias("row"),
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        words = split("row.text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
        truncated_text = array_join(F.slice(words, 1, col("taken").cast("int")), "")
        text = when(col("taken") < col("size"), truncated_text).otherwise(
            col("row.text")
        )
        return (
            keyed_documents.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(scheduled, "key")
            .withColumn("row", col("row").withField("text", text))
            .select("row.*", *added_columns)
        )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's `size` in words, keyed by `doc_id`, `text_hash` and `source`.

    A null text has size 0. Null sources and ids are treated as ordinary key values. Rows with the
    same id, source and text are deduplicated.
    """
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    return cut_lineage(
        documents.select("doc_id", text_hash(), "source", size).distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted by name with nulls last."""
    sources = sizes.select("source").distinct()
    indexed = _add_exclusive_prefix_sums(
        sources, [], [asc_nulls_last("source")], place=lit(1)
    )
    weight = lit([float(weight) for weight in pattern])[col("place") % len(pattern)]
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int = 2,
    packet_words: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` words from document sizes and a `weight` per `source`.

    A document is scheduled at most `max_epochs` times, and repeats only after a full epoch of its
    source. Documents longer than `packet_words` are split into consecutive packets, so a source
    deviates from its target by about one packet regardless of document length.

    Sources without a positive weight are excluded. If a source has several weights, the highest is
    used. If the sources can't fill the budget, each contributes its maximum. Ties are broken by
    source name, so the same rows and seed give the same mix under any partitioning. Empty input
    produces an empty mix.
    """
    targets = _targets(sizes, weights, budget, max_epochs)
    first_word = explode(sequence(lit(0), col("size") - 1, lit(packet_words)))
    packets = (
        sizes.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "text_hash"))
        .withColumn("first_word", first_word)
        .withColumn("words", least(col("size") - col("first_word"), lit(packet_words)))
    )
    queue_order = ["epoch", "draw", "doc_id", "first_word"]
    queued = _add_exclusive_prefix_sums(
        packets, ["source"], queue_order, position=col("words")
    )
    with_finish_time = (
        join_dimension(queued, targets.select("source", "weight"), SOURCE_KEY)
        .filter("weight > 0")
        .withColumn("finish", (col("position") + col("words")) / col("weight"))
        .drop("draw", "weight", "position")
    )
    merged = _add_exclusive_prefix_sums(
        cut_lineage(with_finish_time), [], ["finish", "source"], position=col("words")
    )
    return MixPlan(
        sizes, targets, merged.filter(col("position") + col("words") / 2 <= budget)
    )


def _targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity.

    Sources are exhausted in order of capacity per unit of weight. Assuming that all sources before
    a given one are exhausted gives a lower bound on the words per unit of weight, and the highest
    of these bounds is exact.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    sources = key_join(source_sizes, source_weights, SOURCE_KEY)
    sources = cut_lineage(sources.withColumn("weight", greatest(weight, lit(0.0))))
    total_weight = sources.agg(zeroifnull(F.sum(weight))).first()[0]

    order_by = [capacity / weight, "source"]
    cumulative = _add_exclusive_prefix_sums(
        sources.filter(weight > 0), [], order_by, dry=capacity, dry_weight=weight
    )
    # Clamp so that rounding can't push the remaining weight below the current source's weight.
    remaining_weight = greatest(total_weight - col("dry_weight"), weight)
    words_per_weight = cumulative.agg(
        zeroifnull(F.max((budget - col("dry")) / remaining_weight))
    ).first()[0]
    return sources.withColumn("target", least(capacity, weight * words_per_weight))


def _add_exclusive_prefix_sums(
    df: DataFrame, group_by: list[str], order_by: list[Column | str], **values: Column
) -> DataFrame:
    """Add a column for each named value, holding its sum over the preceding rows of the group.

    Range partitioning distributes groups of any size. Each partition is summed locally, and only
    partition totals are combined. The partitioned rows are materialised because resampling after
    an executor loss could change the range boundaries.
    """

    def sum_preceding(value: Column | str, window: Window) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = cut_lineage(partitioned)
    sums = (F.sum(value).alias(name) for name, value in values.items())
    global_window = Window.partitionBy(*group_by).orderBy("range")
    offset = struct(
        *(sum_preceding(name, global_window).alias(name) for name in values)
    ).alias("base")
    offsets = cut_lineage(
        partitioned.groupBy("range", *group_by)
        .agg(*sums)
        .select("range", *group_by, offset)
    )

    local_window = Window.partitionBy("range", *group_by).orderBy(*order_by)
    with_offsets = key_join(
        partitioned, offsets, Key.of("range", *group_by, null_safe=True)
    )
    prefix_sums = {
        name: col("base")[name] + sum_preceding(value, local_window)
        for name, value in values.items()
    }
    return with_offsets.withColumns(prefix_sums).drop("range", "base")
