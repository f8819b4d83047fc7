"""Key-based joins, including a salted join for skewed keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from terrace.functions.text import column

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
SPLITS_PER_PARTITION = 4
# Skew is measured per hash bucket, which bounds what `join_dimension` collects and broadcasts.
BUCKETS_PER_SPLIT = 32
MAX_BUCKETS = 1 << 18
MAX_BROADCAST_ROWS = 200_000
# Number of 64-bit words in the Bloom filter used by `prefilter_by_keys`.
FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class Key:
    """The key columns that identify a row. Nulls never match unless `null_safe` is set."""

    columns: tuple[str, ...]
    null_safe: bool = False

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("a key needs at least one column")

    @classmethod
    def of(cls, *columns: str, null_safe: bool = False) -> Key:
        return cls(columns, null_safe)

    def has_null(self) -> Column:
        return reduce(or_, (column(name).isNull() for name in self.columns))

    def can_match(self) -> Column:
        return lit(True) if self.null_safe else ~self.has_null()


def key_join(
    left: DataFrame, right: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join on the key, keeping the left side's key columns and column order."""
    aliases = {name: f"_right_key_{index}" for index, name in enumerate(key.columns)}
    conditions = [
        (
            column(name).eqNullSafe(col(alias))
            if key.null_safe
            else column(name) == col(alias)
        )
        for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the row count is at most `max_rows`.

    Expects narrow rows that are cached or checkpointed. Spark overestimates aggregation output and
    would shuffle the other side before learning the actual size. Above `max_rows`, the join is
    shuffled and adaptive query execution handles any skew.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows


def is_small_change(rows: DataFrame, stored: DataFrame) -> bool:
    """Return whether the keys of cached `rows` can be broadcast to avoid shuffling `stored`.

    The count is skipped if `stored` is itself small enough to broadcast.
    """
    return not _will_be_broadcast(stored) and rows.count() <= MAX_BROADCAST_ROWS


def is_large(rows: DataFrame) -> bool:
    return not _will_be_broadcast(rows)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, key: Key) -> DataFrame:
    """Return rows whose key is in `keys`, plus any false positives from 64-bit hash collisions.

    Key types must match on both sides. A fixed-size Bloom filter is broadcast, and only rows that
    pass it are shuffled, by key hash. The filter's false positive rate grows with the key count.
    """
    candidates, _ = split_by_bloom_filter(rows, build_bloom_filter(keys, key), key)
    return filter_by_key_hash(candidates, keys, key)


def build_bloom_filter(keys: DataFrame, key: Key) -> DataFrame:
    """Build a Bloom filter of the keys as a DataFrame of at most `FILTER_WORDS` rows."""
    word_index, mask = _bloom_word_and_mask()
    hashed = _with_key_hash(keys.filter(key.can_match()), key)
    return hashed.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: Key
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite misses using a `build_bloom_filter` result."""
    word_index, mask = _bloom_word_and_mask()
    may_match = (
        key.can_match()
        & (word_index == col("_word"))
        & (col("_bits").bitwiseAND(mask) == mask)
    )
    hashed, bloom_filter = _with_key_hash(rows, key), broadcast(bloom_filter)
    candidates, unmatched = (
        hashed.join(bloom_filter, may_match, how) for how in ("left_semi", "left_anti")
    )
    return candidates.drop("_key_hash"), unmatched.drop("_key_hash")


def filter_by_key_hash(rows: DataFrame, keys: DataFrame, key: Key) -> DataFrame:
    """Return rows whose 64-bit key hash matches that of any key in `keys`."""
    hashes = _with_key_hash(keys.filter(key.can_match()), key).select("_key_hash")
    return (
        _with_key_hash(rows, key)
        .join(hashes, "_key_hash", "left_semi")
        .drop("_key_hash")
    )


def prepare_join_keys(rows: DataFrame, stored: DataFrame, key: Key) -> DataFrame:
    """Select the keys of cached `rows` for a semi or anti join with `stored`.

    The keys are marked for broadcast if `is_small_change` is true.
    """
    keys = rows.select(*map(column, key.columns))
    return broadcast(keys) if is_small_change(rows, stored) else keys


def join_dimension(facts: DataFrame, dimension: DataFrame, key: Key) -> DataFrame:
    """Left-join possibly skewed facts to a dimension of any size with one row per key.

    A dimension under the session's broadcast threshold needs no shuffle. Otherwise, hot keys
    (including null) are salted into splits in proportion to their share of the facts, and only
    their dimension rows are replicated to each split. The salt is derived from the fact's input
    partition ID, so it is deterministic across task retries.
    """
    if _will_be_broadcast(dimension):
        return key_join(facts, dimension, key)

    total_splits = SPLITS_PER_PARTITION * int(
        facts.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    key_hash = xxhash64(*(column(name).cast("string") for name in key.columns))
    bucket = pmod(key_hash, min(total_splits * BUCKETS_PER_SPLIT, MAX_BUCKETS))
    hot_buckets = broadcast(
        _find_hot_buckets(facts.select(bucket.alias("_bucket")), total_splits)
    )

    def add_split_counts(rows: DataFrame) -> DataFrame:
        return key_join(
            rows.withColumn("_bucket", bucket), hot_buckets, Key.of("_bucket")
        )

    num_splits = coalesce("_pieces", lit(1))
    salted_facts = add_split_counts(facts).withColumn(
        "_salt", spark_partition_id() % num_splits
    )
    salted_dim = add_split_counts(dimension).withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    salted_key = Key((*key.columns, "_salt"), key.null_safe)
    sides = (side.drop("_bucket", "_pieces") for side in (salted_facts, salted_dim))
    return key_join(*sides, salted_key).drop("_salt")


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _with_key_hash(rows: DataFrame, key: Key) -> DataFrame:
    # Skip collated columns: strings that are equal under a collation may hash differently.
    key_dtypes = rows.select(*map(column, key.columns)).dtypes
    uncollated_columns = (
        column(name) for name, dtype in key_dtypes if "collate" not in dtype
    )
    return rows.withColumn("_key_hash", xxhash64(lit(0), *uncollated_columns))


def _bloom_word_and_mask() -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""
    bit_exprs = (
        f"shiftleft(1L, int((_key_hash >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    return pmod("_key_hash", FILTER_WORDS), expr(" | ".join(bit_exprs))


def _find_hot_buckets(buckets: DataFrame, total_splits: int) -> DataFrame:
    """Find buckets that exceed one split's share of the rows, and how many splits each needs."""
    sizes = buckets.groupBy("_bucket").count()
    histogram = sizes.agg(
        collect_list(struct("*")).alias("sizes"), F.sum("count").alias("all")
    )
    num_splits = (
        ceil(col("count") / col("all") * total_splits).cast("int").alias("_pieces")
    )
    return (
        histogram.select(inline("sizes"), "all")
        .select("_bucket", num_splits)
        .filter("_pieces > 1")
    )
