"""Exact nearest neighbours by Jaccard similarity, without enumerating each member's item pairs.

Items are indexed and split into tiles. Each task multiplies its members' indicator matrices, one
tile pair at a time, and emits only partial sums. Their shuffle size depends on the number of items
and tasks, not the number of members.

A wide member (one with more items than fit in a tile) would make nearly every pair overlap, so the
widest members are excluded from the matrix products. Among items with the same wide members,
similarity through those members alone depends only on item size: the smallest are the most similar.
Only the `k + 1` smallest items in each such group need to be compared with the rest, and the result
is still exact.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from terrace.operators.columns import filter_not_null
from terrace.operators.joins import Key, join_dimension
from terrace.operators.kernels import tile_products
from terrace.operators.ranking import top_k
from terrace.session import cut_lineage

TILE_SIZE = 1024
MAX_BROADCAST_ITEMS = 1_000_000
# Each uses one bit of a 64-bit signature. Additional wide members go through the matrix products.
WIDE_MEMBERS = 63


def find_similar_items(
    rows: DataFrame, member_col: str, item_col: str, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find each item's top `k` neighbours by Jaccard similarity of their member sets.

    Returns `item`, `rank`, `other`, `shared` (intersection size) and `similarity` (intersection
    over union). Pairs with no shared members are omitted; ties are broken by ascending `other`.
    """
    pairs = (
        filter_not_null(rows, member_col, item_col)
        .select(member_col, item_col)
        .toDF("member", "item")
    )
    memberships = cut_lineage(pairs.distinct())
    items, item_count = _zip_with_index(
        memberships.groupBy("item").agg(count("*").alias("size"))
    )
    item_indices = items.select("item", "index")
    if item_count <= MAX_BROADCAST_ITEMS:
        indexed = memberships.join(broadcast(item_indices), "item")
    else:
        indexed = join_dimension(memberships, item_indices, Key.of("item"))
    indexed = indexed.select("member", "index")

    if item_count <= tile_size:
        shared_counts = _count_shared_members(indexed, tile_size, one_tile=True)
    else:
        shared_counts = _count_shared_with_wide_members(indexed, items, k, tile_size)

    other_items = items.toDF(*(f"other_{name}" for name in items.columns))
    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    scored = (
        shared_counts.filter(col("index") != col("other_index"))
        .join(items, "index")
        .join(other_items, "other_index")
        .withColumns({"other": col("other_item"), "similarity": similarity})
    )
    ranked = top_k(scored, "item", [desc("similarity"), asc("other")], k, "rank")
    return ranked.select("item", "rank", "other", "shared", "similarity")


def _zip_with_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a contiguous zero-based `index`, and the row count.

    Avoids moving all rows to a single partition.
    """
    checkpointed = cut_lineage(rows.withColumn("_part", spark_partition_id()))
    sizes = dict(checkpointed.groupBy("_part").count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(part_id, 0) for part_id in range(max(sizes, default=0))),
    ]
    local_index = row_number().over(Window.partitionBy("_part").orderBy("item")) - 1
    index = lit(offsets).cast("array<bigint>")[col("_part")] + local_index
    return checkpointed.withColumn("index", index).drop("_part"), sum(sizes.values())


def _count_shared_members(
    indexed: DataFrame, tile_size: int, one_tile: bool = False
) -> DataFrame:
    """Return `index`, `other_index` and the `shared` member count for overlapping item pairs."""
    tile = call_function("div", col("index"), lit(tile_size)).alias("tile")
    offsets = collect_list((col("index") % tile_size).cast("int")).alias("places")
    baskets = indexed.groupBy("member", tile).agg(offsets)
    if one_tile:
        paired = baskets.withColumns(
            {"other_tile": col("tile"), "other_places": col("places")}
        )
    else:
        paired = baskets.join(
            baskets.toDF("member", "other_tile", "other_places"), "member"
        )
        paired = paired.hint("rebalance", "tile", "other_tile")
    return (
        paired.drop("member")
        .sortWithinPartitions("tile", "other_tile")
        .mapInArrow(
            partial(tile_products, tile_size=tile_size),
            "index bigint, other_index bigint, shared bigint",
        )
        .groupBy("index", "other_index")
        .agg(F.sum("shared").alias("shared"))
    )


def _count_shared_with_wide_members(
    indexed: DataFrame, items: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Count shared members like `_count_shared_members`, handling wide members separately.

    Prunes pairs that share only wide members and can't rank in the top `k`.
    """
    item_counts = indexed.groupBy("member").count().filter(col("count") > tile_size)
    wide_members = [
        row.member
        for row in item_counts.orderBy(desc("count"), "member").take(WIDE_MEMBERS)
    ]
    if not wide_members:
        return _count_shared_members(indexed, tile_size)

    is_wide = col("member").isin(wide_members)
    bit_index = (array_position(lit(wide_members), col("member")) - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    signatures = (
        indexed.filter(is_wide).groupBy("index").agg(bit_or(mask).alias("signature"))
    )
    signatures = cut_lineage(signatures.join(items, "index"))
    smallest_items = top_k(
        signatures, "signature", [asc("size"), asc("item")], k + 1, "rank"
    )
    wide_df = indexed.filter(is_wide)
    candidates = wide_df.join(smallest_items, "index", "left_semi").withColumnRenamed(
        "index", "other_index"
    )
    candidate_pairs = wide_df.join(candidates, "member").select(
        "index", "other_index", lit(0)
    )

    item_signatures = signatures.select("index", "signature")
    shared_wide_count = bit_count(col("signature").bitwiseAND(col("other_signature")))
    return (
        _count_shared_members(indexed.filter(~is_wide), tile_size)
        .union(candidate_pairs)
        .groupBy("index", "other_index")
        .agg(F.sum("shared").alias("shared"))
        .join(item_signatures, "index", "left")
        .join(
            item_signatures.toDF("other_index", "other_signature"),
            "other_index",
            "left",
        )
        .withColumn("shared", col("shared") + coalesce(shared_wide_count, lit(0)))
        .select("index", "other_index", "shared")
    )
