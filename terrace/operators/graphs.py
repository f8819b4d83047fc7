"""Connected components and PageRank on edge tables.

Both are iterative and checkpoint to shared storage to limit recomputation after executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from terrace.operators.columns import filter_not_null
from terrace.operators.joins import Key, join_dimension
from terrace.operators.kernels import collapse_to_stars
from terrace.session import cut_lineage

STEPS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with its connected `component`.

    A component is identified by its minimum node, which is omitted from the output. Each pass
    collapses every partition's edges to stars, prunes leaves with no other edges, and merges the
    remaining stars using the small-star and large-star operations of Kiveris et al. (2014). The
    next pass runs on that much smaller graph, so even long chains converge in a few passes.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    # Rebalancing keeps partitions small, even when one node has most of the edges.
    links = links.filter(col("high") != col("low")).hint("rebalance", "high")
    stars = cut_lineage(links.mapInArrow(collapse_to_stars, links.schema).distinct())
    junctions = cut_lineage(_find_junction_nodes(stars))
    if junctions.isEmpty():
        return stars.toDF("node", "component")

    flagged = cut_lineage(join_dimension(stars, junctions, Key.of("high")))
    labels = connected_components(
        _merge_stars(flagged.filter("is_junction").select("high", "low"))
    )
    root_labels = labels.withColumnRenamed("node", "low")
    leaves = join_dimension(
        flagged.filter(isnull("is_junction")), root_labels, Key.of("low")
    )
    return cut_lineage(
        labels.union(leaves.select("high", coalesce("component", "low")))
    )


def _find_junction_nodes(stars: DataFrame) -> DataFrame:
    """Find leaves that are also the root or a leaf of another star."""
    by_node = stars.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    is_junction = bool_or(col("end") == "high") & (count("*") > 1)
    return by_node.agg(is_junction).toDF("high", "is_junction").filter("is_junction")


def _merge_stars(stars: DataFrame) -> DataFrame:
    """Merge stars that share a leaf, then reattach each leaf to its root's minimum neighbour."""
    with_min_root = join_dimension(
        stars, stars.groupBy("high").agg(F.min("low").alias("best")), Key.of("high")
    )
    leaf = when(col("low") == col("best"), col("high")).otherwise(col("low"))
    merged = cut_lineage(
        with_min_root.select(leaf, "best").toDF("high", "low").distinct()
    )
    min_neighbours = merged.groupBy("high").agg(F.min("low")).toDF("low", "onward")
    with_min_neighbour = join_dimension(merged, min_neighbours, Key.of("low"))
    return with_min_neighbour.select("high", coalesce("onward", "low").alias("low"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` from edges (`source`, `target`, `weight`).

    The random walk follows an edge with probability `damping` and otherwise teleports to a random
    node. Dangling nodes always teleport. Scores sum to 1, with an L1 error of at most `tolerance`.

    The teleport mass only affects the scale of the converged scores, so it is held constant for
    several iterations (one join and one aggregation each) and recomputed at each checkpoint.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_prob = (damping * col("weight") / col("total")).alias("chance")
    transitions = join_dimension(edges, out_weights, Key.of("source")).select(
        "source", "target", edge_prob
    )
    # Self-loops keep every node in the result and carry its teleport probability.
    self_loops = nodes.select(col("node").alias("source")).join(
        out_weights, "source", "left"
    )
    teleport_prob = when(isnull("total"), 1.0).otherwise(1 - damping).alias("jumping")
    self_loops = self_loops.select(
        "source", col("source").alias("target"), teleport_prob
    )
    links = cut_lineage(
        transitions.unionByName(self_loops, allowMissingColumns=True).hint("rebalance")
    )

    score = col("score")
    total_score = 1.0
    error = math.inf
    scores = filter_not_null(links, "jumping").select(
        col("source").alias("node"), lit(1.0).alias("score"), "jumping"
    )
    teleport_mass = scores.agg(avg("jumping")).first()[0]
    while teleport_mass is not None and error > tolerance:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _propagate_scores(scores, links, teleport_mass)
        scores = cut_lineage(scores)
        total_score, teleport_mass, l1_delta = scores.agg(
            F.sum(score),
            avg(score * col("jumping")),
            F.sum(F.abs(score - col("previous"))),
        ).first()
        error = 2 * l1_delta / total_score * damping / (1 - damping)
    return scores.select("node", (score / total_score).alias("score"))


def _propagate_scores(
    scores: DataFrame, links: DataFrame, teleport_mass: float
) -> DataFrame:
    scored_links = links.join(
        scores.select(col("node").alias("source"), "score"), "source"
    )
    return scored_links.groupBy(col("target").alias("node")).agg(
        (zeroifnull(F.sum(col("score") * col("chance"))) + teleport_mass).alias(
            "score"
        ),
        F.max(when(isnotnull("jumping"), col("score"))).alias("previous"),
        F.max("jumping").alias("jumping"),
    )
