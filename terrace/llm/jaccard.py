"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros et al. (2012).

Documents with identical shingle sets form a class, and classes with the same set size and prefix
form a group. Groups are joined on their prefix tokens and pruned by length and positional filters
before being expanded to their members, whose full sets are then verified.

A cluster of near duplicates has quadratically many edges, but connected components need only a few.
Each group is therefore first compared with the pivot group of each of its tokens. Classes connected
this way are never compared again, and the full join runs only across these partial components.

Tables joined on a skewed key are materialised first, so Spark can split the skewed partitions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from terrace.llm.shingles import (
    LEVELS_PER_DOUBLING,
    PARITY_WORDS,
    SIGNATURE_SCHEMA,
    Shingling,
    compute_frequency_levels,
)
from terrace.llm.tasks import sum_over_partitions
from terrace.operators.graphs import connected_components
from terrace.operators.joins import (
    SPLITS_PER_PARTITION,
    SHUFFLE_PARTITIONS_CONF,
    Key,
    broadcast_if_small,
    join_dimension,
)
from terrace.session import cut_lineage, gather_results

POSTINGS_PER_SALT = 256
PAIRS_PER_SALT = 32
MAX_BROADCAST_PAIRS = 1_000_000
EDGE_SCHEMA = "doc_id long, other_id long, similarity double"


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words becomes a single shingle. Null texts and texts without words have an empty set and never
    match; neither do rows with a null id. Rows sharing an id are treated as one document, which can
    match through any of its texts. Columns other than `doc_id` and `text` are ignored.

    Tokens are ordered by a count sketch of the whole corpus. Increasing `sketch_buckets` reduces
    collisions between rare tokens and saves work, but the result is exact for any value.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        sketch_buckets: int = 1 << 21,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be a percentage above 0")
        self._shingling = Shingling(shingle_words, percent)
        self._texts = documents.select(col("doc_id").cast("long"), "text")
        sketch = sum_over_partitions(
            self._texts, self._shingling.count, sketch_buckets, np.uint32
        )
        signature_fn = partial(
            self._shingling.signatures, levels=compute_frequency_levels(sketch)
        )
        self._sets = cut_lineage(self._texts.mapInArrow(signature_fn, SIGNATURE_SCHEMA))

        valid_sets = self._sets.filter("size > 0 AND doc_id IS NOT NULL")
        groups = valid_sets.groupBy("group", "size", "prefix", "levels").agg(
            F.min("doc_id").alias("leader"),
            (F.min(xxhash64("digest")) < F.max(xxhash64("digest"))).alias("mixed"),
        )
        groups = cut_lineage(groups)
        classes = valid_sets.groupBy("digest", "group", "parity").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("copies")
        )
        tables = {
            "classes": classes.join(groups.select("group", "leader"), "group").drop(
                "group"
            ),
            "postings": _build_shared_postings(groups),
        }
        jobs = {name: partial(cut_lineage, df) for name, df in tables.items()}
        self._classes, self._postings = gather_results(
            documents.sparkSession, jobs
        ).values()

    def classes(self) -> DataFrame:
        """Map each matchable row's `doc_id` to `class_id`, the lowest id with an identical set."""
        sets_with_id = self._sets.filter("doc_id IS NOT NULL")
        return sets_with_id.join(self._classes, "digest").select(
            "doc_id", "class_id", "copies"
        )

    def links(self) -> DataFrame:
        """Return all matching class pairs, as `doc_id` < `other_id` with their `similarity`."""
        return self._verify(
            self._pairs_across(self._classes.withColumn("part", col("class_id")))
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest connected id)."""
        duplicate_edges = self.classes().filter("copies > 1").drop("copies")
        pivot_edges = self._verify(self._central_pairs()).drop("similarity")
        labels = connected_components(duplicate_edges.union(pivot_edges))
        rows = self._sets.select("doc_id", "size", col("doc_id").alias("part"))
        rows = _relabel(rows, labels)

        classes = self._classes.withColumn("part", col("class_id"))
        candidates = self._pairs_across(
            cut_lineage(_relabel(classes.drop("digest"), labels))
        )
        if not candidates.isEmpty():
            cross_edges = self._verify(candidates).join(
                candidates, ["doc_id", "other_id"]
            )
            rows = _relabel(
                rows, connected_components(cross_edges.select("part", "other_part"))
            )
        n_shingles = col("size").cast("long").alias("n_shingles")
        return rows.select("doc_id", n_shingles, col("part").alias("component_id"))

    def _central_pairs(self) -> DataFrame:
        """Pair each class with its group leader, and each group with its tokens' pivot groups.

        A token's pivot is the group that has it earliest in its prefix, and therefore has the
        fewest shingles unique to itself.
        """
        pivot = F.min(struct("place", "leader", "size")).alias("other")
        pivots = cut_lineage(self._postings.groupBy("token").agg(pivot))
        probes = self._postings.select(
            "token", struct("place", "leader", "size").alias("one")
        )
        candidates = probes.join(pivots, "token").filter(self._may_link())
        pairs = candidates.select("one.leader", "other.leader").toDF(
            "doc_id", "other_id"
        )
        pairs = pairs.union(self._classes.select("class_id", "leader"))
        return cut_lineage(_canonicalize_pairs(pairs).distinct())

    def _pairs_across(self, classes: DataFrame) -> DataFrame:
        """Return all candidate pairs of classes in different partial components (`part`).

        A subgroup holds a group's classes within one component. Only subgroups outside a token's
        pivot component probe its posting list, once per salt, so a large component is never joined
        with itself.
        """
        parity = when(count("*") == 1, first("parity")).alias("parity")
        subgroups = classes.groupBy("leader", "part").agg(parity)
        postings = cut_lineage(self._postings.join(subgroups, "leader"))
        tokens = postings.groupBy("token").agg(
            min_by("part", "place").alias("central"),
            (F.min("part") < F.max("part")).alias("open"),
        )
        postings = cut_lineage(
            postings.join(cut_lineage(tokens.filter("open")), "token")
        )

        subgroup = struct("leader", "part", "place", "size", "parity")
        salts = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
        probes = postings.filter("part != central").select(
            "token", salts, subgroup.alias("one")
        )
        inverted_index = postings.select(
            "token", "piece", "central", subgroup.alias("other")
        )
        subgroup_pairs = (
            probes.join(inverted_index, ["token", "piece"])
            .filter("other.part = central OR one.part < other.part")
            .filter(self._may_link() & self._parities_agree())
            .select("one.leader", "one.part", "other.leader", "other.part")
            .toDF("leader", "part", "other_leader", "other_part")
            .distinct()
        )
        members = classes.select("leader", "part", col("class_id").alias("doc_id"))
        others = members.toDF("other_leader", "other_part", "other_id")
        pairs = subgroup_pairs.join(members, members.columns[:2]).join(
            others, others.columns[:2]
        )
        return cut_lineage(
            _canonicalize_pairs(pairs).select(
                "doc_id", "other_id", "part", "other_part"
            )
        )

    def _may_link(self) -> Column:
        """Build the positional filter, assuming this is the first token `one` and `other` share."""
        max_overlap = least(
            expr("one.size - one.place"), expr("other.size - other.place")
        )
        percent = self._shingling.percent
        return (100 + percent) * max_overlap.cast("long") >= percent * _pair_size_sum()

    def _parities_agree(self) -> Column:
        left = col("one.parity")
        right = col("other.parity")
        percent = self._shingling.percent
        hamming_dist = sum(
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS)
        )
        return (100 + percent) * zeroifnull(hamming_dist) <= (
            100 - percent
        ) * _pair_size_sum()

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify materialised candidate pairs from their texts, which are smaller than their sets.

        A hub's text is replicated once per salt, and each salt bucket is verified independently.
        """
        salted_pairs = cut_lineage(
            _salt_pairs_by_hub(pairs.select("doc_id", "other_id"))
        )
        hub_salts = cut_lineage(salted_pairs.select("other_id", "piece").distinct())
        spokes = self._texts.join(
            broadcast_if_small(salted_pairs, MAX_BROADCAST_PAIRS), "doc_id"
        )
        hubs = self._texts.toDF("other_id", "other_text")
        hubs = hubs.join(broadcast_if_small(hub_salts, MAX_BROADCAST_PAIRS), "other_id")
        text_pairs = spokes.join(hubs, ["other_id", "piece"])
        return _canonicalize_pairs(
            text_pairs.mapInArrow(self._shingling.verify, EDGE_SCHEMA)
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate component, preserving all columns.

    Ties on id are broken by the lowest text. Rows with a null id are always kept.
    """
    components = JaccardJoin(documents, shingle_words, percent).components()
    duplicate_ids = cut_lineage(
        components.filter("doc_id != component_id").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    canonical_rows = rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "anti"
    )
    deduplicated = canonical_rows.withColumn("rank", rank).filter("rank = 1")
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _build_shared_postings(groups: DataFrame) -> DataFrame:
    """Explode prefixes into (`token`, `place`) postings, keeping those another set may share.

    Posting lists of tokens that the sketch estimates as frequent are salted into `pieces` buckets.
    """
    frequency = F.pow(2.0, col("levels")[col("place")] / LEVELS_PER_DOUBLING)
    postings = groups.select("*", posexplode("prefix").alias("place", "token")).select(
        "token",
        "leader",
        "size",
        "place",
        ceil(frequency / POSTINGS_PER_SALT).cast("int").alias("pieces"),
        (col("mixed") & (col("place") == 0)).alias("within"),
    )
    return (
        postings.withColumn("piece", pmod(F.hash("leader"), "pieces"))
        .withColumn("listed", count("*").over(Window.partitionBy("token", "piece")))
        .filter("listed > 1 OR pieces > 1 OR within")
        .drop("listed", "within")
    )


def _salt_pairs_by_hub(pairs: DataFrame) -> DataFrame:
    """Orient each pair so `other_id` is its hub (higher-degree endpoint), and add a salt, `piece`.

    A hub gets as many salts as needed to spread its pairs across the partitions. No document is the
    lower-degree endpoint of more than sqrt(2 * pairs) pairs, so that side needs no salting.
    """
    endpoints = pairs.select(explode(array("doc_id", "other_id")).alias("doc_id"))
    degrees = cut_lineage(endpoints.groupBy("doc_id").agg(count("*").alias("degree")))
    joined = join_dimension(pairs, degrees, Key.of("doc_id"))
    joined = join_dimension(
        joined, degrees.toDF("other_id", "other_degree"), Key.of("other_id")
    )

    should_swap = col("degree") > col("other_degree")
    spoke = when(should_swap, col("other_id")).otherwise(col("doc_id"))
    hub = when(should_swap, col("doc_id")).otherwise(col("other_id"))
    max_salts = SPLITS_PER_PARTITION * int(
        pairs.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF)
    )
    n_salts = least(
        ceil(greatest("degree", "other_degree") / PAIRS_PER_SALT), lit(max_salts)
    )
    salt = pmod(xxhash64(spoke), n_salts).cast("int")
    return joined.select(spoke, hub, salt).toDF("doc_id", "other_id", "piece")


def _pair_size_sum() -> Column:
    return col("one.size").cast("long") + col("other.size")


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    ordered_ids = {
        "doc_id": least("doc_id", "other_id"),
        "other_id": greatest("doc_id", "other_id"),
    }
    return pairs.filter("doc_id != other_id").withColumns(ordered_ids)


def _relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's `part` with its component label, leaving unmatched rows unchanged."""
    joined = rows.join(labels.withColumnRenamed("node", "part"), "part", "left")
    return joined.withColumn("part", coalesce("component", "part")).drop("component")
