"""Cluster users by the time of day of their views."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from terrace.functions.times import PARTS_OF_DAY, part_of_day
from terrace.operators.columns import filter_not_null
from terrace.session import cached, cut_lineage

SHARE_COLUMNS = [f"{part}_share" for part in PARTS_OF_DAY]
SEEDS = range(5)


def daypart_segments(views: DataFrame, segments: int = 4) -> DataFrame:
    """Return each user's morning, afternoon and evening view shares and k-means `segment`.

    Users are weighted equally, regardless of view count. Segments are numbered by descending
    morning share so that labels stay comparable across fits.
    """
    share_exprs = [
        (count_if(part_of_day("timestamp") == part) / count("*")).alias(name)
        for part, name in zip(PARTS_OF_DAY, SHARE_COLUMNS)
    ]
    users = cut_lineage(
        filter_not_null(views, "user_id", "timestamp")
        .groupBy("user_id")
        .agg(*share_exprs)
    )
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in _fit_centroids(users, segments)
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(users: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means to the distinct feature vectors, weighted by user count."""
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    with cached(assembler.transform(users.groupBy(*SHARE_COLUMNS).count())) as points:
        sample = points.select(*SHARE_COLUMNS).take(segments + 1)
        if len(sample) <= segments:
            return sorted(map(list, sample), reverse=True) or [
                [0.0] * len(SHARE_COLUMNS)
            ]
        # A fit can produce an empty cluster; retrying with another seed almost always fixes it.
        for seed in SEEDS:
            k_means = KMeans(
                k=segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
            )
            model = k_means.fit(points)
            if all(model.summary.clusterSizes):
                break
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )
