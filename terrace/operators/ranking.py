"""Per-group order statistics that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, row_number

from terrace.operators.joins import Key, key_join


def top_k(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle (`WindowGroupLimit` in the plan).
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def lower_median(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    band_width: float,
) -> DataFrame:
    """Compute the exact median of `value_col` per group, taking the lower of two middle values."""
    return exact_percentiles(
        histogram, group_col, value_col, weight_col, band_width, [50]
    ).select(group_col, value_col)


def exact_percentiles(
    histogram: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    band_width: float,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the nearest-rank value per group and `percentile`, with the group's `total` weight.

    `histogram` has one row per group and value, with its frequency in `weight_col`. The first pass
    sums weights in bands of `band_width` to locate each percentile's band; the second sorts only
    that band. Null values are ignored, and groups with only nulls are omitted.
    """
    banded = histogram.filter(col(value_col).isNotNull()).select(
        group_col,
        value_col,
        col(weight_col).alias("weight"),
        floor(col(value_col) / band_width).alias("band"),
    )
    group_window = Window.partitionBy(group_col)
    percentile_bands = (
        banded.groupBy(group_col, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("total", F.sum("weight").over(group_window))
        .withColumn(
            "below", F.sum("weight").over(group_window.orderBy("band")) - col("weight")
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn(
            "place", expr("greatest((total * percentile + 99) div 100, 1) - below")
        )
        .filter(col("place").between(1, col("weight")))
        .drop("weight", "below")
    )
    band_window = Window.partitionBy(group_col, "percentile").orderBy(value_col)
    return (
        key_join(
            banded, percentile_bands, Key.of(group_col, "band", null_safe=True), "inner"
        )
        .withColumn("reached", F.sum("weight").over(band_window))
        .filter(col("reached") >= col("place"))
        .groupBy(group_col, "percentile", "total")
        .agg(F.min(value_col).alias(value_col))
    )
