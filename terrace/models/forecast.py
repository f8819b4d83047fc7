"""Seven-day forecast of daily views per platform and part of the day.

Most groups are too small to estimate their own weekly seasonality, so the model pools them:

    views = baseline total for that weekday * the group's share of the total

The baseline is the weekday's weighted median. Outlier days, such as campaigns or outages, are
excluded when fitting the shares. The full history is used, weighted by recency, so that the level
follows the trend and spurious dates caused by clock skew have negligible influence.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    lit,
    posexplode,
    to_date,
    when,
)

from terrace.functions.times import truncate_to_utc_second
from terrace.operators.columns import (
    PART_OF_DAY_COLUMN,
    with_part_of_day,
    filter_not_null,
)
from terrace.session import cut_lineage

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 28
# A day is an outlier if its total differs from the expected total by more than this factor.
OUTLIER_FACTOR = 1.25
# Weight of the overall median in each weekday's median. A fallback when recent data is missing.
POOLED_WEIGHT = 0.01


def forecast_traffic(views: DataFrame, first_day: date | None = None) -> DataFrame:
    """Forecast `predicted_views` for seven days from `first_day` (default: today).

    Only earlier views are used. The result covers every platform and part of the day with at least
    one view, and includes `last_week_views`, the count seven days earlier, for comparison.
    """
    start_date = lit(first_day or truncate_to_utc_second().date())
    age = datediff(start_date, to_date("timestamp"))
    past_views = with_part_of_day(
        filter_not_null(views, "platform").filter(col("timestamp") < start_date)
    )
    daily_counts = cut_lineage(
        past_views.groupBy("platform", PART_OF_DAY_COLUMN, age.alias("age")).count()
    )
    totals = (
        daily_counts.groupBy("age")
        .agg(F.sum("count").alias("total"))
        .toArrow()
        .sort_by("age")
    )
    baselines, weights = _fit_weekly_seasonality(
        totals["age"].to_numpy(), totals["total"].to_numpy()
    )
    weights_by_age = views.sparkSession.createDataFrame(
        pa.table({"age": totals["age"], "weight": weights})
    )

    count, days_ahead = col("count"), col("ahead")
    last_week_counts = [
        F.sum(when(col("age") == n, count).otherwise(0))
        for n in range(DAYS_PER_WEEK, 0, -1)
    ]
    group_stats = (
        daily_counts.join(weights_by_age, "age")
        .groupBy("platform", PART_OF_DAY_COLUMN)
        .agg(
            F.sum(count * col("weight")).alias("share"),
            array(*last_week_counts).alias("last_week"),
        )
    )
    return group_stats.select(
        "*", posexplode("last_week").alias("ahead", "last_week_views")
    ).select(
        "platform",
        PART_OF_DAY_COLUMN,
        date_add(start_date, days_ahead).alias("view_date"),
        "last_week_views",
        (col("share") * lit(baselines)[days_ahead]).alias("predicted_views"),
    )


def _fit_weekly_seasonality(
    ages: np.ndarray, totals: np.ndarray
) -> tuple[list[float], np.ndarray]:
    """Return the baseline total for each forecast day and the weight of each historical day.

    The inputs cover the days with views, sorted by ascending age. A group's share is the weighted
    sum of its daily views.
    """
    if not len(ages):
        return [0.0] * DAYS_PER_WEEK, np.zeros(0)
    recency_weights = 0.5 ** ((ages - ages[0]) / HALF_LIFE_DAYS)
    weekday = -ages % DAYS_PER_WEEK
    pooled_median = _weighted_median(totals, recency_weights)
    baselines = [
        _weighted_median(
            np.append(totals[mask], pooled_median),
            np.append(recency_weights[mask], POOLED_WEIGHT),
        )
        for mask in (weekday == day for day in range(DAYS_PER_WEEK))
    ]
    expected = np.array(baselines)[weekday]
    # Compare each day with a centered rolling median so steady growth isn't flagged as an outlier.
    ratio = totals / expected
    window_bounds = zip(
        np.searchsorted(ages, ages - DAYS_PER_WEEK),
        np.searchsorted(ages, ages + DAYS_PER_WEEK, "right"),
    )
    rolling_median = np.array(
        [np.median(ratio[start:end]) for start, end in window_bounds]
    )
    is_inlier = (ratio <= rolling_median * OUTLIER_FACTOR) & (
        ratio >= rolling_median / OUTLIER_FACTOR
    )
    weights = is_inlier * recency_weights
    return baselines, weights / (weights @ expected or 1)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
