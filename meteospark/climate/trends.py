"""Yearly trends using the seasonal Kendall slope estimator (Hirsch, Slack and Smith 1982).

Days are compared only with days of the same month in other years, which removes seasonality. The median of
those pairwise slopes is robust to isolated outliers.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf, when

from meteospark.functions.limits import PLAUSIBLE_RANGES, is_plausible

# Smaller changes are floating-point noise and are treated as ties.
MIN_CHANGE = 1e-9

_TREND_SCHEMA = (
    "pairs BIGINT, rising_pairs BIGINT, falling_pairs BIGINT, slope_per_year DOUBLE"
)


def compute_station_trends(station_days: DataFrame) -> DataFrame:
    """Compute the median slope and the counts of total, rising and falling day pairs per station and measure.

    Implausible values are excluded. Each series is passed to the UDF as one row of arrays, bounded in size by
    the number of calendar days. The pairs are never exploded into rows.
    """
    mean_cols = [f"avg_{name}" for name in PLAUSIBLE_RANGES]
    plausible_means = station_days.withColumns(
        {col: when(is_plausible(col), F.col(col)) for col in mean_cols}
    )
    series = (
        plausible_means.withColumn(
            "period", expr("year(formatted_date) * 12 + month(formatted_date)")
        )
        .selectExpr(
            "station_id",
            "period",
            f"stack(3, {', '.join(f'{m!r}, {m}' for m in mean_cols)}) AS (measure, value)",
        )
        .where("value IS NOT NULL")
        .groupBy("station_id", "measure")
        .agg(expr("sort_array(collect_list(struct(period, value))) AS days"))
        .where(
            "size(array_distinct(days.period)) > size(array_distinct(transform(days.period, p -> p % 12)))"
        )
    )
    trend = pandas_udf(_estimate_trends, _TREND_SCHEMA)(
        "days.period", "days.value"
    ).alias("trend")
    return series.select("station_id", "measure", trend).select(
        "station_id", "measure", "trend.*"
    )


def _estimate_trends(periods: pd.Series, values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(_estimate_trend, periods, values)))


def _estimate_trend(
    periods: np.ndarray, values: np.ndarray
) -> tuple[int, int, int, float]:
    """Return the pair counts and median slope of one series. ``periods`` must be month indices in ascending order."""
    months, start_indices = np.unique(periods, return_index=True)
    slopes = []
    for (earlier_month, earlier_values), (later_month, later_values) in combinations(
        zip(months.tolist(), np.split(values, start_indices[1:])), 2
    ):
        years_apart, month_offset = divmod(later_month - earlier_month, 12)
        if not month_offset:
            changes = np.subtract.outer(later_values, earlier_values).ravel()
            slopes.append(
                np.where(np.abs(changes) >= MIN_CHANGE, changes / years_apart, 0.0)
            )
    slopes = np.concatenate(slopes)
    return (
        len(slopes),
        (slopes > 0).sum(),
        (slopes < 0).sum(),
        np.median(slopes, overwrite_input=True),
    )
