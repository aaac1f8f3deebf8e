"""Sigma clipping: iteratively remove outliers until none remain.

Each group is first reduced to its distinct values and their counts. Sensors have a finite
resolution, so this makes even a huge group small enough to process in a single task. Groups that
are still too large fall back to distributed iterations, with the same result.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, pandas_udf, percentile_approx

from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.workspace import materialize, materialize_with_metrics

VALUES_PER_TASK = 20_000

# Keep values exactly on the threshold, even if floating-point rounding puts them slightly beyond it.
_TOLERANCE = 1 + 1e-12
_RESULT_SCHEMA = "passes INT, kept BIGINT, total BIGINT, mean DOUBLE, deviation DOUBLE"


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Clip each group's non-null values at ``num_stddevs`` population standard deviations.

    Returns one row per key with the number of ``passes`` that removed outliers, the ``kept`` and ``total``
    value counts, and the final ``mean`` and ``deviation``.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one deviation could discard every value"
        )
    values_df = df.where(f"{value_col} IS NOT NULL").selectExpr(
        *keys, f"{value_col} AS value"
    )
    value_counts_df = materialize(
        values_df.groupBy(*keys, "value").agg(count("*").alias("weight"))
    )
    oversized_keys_df = (
        value_counts_df.groupBy(*keys)
        .count()
        .where(f"count > {VALUES_PER_TASK}")
        .select(*keys)
    )
    if oversized_keys_df.isEmpty():
        return _clip_in_tasks(value_counts_df, keys, num_stddevs)
    oversized_lookup = LookupTable(oversized_keys_df, keys)
    converged_dfs = _clip_iteratively(
        materialize(oversized_lookup.join(value_counts_df, "left_semi")),
        keys,
        num_stddevs,
    )
    return reduce(
        DataFrame.unionByName,
        converged_dfs,
        _clip_in_tasks(
            oversized_lookup.join(value_counts_df, "left_anti"), keys, num_stddevs
        ),
    )


def _clip_in_tasks(
    value_counts_df: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    @pandas_udf(_RESULT_SCHEMA)
    def clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        group_ids = np.repeat(np.arange(len(values)), values.map(len))
        with np.errstate(invalid="ignore", over="ignore"):
            return _clip_groups(
                group_ids,
                np.concatenate(list(values)),
                np.concatenate(list(weights)),
                num_stddevs,
            )

    grouped_df = value_counts_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(value, weight))) AS tally")
    )
    return grouped_df.select(
        *keys, clip_udf("tally.value", "tally.weight").alias("outcome")
    ).select(*keys, "outcome.*")


def _clip_groups(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray, num_stddevs: float
) -> pd.DataFrame:
    """Sigma-clip a batch of groups at once. ``group_ids`` must be sorted and numbered consecutively from 0."""
    total_counts = np.bincount(group_ids, weights).astype(np.int64)
    passes = np.zeros(len(total_counts), np.int32)
    while True:
        kept_counts = np.bincount(group_ids, weights).astype(np.int64)
        # Centre on one of the group's own values so a constant group has a standard deviation of exactly zero.
        origin = values[np.searchsorted(group_ids, np.arange(len(total_counts)))]
        offsets = values - origin[group_ids]
        mean_offset = np.bincount(group_ids, weights * offsets) / kept_counts
        distance = np.abs(offsets - mean_offset[group_ids])
        stddev = np.sqrt(np.bincount(group_ids, weights * distance**2) / kept_counts)
        is_outlier = distance > num_stddevs * _TOLERANCE * stddev[group_ids]
        if not is_outlier.any():
            return pd.DataFrame(
                dict(
                    passes=passes,
                    kept=kept_counts,
                    total=total_counts,
                    mean=origin + mean_offset,
                    deviation=stddev,
                )
            )
        passes[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        values = values[~is_outlier]
        weights = weights[~is_outlier]


def _clip_iteratively(
    value_counts_df: DataFrame, keys: Sequence[str], num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the groups that converge in each pass. Only a group's clipping bounds change between passes."""
    bounds_df = value_counts_df.groupBy(*keys).agg(
        F.sum("weight").alias("total"),
        percentile_approx("value", 0.5, 100).alias("origin"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    mean_offset_sql = "sum(weight * (value - origin)) / sum(weight)"
    mean_square_sql = "sum(weight * pow(value - origin, 2)) / sum(weight)"
    threshold_sql = f"{num_stddevs * _TOLERANCE}D * deviation"
    passes, has_outliers = 0, True
    while has_outliers:
        moments_df = (
            join_lookup(value_counts_df, bounds_df, keys, "inner")
            .where("value BETWEEN lo AND hi")
            .groupBy(*keys, "total", "origin")
            .agg(
                F.sum("weight").alias("kept"),
                F.min("value").alias("least"),
                F.max("value").alias("most"),
                expr(f"origin + {mean_offset_sql} AS mean"),
                expr(
                    f"sqrt(greatest({mean_square_sql} - pow({mean_offset_sql}, 2), 0)) AS spread"
                ),
            )
            .selectExpr("*", "if(least = most, 0, spread) AS deviation")
            .selectExpr(
                "*",
                f"greatest(least, mean - {threshold_sql}) AS lo",
                f"least(most, mean + {threshold_sql}) AS hi",
            )
            .selectExpr(
                "*",
                "least < most AND NOT isnan(deviation) AND (least < lo OR most > hi) AS discards",
            )
        )
        moments_df, has_outliers = materialize_with_metrics(
            moments_df, count_if("discards")
        )
        converged_df = moments_df.where("NOT discards")
        yield converged_df.selectExpr(
            *keys, f"{passes} AS passes", "kept", "total", "mean", "deviation"
        )
        bounds_df = moments_df.where("discards").select(
            *keys, "total", "origin", "lo", "hi"
        )
        passes += 1
