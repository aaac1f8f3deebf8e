"""Detect multivariate outliers: readings whose measures are individually plausible but jointly unusual for the station."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, pandas_udf

from meteospark.operators.hot_keys import GROUP_SIZE_COLUMN
from meteospark.operators.joins import join_lookup
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.schema import MEASURES, READING_KEY, STATION_KEY
from meteospark.workspace import materialize

MIN_READINGS = 100
MIN_DETERMINANT = 1e-9

_UPPER_TRIANGLE = list(combinations_with_replacement(range(len(MEASURES)), 2))


def multivariate_outliers(observations: DataFrame, max_score: float = 40) -> DataFrame:
    """Return complete readings whose squared Mahalanobis distance from the station mean exceeds ``max_score``.

    Spark aggregates each station's covariances, a pandas UDF inverts those small matrices, and a column
    expression scores the readings. A station's readings are never collected into a single task.
    """
    readings_df = materialize(
        get_latest_readings_by_station(observations, ["row_seq", *MEASURES])
        .union()
        .dropna(subset=list(MEASURES))
    )
    centred_exprs = [f"({name} - mean_{name})" for name in MEASURES]
    # The inverse is symmetric, so each off-diagonal term is counted twice.
    score_sql = " + ".join(
        f"{1 if i == j else 2} * inverse_{i}_{j} * {centred_exprs[i]} * {centred_exprs[j]}"
        for i, j in _UPPER_TRIANGLE
    )
    return (
        join_lookup(readings_df, _fit_station_models(readings_df), STATION_KEY, "inner")
        .selectExpr("row_seq", *READING_KEY, f"{score_sql} AS score")
        .where(f"score > {max_score}")
    )


def _fit_station_models(readings_df: DataFrame) -> DataFrame:
    """Compute the means and inverse covariance matrix entries for each station that can be modelled."""
    # sum and var_pop need fewer aggregation buffer fields than avg and covar_pop, just within the codegen limit.
    covariances_sql = ", ".join(
        (
            f"var_pop({MEASURES[i]})"
            if i == j
            else f"covar_pop({MEASURES[i]}, {MEASURES[j]})"
        )
        for i, j in _UPPER_TRIANGLE
    )
    moments_df = readings_df.groupBy("station_id").agg(
        count("*").alias(GROUP_SIZE_COLUMN),
        expr(" AND ".join(f"min({name}) < max({name})" for name in MEASURES)).alias(
            "all_vary"
        ),
        expr(f"array({covariances_sql})").alias("covariances"),
        *(expr(f"sum({name}) / count(*) AS mean_{name}") for name in MEASURES),
    )
    invert_udf = pandas_udf(_invert_covariances, "ARRAY<DOUBLE>")
    return (
        moments_df.where(f"all_vary AND {GROUP_SIZE_COLUMN} >= {MIN_READINGS}")
        .withColumn("inverse", invert_udf("covariances"))
        .selectExpr(
            "station_id",
            GROUP_SIZE_COLUMN,
            *(f"mean_{name}" for name in MEASURES),
            *(
                f"inverse[{idx}] AS inverse_{i}_{j}"
                for idx, (i, j) in enumerate(_UPPER_TRIANGLE)
            ),
        )
    )


def _invert_covariances(triangles: pd.Series) -> pd.Series:
    """Return the upper triangle of each inverse, or None where the correlation matrix is near-singular."""
    row_idx, col_idx = np.transpose(_UPPER_TRIANGLE)
    covariance = np.empty((len(triangles), len(MEASURES), len(MEASURES)))
    covariance[:, row_idx, col_idx] = covariance[:, col_idx, row_idx] = np.stack(
        triangles
    )
    with np.errstate(all="ignore"):
        stddev = np.sqrt(np.diagonal(covariance, axis1=1, axis2=2))
        scale = stddev[:, :, None] * stddev[:, None, :]
        correlation = covariance / scale
        invertible = np.linalg.det(correlation) >= MIN_DETERMINANT
    inverses = iter(
        (np.linalg.inv(correlation[invertible]) / scale[invertible])[
            :, row_idx, col_idx
        ]
    )
    return pd.Series(
        [
            next(inverses).tolist() if is_invertible else None
            for is_invertible in invertible
        ]
    )
