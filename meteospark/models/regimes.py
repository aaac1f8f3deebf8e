"""Cluster station days into weather regimes.

k-means needs dozens of iterations, so it runs on a fine grid whose cells are weighted by row count.
The grid barely grows with the input. The full data is scanned only a few times, to refine the result.
"""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, var_pop

from meteospark.functions.limits import is_plausible
from meteospark.models.regression import feature_vector
from meteospark.schema import STATION_DAY_KEY
from meteospark.workspace import materialize_with_metrics

CELLS_PER_DEVIATION = 8

# Clustering has converged once at most this fraction of rows is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.02

_MEAN_COLUMNS = ("avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh")
_SCALED_COLUMNS = ("warmth", "dampness", "windiness")

Centroids = list[list[float]]


class _Clustering(NamedTuple):
    """An SQL expression that assigns cluster labels, with the resulting centroids and metrics."""

    label: str
    centres: Centroids
    squared_error: float
    relabelled_share: float


def weather_regimes(
    daily_df: DataFrame, num_regimes: int = 6, seed: int = 0
) -> DataFrame:
    """Return the plausible station days with their ``regime``, numbered from coldest to warmest.

    k-means runs on standardised temperature, humidity and wind. Its initialisation is random, so if
    simple temperature bins give a lower squared error, the clusters are initialised from those instead.
    """
    for name in _MEAN_COLUMNS:
        daily_df = daily_df.filter(is_plausible(name))
    daily_df, day_count = materialize_with_metrics(
        daily_df.select(*STATION_DAY_KEY, *_MEAN_COLUMNS), count("*")
    )
    if not day_count:
        return daily_df.withColumn("regime", lit(0))
    points_df, bin_sql = _scale_and_bin(daily_df, num_regimes)
    best = _refine_until_converged(
        points_df,
        _fill_missing_clusters(
            points_df, _fit_grid_centroids(points_df, num_regimes, seed), num_regimes
        ),
    )
    baseline = _evaluate_clustering(points_df, bin_sql)
    if baseline.squared_error < best.squared_error:
        best = _refine_until_converged(
            points_df,
            _fill_missing_clusters(points_df, baseline.centres, num_regimes),
            tolerated_share=0,
        )
    return points_df.selectExpr(*daily_df.columns, f"{best.label} AS regime")


def _scale_and_bin(daily_df: DataFrame, num_bins: int) -> tuple[DataFrame, str]:
    """Return the rows with standardised features, and an SQL expression for equal-frequency temperature bins."""
    # An infinite wind speed passes the non-negative check, so cap values to keep their squares finite.
    capped_exprs = [f"least({name}, 1e100)" for name in _MEAN_COLUMNS]
    quantiles_sql = ", ".join(f"{i / num_bins}D" for i in range(1, num_bins))
    bin_edges, *feature_stats = daily_df.selectExpr(
        f"percentile_approx(avg_temperature_c, array({quantiles_sql}))",
        *(
            f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"
            for expr in capped_exprs
        ),
    ).first()
    scaled_exprs = (
        f"({expr} - {mean}D) / {stddev}D AS {feature}" if stddev else f"0D AS {feature}"
        for feature, expr, (mean, stddev) in zip(
            _SCALED_COLUMNS, capped_exprs, feature_stats
        )
    )
    return daily_df.selectExpr("*", *scaled_exprs), " + ".join(
        f"int(avg_temperature_c > {edge}D)" for edge in bin_edges
    )


def _fit_grid_centroids(points_df: DataFrame, k: int, seed: int) -> Centroids:
    """Fit k-means on the weighted grid cells and return the centroids."""
    grid = points_df.groupBy(
        *(
            F.expr(f"floor({feature} * {CELLS_PER_DEVIATION}) AS cell_{feature}")
            for feature in _SCALED_COLUMNS
        )
    )
    mean_exprs = (avg(feature).alias(feature) for feature in _SCALED_COLUMNS)
    cells_df, cell_count = materialize_with_metrics(
        grid.agg(count("*").alias("weight"), *mean_exprs), count("*")
    )
    # Spark's k-means fails unless initialisation yields all k centroids. Each init step finds at least one.
    if cell_count <= k:
        return sorted(
            list(cell) for cell in cells_df.select(*_SCALED_COLUMNS).collect()
        )
    estimator = KMeans(
        k=k, seed=seed, initSteps=k - 1, maxIter=100, tol=0.01, weightCol="weight"
    )
    model = estimator.fit(cells_df.select(feature_vector(_SCALED_COLUMNS), "weight"))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _fill_missing_clusters(
    points_df: DataFrame, centroids: Centroids, k: int
) -> _Clustering:
    """Assign points to ``centroids``, seeding new clusters from the farthest point while there are fewer than ``k``."""
    current = _evaluate_clustering(points_df, _nearest_centroid_sql(centroids))
    while len(current.centres) < k:
        farthest_sql = f"max_by(array({', '.join(_SCALED_COLUMNS)}), array_min({_squared_distances_sql(current.centres)}))"
        candidate = _evaluate_clustering(
            points_df,
            _nearest_centroid_sql(
                sorted([*current.centres, *points_df.selectExpr(farthest_sql).first()])
            ),
        )
        if candidate.squared_error >= current.squared_error:
            break
        current = candidate
    return current


def _refine_until_converged(
    points_df: DataFrame,
    current: _Clustering,
    tolerated_share: float = CONVERGENCE_TOLERANCE,
) -> _Clustering:
    """Run Lloyd iterations until at most ``tolerated_share`` of points would be relabelled or the fit stops improving."""
    while True:
        candidate = _evaluate_clustering(
            points_df, _nearest_centroid_sql(current.centres), current.label
        )
        is_improvement = candidate.squared_error < current.squared_error and len(
            candidate.centres
        ) == len(current.centres)
        if candidate.relabelled_share <= tolerated_share or not is_improvement:
            return current
        current = candidate


def _squared_distances_sql(centroids: Centroids) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {coord}D, 2)"
            for feature, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"


def _nearest_centroid_sql(centroids: Centroids) -> str:
    return f"int(array_position({_squared_distances_sql(centroids)}, array_min({_squared_distances_sql(centroids)})) - 1)"


def _evaluate_clustering(
    points_df: DataFrame, label_sql: str, previous_label_sql: str = "NULL"
) -> _Clustering:
    clusters = sorted(
        points_df.selectExpr(
            *_SCALED_COLUMNS,
            f"{label_sql} AS label",
            f"{previous_label_sql} AS former_label",
        )
        .groupBy("label")
        .agg(
            array(*(avg(feature) for feature in _SCALED_COLUMNS)).alias("centre"),
            sum(var_pop(feature) for feature in _SCALED_COLUMNS).alias("variance"),
            count("*").alias("days"),
            F.expr("count_if(label != former_label) AS relabelled"),
        )
        .collect()
    )
    return _Clustering(
        label_sql,
        centres=[cluster.centre for cluster in clusters],
        squared_error=sum(cluster.days * cluster.variance for cluster in clusters),
        relabelled_share=sum(cluster.relabelled for cluster in clusters)
        / sum(cluster.days for cluster in clusters),
    )
