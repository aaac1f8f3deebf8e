"""Apply manually maintained seasonal temperature bounds and derive new bounds from the data."""

from pyspark.sql import DataFrame

from meteospark.operators.clipping import sigma_clip
from meteospark.operators.quantiles import compute_exact_quantiles
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.operators.stations import ZoneLimits, filter_known_zone, with_zone
from meteospark.plans.summaries import with_month
from meteospark.schema import STATION_DAY_KEY, STATION_MONTH_KEY
from meteospark.workspace import materialize


def zone_bound_outliers(
    daily: DataFrame, stations: DataFrame, limits: ZoneLimits
) -> DataFrame:
    """Return station days whose mean temperature is 'missing', or too 'low' or 'high' for the climate zone and month."""
    reason = (
        "CASE WHEN avg_temperature_c IS NULL THEN 'missing' WHEN avg_temperature_c < lo_c THEN 'low'"
        " WHEN avg_temperature_c > hi_c THEN 'high' END AS reason"
    )
    daily_with_limits = limits.attach(with_zone(with_month(daily), stations))
    return daily_with_limits.selectExpr(
        *STATION_DAY_KEY, "climate_zone", "avg_temperature_c", "lo_c", "hi_c", reason
    ).filter("reason IS NOT NULL")


def compute_percentile_bounds(
    daily: DataFrame, stations: DataFrame, tail: float = 0.01
) -> DataFrame:
    """Compute the median and the ``tail`` and ``1 - tail`` quantiles of daily temperature by zone and month of year."""
    group_keys = ["climate_zone", "month"]
    quantiles = {"lo_c": tail, "median_c": 0.5, "hi_c": 1 - tail}
    daily_with_zone = materialize(
        filter_known_zone(with_month(daily), stations).select(
            *group_keys, "station_id", "avg_temperature_c"
        )
    )
    bounds = compute_exact_quantiles(
        daily_with_zone, group_keys, "avg_temperature_c", ["station_id"], quantiles
    )
    return bounds.withColumnRenamed("value_count", "station_days")


def compute_sigma_clipped_bounds(
    observations: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute bounds around the sigma-clipped mean temperature by station and month of year."""
    readings = get_latest_readings_by_station(
        observations, ["month", "temperature_c"]
    ).union()
    return sigma_clip(
        readings, STATION_MONTH_KEY, "temperature_c", num_stddevs
    ).selectExpr(
        *STATION_MONTH_KEY,
        "passes AS rounds",
        "kept AS kept_values",
        "total - kept AS discarded_values",
        "mean AS mean_c",
        f"mean - {num_stddevs}D * deviation AS lo_c",
        f"mean + {num_stddevs}D * deviation AS hi_c",
    )
