"""Summaries by calendar month, hour of day, climate zone and wind class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, hour, month, year

from meteospark.functions.limits import is_plausible
from meteospark.operators.aggregate import agg_means_from_totals, totals_by, unique_mode
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.operators.stations import with_zone_or_unknown
from meteospark.plans.summaries import with_month
from meteospark.schema import STATION_MONTH_KEY

_PRIMARY_MEASURES = ("temperature_c", "humidity", "wind_speed_kmh")
_STATION_MONTH_KEYS = ("station_id", "year", "month")


def compare_year_over_year(cleaned_readings: DataFrame) -> DataFrame:
    """Aggregate by station and calendar month, adding the mean temperature for the same month of the previous year."""
    measures = ["temperature_c", "humidity"]
    station_months = (
        totals_by(
            _with_year_and_month(cleaned_readings),
            [*_STATION_MONTH_KEYS, "precip_type"],
            measures,
        )
        .groupBy(*_STATION_MONTH_KEYS)
        .agg(
            F.sum("row_count").alias("readings"),
            *agg_means_from_totals(measures),
            unique_mode("precip_type", "row_count").alias("mode_precip_type"),
        )
    )
    prev_year_window = "PARTITION BY station_id, month ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return station_months.selectExpr(
        "*",
        f"max(avg_temperature_c) OVER ({prev_year_window}) AS previous_temperature_c",
    )


def roll_up_by_zone(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up daily station summaries to four grains: 'month' and 'year' per zone, 'zone', and 'all'.

    The input is pre-aggregated by station and month because a rollup replicates each row once per grain.
    """
    daily_means = _with_year_and_month(station_days).withColumnsRenamed(
        {f"avg_{name}": name for name in _PRIMARY_MEASURES}
    )
    zone_rollup = (
        with_zone_or_unknown(
            totals_by(daily_means, _STATION_MONTH_KEYS, _PRIMARY_MEASURES), stations
        )
        .rollup("climate_zone", "year", "month")
        .agg(
            expr(
                "array('month', 'year', 'zone', 'all')[bit_count(grouping_id())] AS grain"
            ),
            count_distinct("station_id").alias("stations"),
            F.sum("row_count").alias("station_days"),
            *agg_means_from_totals(_PRIMARY_MEASURES),
        )
    )
    return zone_rollup.select(
        "grain", *(name for name in zone_rollup.columns if name != "grain")
    )


def compute_diurnal_cycle(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the primary measures by zone, month of year and local hour, weighting all stations equally."""
    readings = get_latest_readings_by_station(
        observations, ["local_time", *_PRIMARY_MEASURES]
    ).union()
    station_means = readings.groupBy(
        "station_id",
        month("local_time").alias("month"),
        hour("local_time").alias("local_hour"),
    ).agg(
        count("*").alias("readings"),
        *(avg(name).alias(name) for name in _PRIMARY_MEASURES),
    )
    return (
        with_zone_or_unknown(station_means, stations)
        .groupBy("climate_zone", "month", "local_hour")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("stations"),
            *(avg(name).alias(f"avg_{name}") for name in _PRIMARY_MEASURES),
        )
    )


def compute_wind_strength_frequency(station_days: DataFrame) -> DataFrame:
    """Compute the count and share of days in each wind class, per station and month of year."""
    labelled_days = with_month(station_days).fillna("Unclassified", ["wind_strength"])
    counts = labelled_days.groupBy(*STATION_MONTH_KEY, "wind_strength").agg(
        count("*").alias("day_count")
    )
    return counts.selectExpr(
        "*", "day_count / sum(day_count) OVER (PARTITION BY station_id, month) AS share"
    )


def compute_degree_days(station_days: DataFrame, base_c: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per station and calendar month, with year-to-date totals."""
    station_months = (
        _with_year_and_month(station_days.filter(is_plausible("avg_temperature_c")))
        .groupBy(*_STATION_MONTH_KEYS)
        .agg(
            count("*").alias("day_count"),
            expr(
                f"sum(greatest({base_c}D - avg_temperature_c, 0)) AS heating_degree_days"
            ),
            expr(
                f"sum(greatest(avg_temperature_c - {base_c}D, 0)) AS cooling_degree_days"
            ),
        )
    )
    ytd_window = "OVER (PARTITION BY station_id, year ORDER BY month)"
    return station_months.selectExpr(
        "*",
        f"sum(heating_degree_days) {ytd_window} AS heating_to_date",
        f"sum(cooling_degree_days) {ytd_window} AS cooling_to_date",
    )


def _with_year_and_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"year": year("formatted_date"), "month": month("formatted_date")}
    )
