"""Temperature offsets and level shifts of each station relative to its climate zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr

from meteospark.functions.limits import is_plausible
from meteospark.operators.joins import LookupTable, with_group_aggregates
from meteospark.operators.stations import filter_known_zone
from meteospark.schema import STATION_DAY_KEY
from meteospark.workspace import materialize

_ZONE_DAY = ("climate_zone", "formatted_date")


def station_offsets(
    station_days: DataFrame, stations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each station's temperature offset from its zone, allowing for stations covering different periods.

    Temperature is modelled as a level per zone and date plus an offset per station, fitted by alternating
    least squares. The daily rows are shuffled once, by station, and every iteration reuses that shuffle.
    Only the levels, whose row count doesn't grow with the number of stations, are passed between iterations.
    """
    zoned_temperatures = _get_zoned_temperatures(station_days, stations)
    initial_levels = LookupTable(
        zoned_temperatures.groupBy(*_ZONE_DAY).agg(avg("temperature").alias("level")),
        _ZONE_DAY,
    )
    partitioned_by_station = zoned_temperatures.repartition("station_id")
    offset_expr = "avg(temperature - level) OVER (PARTITION BY station_id)"
    days_with_levels = initial_levels.join(
        partitioned_by_station if initial_levels.is_small else zoned_temperatures
    )
    for _ in range(iterations - 1):
        levels = days_with_levels.selectExpr(
            *_ZONE_DAY, f"temperature - {offset_expr} AS level"
        )
        levels = levels.groupBy(*_ZONE_DAY).agg(avg("level").alias("level"))
        # Updated levels have the same keys as the initial ones, so the initial broadcast size check still applies.
        if initial_levels.is_small:
            days_with_levels = partitioned_by_station.join(
                broadcast(levels), list(_ZONE_DAY), "left"
            )
        else:
            days_with_levels = LookupTable(levels, _ZONE_DAY).join(zoned_temperatures)
    return days_with_levels.groupBy("station_id", "climate_zone").agg(
        count("*").alias("day_count"), expr("avg(temperature - level) AS offset_c")
    )


def detect_level_shifts(
    station_days: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Find the best single change point in each station's temperature difference from the rest of its zone."""
    zone_aggs = [
        F.sum("temperature").alias("zone_sum"),
        count("*").alias("zone_stations"),
    ]
    differences = (
        with_group_aggregates(
            _get_zoned_temperatures(station_days, stations), _ZONE_DAY, zone_aggs
        )
        .filter("zone_stations > 1")
        .selectExpr(
            *STATION_DAY_KEY,
            "temperature - (zone_sum - temperature) / (zone_stations - 1) AS difference",
        )
    )
    preceding_window = "OVER (PARTITION BY station_id ORDER BY formatted_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    station_window = "OVER (PARTITION BY station_id)"
    candidate_splits = (
        differences.selectExpr(
            "station_id",
            "formatted_date AS shift_date",
            f"count(*) {preceding_window} AS days_before",
            f"count(*) {station_window} - count(*) {preceding_window} AS days_after",
            f"sum(difference) {preceding_window} AS sum_before",
            f"sum(difference) {station_window} AS sum_all",
        )
        .filter(f"days_before >= {min_days} AND days_after >= {min_days}")
        .withColumn(
            "shift_c",
            expr("(sum_all - sum_before) / days_after - sum_before / days_before"),
        )
    )
    # Score each split by its explained sum of squares, rounded so that floating-point noise doesn't break ties.
    score_expr = "round(shift_c * shift_c * days_before * days_after / (days_before + days_after), 9)"
    best_split_expr = f"min_by(struct(shift_date, days_before, days_after, shift_c), struct(-{score_expr}, shift_date)) AS best"
    return (
        candidate_splits.groupBy("station_id")
        .agg(expr(best_split_expr))
        .select("station_id", "best.*")
    )


def _get_zoned_temperatures(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    plausible_days = station_days.filter(is_plausible("avg_temperature_c"))
    return materialize(
        filter_known_zone(
            plausible_days.selectExpr(
                *STATION_DAY_KEY, "avg_temperature_c AS temperature"
            ),
            stations,
        )
    )
