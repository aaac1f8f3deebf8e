"""Time series quality checks on each station's readings: gaps, stuck sensors and spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from meteospark.functions.timestamps import MILLIS_PER_HOUR, period_index
from meteospark.operators.ordered import (
    find_equal_value_runs,
    assign_time_blocks,
    filter_with_adjacent_rows,
)
from meteospark.operators.readings import (
    parse_readings_by_station,
    get_latest_readings_by_station,
)
from meteospark.schema import READING_KEY, STATION_KEY

DEFAULT_INTERVAL_MINUTES = 720
STUCK_SENSOR_MEASURES = ("temperature_c", "wind_speed_kmh", "pressure_millibars")

# Reporting intervals are whole minutes, so a gap is always longer than two minutes.
_GAP_THRESHOLD_MILLIS = 2 * 60_000


def reporting_gaps(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Find gaps between readings that exceed twice the station's expected reporting interval.

    Instants are pre-aggregated to the min and max of each two-minute bucket. This preserves every gap and
    bounds the size of a station's window partition by its time range.
    """

    def find_candidate_gaps(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("station_id", period_index("instant", _GAP_THRESHOLD_MILLIS))
            .agg(F.min("instant").alias("gap_end"), F.max("instant").alias("last"))
            .withColumn(
                "gap_start",
                lag("last").over(Window.partitionBy("station_id").orderBy("gap_end")),
            )
        )

    gap_hours_expr = f"millis / {MILLIS_PER_HOUR} AS gap_hours"
    return (
        parse_readings_by_station(observations, "instant")
        .map(find_candidate_gaps)
        .map(lambda df: _with_interval(df, stations))
        .union()
        .withColumn("millis", expr("unix_millis(gap_end) - unix_millis(gap_start)"))
        .filter("millis > 2 * 60000L * interval_minutes")
        .selectExpr(
            "station_id", "gap_start", "gap_end", gap_hours_expr, "interval_minutes"
        )
    )


def stuck_sensor_runs(
    observations: DataFrame,
    measures: Sequence[str] = STUCK_SENSOR_MEASURES,
    min_readings: int = 4,
) -> DataFrame:
    """Find runs of consecutive identical values from a sensor. Missing values are skipped."""
    time_blocks = assign_time_blocks(
        get_latest_readings_by_station(observations, measures), "instant"
    )
    runs = time_blocks.map(
        lambda df: find_equal_value_runs(
            df, STATION_KEY, "instant", measures, min_readings
        )
    ).union()
    return runs.selectExpr(
        *STATION_KEY,
        "measure",
        "run_start",
        "run_end",
        "run_length AS readings",
        "value AS stuck_value",
    )


def temperature_spikes(
    observations: DataFrame, min_jump_c: float = 10, max_hours: float = 12
) -> DataFrame:
    """Find readings more than ``min_jump_c`` above or below both adjacent readings, each within ``max_hours``."""
    max_gap_millis = max_hours * MILLIS_PER_HOUR
    is_spike = f"""
        unix_millis(instant) - unix_millis(previous_instant) <= {max_gap_millis}
        AND unix_millis(next_instant) - unix_millis(instant) <= {max_gap_millis}
        AND (nanvl(temperature_c - greatest(previous_temperature_c, next_temperature_c), 0) > {min_jump_c}
             OR nanvl(least(previous_temperature_c, next_temperature_c) - temperature_c, 0) > {min_jump_c})
    """
    spikes = (
        assign_time_blocks(
            get_latest_readings_by_station(observations, ["row_seq", "temperature_c"]),
            "instant",
        )
        .map(lambda df: df.filter("temperature_c IS NOT NULL"))
        .map(
            lambda df: filter_with_adjacent_rows(
                df, STATION_KEY, "instant", ["temperature_c"], is_spike
            )
        )
    )
    return spikes.union().selectExpr(
        "row_seq",
        *READING_KEY,
        "temperature_c",
        "previous_temperature_c AS previous_c",
        "next_temperature_c AS next_c",
    )


def _with_interval(df: DataFrame, stations: DataFrame) -> DataFrame:
    intervals = stations.select("station_id", "interval_minutes").filter(
        "interval_minutes > 0"
    )
    return df.join(intervals, "station_id", "left").fillna(
        DEFAULT_INTERVAL_MINUTES, ["interval_minutes"]
    )
