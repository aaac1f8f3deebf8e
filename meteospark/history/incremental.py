"""Incrementally refresh the daily station summaries after corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from meteospark.functions.timestamps import possible_local_dates
from meteospark.history.corrections import latest_corrections
from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.operators.readings import parse_readings
from meteospark.plans.summaries import station_days, with_month
from meteospark.schema import (
    INPUT_SCHEMAS,
    MEASURES,
    READING_COLUMNS,
    READING_KEY,
    STATION_KEY,
    STATION_DAILY_SCHEMA,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.partitioned import STATION_BUCKETS, AppendOnlyTable, by_station
from meteospark.workspace import materialize

# Changes to a mean within this tolerance are stored but not reported.
CHANGE_TOLERANCE = 1e-6


class CorrectedDays:
    """Daily station summaries and a log of all corrections applied to them, both bucketed by station."""

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = STATION_BUCKETS
    ):
        self.days = MutableTable(
            spark,
            f"{folder}/station_daily_weather",
            STATION_DAILY_SCHEMA,
            by_station(buckets),
        )
        self.log = AppendOnlyTable(
            spark,
            f"{folder}/corrections",
            INPUT_SCHEMAS["corrections"],
            by_station(buckets),
        )

    def load(self, observations: DataFrame) -> None:
        """Write the initial daily summaries. Call this once, before applying any corrections."""
        self.days.overwrite(station_days(observations))

    def correct(self, observations: DataFrame, corrections: DataFrame) -> DataFrame:
        """Apply new corrections, which may arrive in any order, and return the changed station days.

        A correction changes the monthly means used for imputation, so it can affect other days, but only for the
        same station and month of year. Only those groups are recomputed, from the observations and the full log.
        """
        incoming = parse_readings(corrections, "instant")
        affected = get_affected_station_months(incoming)
        buckets = self.days.partitions_of(affected.table)
        self.log.insert_absent(incoming, ["correction_id"], buckets)
        logged = join_lookup(
            self.log.read(buckets),
            affected.table.select(*STATION_KEY).distinct(),
            STATION_KEY,
            "left_semi",
        )
        latest = materialize(latest_corrections(logged, ["month", *READING_COLUMNS]))

        affected_readings = affected.join(
            parse_readings(observations, "month", "instant"), "left_semi"
        )
        uncorrected = join_lookup(
            affected_readings, latest.select(*READING_KEY), READING_KEY, "left_anti"
        )
        upserts = affected.join(latest.filter("NOT withdrawn"), "left_semi")
        columns = ["station_id", *READING_COLUMNS]
        new_days = materialize(
            station_days(
                materialize(uncorrected.select(columns).union(upserts.select(columns)))
            )
        )

        existing = with_month(self.days.read(buckets))
        changes = materialize(
            diff_station_days(affected.join(existing, "left_semi"), new_days)
        )
        self.days.overwrite(
            affected.join(existing, "left_anti").drop("month").unionByName(new_days),
            buckets,
        )
        return changes


def get_affected_station_months(readings: DataFrame) -> LookupTable:
    """Return the (station, month of year) pairs these readings could belong to under any UTC offset."""
    dates = readings.select(
        "station_id", explode(possible_local_dates("instant")).alias("formatted_date")
    )
    return LookupTable(
        with_month(dates).select(*STATION_MONTH_KEY).distinct(), STATION_MONTH_KEY
    )


def diff_station_days(old_days: DataFrame, new_days: DataFrame) -> DataFrame:
    """Return the station days that were 'inserted', 'deleted' or 'updated' between two summaries."""
    avg_columns = [f"avg_{name}" for name in MEASURES]
    metrics_struct = f"struct({', '.join(avg_columns)}, wind_strength)"
    has_changed = " OR ".join(
        f"(old.{column} IS NULL) != (new.{column} IS NULL)"
        f" OR (old.{column} != new.{column} AND abs(old.{column} - new.{column}) > {CHANGE_TOLERANCE})"
        for column in avg_columns
    )
    return (
        old_days.selectExpr(*STATION_DAY_KEY, f"{metrics_struct} AS old")
        .join(
            new_days.selectExpr(*STATION_DAY_KEY, f"{metrics_struct} AS new"),
            list(STATION_DAY_KEY),
            "full",
        )
        .selectExpr(
            *STATION_DAY_KEY,
            f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' WHEN {has_changed} THEN 'updated' END"
            " AS change_type",
            "old.avg_temperature_c AS old_temperature_c",
            "new.avg_temperature_c AS new_temperature_c",
            "old.wind_strength AS old_wind_strength",
            "new.wind_strength AS new_wind_strength",
        )
        .filter("change_type IS NOT NULL")
    )
