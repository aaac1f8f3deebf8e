"""Per-station daily job. Stations are processed independently, so a faulty one does not block the others."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, expr

from meteospark.operators.hot_keys import GROUP_SIZE_COLUMN, count_rows_by_key
from meteospark.plans import validation
from meteospark.plans.outlier_file import export_outliers
from meteospark.plans.profiles import STANDARD, CleaningProfile
from meteospark.plans.refresh import Source, validate_source
from meteospark.plans.summaries import summarise
from meteospark.schema import (
    STATION_KEY,
    STATION_DAILY_SCHEMA,
    STATION_MONTHLY_SCHEMA,
    MissingColumnError,
)
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.partitioned import STATION_BUCKETS, by_station
from meteospark.workspace import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

DAILY_TABLE = "station_daily_weather"
MONTHLY_TABLE = "station_monthly_weather"


class StationRefreshJob:
    """Maintains the station tables and the latest run's validation results in a target directory.

    Stations are hash-partitioned into ``buckets`` buckets, a count that is fixed for the lifetime of the tables.
    A run rewrites only the buckets that contain its stations.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        profile: CleaningProfile = STANDARD,
        buckets: int = STATION_BUCKETS,
    ):
        self.target = target
        self.profile = replace(
            profile, column_types={**profile.column_types, "station_id": "bigint"}
        )
        self.daily = MutableTable(
            spark, f"{target}/{DAILY_TABLE}", STATION_DAILY_SCHEMA, by_station(buckets)
        )
        self.monthly = MutableTable(
            spark,
            f"{target}/{MONTHLY_TABLE}",
            STATION_MONTHLY_SCHEMA,
            by_station(buckets),
        )
        self.verdicts = MutableTable(
            spark,
            f"{target}/station_verdicts",
            "station_id BIGINT, failed_rule INT, violations BIGINT",
        )

    @scratch_scope()
    def run(self, source: Source, run_date: date) -> None:
        """Replace the stored rows of the stations that pass validation.

        Stations that fail validation or are absent from the source keep their existing rows. The entire source
        is rejected if any reading has a null ``station_id``.
        """
        readings = validate_source(source, f"{self.target}/quarantine", self.profile)
        null_id_metric = expr(f"sum(if(station_id IS NULL, {GROUP_SIZE_COLUMN}, 0))")
        station_counts, null_id_count = materialize_with_metrics(
            count_rows_by_key(readings, STATION_KEY), null_id_metric
        )
        if null_id_count:
            raise MissingColumnError(
                f"{null_id_count} reading(s) of the source have no station_id"
            )
        summaries = summarise(readings, self.profile, STATION_KEY, station_counts)
        failures = validation.build_validation_report(
            summaries, self.profile, STATION_KEY
        ).filter("stops_run")
        self.verdicts.overwrite(
            station_counts.join(failures, "station_id", "left").selectExpr(
                "station_id",
                "rule_no AS failed_rule",
                "coalesce(violations, 0) AS violations",
            )
        )
        validation_results = self.verdicts.read()
        if rejected_count := validation_results.filter(
            "failed_rule IS NOT NULL"
        ).count():
            log.warning(
                "%d station(s) were refused; %s names the rule that each broke",
                rejected_count,
                self.verdicts.path,
            )
        valid_stations = validation_results.filter("failed_rule IS NULL").select(
            "station_id"
        )
        valid_daily = summaries.daily.join(valid_stations, "station_id", "left_semi")
        self.daily.replace(valid_stations, valid_daily)
        self.monthly.replace(
            valid_stations,
            summaries.monthly.join(valid_stations, "station_id", "left_semi"),
        )
        if not self.profile.outliers_fatal:
            export_outliers(
                valid_daily,
                self.target,
                run_date,
                self.profile.seasonal_ranges,
                STATION_KEY,
            )

    def status(self) -> DataFrame:
        """Return each station's validation result with statistics on its currently stored rows."""
        daily_stats = (
            self.daily.read()
            .groupBy("station_id")
            .agg(
                count("*").alias("daily_rows"),
                count_if(
                    validation.build_seasonal_rule(self.profile.seasonal_ranges).broken
                ).alias("outlier_days"),
                avg("avg_temperature_c").alias("mean_temperature_c"),
            )
        )
        monthly_stats = (
            self.monthly.read()
            .groupBy("station_id")
            .agg(count("*").alias("monthly_rows"))
        )
        count_columns = ["daily_rows", "monthly_rows", "outlier_days"]
        return (
            self.verdicts.read()
            .join(daily_stats, "station_id", "left")
            .join(monthly_stats, "station_id", "left")
            .fillna(0, count_columns)
            .select(
                "station_id",
                "failed_rule",
                "violations",
                *count_columns,
                "mean_temperature_c",
            )
        )
