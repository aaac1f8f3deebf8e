"""Incrementally update daily statistics as corrections arrive."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, explode, expr, lit

from meteospark import files
from meteospark.functions.timestamps import possible_local_dates
from meteospark.history.corrections import ISSUE_ORDER
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.operators.readings import parse_readings, get_latest_readings
from meteospark.schema import (
    READING_KEY,
    STATION_KEY,
    STATION_DAY_KEY,
    double_columns_ddl,
)
from meteospark.sinks.partitioned import BY_LOCAL_MONTH
from meteospark.sources.tables import read_table
from meteospark.streaming.job import StreamJob

_READING_SCHEMA = (
    "station_id BIGINT, instant TIMESTAMP, formatted_date DATE, temperature_c DOUBLE"
)
_DAILY_STATS_SCHEMA = double_columns_ddl(
    ["avg_temperature_c", "min_temperature_c", "max_temperature_c"]
)


class CorrectedDaily(StreamJob):
    """Keeps each station's daily temperature statistics in sync with the corrected history.

    The history is immutable. Corrections are appended to a separate log, and the days that a batch can
    affect are recomputed from both. The latest correction is resolved from the full log, so an older one
    that arrives after a newer correction or a withdrawal has no effect.
    """

    source_table = "corrections"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = self.table("history", _READING_SCHEMA, BY_LOCAL_MONTH)
        self.log = self.growing_table(
            "corrections",
            f"{_READING_SCHEMA}, withdrawn BOOLEAN, issued_at TIMESTAMP, correction_id BIGINT",
            BY_LOCAL_MONTH,
        )
        self.daily = self.table(
            "corrected_daily",
            f"station_id BIGINT, formatted_date DATE, readings BIGINT, corrected_readings BIGINT, {_DAILY_STATS_SCHEMA}",
            BY_LOCAL_MONTH,
        )
        self._loaded_marker = f"{folder}/_HISTORY_LOADED"

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        job = cls(spark, folder)
        if not files.exists(spark, job._loaded_marker):
            job.load_history(read_table(spark, data_dir, "observations"))
        return job

    def load_history(self, observations: DataFrame) -> None:
        """Write the historical readings and their uncorrected daily statistics. Call once, before the first run."""
        self.history.overwrite(
            get_latest_readings(observations, ["formatted_date", "temperature_c"])
        )
        self.daily.overwrite(
            _compute_daily_stats(
                self.history.read().withColumn("corrected", lit(False))
            )
        )
        files.write_text(self.spark, self._loaded_marker)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_readings(stream, "instant", "formatted_date").selectExpr(
            *self.log.columns
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.log.insert_absent(batch, ["correction_id"])
        dates_df = batch.select(
            "station_id",
            explode(possible_local_dates("instant")).alias("formatted_date"),
        )
        affected_days = LookupTable(dates_df.distinct(), STATION_DAY_KEY)
        months = self.daily.partitions_of(affected_days.table)

        # Also read adjacent partitions: another correction for the same instant may fall across a month boundary.
        corrections_df = self.log.read(
            months
            and sorted(
                {
                    adjacent
                    for month in months
                    for adjacent in _get_adjacent_months(month)
                }
            )
        )
        corrections_df = join_lookup(
            corrections_df,
            batch.select(*STATION_KEY).distinct(),
            STATION_KEY,
            "left_semi",
        )
        latest_df = get_latest_by_key(
            corrections_df,
            READING_KEY,
            ISSUE_ORDER,
            ["formatted_date", "temperature_c", "withdrawn"],
        )
        uncorrected_df = affected_days.join(
            self.history.read(months), "left_semi"
        ).join(latest_df, list(READING_KEY), "left_anti")
        corrected_df = affected_days.join(
            latest_df.filter("NOT withdrawn").drop("withdrawn"), "left_semi"
        )
        readings_df = uncorrected_df.withColumn("corrected", lit(False)).unionByName(
            corrected_df.withColumn("corrected", lit(True))
        )
        stats_df = _compute_daily_stats(readings_df)
        self.daily.update(
            months,
            lambda existing_df: affected_days.join(
                existing_df, "left_anti"
            ).unionByName(stats_df),
        )

    def result(self) -> DataFrame:
        return self.daily.read()


def _get_adjacent_months(year_month: int) -> tuple[int, int, int]:
    """Return the previous, given and next month as yyyymm integers."""
    year, month = divmod(year_month, 100)
    previous_month = (year - 1) * 100 + 12 if month == 1 else year_month - 1
    next_month = (year + 1) * 100 + 1 if month == 12 else year_month + 1
    return previous_month, year_month, next_month


def _compute_daily_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*STATION_DAY_KEY).agg(
        count("*").alias("readings"),
        count_if("corrected").alias("corrected_readings"),
        *(
            expr(f"{agg_name}(temperature_c) AS {agg_name}_temperature_c")
            for agg_name in ("avg", "min", "max")
        ),
    )
