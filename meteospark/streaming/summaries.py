"""Incremental aggregations of the live feed whose final results match a full recomputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    timestamp_millis,
    when,
)

from meteospark.functions.timestamps import MILLIS_PER_HOUR, period_index
from meteospark.functions.wind import wind_strength
from meteospark.operators import exact_means
from meteospark.operators.aggregate import mean_by, unique_mode
from meteospark.operators.fill import build_imputed_columns
from meteospark.operators.joins import LookupTable
from meteospark.operators.readings import parse_readings
from meteospark.operators.rules import any_null
from meteospark.plans.profiles import STANDARD
from meteospark.schema import (
    CONTENT_COLUMNS,
    CONTENT_SCHEMA,
    INPUT_SCHEMAS,
    MEASURES,
    STATION_DAILY_SCHEMA,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)
from meteospark.sinks.batch_log import BatchLog
from meteospark.sinks.partitioned import BY_LOCAL_DAY, BY_MONTH_OF_YEAR, by_utc_day
from meteospark.streaming.job import StreamJob

_DATED_MESSAGE_SCHEMA = (
    "message_id BIGINT, station_id BIGINT, formatted_date DATE, month INT"
)
_GROUP_KEY_SCHEMA = "station_id BIGINT, month INT"


class LiveDailyWeather(StreamJob):
    """Incrementally maintains each station's daily summary.

    A new message changes the imputation means for its station and month of year, which affects earlier days with
    imputed values. Running totals provide those means and track those days. Only those days and the days in the
    batch are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self.message_log(
            f"{_DATED_MESSAGE_SCHEMA}, {CONTENT_SCHEMA}", BY_LOCAL_DAY
        )
        totals_schema = f"{_GROUP_KEY_SCHEMA}, {exact_means.totals_schema(STANDARD.filled)}, filled_dates ARRAY<DATE>"
        self.totals = self.table("fill_totals", totals_schema, BY_MONTH_OF_YEAR)
        self.daily = self.table(
            "station_daily_weather", STATION_DAILY_SCHEMA, BY_LOCAL_DAY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_readings(stream_df, "formatted_date", "month").drop(
            "ts_text", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.messages.brought_by(
            batch_id, self.messages.add(batch_df, batch_id)
        )
        month_partitions = self.totals.partitions_of(batch_df)
        self.totals.update(
            month_partitions,
            lambda existing_df: _add_to_totals(existing_df, new_df),
            batch_id=batch_id,
        )

        new_dates_df = new_df.groupBy(*STATION_MONTH_KEY).agg(
            collect_set("formatted_date").alias("new_dates")
        )
        date_col = explode(array_union("new_dates", "filled_dates")).alias(
            "formatted_date"
        )
        mean_cols = exact_means.build_mean_columns(STANDARD.filled)
        affected_totals_df = self.totals.read(month_partitions).join(
            new_dates_df, list(STATION_MONTH_KEY)
        )
        affected_days = LookupTable(
            affected_totals_df.select("station_id", date_col, *mean_cols),
            STATION_DAY_KEY,
        )

        day_partitions = self.daily.partitions_of(affected_days.table)
        imputed_df = affected_days.join(
            self.messages.read(day_partitions), "inner"
        ).withColumns(build_imputed_columns(STANDARD.filled))
        summary_df = mean_by(
            imputed_df.select(*STATION_DAY_KEY, *CONTENT_COLUMNS).distinct(),
            STATION_DAY_KEY,
            MEASURES,
        )
        summary_df = summary_df.withColumn(
            "wind_strength", wind_strength("avg_wind_speed_kmh")
        )
        self.daily.update(
            day_partitions,
            lambda existing_df: affected_days.join(
                existing_df, "left_anti"
            ).unionByName(summary_df),
        )

    def result(self) -> DataFrame:
        return self.daily.read()


def _add_to_totals(existing_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    imputed_dates = collect_set(
        when(any_null(STANDARD.filled), col("formatted_date"))
    ).alias("filled_dates")
    new_totals_df = messages_df.groupBy(*STATION_MONTH_KEY).agg(
        *exact_means.totals(STANDARD.filled), imputed_dates
    )
    merged_dates = array_distinct(flatten(collect_list("filled_dates"))).alias(
        "filled_dates"
    )
    return (
        existing_df.unionByName(new_totals_df)
        .groupBy(*STATION_MONTH_KEY)
        .agg(*exact_means.merge_totals(STANDARD.filled), merged_dates)
    )


class LivePrecipMode(StreamJob):
    """Maintains each station's most common precipitation type per month of year using running counts."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self.message_log(
            f"{_DATED_MESSAGE_SCHEMA}, precip_type STRING", BY_LOCAL_DAY
        )
        self.tallies = self.table(
            "precip_tallies",
            f"{_GROUP_KEY_SCHEMA}, precip_type STRING, tally BIGINT",
            BY_MONTH_OF_YEAR,
        )
        counts_schema = "messages BIGINT, votes BIGINT, top_votes BIGINT"
        self.modes = self.table(
            "precip_modes",
            f"{_GROUP_KEY_SCHEMA}, {counts_schema}, mode_precip_type STRING",
            BY_MONTH_OF_YEAR,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_readings(stream_df, "formatted_date", "month").select(
            "message_id", *STATION_DAY_KEY, "month", "precip_type"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.messages.brought_by(
            batch_id, self.messages.add(batch_df, batch_id)
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            counts_df = existing_df.union(
                new_df.selectExpr(*STATION_MONTH_KEY, "precip_type", "1L")
            )
            return counts_df.groupBy(*STATION_MONTH_KEY, "precip_type").agg(
                F.sum("tally").alias("tally")
            )

        month_partitions = self.tallies.partitions_of(batch_df)
        self.tallies.update(month_partitions, merge_counts, batch_id=batch_id)
        modes_df = (
            self.tallies.read(month_partitions)
            .groupBy(*STATION_MONTH_KEY)
            .agg(
                F.sum("tally").alias("messages"),
                expr("sum(nvl2(precip_type, tally, 0)) AS votes"),
                expr("max(nvl2(precip_type, tally, 0)) AS top_votes"),
                unique_mode("precip_type", "tally").alias("mode_precip_type"),
            )
        )
        self.modes.overwrite(modes_df, month_partitions)

    def result(self) -> DataFrame:
        return self.modes.read()


class OnTimeHourly(StreamJob):
    """Publishes hourly network aggregates of on-time messages and routes late messages to a separate table.

    Lateness is based on each message's own receipt time, because a watermark would depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 6):
        super().__init__(spark, folder)
        self.late_after_micros = late_after_hours * MILLIS_PER_HOUR * 1000
        feed_schema = INPUT_SCHEMAS["live_readings"]
        day_partitioning = by_utc_day("hour_start")
        self.messages = self.message_log(
            f"{feed_schema}, hour_start TIMESTAMP, is_late BOOLEAN", day_partitioning
        )
        self.late = BatchLog(spark, f"{folder}/late_messages", feed_schema)
        counts_schema = "timely_messages BIGINT, late_messages BIGINT, stations BIGINT"
        self.hourly = self.table(
            "hourly",
            f"hour_start TIMESTAMP, {counts_schema}, avg_temperature_c DOUBLE",
            day_partitioning,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_readings(stream_df, "instant").withColumns(
            {
                "hour_start": timestamp_millis(
                    period_index("instant", MILLIS_PER_HOUR) * MILLIS_PER_HOUR
                ),
                "is_late": expr(
                    f"unix_micros(received_at) - unix_micros(instant) > {self.late_after_micros}"
                ),
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_partitions = self.messages.add(batch_df, batch_id)
        self.late.write(
            batch_id,
            self.messages.brought_by(batch_id, day_partitions).filter("is_late"),
        )
        hourly_df = (
            self.messages.read(day_partitions)
            .groupBy("hour_start")
            .agg(
                expr("count_if(NOT is_late) AS timely_messages"),
                expr("count_if(is_late) AS late_messages"),
                expr("count(DISTINCT if(is_late, NULL, station_id)) AS stations"),
                expr("avg(if(is_late, NULL, temperature_c)) AS avg_temperature_c"),
            )
        )
        self.hourly.overwrite(hourly_df, day_partitions)

    def result(self) -> DataFrame:
        return self.hourly.read()
