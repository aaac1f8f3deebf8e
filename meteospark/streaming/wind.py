"""Streaming wind aggregations: sliding-window statistics and gale episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, timestamp_millis, window

from meteospark.functions.timestamps import MILLIS_PER_HOUR, period_index
from meteospark.functions.wind import WIND_CLASSES, kmh_to_ms, wind_strength
from meteospark.operators.readings import parse_readings
from meteospark.schema import column_names
from meteospark.sinks.partitioned import by_utc_day, expand_day_partitions
from meteospark.streaming.job import StreamJob

_WIND_MESSAGE_SCHEMA = (
    "message_id BIGINT, station_id BIGINT, instant TIMESTAMP, wind_speed_kmh DOUBLE"
)


class SlidingWind(StreamJob):
    """Maintains each station's mean and peak wind speed over UTC-aligned 24-hour windows sliding every six hours.

    A message belongs to windows that start on its day or the previous day, so those days' windows are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self.message_log(_WIND_MESSAGE_SCHEMA, by_utc_day("instant"))
        schema = (
            "station_id BIGINT, span_start TIMESTAMP, messages BIGINT, "
            "avg_wind_speed_kmh DOUBLE, max_wind_speed_kmh DOUBLE, wind_strength STRING"
        )
        self.spans = self.table("wind_spans", schema, by_utc_day("span_start"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _filter_wind_messages(stream_df, col("wind_speed_kmh") >= 0)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_partitions = self.messages.add(batch_df, batch_id)
        start_partitions = expand_day_partitions(day_partitions, before=1, after=0)
        stats_df = (
            self.messages.read(expand_day_partitions(day_partitions, before=1, after=1))
            .groupBy("station_id", window("instant", "24 hours", "6 hours"))
            .agg(
                count("*").alias("messages"),
                avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
                F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
            )
            .withColumns(
                {
                    "span_start": col("window.start"),
                    "wind_strength": wind_strength("avg_wind_speed_kmh"),
                }
            )
        )
        self.spans.overwrite(
            stats_df.filter(self.spans.partitioning.derive().isin(start_partitions)),
            start_partitions,
        )

    def result(self) -> DataFrame:
        return self.spans.read()


class GaleEpisodes(StreamJob):
    """Sessionizes each station's messages of near gale or stronger wind into episodes.

    A late message can merge two episodes of any length, so the job stores tumbling windows (slots) instead. Each
    slot is as long as the maximum gap and therefore never contains two episodes. A batch recomputes the slots in
    its affected day partitions, and slots are merged into episodes at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_hours: int = 12):
        super().__init__(spark, folder)
        self.max_pause = max_gap_hours * MILLIS_PER_HOUR
        self.messages = self.message_log(
            f"{_WIND_MESSAGE_SCHEMA}, slot TIMESTAMP", by_utc_day("slot")
        )
        schema = "station_id BIGINT, slot TIMESTAMP, first TIMESTAMP, last TIMESTAMP, messages BIGINT, peak DOUBLE"
        self.slots = self.table("gale_slots", schema, by_utc_day("slot"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_gale = kmh_to_ms("wind_speed_kmh") > WIND_CLASSES["Strong Breeze"]
        slot_start = timestamp_millis(
            period_index("instant", self.max_pause) * self.max_pause
        )
        return _filter_wind_messages(stream_df, is_gale).withColumn("slot", slot_start)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_partitions = self.messages.add(batch_df, batch_id)
        slots_df = (
            self.messages.read(day_partitions)
            .groupBy("station_id", "slot")
            .agg(
                F.min("instant").alias("first"),
                F.max("instant").alias("last"),
                count("*").alias("messages"),
                F.max("wind_speed_kmh").alias("peak"),
            )
        )
        self.slots.overwrite(slots_df, day_partitions)

    def result(self) -> DataFrame:
        window_clause = "OVER (PARTITION BY station_id ORDER BY slot)"
        return (
            self.slots.read()
            .selectExpr(
                "*",
                f"unix_millis(first) - unix_millis(lag(last) {window_clause}) AS pause",
            )
            .selectExpr(
                "*", f"count_if(pause > {self.max_pause}) {window_clause} AS episode"
            )
            .groupBy("station_id", "episode")
            .agg(
                F.min("first").alias("episode_start"),
                F.max("last").alias("episode_end"),
                F.sum("messages").alias("messages"),
                F.max("peak").alias("peak_wind_kmh"),
            )
            .drop("episode")
        )


def _filter_wind_messages(stream_df: DataFrame, condition: Column) -> DataFrame:
    return (
        parse_readings(stream_df, "instant")
        .filter(condition)
        .select(column_names(_WIND_MESSAGE_SCHEMA))
    )
