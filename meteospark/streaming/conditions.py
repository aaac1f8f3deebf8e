"""Live feed monitoring: each station's latest conditions, and alerts for implausible temperatures."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meteospark.functions.timestamps import MILLIS_PER_HOUR
from meteospark.operators.joins import LookupTable, with_overall_aggregates
from meteospark.operators.readings import parse_readings
from meteospark.operators.stations import ZoneLimits
from meteospark.schema import MEASURES, STATION_KEY, double_columns_ddl
from meteospark.sinks.partitioned import by_utc_month
from meteospark.sources.tables import read_table
from meteospark.streaming.job import StreamJob


class LatestConditions(StreamJob):
    """Maintains the latest non-null value of every measure for each station.

    Max aggregations are idempotent, so redelivered messages need no deduplication and the state is one row
    per station.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, silent_after_hours: float = 6):
        super().__init__(spark, folder)
        self.silent_after_hours = silent_after_hours
        schema = f"station_id BIGINT, last_instant TIMESTAMP, last_message_id BIGINT, {double_columns_ddl(MEASURES)}"
        self.conditions = self.table("latest_conditions", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_value_exprs = (
            expr(
                f"max_by({name}, struct(instant, message_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in MEASURES
        )
        return (
            parse_readings(stream, "instant")
            .groupBy("station_id")
            .agg(
                F.max("instant").alias("last_instant"),
                expr(
                    "max_by(message_id, struct(instant, message_id)) AS last_message_id"
                ),
                *latest_value_exprs,
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.conditions.upsert(batch, STATION_KEY)

    def result(self) -> DataFrame:
        """Return the latest conditions, flagging stations that lag too far behind the newest reading as ``silent``."""
        lag_ms_expr = "newest - unix_millis(last_instant)"
        return (
            with_overall_aggregates(
                self.conditions.read(),
                [expr("unix_millis(max(last_instant)) AS newest")],
            )
            .withColumn(
                "silent",
                expr(f"{lag_ms_expr} > {self.silent_after_hours * MILLIS_PER_HOUR}"),
            )
            .drop("newest")
        )


class SeasonalAlerts(StreamJob):
    """Raises one alert for each message whose temperature is outside its zone's seasonal limits.

    Alerts are rare, so they are deduplicated against the alerts table instead of keeping state for every message.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, limits: ZoneLimits
    ):
        super().__init__(spark, folder)
        self.zones = LookupTable(
            stations.select("station_id", "climate_zone"), STATION_KEY
        )
        self.limits = limits
        temperature_ddl = double_columns_ddl(["temperature_c", "lo_c", "hi_c"])
        schema = f"message_id BIGINT, station_id BIGINT, instant TIMESTAMP, {temperature_ddl}"
        self.alerts = self.growing_table("alerts", schema, by_utc_month("instant"))

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        limits = ZoneLimits(read_table(spark, data_dir, "zone_bounds"))
        return cls(spark, folder, read_table(spark, data_dir, "stations"), limits)

    def transform(self, stream: DataFrame) -> DataFrame:
        messages_df = parse_readings(stream, "instant", "month").filter(
            "temperature_c IS NOT NULL"
        )
        return messages_df.select(
            "message_id", "station_id", "instant", "month", "temperature_c"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts_df = self.limits.attach(self.zones.join(batch)).filter(
            "temperature_c < lo_c OR temperature_c > hi_c"
        )
        self.alerts.insert_absent(alerts_df, ["message_id"])

    def result(self) -> DataFrame:
        return self.alerts.read()
