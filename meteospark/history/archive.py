"""An append-only archive of typed readings, partitioned by local year and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, year

from meteospark.functions.timestamps import possible_local_dates
from meteospark.operators.readings import get_latest_readings, undated
from meteospark.schema import READING_COLUMNS, READING_KEY, READING_SCHEMA, column_names
from meteospark.sinks.partitioned import AppendOnlyTable
from meteospark.sinks.stores import FolderStore
from meteospark.workspace import materialize, scratch_scope

_TABLE = "readings"
_SCHEMA = (
    f"station_id BIGINT, instant TIMESTAMP, local_time TIMESTAMP_NTZ, {READING_SCHEMA}, "
    "origin STRING, year INT, month INT"
)


class Archive:
    """An archive with one immutable reading per station and instant."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = FolderStore(spark, folder)
        self.quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine/undated",
            f"origin STRING, id BIGINT, station_id BIGINT, {READING_SCHEMA}",
        )

    def read(self) -> DataFrame:
        return self._store.read_or_empty(_TABLE, _SCHEMA)

    def add_observations(self, observations: DataFrame) -> None:
        self._add(observations.withColumnRenamed("row_seq", "id"), "history")

    def add_feed(self, messages: DataFrame) -> None:
        self._add(messages.withColumnRenamed("message_id", "id"), "feed")

    def months(self) -> DataFrame:
        """Return summary statistics for each calendar month in the archive."""
        station_stats = (
            self.read()
            .groupBy("year", "month", "station_id")
            .agg(
                count("*").alias("readings"),
                expr("count_if(origin = 'feed') AS from_feed"),
                F.min("local_time").alias("first"),
                F.max("local_time").alias("last"),
                F.sum("temperature_c").alias("degrees"),
                count("temperature_c").alias("temperatures"),
            )
        )
        return station_stats.groupBy("year", "month").agg(
            F.sum("readings").alias("readings"),
            F.sum("from_feed").alias("from_feed"),
            count("*").alias("stations"),
            F.min("first").alias("first_local_time"),
            F.max("last").alias("last_local_time"),
            expr("try_divide(sum(degrees), sum(temperatures)) AS avg_temperature_c"),
        )

    @scratch_scope()
    def _add(self, df: DataFrame, origin: str) -> None:
        """Append readings that are not yet archived, deduplicating the input by keeping the highest id per key.

        The operation is idempotent and never rewrites existing files.
        """
        self.quarantine.insert_absent(
            undated(df).withColumn("origin", lit(origin)), ["origin", "id"]
        )
        readings = get_latest_readings(df, ["local_time", *READING_COLUMNS], ["id"])
        if self._store.has(_TABLE):
            readings = materialize(readings)
            readings = readings.join(
                self._archived_near(readings), list(READING_KEY), "left_anti"
            )
        enriched = readings.withColumns(
            {
                "origin": lit(origin),
                "year": year("local_time"),
                "month": F.month("local_time"),
            }
        )
        clustered = enriched.select(*column_names(_SCHEMA)).hint(
            "rebalance", "year", "month"
        )
        clustered.write.parquet(
            self._store.path(_TABLE), mode="append", partitionBy=["year", "month"]
        )

    def _archived_near(self, readings: DataFrame) -> DataFrame:
        """Return the archived keys from the partitions that could contain these readings under any UTC offset."""
        dates = readings.select(explode(possible_local_dates("instant")).alias("date"))
        months = [
            month
            for (month,) in dates.selectExpr("year(date) * 100 + month(date)")
            .distinct()
            .collect()
        ]
        return (
            self.read()
            .filter(expr("year * 100 + month").isin(months))
            .select(*READING_KEY)
        )
