"""Streaming jobs that ingest downloads and live messages into tables of typed readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from meteospark.functions import timestamps
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.readings import parse_readings, undated
from meteospark.schema import (
    CONTENT_COLUMNS,
    CONTENT_SCHEMA,
    INPUT_SCHEMAS,
    READING_KEY,
    READING_SCHEMA,
)
from meteospark.sinks.batch_log import BatchLog
from meteospark.sinks.partitioned import by_utc_day, by_utc_month
from meteospark.sources import downloads
from meteospark.streaming.job import StreamJob


class DownloadIngest(StreamJob):
    """Appends the records of each valid download exactly once and quarantines invalid downloads."""

    source_table = "downloads"
    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"download_id BIGINT, member STRING, record_no BIGINT, station_id BIGINT, {READING_SCHEMA}"
        self.records = BatchLog(spark, f"{folder}/records", schema)
        self.rejected = BatchLog(
            spark, f"{folder}/quarantine/rejected_downloads", downloads.REJECTED_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unpacked = downloads.unpack(batch_df)
        self.rejected.write(batch_id, unpacked.rejected())
        self.records.write(batch_id, unpacked.accepted_records())

    def result(self) -> DataFrame:
        """Summarise the ingested records per station. Stored timestamps are either parseable or null."""
        records_df = self.records.read().withColumn(
            "instant", timestamps.instant("ts_text")
        )
        return records_df.groupBy("station_id").agg(
            count_distinct("download_id").alias("downloads"),
            count("*").alias("records"),
            expr("count_if(instant IS NULL) AS undated_records"),
            F.min("instant").alias("first_instant"),
            F.max("instant").alias("last_instant"),
            avg("temperature_c").alias("avg_temperature_c"),
        )


class ReadingLanding(StreamJob):
    """Deduplicates readings by station and instant, keeping the highest message id regardless of arrival order.

    The target table serves as the deduplication state. Each batch is upserted into only the affected day partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"station_id BIGINT, instant TIMESTAMP, message_id BIGINT, local_time TIMESTAMP_NTZ, {CONTENT_SCHEMA}"
        self.readings = self.table("readings", schema, by_utc_day("instant"))
        feed_schema = INPUT_SCHEMAS["live_readings"]
        self.quarantine = self.growing_table(
            "quarantine/undated", feed_schema, by_utc_month("received_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.insert_absent(undated(batch_df), ["message_id"])
        incoming_df = parse_readings(batch_df, "instant", "local_time").selectExpr(
            *self.readings.columns
        )

        def upsert_readings(existing_df: DataFrame) -> DataFrame:
            return get_latest_by_key(
                existing_df.union(incoming_df),
                READING_KEY,
                ["message_id"],
                ["message_id", "local_time", *CONTENT_COLUMNS],
            )

        self.readings.update(self.readings.partitions_of(incoming_df), upsert_readings)

    def result(self) -> DataFrame:
        return self.readings.read()
