"""Base class for streaming jobs, with shared source, checkpoint and sink handling.

Spark may replay a micro-batch after a restart. Every write is therefore idempotent: it upserts
recomputed values, inserts only new keys, overwrites a per-batch directory or commits with the batch id.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteospark.schema import INPUT_SCHEMAS
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.partitioned import SINGLE_PARTITION, AppendOnlyTable, Partitioning
from meteospark.streaming.message_log import MessageLog
from meteospark.workspace import create_temp_folder, is_local_mode, scratch_scope

# Each job keeps at most one state row per station. RocksDB stores state on disk instead of the heap, and with
# changelog checkpointing each batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()

ARRIVAL_COLUMNS = {
    "live_readings": "received_at",
    "corrections": "issued_at",
    "downloads": "fetched_at",
}
MAX_BYTES_PER_BATCH = 64 * 1024**3

# By default Spark ignores a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming query that maintains tables under ``folder`` and resumes from its checkpoint there."""

    source_table = "live_readings"
    output_mode = "append"
    # Stateless jobs that write each batch directly can set this to skip materializing it.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        """Create a job that is ready to start or resume, loading any required static tables from ``data_dir``."""
        return cls(spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query with the given trigger options on any stream that has the source table's columns."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _start_lock, _override_settings(
            self.spark, _get_stream_settings(self.spark)
        ):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def read_inbox(self, inbox_dir: str) -> DataFrame:
        """Read the Parquet files arriving in ``inbox_dir`` as a stream. Files and rows may arrive out of order."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.source_table])
        return reader.options(
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=_UNLIMITED_FILE_AGE
        ).parquet(inbox_dir)

    def catch_up(self, inbox_dir: str) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(self.read_inbox(inbox_dir), availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: str, partitioning: Partitioning = SINGLE_PARTITION
    ) -> MutableTable:
        return MutableTable(self.spark, f"{self.folder}/{name}", schema, partitioning)

    def growing_table(
        self, name: str, schema: str, partitioning: Partitioning
    ) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", schema, partitioning
        )

    def message_log(self, schema: str, daily_partitioning: Partitioning) -> MessageLog:
        return MessageLog(
            self.spark, f"{self.folder}/messages", schema, daily_partitioning
        )

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        """Materialize the batch before storing it, since every action on it would otherwise update the state again.

        It is read back with the job's session because the streaming session disables adaptive query execution.
        """
        with scratch_scope():
            if not self.reads_batch_once:
                path = f"{create_temp_folder(self.spark, 'batch')}/rows"
                batch.write.parquet(path)
                batch = self.spark.read.schema(batch.schema).parquet(path)
            self.store(batch, batch_id)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store settings and, in local mode, cap shuffle partitions at the core count.

    Every partition has a state store that each batch must open and commit, however few rows it holds.
    """
    settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    num_cores = spark.sparkContext.defaultParallelism
    if (
        is_local_mode(spark)
        and int(spark.conf.get("spark.sql.shuffle.partitions")) > num_cores
    ):
        settings["spark.sql.shuffle.partitions"] = str(num_cores)
    return settings


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started inside the block keeps the overridden values."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
