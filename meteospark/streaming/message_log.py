"""Message deduplication that handles arbitrarily late data without streaming state or a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meteospark.sinks.partitioned import AppendOnlyTable, Partitioning


class MessageLog(AppendOnlyTable):
    """Deduplicated messages, partitioned by reading day and tagged with the batch that first delivered them.

    A redelivered message is identical to the original and maps to the same partition. Each batch therefore reads
    only its own day partitions, regardless of how long the feed has run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_partitioning: Partitioning,
    ):
        super().__init__(spark, path, f"{schema}, batch_id BIGINT", day_partitioning)

    def add(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Insert messages that are not already stored and return the batch's day partitions."""
        day_partitions = self.partitions_of(batch_df)
        self.insert_absent(
            batch_df.withColumn("batch_id", lit(batch_id)),
            ["message_id"],
            day_partitions,
        )
        return day_partitions

    def brought_by(self, batch_id: int, day_partitions: Sequence[int]) -> DataFrame:
        """Return the messages first seen in the given batch. The result is the same if the batch is retried."""
        return self.read(day_partitions).filter(col("batch_id") == batch_id)
