"""An idempotent, append-only streaming sink: a replayed batch overwrites its own partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meteospark import files
from meteospark.schema import column_names
from meteospark.sinks.stores import create_empty_df


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.selectExpr(*column_names(self.schema)).write.parquet(
            f"{self.path}/batch_id={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(f"{self.schema}, batch_id BIGINT")
            .parquet(self.path)
            .drop("batch_id")
        )
