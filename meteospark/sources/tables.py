"""Read input tables from the landing directory."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.schema import INPUT_SCHEMAS, column_names, require_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, failing fast if the table or a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, column_names(INPUT_SCHEMAS[name]), name)
    return df
