"""Queries over the downloaded files. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.schema import READING_COLUMNS
from meteospark.sources import downloads
from meteospark.sources.tables import read_table
from meteospark.workspace import create_temp_folder


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all valid downloads, and write the list of rejected downloads to Parquet."""
    unpacked = downloads.unpack(read_table(spark, data_dir, "downloads"))
    unpacked.rejected().write.parquet(
        f"{create_temp_folder(spark, 'downloads')}/rejected_downloads"
    )
    return unpacked.accepted_records().select(
        "download_id", "member", "record_no", "station_id", *READING_COLUMNS
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's validation status and whether it duplicates or supersedes another."""
    return downloads.audit_downloads(read_table(spark, data_dir, "downloads"))
