"""History maintenance queries. Each takes a Spark session and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.history import corrections, incremental
from meteospark.history.archive import Archive
from meteospark.history.reconcile import reconcile
from meteospark.history.record import StationRecord
from meteospark.sinks.stores import FolderStore
from meteospark.sources import downloads
from meteospark.sources.tables import read_table
from meteospark.workspace import create_temp_folder


def archive_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history and then the feed, and return monthly archive statistics."""
    archive = Archive(spark, create_temp_folder(spark, "archive"))
    archive.add_observations(read_table(spark, data_dir, "observations"))
    archive.add_feed(read_table(spark, data_dir, "live_readings"))
    return archive.months()


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected, late-arriving and withdrawn readings into the history and return the result."""
    history = corrections.History(spark, create_temp_folder(spark, "history"))
    history.load(read_table(spark, data_dir, "observations"))
    history.merge(read_table(spark, data_dir, "corrections"))
    return history.read()


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each corrected reading, for auditing earlier reports."""
    versions = corrections.reading_versions(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "corrections"),
    )
    store = FolderStore(spark, create_temp_folder(spark, "history"))
    store.replace("reading_versions", versions)
    return store.read("reading_versions")


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the stored daily summaries and return the changed station days."""
    observations = read_table(spark, data_dir, "observations")
    daily_summaries = incremental.CorrectedDays(
        spark, create_temp_folder(spark, "history")
    )
    daily_summaries.load(observations)
    return daily_summaries.correct(
        observations, read_table(spark, data_dir, "corrections")
    )


def reconcile_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing, history-only and download-only readings per station."""
    records = downloads.unpack(
        read_table(spark, data_dir, "downloads")
    ).accepted_records()
    return reconcile(read_table(spark, data_dir, "observations"), records)


def consolidated_station_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate and validate all readings, and return daily station summaries with counts per source.

    The first run ingests the downloads, feed and corrections; the second backfills the historical observations.
    """
    observations, downloads_df, feed_df, corrections_df = (
        read_table(spark, data_dir, name)
        for name in ("observations", "downloads", "live_readings", "corrections")
    )
    record = StationRecord(spark, create_temp_folder(spark, "record"))
    record.add(downloads=downloads_df, feed=feed_df, corrections=corrections_df)
    record.add(observations=observations)
    return record.daily.read()
