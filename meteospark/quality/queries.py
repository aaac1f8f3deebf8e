"""Data quality report queries. Each takes a Spark session and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators.stations import ZoneLimits
from meteospark.plans.queries import station_daily_weather
from meteospark.quality import (
    bounds,
    feed,
    filling,
    profiling,
    quarantine,
    series,
    spatial,
    units,
)
from meteospark.sinks.stores import FolderStore
from meteospark.sources.tables import read_table
from meteospark.workspace import create_temp_folder


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations quarantined for an invalid timestamp or out-of-range value, with the reasons."""
    store = FolderStore(spark, create_temp_folder(spark, "quarantine"))
    quarantine.quarantine_invalid_readings(
        read_table(spark, data_dir, "observations"), store
    )
    return store.read(quarantine.QUARANTINE_TABLE).select(
        "row_seq", "station_id", "reasons"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts and summary statistics per station and measure."""
    return profiling.profile_missing_values(read_table(spark, data_dir, "observations"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, same-day duplicates and conflicting readings per station."""
    return profiling.duplicate_report(read_table(spark, data_dir, "observations"))


def first_offset_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows lost and the effect on mean temperature if only a station's first UTC offset were accepted."""
    return profiling.compute_first_offset_loss(
        read_table(spark, data_dir, "observations")
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness per station, including unlisted stations and those without data."""
    observations = read_table(spark, data_dir, "observations")
    return profiling.station_completeness(
        observations, read_table(spark, data_dir, "stations")
    )


def fill_method_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of monthly-mean and overall-mean imputation on held-out values."""
    return filling.fill_method_errors(read_table(spark, data_dir, "observations"))


def fill_by_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing temperatures between the station's previous and next readings."""
    return filling.interpolate_temperatures(read_table(spark, data_dir, "observations"))


def fill_days_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean temperatures for each station's missing days from nearby stations."""
    station_days = station_daily_weather(spark, data_dir)
    return filling.estimate_missing_days(
        station_days, read_table(spark, data_dir, "stations")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reporting gaps in each station's time series."""
    return series.reporting_gaps(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "stations"),
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more readings with the same temperature, wind speed or pressure."""
    return series.stuck_sensor_runs(read_table(spark, data_dir, "observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than ten degrees above or below both the previous and the next reading."""
    return series.temperature_spikes(read_table(spark, data_dir, "observations"))


def fahrenheit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station days that were probably reported in Fahrenheit, with their mean converted to Celsius."""
    return units.find_fahrenheit_days(read_table(spark, data_dir, "observations"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, duplicate and out-of-order live messages per station."""
    return feed.feed_lateness(read_table(spark, data_dir, "live_readings"))


def zone_bound_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station days outside the seasonal bounds of their climate zone."""
    limits = ZoneLimits(read_table(spark, data_dir, "zone_bounds"))
    station_days = station_daily_weather(spark, data_dir)
    return bounds.zone_bound_outliers(
        station_days, read_table(spark, data_dir, "stations"), limits
    )


def percentile_seasonal_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal bounds per climate zone from the exact 1st and 99th percentiles of its daily values."""
    return bounds.compute_percentile_bounds(
        station_daily_weather(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def clipped_seasonal_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal bounds per station by iterative sigma clipping at three standard deviations."""
    return bounds.compute_sigma_clipped_bounds(
        read_table(spark, data_dir, "observations")
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station days that deviate from nearby stations, which suggests a fault rather than real weather."""
    return spatial.neighbour_check(
        station_daily_weather(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def outlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster seasonal outlier days into events, so that a widespread anomaly is investigated only once."""
    return spatial.outlier_events(
        zone_bound_outliers(spark, data_dir), read_table(spark, data_dir, "stations")
    )
