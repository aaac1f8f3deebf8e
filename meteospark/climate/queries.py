"""Climate statistics queries. Each takes a SparkSession and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.climate import (
    anomalies,
    distributions,
    gridding,
    indices,
    rollups,
    time_weighted,
    trends,
    zone_comparison,
)
from meteospark.operators.readings import parse_readings
from meteospark.operators.sampling import stratified_sample
from meteospark.plans.queries import station_daily_weather
from meteospark.plans.summaries import clean
from meteospark.schema import STATION_KEY, STATION_MONTH_KEY
from meteospark.sinks.stores import FolderStore
from meteospark.sources.tables import read_table
from meteospark.workspace import create_temp_folder


def year_over_year_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly weather with the same month of the previous year."""
    return rollups.compare_year_over_year(
        clean(read_table(spark, data_dir, "observations"), by=STATION_KEY)
    )


def zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily station summaries by climate zone (monthly, yearly and overall) and across the network."""
    return rollups.roll_up_by_zone(
        station_daily_weather(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diurnal cycle per climate zone and month of year."""
    return rollups.compute_diurnal_cycle(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "stations"),
    )


def wind_strength_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each wind class per station and month of year."""
    return rollups.compute_wind_strength_frequency(
        station_daily_weather(spark, data_dir)
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    return rollups.compute_degree_days(station_daily_weather(spark, data_dir))


def rolling_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily anomaly from its monthly normal, with trailing 7-day and 30-day means."""
    return anomalies.compute_rolling_anomalies(station_daily_weather(spark, data_dir))


def warm_and_cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and cold snaps: three or more consecutive days more than five degrees from the normal."""
    return anomalies.find_spells(station_daily_weather(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five hottest, coldest and windiest days, excluding implausible values."""
    return anomalies.extreme_days(station_daily_weather(spark, data_dir))


def station_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and temperature extremes per station and year."""
    return indices.compute_climate_indices(read_table(spark, data_dir, "observations"))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's yearly temperature, humidity and wind trends, robust to seasonality and outliers."""
    return trends.compute_station_trends(station_daily_weather(spark, data_dir))


def grid_box_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean temperature anomaly for each 5x5 degree grid box that has stations."""
    return gridding.compute_grid_box_anomalies(
        station_daily_weather(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def area_weighted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's daily temperature anomaly, weighted by area so that dense regions don't dominate."""
    return gridding.compute_area_weighted_anomalies(grid_box_anomalies(spark, data_dir))


def time_weighted_utc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted mean temperature per station and UTC date."""
    return time_weighted.time_weighted_utc_daily(
        read_table(spark, data_dir, "observations")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six measures at each station."""
    return distributions.compute_measure_correlations(
        read_table(spark, data_dir, "observations")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure per month of year."""
    return distributions.approx_quantiles(read_table(spark, data_dir, "observations"))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and readings per month, per year and overall from stored monthly sketches."""
    store = FolderStore(spark, create_temp_folder(spark, "coverage"))
    store.replace(
        "month_sketches",
        distributions.build_coverage_sketches(
            read_table(spark, data_dir, "observations")
        ),
    )
    return distributions.estimate_coverage_by_period(store.read("month_sketches"))


def stratified_reading_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Return a deterministic, weighted sample of readings, stratified by station and month of year."""
    readings = parse_readings(read_table(spark, data_dir, "observations"), "month")
    sample = stratified_sample(readings, STATION_MONTH_KEY, "row_seq", sample_size)
    return sample.select(
        *STATION_MONTH_KEY, "draw_no", "row_seq", "temperature_c", "weight"
    )


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset from its climate zone."""
    station_days = station_daily_weather(spark, data_dir)
    return zone_comparison.station_offsets(
        station_days, read_table(spark, data_dir, "stations")
    )


def station_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each station's strongest level shift relative to its zone, e.g. after a relocation."""
    return zone_comparison.detect_level_shifts(
        station_daily_weather(spark, data_dir), read_table(spark, data_dir, "stations")
    )
