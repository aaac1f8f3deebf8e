"""Query entry points for the streaming jobs. Each takes a SparkSession and the input data directory.

Each query replays the recorded source table through its job, with restarts, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from meteospark.sources.tables import read_table
from meteospark.streaming.conditions import LatestConditions, SeasonalAlerts
from meteospark.streaming.corrections import CorrectedDaily
from meteospark.streaming.job import StreamJob
from meteospark.streaming.landing import DownloadIngest, ReadingLanding
from meteospark.streaming.replay import replay
from meteospark.streaming.summaries import (
    LiveDailyWeather,
    LivePrecipMode,
    OnTimeHourly,
)
from meteospark.streaming.wind import GaleEpisodes, SlidingWind
from meteospark.workspace import create_temp_folder


def stream_download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads as they arrive and summarise the stored records per station."""
    return _run_replay(DownloadIngest, spark, data_dir)


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed to one typed reading per station and instant."""
    return _run_replay(ReadingLanding, spark, data_dir)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily summary, updated incrementally from the live feed."""
    return _run_replay(LiveDailyWeather, spark, data_dir)


def stream_monthly_precip_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the live feed's most common precipitation type per station and month of year."""
    return _run_replay(LivePrecipMode, spark, data_dir)


def stream_on_time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly network aggregates of on-time messages. Late messages are counted and stored separately."""
    return _run_replay(OnTimeHourly, spark, data_dir)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest known value of every measure and whether it has stopped reporting."""
    return _run_replay(LatestConditions, spark, data_dir)


def stream_seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each live reading outside its zone's seasonal temperature bounds."""
    return _run_replay(SeasonalAlerts, spark, data_dir)


def stream_sliding_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean wind speed, peak wind speed and wind strength over 24-hour sliding windows."""
    return _run_replay(SlidingWind, spark, data_dir)


def stream_gale_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's episodes of near gale or stronger wind."""
    return _run_replay(GaleEpisodes, spark, data_dir)


def stream_corrected_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperature statistics, updated incrementally as corrections arrive."""
    return _run_replay(CorrectedDaily, spark, data_dir)


def _run_replay(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    source_df = read_table(spark, data_dir, job_class.source_table)
    return replay(
        job_class.open(spark, create_temp_folder(spark, "stream"), data_dir), source_df
    )
