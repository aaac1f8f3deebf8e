"""Query entry points for the models. Each takes a SparkSession and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meteospark.models import (
    apparent_temperature,
    forecast,
    homogenise,
    multivariate,
    precip_type,
    regimes,
)
from meteospark.models.seasonal_curve import fit_seasonal_curves
from meteospark.plans.queries import station_daily_weather
from meteospark.sources.tables import read_table


def apparent_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict apparent temperature from temperature, humidity and wind for rows outside the training set."""
    return apparent_temperature.predict_apparent_temperature(
        read_table(spark, data_dir, "observations")
    )


def precip_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that precipitation is snow for rows outside the training set."""
    return precip_type.predict_snow(read_table(spark, data_dir, "observations"))


def next_day_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts of each station's mean temperature alongside the actual values."""
    return forecast.forecast_next_day(read_table(spark, data_dir, "observations"))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual temperature harmonic for every station whose data covers most of the year."""
    return fit_seasonal_curves(station_daily_weather(spark, data_dir))


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all plausible station days into six weather regimes."""
    return regimes.weather_regimes(station_daily_weather(spark, data_dir))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose combination of measures is implausible for their station."""
    return multivariate.multivariate_outliers(
        read_table(spark, data_dir, "observations")
    )


def homogenised_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperatures with artificial shifts removed."""
    daily_df = station_daily_weather(spark, data_dir)
    return homogenise.homogenise_series(
        daily_df, read_table(spark, data_dir, "stations")
    )


def station_shift_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and size of every detected artificial shift, for validation against station logbooks."""
    daily_df = station_daily_weather(spark, data_dir)
    return homogenise.detect_artificial_shifts(
        daily_df, read_table(spark, data_dir, "stations")
    )
