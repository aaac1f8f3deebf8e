"""Detection of days on which a station reported temperatures in the wrong unit.

Such days pass range validation in winter and, unlike sensor faults, can be corrected. Unit errors come from
software shared by many stations, so they affect many stations on the same date. A warm spell or a failed sensor
at a single station can look the same, and is not flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, median, month, when

from meteospark.operators.joins import join_lookup
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.schema import STATION_DAY_KEY
from meteospark.workspace import materialize

# Sentinel values that common digital thermometers report when they have no measurement.
SENSOR_ERROR_VALUES_C = (85.0, -127.0)

# A day is suspect if it is this far above the baseline, and within the maximum residual of it after conversion.
SUSPECT_DEVIATION_C = 15
MAX_RESIDUAL_C = 10

# A date is affected if both the number and the share of reporting stations that are suspect reach these thresholds.
MIN_STATIONS = 2
MIN_SHARE = 0.1

# On an affected date, a day this far above the baseline is flagged as Fahrenheit if conversion brings it closer.
MIN_DEVIATION_C = 10


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - 32) * 5 / 9


def infer_daily_units(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each station day that has a measured temperature, with an ``is_fahrenheit`` flag and any ``extra_aggs``.

    The baseline ``usual_c`` is the median of the station's daily means for that month of year, which is robust to
    a few bad days. A day with multiple readings that are all equal indicates a stuck sensor and is never flagged.
    """
    temperature = col("temperature_c")
    daily_mean = col("avg_temperature_c")
    station_days = materialize(
        get_latest_readings_by_station(
            observations, ["formatted_date", "temperature_c"]
        )
        .union()
        .filter(~temperature.isin(*SENSOR_ERROR_VALUES_C))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            avg(temperature).alias("avg_temperature_c"),
            ((count("*") > 1) & (F.min(temperature) == F.max(temperature))).alias(
                "is_stuck"
            ),
            *extra_aggs,
        )
        .withColumn(
            "usual_c",
            median(daily_mean).over(
                Window.partitionBy("station_id", month("formatted_date"))
            ),
        )
        .withColumn("converted_c", to_celsius(daily_mean))
    )
    deviation = when(~col("is_stuck"), F.round(daily_mean - col("usual_c"), 6))
    residual = F.round(F.abs(col("converted_c") - col("usual_c")), 6)
    suspect_count = count_if(
        (deviation > SUSPECT_DEVIATION_C) & (residual <= MAX_RESIDUAL_C)
    )
    is_affected = (suspect_count >= MIN_STATIONS) & (
        suspect_count / count("*") >= MIN_SHARE
    )
    affected_dates = (
        station_days.groupBy("formatted_date")
        .agg(is_affected.alias("is_struck"))
        .filter("is_struck")
    )
    is_fahrenheit = (
        col("is_struck") & (deviation > MIN_DEVIATION_C) & (residual < deviation)
    )
    return join_lookup(station_days, affected_dates, ["formatted_date"]).withColumn(
        "is_fahrenheit", is_fahrenheit.eqNullSafe(True)
    )


def find_fahrenheit_days(observations: DataFrame) -> DataFrame:
    """Find station days probably reported in Fahrenheit, with their reported mean, baseline and converted mean."""
    flagged_days = infer_daily_units(observations).filter("is_fahrenheit")
    return flagged_days.select(
        *STATION_DAY_KEY, "avg_temperature_c", "usual_c", "converted_c"
    )
