"""Yearly indices of temperature extremes, which daily means would smooth out.

Thresholds follow the international definitions in Zhang et al. (2011, WIREs Climate Change 2).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, struct, when, year

from meteospark.functions.limits import PLAUSIBLE_RANGES
from meteospark.quality.units import infer_daily_units, to_celsius

# Fewer readings than this are unlikely to capture the daily minimum and maximum.
MIN_READINGS_PER_DAY = 4


def compute_climate_indices(observations: DataFrame) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights, mean daily range and extremes per station and year.

    All days with a plausible temperature are included. ``thin_days`` counts those that are undersampled,
    and ``converted_days`` counts those that were converted from Fahrenheit first.
    """
    temperature = col("temperature_c")
    daily_min = col("day.low")
    daily_max = col("day.high")
    extremes_aggs = _aggregate_extremes(temperature).alias(
        "as_reported"
    ), _aggregate_extremes(to_celsius(temperature)).alias("converted")
    return (
        infer_daily_units(observations, *extremes_aggs)
        .withColumn("day", expr("if(is_fahrenheit, converted, as_reported)"))
        .filter("day.readings > 0")
        .groupBy("station_id", year("formatted_date").alias("year"))
        .agg(
            count("*").alias("day_count"),
            count_if(col("day.readings") < MIN_READINGS_PER_DAY).alias("thin_days"),
            count_if("is_fahrenheit").alias("converted_days"),
            count_if(daily_min < 0).alias("frost_days"),
            count_if(daily_max < 0).alias("ice_days"),
            count_if(daily_max > 25).alias("summer_days"),
            count_if(daily_min > 20).alias("tropical_nights"),
            avg(daily_max - daily_min).alias("mean_daily_range_c"),
            F.min(daily_min).alias("lowest_c"),
            F.max(daily_max).alias("highest_c"),
        )
    )


def _aggregate_extremes(celsius: Column) -> Column:
    plausible_c = when(celsius.between(*PLAUSIBLE_RANGES["temperature_c"]), celsius)
    return struct(
        count(plausible_c).alias("readings"),
        F.min(plausible_c).alias("low"),
        F.max(plausible_c).alias("high"),
    )
