"""Export seasonal outliers to a date-stamped CSV file for review."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from meteospark import files
from meteospark.functions.limits import SEASONAL_RANGES, SeasonalRanges
from meteospark.plans.validation import find_seasonal_outliers
from meteospark.sinks.csv_files import write_csv
from meteospark.sinks.stores import create_empty_df
from meteospark.sources.csv_files import read_summary

log = logging.getLogger(__name__)


def export_outliers(
    daily: DataFrame,
    folder: str,
    run_date: date,
    ranges: SeasonalRanges = SEASONAL_RANGES,
    by: Sequence[str] = (),
) -> str | None:
    """Write the outlier days to a CSV named after the run date, and return its path.

    If there are no outliers, return None and create no file; an existing file for the same run date is overwritten
    with only the header. ``daily`` is read twice, so pass a materialized summary.
    """
    path = f"{folder}/outliers_daily_weather_{run_date:%d_%m_%Y}.csv"
    outliers = find_seasonal_outliers(daily, ranges).withColumn(
        "Month", month("formatted_date")
    )
    if outliers.isEmpty():
        if files.exists(daily.sparkSession, path):
            write_csv(outliers.limit(0), path)
        log.info("No seasonal outliers")
        return None
    write_csv(outliers, path, [*by, "formatted_date"])
    log.warning("Seasonal outliers were copied to %s", path)
    return path


def read_outliers(
    spark: SparkSession, path: str | None, daily_schema: str
) -> DataFrame:
    """Read the file written by ``export_outliers``, or return an empty DataFrame if ``path`` is None."""
    schema = f"{daily_schema}, Month INT"
    outliers = (
        read_summary(spark, path, schema) if path else create_empty_df(spark, schema)
    )
    return outliers.withColumnRenamed("Month", "month")
