"""Clean readings and aggregate them by date and by month of year.

``by`` lists the columns that split the input into independent groups. By default, all stations
are pooled; with ``STATION_KEY``, each station is processed independently.

Both modes shuffle the readings once. A non-skewed station's rows are co-located in one partition, where they are
imputed, deduplicated and aggregated. Rows of a hot-key station, or of the pooled network, are imputed in their
current partitions, and the deduplication shuffle distributes them by all compared columns. Only hot-key stations
too large for a single task need an additional shuffle beforehand.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import month

from meteospark.functions.wind import wind_strength
from meteospark.operators.aggregate import (
    mean_by,
    row_means_from_totals,
    agg_means_from_totals,
    totals_by,
    unique_mode,
)
from meteospark.operators.dedup import deduplicate_keep_last
from meteospark.operators.fill import impute_split_with_means
from meteospark.operators.hot_keys import Split, split_hot_keys
from meteospark.operators.readings import (
    parse_readings,
    missing_as_null,
    nullify_mismatched_offsets,
)
from meteospark.plans.profiles import STANDARD, CleaningProfile
from meteospark.schema import MEASURES, MONTHLY_MEASURES, STATION_KEY
from meteospark.workspace import materialize


class Summaries(NamedTuple):
    daily: DataFrame
    monthly: DataFrame


def fill(
    readings: DataFrame, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Return the imputed rows that have a valid date, replacing ``ts_text`` with ``formatted_date`` and ``month``.

    Duplicates are retained and contribute to the imputation means.
    """
    return _impute_readings(readings, profile, by).union()


def clean(
    readings: DataFrame, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values and deduplicate the readings.

    Rows are duplicates if they match on date and on every column except ``row_seq``, including
    columns that no summary uses. The time of day is ignored.
    """
    return _clean_readings(readings, profile, by).union()


def clean_keep_last(
    readings: DataFrame, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``clean``, but keep ``row_seq`` and ``filled_values`` from the last row in each set of duplicates."""
    imputed = _impute_readings(readings, profile, by).scattered()
    return imputed.map(
        lambda df: deduplicate_keep_last(df, "row_seq", ["filled_values"])
    ).union()


def build_daily_summary(
    readings: DataFrame, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Clean the readings, compute daily means of the six measures and derive wind strength from mean wind speed."""
    daily_means = _clean_readings(readings, profile, by).map(
        lambda df: mean_by(df, [*by, "formatted_date"], MEASURES)
    )
    return _with_wind_strength(daily_means.union())


def build_monthly_summary(
    readings: DataFrame, profile: CleaningProfile = STANDARD, by: Sequence[str] = ()
) -> DataFrame:
    """Clean the readings and compute means and modal precipitation type by month, across all years."""
    cleaned = with_month(clean(readings, profile, by))
    return _aggregate_monthly(
        totals_by(cleaned, [*by, "month", "precip_type"], MONTHLY_MEASURES), by
    )


def summarise(
    readings: DataFrame,
    profile: CleaningProfile = STANDARD,
    by: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> Summaries:
    """Build both summaries in one cleaning pass. Their totals are materialized, so reusing them is cheap.

    Pass an existing ``count_rows_by_key`` result as ``key_counts`` to avoid recounting the groups.
    """
    # Emit each reading at two grains: by date, and by month and precipitation type.
    grains = (
        "stack(2, formatted_date, NULL, NULL, NULL, month(formatted_date), precip_type)"
    )
    keys = ["formatted_date", "month", "precip_type"]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return totals_by(
            df.selectExpr(*by, *MEASURES, f"{grains} AS ({', '.join(keys)})"),
            [*by, *keys],
            MEASURES,
        )

    totals = materialize(
        _clean_readings(readings, profile, by, key_counts).map(aggregate_totals).union()
    )
    daily = totals.filter("formatted_date IS NOT NULL").select(
        *by, "formatted_date", *row_means_from_totals(MEASURES)
    )
    return Summaries(
        _with_wind_strength(daily),
        _aggregate_monthly(totals.filter("month IS NOT NULL"), by),
    )


def station_days(observations: DataFrame) -> DataFrame:
    """Build the daily summary for each station.

    The result has at most one row per station and date, regardless of reporting frequency. Downstream jobs
    can therefore safely use windows partitioned by station, which jobs on raw readings must avoid.
    """
    return build_daily_summary(observations, by=STATION_KEY)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month("formatted_date"))


def _impute_readings(
    readings: DataFrame,
    profile: CleaningProfile,
    by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> Split:
    if profile.first_offset_only:
        readings = nullify_mismatched_offsets(readings, by)
    split = split_hot_keys(readings, by, key_counts)
    if profile.fill_by_month:
        return impute_split_with_means(
            split.map(_parse_date_columns), profile.filled, by_month=True
        )
    return impute_split_with_means(split.map(missing_as_null), profile.filled).map(
        _parse_date_columns
    )


def _clean_readings(
    readings: DataFrame,
    profile: CleaningProfile,
    by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> Split:
    imputed = _impute_readings(readings, profile, by, key_counts)
    dedup_input = imputed.map(lambda df: df.drop("row_seq", "filled_values", "month"))
    return dedup_input.scattered().map(lambda df: df.distinct())


def _parse_date_columns(readings: DataFrame) -> DataFrame:
    return parse_readings(readings, "formatted_date", "month").drop("ts_text")


def _with_wind_strength(daily: DataFrame) -> DataFrame:
    return daily.withColumn("wind_strength", wind_strength("avg_wind_speed_kmh"))


def _aggregate_monthly(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    mode = unique_mode("precip_type", "row_count").alias("mode_precip_type")
    return totals.groupBy(*by, "month").agg(
        *agg_means_from_totals(MONTHLY_MEASURES), mode
    )
