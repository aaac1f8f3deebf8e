"""One query for each step of the daily job, in execution order.

Use these to debug a published value by inspecting the data before and after each upstream step.
Each takes a SparkSession and the input table directory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from meteospark.functions import timestamps, wind
from meteospark.functions.limits import PLAUSIBLE_RANGES, is_plausible, seasonal_limits
from meteospark.functions.missing import is_missing_text
from meteospark.operators.aggregate import mean_by, mode_by
from meteospark.operators.exact_means import exact_means
from meteospark.operators.fill import with_imputation_means
from meteospark.operators.hot_keys import split_hot_keys
from meteospark.operators.readings import (
    parse_readings,
    missing_as_null,
    nullify_mismatched_offsets,
)
from meteospark.plans import summaries, validation
from meteospark.plans.numbered_load import load_with_sequential_ids
from meteospark.plans.outcomes import union_by_period, try_refresh
from meteospark.plans.outlier_file import export_outliers, read_outliers
from meteospark.plans.profiles import STANDARD, STRICT
from meteospark.plans.queries import RUN_DATE
from meteospark.plans.refresh import DAILY_TABLE, MONTHLY_TABLE, RefreshJob
from meteospark.schema import (
    CONTENT_COLUMNS,
    DAILY_SCHEMA,
    MEASURES,
    MONTHLY_MEASURES,
    MONTHLY_SCHEMA,
    STATION_KEY,
    STATION_DAILY_SCHEMA,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)
from meteospark.sinks.csv_files import write_csv
from meteospark.sinks.stores import create_empty_df, create_temp_catalog
from meteospark.sources.csv_files import read_summary
from meteospark.sources.tables import read_table
from meteospark.workspace import materialize, create_temp_folder


def drop_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a missing timestamp. Malformed timestamps are kept."""
    return missing_as_null(
        _read_observations(spark, data_dir).filter(~is_missing_text("ts_text"))
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instant and UTC offset of each readable timestamp."""
    return _extract_time_parts(
        _read_observations(spark, data_dir), "instant", "offset_minutes"
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's local time, or null if its UTC offset differs from the first one in the table."""
    df = nullify_mismatched_offsets(_read_observations(spark, data_dir))
    return df.select("row_seq", timestamps.local_time("ts_text").alias("local_time"))


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wall clock of each readable timestamp, without its offset."""
    return _extract_time_parts(_read_observations(spark, data_dir), "local_time")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local month of year of each readable timestamp."""
    return _extract_time_parts(_read_observations(spark, data_dir), "month")


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local date of each readable timestamp."""
    return _extract_time_parts(_read_observations(spark, data_dir), "formatted_date")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation input: typed observations with a valid timestamp, which is replaced by date and month."""
    df = parse_readings(_read_observations(spark, data_dir), "formatted_date", "month")
    return df.select("row_seq", *STATION_DAY_KEY, "month", *CONTENT_COLUMNS)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard profile's imputation means per month of year."""
    return (
        parse_readings(_read_observations(spark, data_dir), "month")
        .groupBy("month")
        .agg(*exact_means(STANDARD.filled))
    )


def global_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strict profile's global imputation means."""
    return missing_as_null(_read_observations(spark, data_dir)).agg(
        *exact_means(STRICT.filled)
    )


def lookup_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and its month-of-year mean for each observation with a valid timestamp."""
    df = parse_readings(_read_observations(spark, data_dir), "month").select(
        "row_seq", "month", "temperature_c"
    )
    with_means_df = with_imputation_means(
        split_hot_keys(df, ()), ["temperature_c"], by_month=True
    ).union()
    return with_means_df.select(*df.columns, "mean_temperature_c")


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a valid timestamp after standard imputation, including duplicates."""
    return summaries.fill(_read_observations(spark, data_dir)).select(
        "row_seq", *STATION_DAY_KEY, "month", *CONTENT_COLUMNS
    )


def impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a valid timestamp after strict imputation, including duplicates."""
    return summaries.fill(_read_observations(spark, data_dir), STRICT).select(
        "row_seq", *STATION_DAY_KEY, "month", *CONTENT_COLUMNS
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the network summaries: imputed and deduplicated, keeping the last occurrence."""
    cleaned_df = summaries.clean_keep_last(_read_observations(spark, data_dir))
    return cleaned_df.select("row_seq", *STATION_DAY_KEY, "month", *CONTENT_COLUMNS)


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means before cleaning, for comparison with the published values."""
    return mean_by(
        parse_readings(_read_observations(spark, data_dir), "formatted_date"),
        ["formatted_date"],
        MEASURES,
    )


def monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-of-year means before cleaning, for comparison with the published values."""
    return mean_by(
        parse_readings(_read_observations(spark, data_dir), "month"),
        ["month"],
        MONTHLY_MEASURES,
    )


def unique_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common precipitation type per station and month of year before cleaning, or null on a tie."""
    return mode_by(
        parse_readings(_read_observations(spark, data_dir), "month"),
        STATION_MONTH_KEY,
        "precip_type",
    )


def left_join_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table without cleaning by left-joining the means with the modes."""
    modes_df = mode_by(
        parse_readings(_read_observations(spark, data_dir), "month"),
        ["month"],
        "precip_type",
    )
    return monthly_averages(spark, data_dir).join(modes_df, "month", "left")


def kmh_to_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each observation's wind speed to metres per second, the unit used by the strength classes."""
    df = missing_as_null(_read_observations(spark, data_dir))
    return df.select(
        "row_seq",
        "wind_speed_kmh",
        wind.kmh_to_ms("wind_speed_kmh").alias("wind_speed_ms"),
    )


def wind_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the wind strength of each observation."""
    df = missing_as_null(_read_observations(spark, data_dir))
    return df.select(
        "row_seq",
        "wind_speed_kmh",
        wind.wind_strength("wind_speed_kmh").alias("wind_strength"),
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station daily summary in export order."""
    return materialize(_build_station_daily_summary(spark, data_dir)).orderBy(
        *STATION_DAY_KEY
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station daily summary to CSV and read it back."""
    path = f"{create_temp_folder(spark, 'summary')}/station_daily_weather.csv"
    write_csv(
        materialize(_build_station_daily_summary(spark, data_dir)),
        path,
        STATION_DAY_KEY,
    )
    return read_summary(spark, path, STATION_DAILY_SCHEMA)


def summary_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation input: both network summaries, read back from the staged CSV files."""
    job = RefreshJob(spark, create_temp_folder(spark, "refresh"))
    job.stage(_read_observations(spark, data_dir))
    return union_by_period(*job.staged(), DAILY_TABLE, MONTHLY_TABLE)


def any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each measure has any missing values and any implausible values."""

    def build_quality_flags(measure: str) -> Column:
        is_implausible = (
            ~is_plausible(measure) if measure in PLAUSIBLE_RANGES else lit(False)
        )
        return struct(
            lit(measure).alias("measure"),
            (count(measure) < count("*")).alias("any_missing"),
            (count_if(is_implausible) > 0).alias("any_implausible"),
        )

    return missing_as_null(_read_observations(spark, data_dir)).select(
        inline(array(*map(build_quality_flags, MEASURES)))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows per station where a required mean is null (rules 1 and 2)."""
    return _get_station_violations(spark, data_dir, (1, 2))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count summary rows per station with an out-of-range temperature or humidity (rules 3 to 6)."""
    return _get_station_violations(spark, data_dir, (3, 4, 5, 6))


def check_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per station with a negative mean wind speed (rule 7)."""
    return _get_station_violations(spark, data_dir, (7,))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station days that would fail their station's refresh, each with its lowest violated rule number."""
    fatal_rules = [
        rule
        for rule in validation.build_daily_rules()
        if rule.number != validation.SEASONAL_RULE
    ]
    first_violated_rule = coalesce(
        *(when(rule.broken, rule.number) for rule in fatal_rules)
    )
    return (
        _build_station_daily_summary(spark, data_dir)
        .withColumn("rule_no", first_violated_rule)
        .filter("rule_no IS NOT NULL")
    )


def lookup_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's mean temperature with its seasonal lower and upper bounds."""
    lower_bound, upper_bound = seasonal_limits("month(formatted_date)")
    daily_df = summaries.build_daily_summary(_read_observations(spark, data_dir))
    return daily_df.select(
        "formatted_date",
        "avg_temperature_c",
        lower_bound.alias("lo_c"),
        upper_bound.alias("hi_c"),
    )


def seasonal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station days whose mean temperature is missing or outside the default seasonal limits."""
    return validation.find_seasonal_outliers(
        _build_station_daily_summary(spark, data_dir)
    )


def outlier_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the station daily summary's seasonal outliers to a date-stamped file and read them back."""
    daily_df = materialize(_build_station_daily_summary(spark, data_dir))
    path = export_outliers(
        daily_df, create_temp_folder(spark, "outliers"), RUN_DATE, by=STATION_KEY
    )
    return read_outliers(spark, path, STATION_DAILY_SCHEMA)


def outliers_warn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily summary to be loaded, flagging dates in the outlier file as ``reported``."""
    daily_df = materialize(
        summaries.build_daily_summary(_read_observations(spark, data_dir))
    )
    outliers_df = read_outliers(
        spark,
        export_outliers(daily_df, create_temp_folder(spark, "outliers"), RUN_DATE),
        DAILY_SCHEMA,
    )
    reported_df = outliers_df.selectExpr("formatted_date", "true AS reported")
    return daily_df.join(reported_df, "formatted_date", "left").fillna(
        False, ["reported"]
    )


def outliers_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that fail a strict refresh only on seasonal outliers, with their outlier day counts."""
    strict_summaries = summaries.summarise(
        _read_observations(spark, data_dir), STRICT, STATION_KEY
    )
    rejected_df = validation.build_validation_report(
        strict_summaries, STRICT, STATION_KEY
    ).filter(f"stops_run AND rule_no = {validation.SEASONAL_RULE}")
    return rejected_df.selectExpr("station_id", "violations AS outlier_days")


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both network summaries into declared tables with sequential ids and read them back."""
    daily_df, monthly_df = summaries.summarise(_read_observations(spark, data_dir))
    store = create_temp_catalog(spark)
    load_with_sequential_ids(
        store, DAILY_TABLE, DAILY_SCHEMA, daily_df, ["formatted_date"]
    )
    load_with_sequential_ids(
        store, MONTHLY_TABLE, MONTHLY_SCHEMA, monthly_df, ["month"]
    )
    return union_by_period(
        store.read(DAILY_TABLE), store.read(MONTHLY_TABLE), DAILY_TABLE, MONTHLY_TABLE
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after an overwrite, which also replaces the schema and drops the declared id column."""
    store = create_temp_catalog(spark)
    store.declare(DAILY_TABLE, f"id BIGINT, {DAILY_SCHEMA}")
    store.replace(
        DAILY_TABLE, summaries.build_daily_summary(_read_observations(spark, data_dir))
    )
    return store.read(DAILY_TABLE)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog tables and query the monthly one with SQL. Return no rows if validation fails."""
    store = create_temp_catalog(spark)
    target_dir = create_temp_folder(spark, "refresh")
    try_refresh(_read_observations(spark, data_dir), target_dir, RUN_DATE, store=store)
    if not RefreshJob(spark, target_dir).is_validated():
        return create_empty_df(spark, MONTHLY_SCHEMA)
    return spark.sql(f"SELECT * FROM {store.qualified(MONTHLY_TABLE)}")


def limit_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview the first days of the daily summary without writing any output."""
    return (
        summaries.build_daily_summary(_read_observations(spark, data_dir))
        .orderBy("formatted_date")
        .limit(rows)
    )


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _build_station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.station_days(_read_observations(spark, data_dir))


def _extract_time_parts(observations: DataFrame, *parts: str) -> DataFrame:
    return parse_readings(observations, *parts).select("row_seq", "ts_text", *parts)


def _get_station_violations(
    spark: SparkSession, data_dir: str, rule_numbers: Sequence[int]
) -> DataFrame:
    report_df = validation.build_validation_report(
        summaries.summarise(_read_observations(spark, data_dir), by=STATION_KEY),
        by=STATION_KEY,
    )
    return report_df.filter(col("rule_no").isin(*rule_numbers)).select(
        "station_id", "rule_no", "violations"
    )
