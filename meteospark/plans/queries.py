"""Query entry points for the daily job and its steps. Each takes a SparkSession and the input data directory.

Queries that write output use a new target under the shared directory and return the stored data.
"""

from contextlib import closing, suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from meteospark.operators.fill import impute_with_means
from meteospark.operators.readings import missing_as_null, with_parsed_time
from meteospark.plans import station_refresh, summaries, validation
from meteospark.plans.numbered_load import load_with_sequential_ids
from meteospark.plans.outcomes import union_by_period, read_published_rows, try_refresh
from meteospark.plans.outlier_file import export_outliers, read_outliers
from meteospark.plans.profiles import STANDARD, STRICT, CleaningProfile
from meteospark.plans.refresh import (
    DAILY_TABLE,
    MONTHLY_TABLE,
    RefreshJob,
    UnreadableInputError,
)
from meteospark.plans.station_refresh import StationRefreshJob
from meteospark.plans.validation import ValidationError
from meteospark.schema import (
    CONTENT_COLUMNS,
    DAILY_SCHEMA,
    MONTHLY_SCHEMA,
    STATION_KEY,
    STATION_DAILY_SCHEMA,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
    STATION_MONTHLY_SCHEMA,
)
from meteospark.sinks.csv_files import write_csv
from meteospark.sinks.sqlite import SqliteStore
from meteospark.sinks.stores import FolderStore, create_empty_df, create_temp_catalog
from meteospark.sources.csv_files import read_summary
from meteospark.sources.tables import read_table
from meteospark.workspace import materialize, create_temp_folder

# Default date for outlier file names, fixed so that queries are reproducible.
RUN_DATE = date(2025, 1, 9)


def parse_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each observation's parse status, local time, date, month, UTC offset and instant."""
    parsed = with_parsed_time(read_table(spark, data_dir, "observations"), strict)
    return parsed.select(
        "row_seq",
        "status",
        "local_time",
        "local_date",
        "month",
        "offset_minutes",
        "instant",
    )


def fill_overall_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperature, humidity and wind values with overall means, as in the strict profile."""
    observations = missing_as_null(read_table(spark, data_dir, "observations"))
    return impute_with_means(
        observations.select("row_seq", "station_id", *STRICT.filled), STRICT.filled
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, impute with station-month means, deduplicate, and write the readings to a table."""
    cleaned = summaries.clean_keep_last(
        read_table(spark, data_dir, "observations"), by=STATION_KEY
    )
    store = FolderStore(spark, create_temp_folder(spark, "clean"))
    store.replace(
        "clean_observations",
        cleaned.select(
            "row_seq", *STATION_DAY_KEY, "month", *CONTENT_COLUMNS, "filled_values"
        ),
    )
    return store.read("clean_observations")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means and wind strength across all stations and write them to CSV."""
    path = f"{create_temp_folder(spark, 'summary')}/{DAILY_TABLE}.csv"
    write_csv(_build_network_daily_summary(spark, data_dir), path, ["formatted_date"])
    return read_summary(spark, path, DAILY_SCHEMA)


def monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and modal precipitation type by month of year across all stations and write them to CSV."""
    monthly = summaries.build_monthly_summary(
        read_table(spark, data_dir, "observations")
    )
    path = f"{create_temp_folder(spark, 'summary')}/{MONTHLY_TABLE}.csv"
    write_csv(monthly, path, ["month"])
    return read_summary(spark, path, MONTHLY_SCHEMA)


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and wind strength by station and date."""
    return summaries.station_days(read_table(spark, data_dir, "observations"))


def station_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and modal precipitation type by station and month of year."""
    return summaries.build_monthly_summary(
        read_table(spark, data_dir, "observations"), by=STATION_KEY
    )


def validation_report(
    spark: SparkSession, data_dir: str, profile: CleaningProfile = STANDARD
) -> DataFrame:
    """Count violations of each of the eight rules in the staged summaries and flag the rule that fails the run."""
    job = RefreshJob(spark, create_temp_folder(spark, "refresh"), profile)
    job.stage(read_table(spark, data_dir, "observations"))
    return validation.build_validation_report(job.staged(), profile)


def seasonal_outlier_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export days outside their month's temperature range to a dated outlier file and read them back."""
    path = export_outliers(
        materialize(_build_network_daily_summary(spark, data_dir)),
        create_temp_folder(spark, "outliers"),
        run_date,
    )
    return read_outliers(spark, path, DAILY_SCHEMA)


def refresh_weather_tables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh from historical observations and return both published tables, or no rows if the run is rejected."""
    target = create_temp_folder(spark, "refresh")
    try_refresh(read_table(spark, data_dir, "observations"), target, run_date)
    return read_published_rows(spark, target)


def refresh_from_downloads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh from downloaded files and return both published tables, or no rows if the run is rejected."""
    downloads = read_table(spark, data_dir, "downloads")
    target = create_temp_folder(spark, "refresh")
    try_refresh(downloads, target, run_date)
    return read_published_rows(spark, target)


def refresh_strict(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a strict refresh and return the staged daily summary with outlier flags and the run's outcome."""
    target = create_temp_folder(spark, "refresh")
    failed_rule = try_refresh(
        read_table(spark, data_dir, "observations"), target, run_date, STRICT
    )
    outcome_columns = {
        "is_outlier": validation.build_seasonal_rule(STRICT.seasonal_ranges).broken,
        "failed_rule": lit(failed_rule).cast("int"),
        "loaded": lit(failed_rule is None),
    }
    return RefreshJob(spark, target).staged().daily.withColumns(outcome_columns)


def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate recovery from a refresh interrupted between its two writes and return both tables.

    Historical data is published first. A refresh from the live feed then overwrites only the daily
    table, and a new job retries the load using only the state in the target directory.
    """
    target = create_temp_folder(spark, "refresh")
    try_refresh(read_table(spark, data_dir, "observations"), target, run_date)
    interrupted_job = RefreshJob(spark, target)
    interrupted_job.stage(
        read_table(spark, data_dir, "live_readings").drop("message_id", "received_at")
    )
    with suppress(UnreadableInputError, ValidationError):
        interrupted_job.validate(run_date)
        interrupted_job.load_table(DAILY_TABLE)
        RefreshJob(spark, target).load()
    return read_published_rows(spark, target)


def refresh_per_station(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh each station independently and return its validation result and stored row counts."""
    job = StationRefreshJob(spark, create_temp_folder(spark, "refresh"))
    job.run(read_table(spark, data_dir, "observations"), run_date)
    return job.status()


def refresh_strict_per_station(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a strict per-station refresh and return the daily rows of stations that pass all eight rules."""
    job = StationRefreshJob(spark, create_temp_folder(spark, "refresh"), STRICT)
    job.run(read_table(spark, data_dir, "observations"), run_date)
    return job.daily.read()


def load_with_ids(spark: SparkSession, data_dir: str, num_loads: int = 2) -> DataFrame:
    """Load the station summaries into tables with explicit schemas and sequential IDs that restart on each load."""
    daily, monthly = summaries.summarise(
        read_table(spark, data_dir, "observations"), by=STATION_KEY
    )
    store = create_temp_catalog(spark)
    for _ in range(num_loads):
        load_with_sequential_ids(
            store,
            station_refresh.DAILY_TABLE,
            STATION_DAILY_SCHEMA,
            daily,
            STATION_DAY_KEY,
        )
        load_with_sequential_ids(
            store,
            station_refresh.MONTHLY_TABLE,
            STATION_MONTHLY_SCHEMA,
            monthly,
            STATION_MONTH_KEY,
        )
    table_names = (station_refresh.DAILY_TABLE, station_refresh.MONTHLY_TABLE)
    stored = union_by_period(*(store.read(name) for name in table_names), *table_names)
    return stored.select(
        "table_name", "id", "station_id", "period", "avg_temperature_c"
    )


def load_into_database(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Load the summaries into SQLite and return the monthly table with each month's count of stored days.

    Loading is idempotent because each load overwrites both tables.
    """
    target = create_temp_folder(spark, "refresh")
    with closing(SqliteStore(spark)) as store:
        try_refresh(
            read_table(spark, data_dir, "observations"), target, RUN_DATE, store=store
        )
        job = RefreshJob(spark, target, store=store)
        if not job.is_validated():
            return create_empty_df(spark, f"{MONTHLY_SCHEMA}, stored_days BIGINT")
        for _ in range(num_loads - 1):
            job.load()
        daily = store.read(DAILY_TABLE)
        monthly = store.read(MONTHLY_TABLE)
    day_counts = (
        summaries.with_month(daily)
        .groupBy("month")
        .agg(count("*").alias("stored_days"))
    )
    return monthly.join(day_counts, "month", "left").fillna(0, ["stored_days"])


def stored_daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily summary as a catalog table and query its ten earliest days with SQL."""
    store = create_temp_catalog(spark)
    store.replace(DAILY_TABLE, _build_network_daily_summary(spark, data_dir))
    return spark.sql(
        f"SELECT * FROM {store.qualified(DAILY_TABLE)} ORDER BY formatted_date LIMIT 10"
    )


def _build_network_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.build_daily_summary(read_table(spark, data_dir, "observations"))
