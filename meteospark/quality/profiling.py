"""Data profiling of each station's raw observations, before imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from meteospark.operators.readings import (
    parse_readings,
    parse_readings_by_station,
    missing_as_null,
    get_latest_readings_by_station,
)
from meteospark.schema import (
    CONTENT_COLUMNS,
    MEASURES,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)


def profile_missing_values(observations: DataFrame) -> DataFrame:
    """Compute the missing value count, min, max, mean and standard deviation per station and measure."""

    def build_profile_expr(measure: str) -> str:
        return (
            f"struct('{measure}' AS measure, count(*) AS total_rows, count(*) - count({measure}) AS missing_rows,"
            f" min({measure}) AS min_value, max({measure}) AS max_value, avg({measure}) AS mean_value,"
            f" if(min({measure}) = max({measure}), 0, stddev_pop({measure})) AS stddev_value)"
        )

    profiles = expr(
        f"array({', '.join(map(build_profile_expr, MEASURES))}) AS profiles"
    )
    station_profiles = missing_as_null(observations).groupBy("station_id").agg(profiles)
    return station_profiles.selectExpr("station_id", "inline(profiles)")


def duplicate_report(observations: DataFrame) -> DataFrame:
    """Count exact duplicates, same-day duplicates at other times, and instants with conflicting values per station."""
    readings = parse_readings_by_station(observations, "formatted_date", "instant")
    return (
        readings.scattered(*STATION_DAY_KEY, *CONTENT_COLUMNS)
        .map(_count_duplicates)
        .union()
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    # Emit each row twice so that it is grouped once by instant and once by day.
    group_keys = ["station_id", "at_instant", "on_day"]
    stacked = rows.selectExpr(
        "*", "stack(2, instant, NULL, NULL, formatted_date) AS (at_instant, on_day)"
    )
    # An instant falls on at most three consecutive dates, so a 3-bit mask counts distinct dates without a set.
    date_count_expr = (
        "bit_count(bit_or(shiftleft(1, pmod(unix_date(formatted_date), 3)))) AS dates"
    )
    content_counts = stacked.groupBy(*group_keys, *CONTENT_COLUMNS).agg(
        count("*").alias("copies"), expr(date_count_expr)
    )
    group_counts = content_counts.groupBy(*group_keys).agg(
        F.sum("copies").alias("copies"),
        F.sum("dates").alias("distinct_rows"),
        count("*").alias("contents"),
    )
    instant_filter = "FILTER (WHERE at_instant IS NOT NULL)"
    day_filter = "FILTER (WHERE on_day IS NOT NULL)"
    return group_counts.groupBy("station_id").agg(
        expr(f"sum(copies) {instant_filter} AS dated_rows"),
        expr(f"sum(copies - distinct_rows) {instant_filter} AS exact_repeats"),
        expr(
            f"sum(distinct_rows) {instant_filter} - sum(distinct_rows) {day_filter} AS same_day_repeats"
        ),
        expr(f"count_if(contents > 1) {instant_filter} AS conflicting_instants"),
    )


def compute_first_offset_loss(observations: DataFrame) -> DataFrame:
    """Compute the data loss per station and month of year if only the station's first UTC offset is accepted."""
    offset_stats = (
        parse_readings(observations, "month", "offset_minutes")
        .groupBy(*STATION_MONTH_KEY, "offset_minutes")
        .agg(
            F.min("row_seq").alias("first_row"),
            count("*").alias("row_count"),
            F.sum("temperature_c").alias("degrees"),
            count("temperature_c").alias("temperatures"),
        )
        .selectExpr(
            "*",
            "min_by(offset_minutes, first_row) OVER (PARTITION BY station_id) AS first_offset_minutes",
        )
        .selectExpr("*", "offset_minutes = first_offset_minutes AS kept")
    )
    return offset_stats.groupBy(*STATION_MONTH_KEY, "first_offset_minutes").agg(
        expr("sum(if(kept, row_count, 0)) AS kept_rows"),
        expr("sum(if(kept, 0, row_count)) AS lost_rows"),
        expr(
            "try_divide(sum(if(kept, degrees, 0)), sum(if(kept, temperatures, 0))) AS avg_temperature_kept"
        ),
        expr("try_divide(sum(degrees), sum(temperatures)) AS avg_temperature_all"),
    )


def station_completeness(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare received with expected readings per station, including unlisted stations and those without data."""
    is_complete = " AND ".join(
        f"nanvl({measure}, NULL) IS NOT NULL" for measure in MEASURES
    )
    readings = get_latest_readings_by_station(
        observations.withColumn("complete", expr(is_complete)),
        ["formatted_date", "complete"],
    )
    # A station that sent only undated rows has no readings, but must still appear in the report.
    observed_stations = observations.select("station_id").distinct()
    reading_counts = observed_stations.join(
        readings.map(_count_readings).union(), "station_id", "left"
    )
    listed_stations = stations.selectExpr(
        "station_id", "true AS listed", "interval_minutes"
    )
    expected_count_expr = (
        "(datediff(last_date, first_date) + 1) * 1440D / interval_minutes"
    )
    return reading_counts.join(listed_stations, "station_id", "full").selectExpr(
        "station_id",
        "coalesce(listed, false) AS listed",
        "coalesce(readings, 0) AS readings",
        "coalesce(complete_readings, 0) AS complete_readings",
        "first_date",
        "last_date",
        "coalesce(days_reported, 0) AS days_reported",
        f"CASE WHEN interval_minutes > 0 THEN readings / ({expected_count_expr}) END AS coverage",
    )


def _count_readings(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(*STATION_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            count_if("complete").alias("complete_readings"),
        )
        .groupBy("station_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("complete_readings").alias("complete_readings"),
            F.min("formatted_date").alias("first_date"),
            F.max("formatted_date").alias("last_date"),
            count("*").alias("days_reported"),
        )
    )
