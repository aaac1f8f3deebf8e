"""Per-station temperature anomalies, warm and cold spells, and extreme days.

Each job shuffles the daily summaries once, by station, and all its window functions reuse that partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date, when

from meteospark.functions.limits import is_plausible
from meteospark.schema import STATION_DAY_KEY


def with_anomaly(station_days: DataFrame) -> DataFrame:
    """Add the station's monthly normal and the daily anomaly, dropping rows with a null temperature."""
    normal_expr = (
        "avg(avg_temperature_c) OVER (PARTITION BY station_id, month(formatted_date))"
    )
    return (
        station_days.filter("avg_temperature_c IS NOT NULL")
        .repartition("station_id")
        .selectExpr(*STATION_DAY_KEY, "avg_temperature_c", f"{normal_expr} AS normal_c")
        .selectExpr("*", "avg_temperature_c - normal_c AS anomaly_c")
    )


def compute_rolling_anomalies(station_days: DataFrame) -> DataFrame:
    """Compute daily anomalies and their trailing means over 7 and 30 calendar days, including the current day."""

    def trailing_window(num_days: int) -> str:
        return f"OVER (PARTITION BY station_id ORDER BY day RANGE BETWEEN {num_days - 1} PRECEDING AND CURRENT ROW)"

    return (
        with_anomaly(station_days)
        .withColumn("day", unix_date("formatted_date"))
        .selectExpr(
            "*",
            f"avg(anomaly_c) {trailing_window(7)} AS anomaly_7d_c",
            f"avg(anomaly_c) {trailing_window(30)} AS anomaly_30d_c",
            f"int(count(*) {trailing_window(30)}) AS days_in_30d",
        )
        .drop("day")
    )


def find_spells(
    station_days: DataFrame, threshold_c: float = 5, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days that are all 'warm' or all 'cold' relative to the station's monthly normal."""
    # Gaps and islands: the date minus its row number is constant across consecutive dates, so it identifies the spell.
    row_number_expr = (
        "row_number() OVER (PARTITION BY station_id, kind ORDER BY formatted_date)"
    )
    return (
        with_anomaly(station_days)
        .filter(f"abs(round(nanvl(anomaly_c, 0), 6)) > {threshold_c}")
        .selectExpr("*", "if(anomaly_c > 0, 'warm', 'cold') AS kind")
        .selectExpr("*", f"unix_date(formatted_date) - {row_number_expr} AS spell")
        .groupBy("station_id", "kind", "spell")
        .agg(
            F.min("formatted_date").alias("start_date"),
            F.max("formatted_date").alias("end_date"),
            expr("int(count(*)) AS spell_days"),
            expr("max_by(anomaly_c, abs(anomaly_c)) AS peak_anomaly_c"),
        )
        .filter(f"spell_days >= {min_days}")
        .select(
            "station_id",
            "start_date",
            "end_date",
            "kind",
            "spell_days",
            "peak_anomaly_c",
        )
    )


def extreme_days(station_days: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each station's hottest, coldest and windiest plausible days, breaking ties by earliest date."""
    plausible_cols = {
        name: when(is_plausible(name), col(name))
        for name in ("avg_temperature_c", "avg_wind_speed_kmh")
    }
    stack_args = "'hottest', avg_temperature_c, -1, 'coldest', avg_temperature_c, 1, 'windiest', avg_wind_speed_kmh, -1"
    rank_expr = "row_number() OVER (PARTITION BY station_id, kind ORDER BY merit, formatted_date)"
    return (
        station_days.withColumns(plausible_cols)
        .selectExpr(
            *STATION_DAY_KEY, f"stack(3, {stack_args}) AS (kind, mean_value, direction)"
        )
        .filter("mean_value IS NOT NULL")
        .selectExpr("*", "round(mean_value, 9) * direction AS merit")
        .selectExpr(
            "station_id",
            "kind",
            f"{rank_expr} AS place",
            "formatted_date",
            "mean_value",
        )
        .filter(f"place <= {top_n}")
    )
