"""Forecast each station's mean temperature one day ahead."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, unix_date

from meteospark.functions.limits import is_plausible
from meteospark.models.regression import TRAINING_END, fit_linear
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.schema import STATION_DAY_KEY
from meteospark.workspace import materialize

# Temperature reverts to its recent baseline. A deviation of more than ten degrees is more likely a
# sensor fault, which reverts at a different rate, so the excess is modelled separately.
_FEATURES = (
    "previous_c - month_c",
    "greatest(-10, least(previous_c - month_c, 10))",
    "greatest(-10, least(previous_c - week_c, 10))",
)


def forecast_next_day(
    observations: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Forecast each day on or after ``training_end`` whose previous day has data, using only earlier dates.

    A single model for all stations predicts the day-over-day change from the previous day's deviation
    from the trailing 7-day and 30-day medians.
    """
    examples = materialize(_build_examples(observations))
    is_training = expr(f"formatted_date < DATE '{training_end}'")
    model = fit_linear(examples.filter(is_training), _FEATURES, "actual_c - previous_c")
    predicted_change = model.prediction() if model else lit(0.0)
    return examples.filter(~is_training if model else "false").select(
        *STATION_DAY_KEY,
        "actual_c",
        "previous_c",
        (col("previous_c") + predicted_change).alias("predicted_c"),
    )


def _build_examples(observations: DataFrame) -> DataFrame:
    daily_means = (
        get_latest_readings_by_station(
            observations, ["formatted_date", "temperature_c"]
        )
        .union()
        .filter(is_plausible("temperature_c"))
        .groupBy(*STATION_DAY_KEY)
        .agg(avg("temperature_c").alias("actual_c"))
        .withColumn("day", unix_date("formatted_date"))
    )

    def build_window_sql(lookback_days: int) -> str:
        return f"OVER (PARTITION BY station_id ORDER BY day RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"

    def median(values: str) -> str:
        return f"({values}[(size({values}) - 1) DIV 2] + {values}[size({values}) DIV 2]) / 2"

    return (
        daily_means.selectExpr(
            *STATION_DAY_KEY,
            "actual_c",
            f"max(actual_c) {build_window_sql(1)} AS previous_c",
            f"sort_array(collect_list(actual_c) {build_window_sql(7)}) AS week",
            f"sort_array(collect_list(actual_c) {build_window_sql(30)}) AS month",
        )
        .filter("previous_c IS NOT NULL")
        .selectExpr(
            *STATION_DAY_KEY,
            "actual_c",
            "previous_c",
            f"{median('week')} AS week_c",
            f"{median('month')} AS month_c",
        )
    )
