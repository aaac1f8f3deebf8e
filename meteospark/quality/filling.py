"""Evaluate mean imputation, and estimate missing temperatures by interpolation or from neighbouring stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode_outer, expr, unix_date

from meteospark.functions.limits import is_plausible
from meteospark.functions.timestamps import MILLIS_PER_HOUR
from meteospark.operators.aggregate import totals_by
from meteospark.operators.hot_keys import GROUP_SIZE_COLUMN
from meteospark.operators.joins import join_lookup
from meteospark.operators.ordered import (
    BLOCK_COLUMN,
    assign_time_blocks,
    with_running_aggregates,
    with_running_window_aggregates,
)
from meteospark.operators.readings import parse_readings, get_latest_readings_by_station
from meteospark.operators.stations import neighbours
from meteospark.plans.profiles import STANDARD
from meteospark.schema import (
    READING_KEY,
    STATION_KEY,
    STATION_DAY_KEY,
    STATION_MONTH_KEY,
)
from meteospark.workspace import materialize

_IMPUTATION_METHODS = ("station_month", "station_overall")


def fill_method_errors(observations: DataFrame) -> DataFrame:
    """Compute the leave-one-out MAE and RMSE of imputing with monthly and overall station means, per measure.

    Each leave-one-out mean is derived from the group's sum and count, so all values are evaluated
    in one pass. Only station-months with at least two non-null values are scored.
    """
    readings = parse_readings(observations, "month").select(
        *STATION_MONTH_KEY, *STANDARD.filled
    )
    total_exprs = [f"row_count AS {GROUP_SIZE_COLUMN}"]
    for measure in STANDARD.filled:
        for total_column in (f"sum_{measure}", f"count_{measure}"):
            total_exprs.append(f"{total_column} AS station_month_{total_column}")
            total_exprs.append(
                f"sum({total_column}) OVER (PARTITION BY station_id) AS station_overall_{total_column}"
            )
    totals = totals_by(readings, STATION_MONTH_KEY, STANDARD.filled).selectExpr(
        *STATION_MONTH_KEY, *total_exprs
    )

    error_exprs, score_exprs = [], []
    for measure in STANDARD.filled:
        for method in _IMPUTATION_METHODS:
            error_column = f"{method}_{measure}"
            estimate = f"try_divide({method}_sum_{measure} - {measure}, {method}_count_{measure} - 1)"
            error_exprs.append(
                f"if(station_month_count_{measure} > 1, {estimate} - {measure}, NULL) AS {error_column}"
            )
            score_exprs.append(
                f"struct('{measure}' AS measure, '{method}' AS method, count({error_column}) AS scored_values,"
                f" avg(abs({error_column})) AS mean_abs_error, sqrt(avg({error_column} * {error_column})) AS rms_error)"
            )
    errors = join_lookup(readings, totals, STATION_MONTH_KEY, "inner").selectExpr(
        *error_exprs
    )
    return errors.selectExpr(f"array({', '.join(score_exprs)}) AS scores").selectExpr(
        "inline(scores)"
    )


def interpolate_temperatures(
    observations: DataFrame, max_span_hours: float = 24
) -> DataFrame:
    """Linearly interpolate each missing temperature between the station's previous and next non-null readings."""
    known_point = "if(temperature_c IS NULL, NULL, struct(instant, temperature_c))"
    before = {"previous": ("max", known_point)}
    after = {"next": ("min", known_point)}
    readings = assign_time_blocks(
        get_latest_readings_by_station(observations, ["temperature_c"]), "instant"
    ).map(
        lambda regular_df: with_running_window_aggregates(
            regular_df, STATION_KEY, ["instant"], before, after
        ).drop(BLOCK_COLUMN),
        lambda hot_df: with_running_aggregates(
            hot_df, STATION_KEY, ["instant"], before, after
        ),
    )
    span_ms = "(unix_millis(next.instant) - unix_millis(previous.instant))"
    weight = f"(unix_millis(instant) - unix_millis(previous.instant)) / {span_ms}"
    interpolated = f"previous.temperature_c + (next.temperature_c - previous.temperature_c) * ({weight})"
    return (
        readings.union()
        .filter("temperature_c IS NULL")
        .selectExpr(
            *READING_KEY,
            "previous.instant AS before_instant",
            "next.instant AS after_instant",
            f"CASE WHEN {span_ms} <= {max_span_hours * MILLIS_PER_HOUR} THEN {interpolated} END AS temperature_c",
        )
    )


def estimate_missing_days(
    daily: DataFrame,
    stations: DataFrame,
    max_neighbours: int = 5,
    max_km: float = 1000,
    min_shared_days: int = 20,
) -> DataFrame:
    """Compute ``estimated_c`` for dates within a station's date range that lack a plausible mean temperature.

    Outages are too long to interpolate, but nearby stations record similar weather. The estimate is the median of the
    reporting neighbours' temperatures, each bias-corrected by its mean difference from the station.
    Dates with no usable neighbour get a null estimate and ``neighbours`` set to 0.
    """
    valid_daily = materialize(
        daily.filter(is_plausible("avg_temperature_c")).select(
            *STATION_DAY_KEY, "avg_temperature_c"
        )
    )
    epoch_day = unix_date("formatted_date")
    date_spine = (
        valid_daily.groupBy("station_id")
        .agg(
            F.min(epoch_day).alias("first_day"),
            F.max(epoch_day).alias("last_day"),
            count("*").alias("known_days"),
        )
        .filter("known_days <= last_day - first_day")
        .join(neighbours(stations, max_neighbours, max_km), "station_id", "left")
        .selectExpr(
            "station_id",
            "neighbour_ids",
            "explode(sequence(first_day, last_day)) AS day",
        )
        .selectExpr(
            "station_id", "neighbour_ids", "date_from_unix_date(day) AS formatted_date"
        )
    )
    neighbour_daily = valid_daily.selectExpr(
        "station_id AS neighbour_id", "formatted_date", "avg_temperature_c AS their_c"
    )
    pair_window = Window.partitionBy("station_id", "neighbour_id")
    difference = col("avg_temperature_c") - col("their_c")
    return (
        date_spine.join(valid_daily.hint("merge"), list(STATION_DAY_KEY), "left")
        .withColumn("neighbour_id", explode_outer("neighbour_ids"))
        .join(neighbour_daily.hint("merge"), ["neighbour_id", "formatted_date"], "left")
        .withColumns(
            {
                "difference": avg(difference).over(pair_window),
                "shared_days": count(difference).over(pair_window),
            }
        )
        .filter("avg_temperature_c IS NULL")
        .withColumn(
            "offer",
            expr(f"if(shared_days >= {min_shared_days}, their_c + difference, NULL)"),
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(
            expr("int(count(offer)) AS neighbours"),
            expr("median(offer) AS estimated_c"),
        )
    )
