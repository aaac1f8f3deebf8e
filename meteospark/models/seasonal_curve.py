"""Fit an annual temperature curve for each station using harmonic regression."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from meteospark.functions.limits import is_plausible
from meteospark.schema import STATION_DAY_KEY

ANGLE_ORIGIN = date(2023, 1, 1)


def fit_seasonal_curves(daily_df: DataFrame, min_months: int = 9) -> DataFrame:
    """Fit ``mean_c + cos_c * cos(angle) + sin_c * sin(angle)`` by least squares, with a period of one year.

    With two regressors there is a closed-form solution in means and covariances, so one aggregation fits
    all stations. Stations that cover fewer than ``min_months`` months of the year are excluded.
    """
    angle_sql = f"2 * pi() * datediff(formatted_date, DATE '{ANGLE_ORIGIN}') / 365.25"
    # t, c and s are temperature, cosine and sine (their means after aggregation); two-letter columns are covariances.
    moments_df = (
        daily_df.filter(is_plausible("avg_temperature_c"))
        .selectExpr(
            *STATION_DAY_KEY,
            "avg_temperature_c AS t",
            f"cos({angle_sql}) AS c",
            f"sin({angle_sql}) AS s",
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("day_count"),
            expr("bit_count(bit_or(shiftleft(1, month(formatted_date)))) AS months"),
            *(expr(f"avg({x}) AS {x}") for x in "tcs"),
            *(
                expr(f"covar_pop({x}, {y}) AS {x}{y}")
                for x, y in ("tt", "tc", "ts", "cc", "cs", "ss")
            ),
        )
    )
    coefficients_df = moments_df.filter(f"months >= {min_months}").selectExpr(
        "*",
        "try_divide(tc * ss - ts * cs, cc * ss - cs * cs) AS cos_c",
        "try_divide(ts * cc - tc * cs, cc * ss - cs * cs) AS sin_c",
    )
    return coefficients_df.selectExpr(
        "station_id",
        "day_count",
        "t - cos_c * c - sin_c * s AS mean_c",
        "cos_c",
        "sin_c",
        "hypot(cos_c, sin_c) AS amplitude_c",
        "sqrt(greatest(tt - cos_c * tc - sin_c * ts, 0)) AS rms_residual_c",
    )
