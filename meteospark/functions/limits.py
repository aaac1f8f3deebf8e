"""Physical and seasonal range checks for measures."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

SeasonalRanges = Mapping[int, tuple[float, float]]

# Inclusive physical limits; None means unbounded.
PLAUSIBLE_RANGES = {
    "temperature_c": (-50, 50),
    "humidity": (0, 1),
    "wind_speed_kmh": (0, None),
}

# Inclusive limits for the daily mean temperature in degrees Celsius, by month of year.
SEASONAL_RANGES: SeasonalRanges = {
    1: (-50, 20),
    2: (-50, 20),
    3: (-40, 25),
    4: (-30, 30),
    5: (-20, 35),
    6: (-5, 35),
    7: (-1, 40),
    8: (0, 50),
    9: (-10, 50),
    10: (-20, 40),
    11: (-40, 30),
    12: (-50, 20),
}


def is_plausible(column: str) -> Column:
    """Check whether a measure, or its ``avg_`` column, is within its limits; null if the value is null."""
    lo, hi = PLAUSIBLE_RANGES[column.removeprefix("avg_")]
    return expr(
        f"{column} >= {lo}" if hi is None else f"{column} >= {lo} AND {column} <= {hi}"
    )


def seasonal_limits(
    month: str, ranges: SeasonalRanges = SEASONAL_RANGES
) -> tuple[Column, Column]:
    """Return the lower and upper limits for a month of year, using literal arrays to avoid a join."""
    if set(ranges) != set(range(1, 13)):
        raise ValueError("Seasonal ranges must cover exactly the months 1 to 12")

    def get_limit(bound_index: int) -> Column:
        values = ", ".join(
            f"double('{float(ranges[month_num][bound_index])}')"
            for month_num in range(1, 13)
        )
        return expr(f"element_at(array({values}), {month})")

    return get_limit(0), get_limit(1)


def is_seasonal_outlier(
    temperature: str, month: str, ranges: SeasonalRanges = SEASONAL_RANGES
) -> Column:
    """Check whether a temperature is missing or outside its month's range."""
    return ~coalesce(
        expr(temperature).between(*seasonal_limits(month, ranges)), lit(False)
    )
