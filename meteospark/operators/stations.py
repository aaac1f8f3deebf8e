"""Enrich readings and daily summaries with station metadata and manually maintained climate zone limits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from meteospark.functions.geo import has_valid_coordinates
from meteospark.functions.limits import SEASONAL_RANGES, SeasonalRanges, seasonal_limits
from meteospark.functions.missing import present_number
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.joins import LookupTable
from meteospark.operators.nearest import find_nearest_neighbours

UNKNOWN_ZONE = "unknown"


def filter_valid_coordinates(stations: DataFrame) -> DataFrame:
    """Return the stations with a valid latitude and longitude."""
    return stations.filter(has_valid_coordinates("latitude", "longitude"))


def neighbours(stations: DataFrame, count: int, max_km: float) -> DataFrame:
    """Return the nearest ``neighbour_ids`` per station with valid coordinates, including neighbours without readings."""
    return find_nearest_neighbours(
        filter_valid_coordinates(stations), "station_id", count, max_km
    )


def with_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``climate_zone``, which is null for stations missing from ``stations``.

    The join on ``station_id`` has no skew handling, so ``df`` should be aggregated to daily grain or coarser.
    """
    return df.join(stations.select("station_id", "climate_zone"), "station_id", "left")


def with_zone_or_unknown(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Like ``with_zone``, but fill null zones with 'unknown'."""
    return with_zone(df, stations).fillna(UNKNOWN_ZONE, ["climate_zone"])


def filter_known_zone(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Like ``with_zone``, but drop rows with a null zone."""
    return with_zone(df, stations).filter("climate_zone IS NOT NULL")


class ZoneLimits:
    """Seasonal temperature limits from the latest entry per climate zone and month, falling back to the defaults."""

    def __init__(
        self, zone_bounds: DataFrame, defaults: SeasonalRanges = SEASONAL_RANGES
    ):
        self._defaults = defaults
        keys = ["climate_zone", "month"]
        bounds_df = zone_bounds.withColumnRenamed("month_of_year", "month")
        self._newest = LookupTable(
            get_latest_by_key(bounds_df, keys, ["bound_id"], ["lo_c", "hi_c"]), keys
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``lo_c`` and ``hi_c``. Requires a ``month`` column and a ``climate_zone`` column, which may be null."""
        default_lo, default_hi = seasonal_limits("month", self._defaults)
        limits = {
            "lo_c": coalesce(present_number("lo_c"), default_lo),
            "hi_c": coalesce(present_number("hi_c"), default_hi),
        }
        return self._newest.join(df).withColumns(limits)
