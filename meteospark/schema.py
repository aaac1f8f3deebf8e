"""Names and types of the columns that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "humidity",
    "wind_speed_kmh",
    "visibility_km",
    "pressure_millibars",
)
MONTHLY_MEASURES = tuple(name for name in MEASURES if name != "wind_speed_kmh")

# What a reading says, apart from when and where it was taken.
CONTENT_COLUMNS = ("precip_type", *MEASURES, "note")
READING_COLUMNS = ("ts_text", *CONTENT_COLUMNS)

STATION_KEY = ("station_id",)
READING_KEY = ("station_id", "instant")
STATION_DAY_KEY = ("station_id", "formatted_date")
STATION_MONTH_KEY = ("station_id", "month")

# Headers of a CSV export and the columns they become. Only the note is optional.
CSV_HEADERS = {
    "Formatted Date": "ts_text",
    "Precip Type": "precip_type",
    "Temperature (C)": "temperature_c",
    "Apparent Temperature (C)": "apparent_temperature_c",
    "Humidity": "humidity",
    "Wind Speed (km/h)": "wind_speed_kmh",
    "Visibility (km)": "visibility_km",
    "Pressure (millibars)": "pressure_millibars",
    "Note": "note",
}
REQUIRED_HEADERS = tuple(header for header in CSV_HEADERS if header != "Note")
REQUIRED_COLUMNS = tuple(CSV_HEADERS[header] for header in REQUIRED_HEADERS)


def double_columns_ddl(names: Iterable[str], prefix: str = "") -> str:
    """Declare the named columns as doubles, in DDL."""
    return ", ".join(f"{prefix}{name} DOUBLE" for name in names)


CONTENT_SCHEMA = f"precip_type STRING, {double_columns_ddl(MEASURES)}, note STRING"
READING_SCHEMA = f"ts_text STRING, {CONTENT_SCHEMA}"

INPUT_SCHEMAS = {
    "observations": f"row_seq BIGINT, station_id BIGINT, {READING_SCHEMA}",
    "live_readings": f"message_id BIGINT, station_id BIGINT, received_at TIMESTAMP, {READING_SCHEMA}",
    "corrections": (
        f"correction_id BIGINT, station_id BIGINT, issued_at TIMESTAMP, withdrawn BOOLEAN, {READING_SCHEMA}"
    ),
    "downloads": (
        "download_id BIGINT, station_id BIGINT, file_name STRING, fetched_at TIMESTAMP, file_bytes BINARY"
    ),
    "stations": (
        "station_id BIGINT, station_name STRING, climate_zone STRING, latitude DOUBLE, longitude DOUBLE, "
        "elevation_m DOUBLE, interval_minutes INT"
    ),
    "zone_bounds": "bound_id BIGINT, climate_zone STRING, month_of_year INT, lo_c DOUBLE, hi_c DOUBLE",
}

DAILY_SCHEMA = (
    f"formatted_date DATE, {double_columns_ddl(MEASURES, 'avg_')}, wind_strength STRING"
)
MONTHLY_SCHEMA = f"month INT, {double_columns_ddl(MONTHLY_MEASURES, 'avg_')}, mode_precip_type STRING"
STATION_DAILY_SCHEMA = f"station_id BIGINT, {DAILY_SCHEMA}"
STATION_MONTHLY_SCHEMA = f"station_id BIGINT, {MONTHLY_SCHEMA}"


class MissingColumnError(ValueError):
    """An input lacks a column that the job needs."""


def column_names(schema: str) -> list[str]:
    """The names in a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]


def quoted(name: str) -> str:
    """A column name that may hold any character, as SQL."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise unless ``df`` has all the named columns."""
    present = set(df.columns)
    absent = [name for name in names if name not in present]
    if absent:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(absent)}"
        )
