"""Parse raw rows into typed readings, the first step of every job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month, when, year

from meteospark.functions import timestamps
from meteospark.functions.missing import is_missing_text, present_number, present_text
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.hot_keys import Split, split_hot_keys
from meteospark.operators.joins import with_group_aggregates
from meteospark.schema import MEASURES, READING_KEY, STATION_KEY

_TIME_COLUMNS = {
    "formatted_date": timestamps.local_date,
    "year": lambda text: year(timestamps.local_date(text)),
    "month": lambda text: month(timestamps.local_date(text)),
    "local_time": timestamps.local_time,
    "offset_minutes": timestamps.offset_minutes,
    "instant": timestamps.instant,
}


def missing_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and missing-value markers with null in any measure, ``precip_type`` or ``note`` columns present."""
    cleaners = dict.fromkeys(MEASURES, present_number) | dict.fromkeys(
        ("precip_type", "note"), present_text
    )
    return rows.withColumns(
        {name: cleaners[name](name) for name in rows.columns if name in cleaners}
    )


def parse_readings(rows: DataFrame, *time_columns: str) -> DataFrame:
    """Keep rows with a valid ``ts_text``, replace missing values with null and add the requested time columns.

    Supported time columns: ``formatted_date``, ``year`` and ``month`` (all in local time, not UTC),
    ``local_time``, ``offset_minutes`` and ``instant``.
    """
    derived_columns = {name: _TIME_COLUMNS[name]("ts_text") for name in time_columns}
    return missing_as_null(
        rows.filter(timestamps.is_valid_timestamp("ts_text"))
    ).withColumns(derived_columns)


def undated(rows: DataFrame) -> DataFrame:
    """Return the rows whose ``ts_text`` is missing or unparseable, unchanged."""
    return rows.filter(~timestamps.is_valid_timestamp("ts_text"))


def get_latest_readings(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ("row_seq",)
) -> DataFrame:
    """Deduplicate readings by station and instant, taking all values from the last row by ``order_by``.

    ``columns`` may include time columns. Only the requested columns are shuffled.
    """
    time_columns = [name for name in columns if name in _TIME_COLUMNS]
    return get_latest_by_key(
        parse_readings(rows, "instant", *time_columns), READING_KEY, order_by, columns
    )


def parse_readings_by_station(rows: DataFrame, *time_columns: str) -> Split:
    """Like ``parse_readings``, split for per-station processing. Ordinary stations need no further shuffle."""
    return (
        split_hot_keys(rows, STATION_KEY)
        .map(lambda df: parse_readings(df, *time_columns))
        .partitioned()
    )


def get_latest_readings_by_station(
    observations: DataFrame, columns: Sequence[str]
) -> Split:
    """Like ``get_latest_readings``, split for per-station processing."""
    readings = parse_readings_by_station(
        observations, "instant", *(name for name in columns if name in _TIME_COLUMNS)
    )
    return readings.scattered(*READING_KEY).map(
        lambda df: get_latest_by_key(df, READING_KEY, ["row_seq"], columns)
    )


def with_parsed_time(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``status`` ('ok', 'missing' or 'unreadable') and, for valid rows, the parsed components of ``ts_text``.

    With ``strict``, evaluating an unparseable row fails the job with an error that includes the value.
    """
    parse_error = expr("raise_error(concat('Unreadable timestamp: ', ts_text))")
    status = (
        when(timestamps.is_valid_timestamp("ts_text"), "ok")
        .when(is_missing_text("ts_text"), "missing")
        .otherwise(parse_error if strict else "unreadable")
    )
    valid_ts_text = "if(status = 'ok', ts_text, NULL)"
    return rows.withColumn("status", status).withColumns(
        {
            "local_time": timestamps.local_time(valid_ts_text),
            "local_date": timestamps.local_date(valid_ts_text),
            "month": month(timestamps.local_date(valid_ts_text)),
            "offset_minutes": timestamps.offset_minutes(valid_ts_text),
            "instant": timestamps.instant(valid_ts_text),
        }
    )


def nullify_mismatched_offsets(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Set ``ts_text`` to null unless its UTC offset matches that of the group's first valid timestamp.

    This mimics tools whose timestamp columns support only a single offset. Requires a ``row_seq`` column.
    """
    offset = when(
        timestamps.is_valid_timestamp("ts_text"), timestamps.offset_minutes("ts_text")
    )
    first_offset = expr(
        "min_by(_offset, row_seq) FILTER (WHERE _offset IS NOT NULL) AS _first_offset"
    )
    offsets_df = with_group_aggregates(
        rows.withColumn("_offset", offset), by, [first_offset]
    )
    return offsets_df.withColumn(
        "ts_text", expr("if(_offset = _first_offset, ts_text, NULL)")
    ).drop("_offset", "_first_offset")
