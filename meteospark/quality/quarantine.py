"""Quarantine for raw readings that fail timestamp or range validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnan, when

from meteospark.functions.limits import is_plausible
from meteospark.functions.missing import is_missing_text
from meteospark.functions.timestamps import is_malformed_timestamp
from meteospark.sinks.stores import TableStore

ACCEPTED_TABLE = "accepted_readings"
QUARANTINE_TABLE = "quarantined_readings"

_RANGE_RULES = {
    "temperature": "temperature_c",
    "humidity": "humidity",
    "wind": "wind_speed_kmh",
}


def violated_rules_expr() -> Column:
    """Return the comma-separated names of the rules a raw reading violates, or an empty string if it is valid."""
    rules = {
        "missing_time": is_missing_text("ts_text"),
        "unreadable_time": is_malformed_timestamp("ts_text"),
    }
    rules |= {
        name: ~(isnan(column) | is_plausible(column))
        for name, column in _RANGE_RULES.items()
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def quarantine_invalid_readings(readings: DataFrame, store: TableStore) -> None:
    """Write each row unchanged to either the accepted or the quarantine table, adding ``reasons`` in the latter."""
    validated = readings.withColumn("reasons", violated_rules_expr())
    store.replace(ACCEPTED_TABLE, validated.filter("reasons = ''").drop("reasons"))
    store.replace(QUARANTINE_TABLE, validated.filter("reasons != ''"))
