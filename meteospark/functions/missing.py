"""Normalize missing values to SQL null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Null placeholders written by spreadsheets, loggers and pandas.
NULL_STRINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NULL_STRINGS_SQL = ", ".join(f"'{text}'" for text in NULL_STRINGS)
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def is_missing_text(text: str) -> Column:
    return expr(f"{text} IS NULL OR {text} IN ({_NULL_STRINGS_SQL})")


def present_text(text: str) -> Column:
    """Replace null placeholders with null, leaving other strings unchanged."""
    return expr(f"CASE WHEN {text} NOT IN ({_NULL_STRINGS_SQL}) THEN {text} END")


def present_number(number: str) -> Column:
    """Replace NaN with null, since NaN propagates through means and compares greater than any bound."""
    return expr(f"nanvl({number}, NULL)")


def parse_number(text: str) -> Column:
    """Parse a decimal string as a double; null for anything else, such as '1,5', '2f' or 'inf'."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    )


def parse_as(text: str, data_type: str) -> Column:
    """Parse a string as the given SQL type; null if it cannot be parsed."""
    return (
        parse_number(text)
        if data_type.lower() == "double"
        else expr(text).try_cast(data_type)
    )
