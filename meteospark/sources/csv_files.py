"""Read CSV files from storage with Spark's built-in parallel reader."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, lit, raise_error, when

from meteospark.functions.missing import is_missing_text, parse_as, present_text
from meteospark.operators.ordered import with_row_number
from meteospark.schema import (
    CSV_HEADERS,
    MEASURES,
    REQUIRED_HEADERS,
    quoted,
    require_columns,
)


def read_exports(
    spark: SparkSession,
    path: str,
    quoted_line_breaks: bool = True,
    numbered: bool = False,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read plain CSV exports as typed readings. All files must have the same header and line ending.

    Columns are matched by header, in any order. Extra columns are kept because deduplication compares them;
    they stay strings unless ``column_types`` maps their header to a SQL type. A missing path or column raises
    immediately, while a mismatched header, malformed record or invalid value fails the job at execution time.

    Disabling ``quoted_line_breaks`` lets Spark split a large file across tasks. ``numbered`` adds
    ``row_seq``, a row number ordered by file name and line, which requires a sort.
    """
    if not path:
        raise ValueError("The path of the CSV exports is empty")
    line_sep = _detect_line_ending(spark, path) if quoted_line_breaks else None
    raw_df = spark.read.csv(
        path, enforceSchema=False, mode="FAILFAST", **get_csv_options(line_sep)
    )
    if numbered:
        position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
        raw_df = with_row_number(
            raw_df.withColumn("_position", expr(position_expr)),
            ["_position"],
            "row_seq",
        ).drop("_position")
    return map_headers_to_columns(raw_df, column_types)


def get_csv_options(line_sep: str | None) -> dict:
    """Return the CSV reader options for exports. Files with quoted line breaks require ``line_sep``.

    If Spark auto-detected the separator, it would also normalize line endings inside quoted values.
    """
    return {"header": True, "escape": '"'} | (
        {"multiLine": True, "lineSep": line_sep} if line_sep else {}
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    first_line = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if first_line and first_line.value.endswith("\r") else "\n"


def map_headers_to_columns(
    raw_df: DataFrame, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast an export's string columns and rename its headers to the standard column names."""
    require_columns(raw_df, REQUIRED_HEADERS, "The export")
    measure_types = {
        header: "double" for header, name in CSV_HEADERS.items() if name in MEASURES
    }
    string_types = {
        header: "string" for header, dtype in raw_df.dtypes if dtype == "string"
    }
    return cast_columns(
        raw_df, string_types | measure_types | dict(column_types or {})
    ).withColumnsRenamed(CSV_HEADERS)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types. Missing values become null; invalid ones fail at execution time."""
    require_columns(df, column_types, "The source")
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: _cast_or_fail(name, dtype)
            for name, dtype in column_types.items()
            if name in string_columns
        }
    )


def _cast_or_fail(header: str, dtype: str) -> Column:
    quoted_name = quoted(header)
    if dtype == "string":
        return present_text(quoted_name)
    cast_error = raise_error(
        concat(lit(f"Not a {dtype} in column {header}: "), expr(quoted_name))
    )
    return when(
        ~is_missing_text(quoted_name),
        coalesce(parse_as(quoted_name, dtype), cast_error),
    )


def read_summary(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a summary written by ``sinks.csv_files.write_csv``, validating its header against the schema."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )
