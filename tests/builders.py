"""Builders for small test inputs. All data is synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meteospark.schema import CSV_HEADERS, INPUT_SCHEMAS, column_names

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

DEFAULT_READING = {
    "station_id": 1,
    "precip_type": "rain",
    "temperature_c": 10.0,
    "apparent_temperature_c": 8.0,
    "humidity": 0.5,
    "wind_speed_kmh": 12.0,
    "visibility_km": 10.0,
    "pressure_millibars": 1000.0,
    "note": None,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def format_timestamp(
    timestamp: datetime, offset_minutes: int = 0, iso: bool = False
) -> str:
    """Format a timestamp at the given UTC offset, as ISO 8601 or `yyyy-MM-dd HH:mm:ss.SSS Z`."""
    local_time = timestamp.astimezone(timezone(timedelta(minutes=offset_minutes)))
    if iso:
        return local_time.isoformat(timespec="seconds")
    return f"{local_time:%Y-%m-%d %H:%M:%S}.{local_time.microsecond // 1000:03d} {local_time:%z}"


def make_reading(utc_time: str | datetime | None, **overrides) -> dict:
    """Build a default reading at a UTC time. Keyword arguments override or add fields."""
    ts_text = utc_time and format_timestamp(
        utc(utc_time) if isinstance(utc_time, str) else utc_time
    )
    return {"ts_text": ts_text} | DEFAULT_READING | overrides


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]),
    )


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named input table in Arrow. Missing IDs default to the 1-based row number."""
    id_column = INPUT_SCHEMAS[name].split()[0]
    return make_arrow_table(
        ({id_column: row_id} | row for row_id, row in enumerate(rows, 1)),
        INPUT_SCHEMAS[name],
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = column_names(schema)
    return spark.createDataFrame(
        make_arrow_table((dict(zip(columns, row, strict=True)) for row in rows), schema)
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def make_csv_export(
    readings: Iterable[dict],
    headers: Sequence[str] = tuple(CSV_HEADERS),
    line_end: str = "\n",
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(headers)
    writer.writerows(
        [row.get(CSV_HEADERS.get(header, header)) for header in headers]
        for row in readings
    )
    return buffer.getvalue().encode()


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(content: bytes | None, **overrides) -> dict:
    return {
        "station_id": 1,
        "file_name": "export.csv",
        "fetched_at": utc("2025-01-01"),
        "file_bytes": content,
    } | overrides


def list_data_files(directory: str | Path) -> set[str]:
    """Return the relative paths of Parquet and CSV part files. Spark gives each file it writes a unique name."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }
