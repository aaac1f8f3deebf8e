"""SQLite sink for the network summaries, so they can be queried without Spark or a database server."""

import sqlite3
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

_SQLITE_TO_ARROW_TYPES = {
    "INTEGER": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TEXT": pa.string(),
    "DATE": pa.date32(),
}
_ARROW_TO_SQLITE_TYPES = {
    arrow_type: sqlite_type
    for sqlite_type, arrow_type in _SQLITE_TO_ARROW_TYPES.items()
}


class SqliteStore:
    """A table store backed by an SQLite database on the driver, either in a file or in memory.

    Executors cannot access an embedded database, so all rows pass through the driver. This suits the
    network summaries, which have one row per date or month regardless of the number of readings. Larger
    tables load faster into a ``JdbcStore``. Dates are stored as ISO strings.
    """

    def __init__(self, spark: SparkSession, path: str = ":memory:"):
        self.spark = spark
        self._connection = sqlite3.connect(path)

    def close(self) -> None:
        self._connection.close()

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema in one transaction, collecting one partition at a time."""
        arrow_schema = to_arrow_schema(df.schema)
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {_ARROW_TO_SQLITE_TYPES[field.type]}"
            for field in arrow_schema
        )
        placeholders = ", ".join("?" * len(arrow_schema))
        records = ([_as_stored(value) for value in row] for row in df.toLocalIterator())
        with self._connection as transaction:
            transaction.execute("BEGIN")
            transaction.execute(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
            transaction.execute(
                f"CREATE TABLE {_quote_identifier(name)} ({columns_ddl})"
            )
            transaction.executemany(
                f"INSERT INTO {_quote_identifier(name)} VALUES ({placeholders})",
                records,
            )

    def read(self, name: str) -> DataFrame:
        records = self._connection.execute(
            f"SELECT * FROM {_quote_identifier(name)}"
        ).fetchall()
        table_info = self._connection.execute(
            "SELECT cid, name, type FROM pragma_table_info(?)", [name]
        )
        columns = {
            column: pa.array([record[index] for record in records]).cast(
                _SQLITE_TO_ARROW_TYPES[sqlite_type]
            )
            for index, column, sqlite_type in table_info
        }
        return self.spark.createDataFrame(pa.table(columns))


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _as_stored(value: object) -> object:
    return value.isoformat() if isinstance(value, date) else value
