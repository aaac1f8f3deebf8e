"""Storage backends for named tables: a directory, a catalog database or a JDBC database."""

import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from meteospark import files
from meteospark.workspace import create_temp_folder


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so joins and unions can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


class TableStore(Protocol):
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema, creating the table if it does not exist."""

    def read(self, name: str) -> DataFrame:
        """Read the table's current rows."""


@dataclass(frozen=True)
class FolderStore:
    """A table store that keeps each Parquet table in a subdirectory of the same name."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(name), mode="overwrite")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        if not self.has(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))


@dataclass(frozen=True)
class CatalogStore:
    """A table store that keeps Parquet tables in a session catalog database, where SQL can query them by name."""

    spark: SparkSession
    database: str

    def create_database(self, location: str) -> None:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{escaped_location}'"
        )

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema}) USING parquet"
        )

    def replace_rows(self, name: str, df: DataFrame) -> None:
        """Overwrite the data of an existing table, preserving its schema."""
        df.select(*self.read(name).columns).write.insertInto(
            self.qualified(name), overwrite=True
        )

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.qualified(name), format="parquet", mode="overwrite")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))


@dataclass(frozen=True)
class JdbcStore:
    """A table store backed by a relational database. ``properties`` holds credentials and Spark's JDBC options."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, name, mode="overwrite", properties=self.properties)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)


def create_temp_catalog(spark: SparkSession) -> CatalogStore:
    """Create a uniquely named catalog database in the shared directory, so that no existing table is overwritten."""
    store = CatalogStore(spark, f"weather_{uuid.uuid4().hex}")
    store.create_database(create_temp_folder(spark, "catalog"))
    return store
