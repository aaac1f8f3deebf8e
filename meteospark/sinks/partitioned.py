"""Parquet tables with a declared schema, partitioned by a column derived from the row key."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, expr, lit, month, year

from meteospark import files
from meteospark.functions.timestamps import utc_date
from meteospark.schema import column_names
from meteospark.sinks.stores import create_empty_df

# Enough for a few thousand stations. For a larger network, use about one bucket per gigabyte of table data.
STATION_BUCKETS = 16


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the expression that derives it from the row key.

    Its values are listed on every update, so cardinality must be low: calendar periods or buckets, not stations.
    """

    name: str
    derive: Callable[[], Column]


SINGLE_PARTITION = Partitioning("part", lambda: lit(0))


def by_expression(name: str, expression: str) -> Partitioning:
    return Partitioning(name, lambda: expr(expression))


def by_utc_day(timestamp_col: str) -> Partitioning:
    return Partitioning("utc_day", lambda: _to_date_key(utc_date(timestamp_col)))


def by_utc_month(timestamp_col: str) -> Partitioning:
    return Partitioning(
        "utc_month",
        lambda: year(utc_date(timestamp_col)) * 100 + month(utc_date(timestamp_col)),
    )


def by_station(num_buckets: int) -> Partitioning:
    return by_expression(
        f"bucket_of_{num_buckets}",
        f"int(pmod(xxhash64(bigint(station_id)), {num_buckets}))",
    )


BY_LOCAL_DAY = Partitioning("local_day", lambda: _to_date_key(col("formatted_date")))
BY_LOCAL_MONTH = by_expression(
    "local_month", "year(formatted_date) * 100 + month(formatted_date)"
)
BY_MONTH_OF_YEAR = by_expression("month", "month(formatted_date)")


def expand_day_partitions(days: Iterable[int], before: int, after: int) -> list[int]:
    """Expand yyyymmdd partition values to include the ``before`` preceding and ``after`` following days of each."""
    dates = np.array(
        [f"{day // 10_000:04}-{day // 100 % 100:02}-{day % 100:02}" for day in days],
        "datetime64[D]",
    )
    return [
        int(str(day).replace("-", ""))
        for day in np.unique(dates[:, None] + np.arange(-before, after + 1))
    ]


def _to_date_key(date_col: Column) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


class PartitionedTable:
    """Base class for partitioned tables. Supports one writer at a time; ``partitions=None`` means all partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning = SINGLE_PARTITION,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.partitioning = partitioning

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows or keys in ``df``."""
        if self.partitioning is SINGLE_PARTITION:
            return [0]
        return sorted(
            value
            for (value,) in self._with_folder(df)
            .select(self.partitioning.name)
            .distinct()
            .collect()
        )

    def _with_folder(self, df: DataFrame) -> DataFrame:
        partition_col = self.partitioning.name
        return (
            df
            if partition_col in df.columns
            else df.withColumn(partition_col, self.partitioning.derive())
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                "CAST({0} AS {1}) AS {0}".format(*field.split())
                for field in self.schema.split(",")
            )
        )

    def _as_stored(self, df: DataFrame, is_clustered: bool = False) -> DataFrame:
        """Prepare ``df`` for writing. Rebalancing gives small partitions one file and splits large ones across tasks."""
        df = self._with_folder(self._as_declared(df))
        return (
            df
            if is_clustered or self.partitioning is SINGLE_PARTITION
            else df.hint("rebalance", self.partitioning.name)
        )

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        """Read the given directories of the table without listing any others."""
        if not directories:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*directories)
            .select(self.columns)
        )

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"


class AppendOnlyTable(PartitionedTable):
    """A plain Parquet table whose rows are immutable once appended."""

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        directories = (
            [self.path] if partitions is None else map(self._folder, partitions)
        )
        return self._scan(
            [
                directory
                for directory in directories
                if files.exists(self.spark, directory)
            ]
        )

    def insert_absent(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Deduplicate ``df`` and append rows whose keys are not in the table. Rows with equal keys must be identical.

        Only the partitions that ``df`` falls in are scanned. Pass ``partitions``, if known, to avoid computing them.
        """
        new_df = df.select(self.columns).dropDuplicates(list(keys))
        if files.exists(self.spark, self.path):
            existing_df = self.read(
                self.partitions_of(df) if partitions is None else partitions
            )
            new_df = new_df.join(existing_df.select(*keys), list(keys), "left_anti")
        self._as_stored(new_df).write.parquet(
            self.path, mode="append", partitionBy=self.partitioning.name
        )
