"""Detect hot keys, which have too many rows for one task, so that their rows can be processed separately.

A key is safe to shuffle if it has fewer than ``MIN_ROWS`` rows, or fills less than a quarter of an
average shuffle partition. This leaves at most four hot keys per partition, regardless of table size.
A ``Split`` also treats keys with over ``TASK_ROWS`` rows as hot, of which there is at most one per task.
These limits bound all hot key data that is collected or broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id, xxhash64

from meteospark.schema import quoted
from meteospark.workspace import materialize_with_metrics

GROUP_SIZE_COLUMN = "_group_rows"

MIN_ROWS = 20_000
TASK_ROWS = 500_000

Transform = Callable[[DataFrame], DataFrame]


def max_hot_keys(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows: one per ``TASK_ROWS``, or more to use the available cores.

    By default, Spark sizes tasks by shuffle bytes. Readings compress so well that a task then gets millions
    of them, which each of its sorts and aggregations holds uncompressed.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // MIN_ROWS)
    return max(math.ceil(row_count / TASK_ROWS), parallelism, 1)


def count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(expr(f"count(*) AS {GROUP_SIZE_COLUMN}"))


def filter_hot_keys(key_counts: DataFrame, total_rows: int) -> DataFrame:
    """Return the keys in ``key_counts`` that are not safe to shuffle. ``total_rows`` is the sum of the counts."""
    threshold = max(MIN_ROWS, total_rows / max_hot_keys(key_counts.sparkSession))
    return key_counts.filter(col(GROUP_SIZE_COLUMN) >= threshold).drop(
        GROUP_SIZE_COLUMN
    )


def find_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the materialized hot keys in ``key_counts``, or None if there are none. The input is read once."""
    candidates, candidate_row_count = materialize_with_metrics(
        key_counts.filter(col(GROUP_SIZE_COLUMN) >= MIN_ROWS), F.sum(GROUP_SIZE_COLUMN)
    )
    return (
        filter_hot_keys(candidates, candidate_row_count)
        if candidate_row_count
        else None
    )


@dataclass(frozen=True)
class Split:
    """A DataFrame split into ordinary and hot keys. Each key is in exactly one part; a part without keys is None.

    The ``ordinary`` rows may be partitioned by key, after which all per-key windows and aggregations
    reuse that shuffle. The ``hot`` rows must not be, but their keys are few enough to broadcast.
    ``ordinary_rows`` and ``hot_rows`` are the row counts at the time of the split.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame | None
    hot: DataFrame | None
    ordinary_rows: int
    hot_rows: int = 0

    def map(
        self, transform: Transform, hot_transform: Transform | None = None
    ) -> "Split":
        """Apply a per-key transform to both parts. If given, ``hot_transform`` is used for the hot part instead."""
        return Split(
            self.keys,
            None if self.ordinary is None else transform(self.ordinary),
            None if self.hot is None else (hot_transform or transform)(self.hot),
            self.ordinary_rows,
            self.hot_rows,
        )

    def partitioned(self) -> "Split":
        """Repartition the ordinary rows by key into partitions of bounded size. The hot rows are not shuffled."""

        def repartition_by_key(rows: DataFrame) -> DataFrame:
            return rows.repartition(
                estimate_task_count(rows.sparkSession, self.ordinary_rows), *self.keys
            )

        return self.map(repartition_by_key, lambda rows: rows)

    def spread(self, *columns: str | Column) -> "Split":
        """Repartition the hot rows by ``columns`` into partitions of bounded size, unless they fit in one task."""
        if self.hot_rows <= TASK_ROWS:
            return self
        num_partitions = estimate_task_count(self.hot.sparkSession, self.hot_rows)
        return self.map(
            lambda rows: rows, lambda rows: rows.repartition(num_partitions, *columns)
        )

    def scattered(self, *columns: str) -> "Split":
        """Like ``spread``, but salted, for use before deduplicating or aggregating on ``columns`` (default: all).

        Map-side aggregation would hold every distinct row of a file split, millions if a key is stored contiguously.
        Salting with the input partition id keeps a heavily duplicated row from ending up in a single task.
        """
        if self.hot is None:
            return self
        return self.spread(
            spark_partition_id(), *map(quoted, columns or self.hot.columns)
        )

    def union(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (part for part in (self.ordinary, self.hot) if part is not None),
        )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], key_counts: DataFrame | None = None
) -> Split:
    """Split the rows into ordinary and hot keys. Without keys, the whole table is one hot group and is not counted.

    Counting scans only the key columns, or skips the scan if ``key_counts`` from ``count_rows_by_key`` is given.
    The parts are plain filters, which are pushed down to the Parquet scan.
    """
    if not keys:
        return Split((), None, rows, 0)
    key = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
    counts_df = (
        rows.withColumn(GROUP_SIZE_COLUMN, lit(1)) if key_counts is None else key_counts
    )
    # The rollup adds the grand total under a null key.
    rollup_df = (
        counts_df.select(key.alias("key"), GROUP_SIZE_COLUMN)
        .dropna()
        .rollup("key")
        .agg(F.sum(GROUP_SIZE_COLUMN).alias("rows"))
    )
    max_keys = max_hot_keys(rows.sparkSession)
    top_counts = dict(
        rollup_df.filter(f"rows >= {MIN_ROWS} OR key IS NULL")
        .orderBy(desc("rows"))
        .take(max_keys + 1)
    )
    if len(top_counts) > max_keys and min(top_counts.values()) > TASK_ROWS:
        top_counts = dict(rollup_df.filter(col("rows") > TASK_ROWS).collect())
    total_rows = top_counts.pop(None, 0)
    hot_keys = [
        value
        for value, count in top_counts.items()
        if count * max_keys >= total_rows or count > TASK_ROWS
    ]
    if not hot_keys:
        return Split(tuple(keys), rows, None, total_rows)
    hot_row_count = sum(top_counts[value] for value in hot_keys)
    ordinary_df = rows.filter(key.isNull() | ~key.isin(hot_keys))
    return Split(
        tuple(keys),
        ordinary_df,
        rows.filter(key.isin(hot_keys)),
        total_rows - hot_row_count,
        hot_row_count,
    )
