"""Mean and mode aggregations, computed directly or from partial aggregates that roll up to a coarser grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def mean_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``avg_<column>`` per key, ignoring nulls. Rows with a null key are dropped."""
    mean_exprs = (expr(f"nanvl(avg({name}), NULL) AS avg_{name}") for name in columns)
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*mean_exprs)


def totals_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``sum_<column>`` and ``count_<column>`` per key."""
    total_exprs = (
        expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in columns
        for agg_func in ("sum", "count")
    )
    return df.groupBy(*keys).agg(expr("count(*) AS row_count"), *total_exprs)


def row_means_from_totals(columns: Sequence[str]) -> list[Column]:
    """Build expressions that derive ``avg_<column>`` from a single row of totals."""
    return [
        expr(f"nanvl(try_divide(sum_{name}, count_{name}), NULL) AS avg_{name}")
        for name in columns
    ]


def agg_means_from_totals(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that roll totals up into the ``avg_<column>`` of the underlying rows."""
    return [
        expr(
            f"nanvl(try_divide(sum(sum_{name}), sum(count_{name})), NULL) AS avg_{name}"
        )
        for name in columns
    ]


def unique_mode(value_col: str, count_col: str) -> Column:
    """Build an aggregate that returns the most frequent value, or null on a tie. Expects one row per value.

    Nulls are ignored. Spark's built-in ``mode`` picks one of the tied values. This instead compares the
    largest and smallest of the most frequent values, which are equal only if the mode is unique.
    """
    not_null_filter = f"FILTER (WHERE {value_col} IS NOT NULL)"
    max_mode_sql = f"(max(struct({count_col} AS votes, {value_col} AS value)) {not_null_filter}).value"
    min_mode_sql = f"(min(struct(-{count_col} AS votes, {value_col} AS value)) {not_null_filter}).value"
    return expr(f"CASE WHEN {max_mode_sql} = {min_mode_sql} THEN {min_mode_sql} END")


def mode_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute ``mode_<column>`` per key: the most frequent value, or null on a tie or if all values are null."""
    value_counts_df = df.groupBy(*keys, column).agg(expr("count(*) AS votes"))
    return value_counts_df.groupBy(*keys).agg(
        unique_mode(column, "votes").alias(f"mode_{column}")
    )
