"""Deduplication operators.

Rows are deduplicated map-side before the shuffle, so a heavily duplicated row never overloads one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from meteospark.schema import quoted


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row for each key, ordered by ``order_by``.

    Rows that tie on ``order_by`` must be exact duplicates. Numeric and temporal columns use a hash aggregation.
    Strings and multi-column orderings force a sort, in which case filtering on ``row_number`` shuffles less.
    """
    dtypes = dict(df.dtypes)
    if len(order_by) == 1 and all(
        dtypes[name] != "string" for name in (*order_by, *columns)
    ):
        return df.groupBy(*keys).agg(
            *(expr(f"max_by({name}, {order_by[0]}) AS {name}") for name in columns)
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))
    return df.withColumn("_rank", rank).filter("_rank = 1").selectExpr(*keys, *columns)


def deduplicate_keep_last(
    df: DataFrame, order_col: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows that match on all other columns, keeping the one with the highest ``order_col``.

    The comparison is null-safe. ``passthrough_cols`` are not compared; their values come from the retained row.
    """
    dedup_keys = [
        quoted(name)
        for name in df.columns
        if name not in (order_col, *passthrough_cols)
    ]
    return get_latest_by_key(
        df, dedup_keys, [order_col], [order_col, *passthrough_cols]
    )
