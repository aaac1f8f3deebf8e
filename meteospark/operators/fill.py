"""Mean imputation of missing values.

Non-null values are never changed, and nulls remain if a group has no values at all. The number of values
imputed in each row is added as ``filled_values``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from meteospark.operators.exact_means import exact_means
from meteospark.operators.hot_keys import Split, split_hot_keys
from meteospark.operators.joins import with_overall_aggregates


def build_imputed_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to an expression that replaces its nulls with ``mean_<column>``."""
    return {name: expr(f"coalesce({name}, mean_{name})") for name in columns}


def with_imputation_means(
    split: Split, columns: Sequence[str], by_month: bool = False
) -> Split:
    """Add to each row the means for its key, or for its key and ``month`` of year.

    Regular keys use a window, which leaves their rows partitioned by key for downstream steps.
    Hot keys have their means (at most twelve rows per key) broadcast to avoid shuffling their rows.
    """
    group_keys = [*split.keys, "month"] if by_month else list(split.keys)

    def with_window_means(df: DataFrame) -> DataFrame:
        return df.select(
            "*", *exact_means(columns, f"OVER (PARTITION BY {', '.join(group_keys)})")
        )

    def with_broadcast_means(df: DataFrame) -> DataFrame:
        if not group_keys:
            return with_overall_aggregates(df, exact_means(columns))
        return df.join(
            broadcast(df.groupBy(*group_keys).agg(*exact_means(columns))),
            group_keys,
            "left",
        )

    return split.partitioned().map(with_window_means, with_broadcast_means)


def impute_split_with_means(
    split: Split, columns: Sequence[str], by_month: bool = False
) -> Split:
    """Replace nulls with the mean for the row's key, or for its key and ``month`` of year."""
    imputed_count_sql = " + ".join(
        f"int({name} IS NULL AND mean_{name} IS NOT NULL)" for name in columns
    )
    imputed_cols = build_imputed_columns(columns) | {
        "filled_values": expr(imputed_count_sql)
    }
    mean_cols = [f"mean_{name}" for name in columns]
    return with_imputation_means(split, columns, by_month).map(
        lambda df: df.withColumns(imputed_cols).drop(*mean_cols)
    )


def impute_with_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with the group mean, or with the global mean if ``by`` is empty."""
    return impute_split_with_means(split_hot_keys(df, by), columns).union()
