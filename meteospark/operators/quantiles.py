"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from meteospark.operators.ordered import with_row_number


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tie_breakers: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each key, using linear interpolation.

    Spark's ``percentile`` holds a whole group in one task's memory. This instead sorts and numbers
    the rows in parallel, then looks up the two rows around each quantile by row number.
    ``tie_breakers`` names columns that distinguish equal values, so the sort can spread them across partitions.
    """
    order_by = [*keys, value_column, *tie_breakers]
    numbered_df = with_row_number(
        df.filter(f"{value_column} IS NOT NULL").select(*order_by), order_by, "_number"
    )
    group_ranges = numbered_df.groupBy(*keys).agg(
        F.min("_number").alias("_first"), count("*").alias("value_count")
    )
    positions = ", ".join(
        f"'{name}', {probability}D * (value_count - 1)"
        for name, probability in quantiles.items()
    )
    target_ranks = group_ranges.selectExpr(
        "*", f"stack({len(quantiles)}, {positions}) AS (_quantile, _position)"
    ).selectExpr(
        "*",
        "explode(array(_first + floor(_position), _first + ceil(_position))) AS _number",
    )

    def build_interpolation_expr(name: str) -> str:
        filter_clause = f"FILTER (WHERE _quantile = '{name}')"
        lower = f"min({value_column}) {filter_clause}"
        upper = f"max({value_column}) {filter_clause}"
        return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * min(_position % 1) {filter_clause}) AS {name}"

    return (
        target_ranks.join(numbered_df.select("_number", value_column), "_number")
        .groupBy(*keys, "value_count")
        .agg(*(expr(build_interpolation_expr(name)) for name in quantiles))
    )
