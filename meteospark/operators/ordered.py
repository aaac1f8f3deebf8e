"""Order-dependent operations on series that are too large for one task.

A window partitioned by station sends a station's entire history to one task. These operators first
split each series into consecutive blocks, process the blocks in parallel, and combine only per-block
summaries across the series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from meteospark.functions.timestamps import MILLIS_PER_HOUR, period_index
from meteospark.operators.hot_keys import Split
from meteospark.workspace import materialize

BLOCK_COLUMN = "_block"
_SEQUENCE_COLUMN = "_serial"

# Maps each output column to an aggregate function ('min', 'max' or 'sum') and its input SQL expression.
AggregateSpecs = Mapping[str, tuple[str, str]]

_MERGE_TEMPLATES = {
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
    "sum": "coalesce({0} + {1}, {0}, {1})",
}


def assign_time_blocks(series: Split, timestamp_column: str) -> Split:
    """Split each hot key's series into hourly blocks, and assign every other series a single block.

    Timestamps must be unique within a series, which bounds the size of an hourly block.
    """
    default_block = lit(0).cast("bigint")
    # Spark infers no null filter for a non-nullable join key, so both sides of a join share one pass over the series.
    hourly_block = coalesce(
        period_index(timestamp_column, MILLIS_PER_HOUR), default_block
    )
    blocks = series.map(
        lambda df: df.withColumn(BLOCK_COLUMN, default_block),
        lambda df: df.withColumn(BLOCK_COLUMN, hourly_block),
    )
    return blocks.spread(*series.keys, BLOCK_COLUMN)


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into sorted blocks of roughly equal size, regardless of skew.

    Sampling the range boundaries takes an extra pass over ``df``, so it should be cheap to read.
    The result is materialized to keep the boundaries stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                BLOCK_COLUMN: spark_partition_id(),
                _SEQUENCE_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global row number ordered by ``order_by``, starting at 1 and without gaps."""
    blocks = assign_range_blocks(df, order_by)
    # There is one block per shuffle partition, and sequence numbers are consecutive within a block.
    block_stats = (
        blocks.groupBy(BLOCK_COLUMN).agg(count("*"), F.max(_SEQUENCE_COLUMN)).collect()
    )
    offsets, cumulative_count = {}, 0
    for block, row_count, max_sequence in sorted(block_stats):
        cumulative_count += row_count
        offsets[block] = cumulative_count - max_sequence
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return blocks.withColumn(
        output_column,
        F.expr(f"{_SEQUENCE_COLUMN} + array({offsets_sql})[{BLOCK_COLUMN}]"),
    ).drop(BLOCK_COLUMN, _SEQUENCE_COLUMN)


def with_running_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: AggregateSpecs | None = None,
    after: AggregateSpecs | None = None,
) -> DataFrame:
    """Add running aggregates over all rows of the series strictly before, or strictly after, each row.

    Nulls are ignored, so the ``max`` of the preceding ``struct(time, value)`` gives the last known value.
    Each series must fit in one task.
    """

    def build_window_columns(
        specs: AggregateSpecs | None, direction: Callable[[str], Column]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: F.expr(f"{func}({expr})").over(window)
            for name, (func, expr) in (specs or {}).items()
        }

    return df.withColumns(
        build_window_columns(before, asc) | build_window_columns(after, desc)
    )


def with_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: AggregateSpecs | None = None,
    after: AggregateSpecs | None = None,
) -> DataFrame:
    """Like ``with_running_window_aggregates``, for series of any length.

    ``blocks`` must come from ``assign_time_blocks`` or ``assign_range_blocks`` and have non-null keys. Each row's
    result merges the running aggregate within its block with the aggregate carried over from the other blocks.
    """
    all_specs = {**(before or {}), **(after or {})}

    def build_carry_specs(specs: AggregateSpecs | None) -> AggregateSpecs:
        return {
            f"_carried_{name}": (func, name)
            for name, (func, _) in (specs or {}).items()
        }

    agg_exprs = (
        F.expr(f"{func}({expr}) AS {name}") for name, (func, expr) in all_specs.items()
    )
    block_totals = blocks.groupBy(*keys, BLOCK_COLUMN).agg(*agg_exprs)
    carry_df = with_running_window_aggregates(
        block_totals,
        keys,
        [BLOCK_COLUMN],
        build_carry_specs(before),
        build_carry_specs(after),
    ).drop(*all_specs)
    merged_columns = {
        name: F.expr(_MERGE_TEMPLATES[func].format(name, f"_carried_{name}"))
        for name, (func, _) in all_specs.items()
    }
    return (
        with_running_window_aggregates(
            blocks, [*keys, BLOCK_COLUMN], order_by, before, after
        )
        .join(carry_df.hint("merge"), [*keys, BLOCK_COLUMN])
        .withColumns(merged_columns)
        .drop(BLOCK_COLUMN, _SEQUENCE_COLUMN, *build_carry_specs(all_specs))
    )


def filter_with_adjacent_rows(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    condition: str,
) -> DataFrame:
    """Filter rows by a condition that can reference the current, previous and next row.

    Adds ``previous_<column>`` and ``next_<column>`` for ``order_by`` and each of ``columns``,
    none of which may be null. Interior rows are evaluated within their block. Only the first and last row
    of each block go through a series-wide window to find their neighbour in the adjacent block.
    """
    keys_sql = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {keys_sql}, {BLOCK_COLUMN} ORDER BY {order_by})"
    is_boundary = f"previous_{order_by} IS NULL OR next_{order_by} IS NULL"
    boundary_window = (
        f"OVER (PARTITION BY {keys_sql}, _inner_block ORDER BY {order_by})"
    )
    lag_lead_exprs = {
        f"{prefix}_{name}": f"{func}({name})"
        for prefix, func in (("previous", "lag"), ("next", "lead"))
        for name in (order_by, *columns)
    }
    return (
        blocks.withColumns(
            {
                name: F.expr(f"{expr} {block_window}")
                for name, expr in lag_lead_exprs.items()
            }
        )
        .filter(f"{is_boundary} OR ({condition})")
        .withColumn("_inner_block", F.expr(f"if({is_boundary}, NULL, {BLOCK_COLUMN})"))
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, {expr} {boundary_window})")
                for name, expr in lag_lead_exprs.items()
            }
        )
        .filter(condition)
        .drop(BLOCK_COLUMN, "_inner_block")
    )


def find_equal_value_runs(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    min_length: int,
) -> DataFrame:
    """Find each column's maximal runs of at least ``min_length`` consecutive equal values, ignoring nulls.

    Returns the keys, ``measure`` (the column name), ``value``, ``run_start``, ``run_end`` and
    ``run_length``. Interior runs are complete within their block. Only the first and last run can cross
    a block boundary, so only those go through a series-wide window.
    """
    if min_length < 2:
        raise ValueError("A run has at least two rows")
    keys_sql = ", ".join(keys)
    block_window = f"IGNORE NULLS OVER (PARTITION BY {keys_sql}, {BLOCK_COLUMN} ORDER BY {order_by})"
    lag_lead_exprs = (
        f"{func}({name}) {block_window} AS {func}_{name}"
        for name in columns
        for func in ("lag", "lead")
    )
    stack_args = ", ".join(
        f"'{name}', {name}, lag_{name}, lead_{name}" for name in columns
    )
    change_count = f"count_if(previous != value) OVER (PARTITION BY {keys_sql}, {BLOCK_COLUMN}, measure ORDER BY {order_by})"
    block_runs = (
        blocks.selectExpr("*", *lag_lead_exprs)
        .selectExpr(
            *keys,
            BLOCK_COLUMN,
            order_by,
            f"stack({len(columns)}, {stack_args}) AS (measure, value, previous, next)",
        )
        .selectExpr("*", "previous IS NULL OR next IS NULL AS at_edge")
        .filter("value IS NOT NULL AND (at_edge OR value = previous OR value = next)")
        .selectExpr("*", f"{change_count} AS piece")
        .groupBy(*keys, BLOCK_COLUMN, "measure", "piece")
        .agg(
            F.min("value").alias("value"),
            F.min(order_by).alias("run_start"),
            F.max(order_by).alias("run_end"),
            count("*").alias("run_length"),
            F.expr(f"if(bool_or(at_edge), NULL, {BLOCK_COLUMN}) AS inner_block"),
        )
    )
    boundary_window = (
        f"OVER (PARTITION BY {keys_sql}, measure, inner_block ORDER BY run_start)"
    )
    return (
        block_runs.selectExpr(
            "*",
            f"lag(value) {boundary_window} != value OR lag({BLOCK_COLUMN}) {boundary_window} = {BLOCK_COLUMN} AS starts",
        )
        .selectExpr("*", f"count_if(starts) {boundary_window} AS run")
        .groupBy(*keys, "measure", "inner_block", "run")
        .agg(
            F.min("value").alias("value"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
        )
        .filter(f"run_length >= {min_length}")
        .drop("inner_block", "run")
    )
