"""Many-to-one joins on keys that may be skewed.

The lookup table is materialized once and its size is estimated. If it is small, it is broadcast.
Otherwise only the entries for hot keys are broadcast, so their rows avoid a shuffle, and the
remaining rows go through a regular sort-merge join without skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
)

from meteospark.operators.hot_keys import (
    GROUP_SIZE_COLUMN,
    find_hot_keys,
    count_rows_by_key,
)
from meteospark.workspace import materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024


class LookupTable:
    """A table with at most one row per join key, materialized and sized once for reuse across joins.

    A table of group aggregates can include the group sizes as ``GROUP_SIZE_COLUMN`` to avoid recounting them.
    Additional aggregates can be computed along with the size estimate; their values are stored in ``metrics``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], *metrics: Column):
        self.keys = list(keys)
        row_bytes = " + ".join(["16L", *map(_field_size_expr, table.schema)])
        total_bytes = expr(f"coalesce(sum({row_bytes}), 0)")
        self._written, size_bytes, *self.metrics = materialize_with_metrics(
            table, total_bytes, *metrics
        )
        self.table = self._written.drop(GROUP_SIZE_COLUMN)
        self.is_small = size_bytes <= BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the table; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        sort_merge_lookup = self.table.hint("merge")
        has_counts = GROUP_SIZE_COLUMN in self._written.columns
        key_counts = (
            self._written.select(*self.keys, GROUP_SIZE_COLUMN)
            if has_counts
            else count_rows_by_key(rows, self.keys)
        )
        hot_keys = find_hot_keys(key_counts)
        if hot_keys is None:
            return rows.join(sort_merge_lookup, self.keys, how)
        hot_keys = broadcast(hot_keys)
        hot_lookup = broadcast(self.table.join(hot_keys, self.keys, "left_semi"))
        hot_df = rows.join(hot_keys, self.keys, "left_semi").join(
            hot_lookup, self.keys, how
        )
        return hot_df.union(
            rows.join(hot_keys, self.keys, "left_anti").join(
                sort_merge_lookup, self.keys, how
            )
        )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key."""
    return LookupTable(table, keys).join(rows, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Without keys, the aggregates cover the whole table. Rows with a null key get nulls.
    """
    if not keys:
        return with_overall_aggregates(rows, aggregates)
    return join_lookup(
        rows,
        rows.groupBy(*keys).agg(expr(f"count(*) AS {GROUP_SIZE_COLUMN}"), *aggregates),
        keys,
    )


def with_overall_aggregates(rows: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Add global aggregates to each row as literal columns."""
    agg_df = rows.agg(*aggregates)
    values = agg_df.first()
    return rows.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in agg_df.schema
        }
    )


def _field_size_expr(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({field.name}), 0)"
    if isinstance(data_type, ArrayType) and _is_fixed_width(data_type.elementType):
        return f"24 + 8L * coalesce(array_size({field.name}), 0)"
    if (
        isinstance(data_type, MapType)
        and _is_fixed_width(data_type.keyType)
        and _is_fixed_width(data_type.valueType)
    ):
        return f"48 + 16L * coalesce(array_size(map_keys({field.name})), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"24 + coalesce(24L * array_size({field.name}) + octet_length(array_join({field.name}, '')), 0)"
    if _is_fixed_width(data_type):
        return "8"
    raise TypeError(
        f"Cannot measure column {field.name} of type {data_type.simpleString()}"
    )


def _is_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, (StringType, BinaryType)
    )
