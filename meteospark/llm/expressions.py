"""Column expressions with no built-in Spark equivalent."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    transform,
    when,
)

from meteospark.schema import quoted

_FOLD_BLOCK_SIZE = 256


def text_or_empty(name: str) -> Column:
    """Return the named column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(quoted(name)).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array whose size in the query plan does not depend on its length.

    Values must be numbers or strings without commas.
    """
    elements = split(lit(",".join(map(str, values))), ",") if len(values) else array()
    return elements.cast(f"array<{element_type}>")


def bisect_right(value: Column, sorted_values: Sequence, element_type: str) -> Column:
    """Count the elements of ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    constants = constant_array(sorted_values, element_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(constants, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return let(value, search)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading zero.

    Appending to an array copies it, so long arrays are aggregated in blocks.
    """

    def add_number(totals: Column, number: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + number))

    def accumulate(values: Column) -> Column:
        def add_block(acc: Column, start: Column) -> Column:
            running_total = F.slice(element_at(acc, -1), -1, 1)
            totals = aggregate(
                F.slice(values, start + 1, _FOLD_BLOCK_SIZE), running_total, add_number
            )
            return concat(acc, array(F.slice(totals, 2, _FOLD_BLOCK_SIZE)))

        starts = sequence(lit(0), size(values), lit(_FOLD_BLOCK_SIZE))
        return flatten(
            aggregate(
                starts, expr("CAST(array(array(0)) AS array<array<bigint>>)"), add_block
            )
        )

    return let(numbers, accumulate)
