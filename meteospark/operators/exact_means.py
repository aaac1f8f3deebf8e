"""Deterministic means that are bit-identical regardless of row order and partitioning.

Imputed rows are compared exactly, so the last bit of an imputed mean can decide whether a row is a duplicate. Each
value is therefore split into whole thousandths and a remainder in units of 1e-12, and both are summed as integers.
Only groups with values beyond any measure's range, from ``_EXACT_MAGNITUDE_LIMIT`` to infinity, fall back to a
floating-point sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EXACT_MAGNITUDE_LIMIT = 1e12

# Partial aggregate name -> (SQL type, SQL template that computes it from a column, merge function).
_PARTIAL_AGGREGATES = {
    "least": ("DOUBLE", "min({0})", "min"),
    "most": ("DOUBLE", "max({0})", "max"),
    "count": ("BIGINT", "count({0})", "sum"),
    "rounded": ("DOUBLE", "sum({0})", "sum"),
    "coarse": ("BIGINT", "try_sum(try_cast(rint({0} * 1e3) AS BIGINT))", "try_sum"),
    "fine": (
        "BIGINT",
        "try_sum(try_cast(rint(({0} * 1e3 - rint({0} * 1e3)) * 1e9) AS BIGINT))",
        "try_sum",
    ),
}


def exact_means(columns: Sequence[str], window: str = "") -> list[Column]:
    """Build ``mean_<column>`` as aggregates or over an SQL ``window`` clause. The mean is null if there are no values."""
    return [
        _mean_expr(
            name,
            {
                agg_name: f"{template.format(name)} {window}"
                for agg_name, (_, template, _) in _PARTIAL_AGGREGATES.items()
            },
        )
        for name in columns
    ]


def totals_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"{agg_name}_{name} {sql_type}"
        for name in columns
        for agg_name, (sql_type, _, _) in _PARTIAL_AGGREGATES.items()
    )


def totals(columns: Sequence[str]) -> list[Column]:
    """Build the partial aggregates for each mean, which can be stored or merged with those of other rows."""
    return [
        expr(f"{template.format(name)} AS {agg_name}_{name}")
        for name in columns
        for agg_name, (_, template, _) in _PARTIAL_AGGREGATES.items()
    ]


def merge_totals(columns: Sequence[str]) -> list[Column]:
    return [
        expr(f"{merge_func}({agg_name}_{name}) AS {agg_name}_{name}")
        for name in columns
        for agg_name, (_, _, merge_func) in _PARTIAL_AGGREGATES.items()
    ]


def build_mean_columns(columns: Sequence[str]) -> list[Column]:
    """Build expressions that derive ``mean_<column>`` from a single row of ``totals``."""
    return [
        _mean_expr(
            name, {agg_name: f"{agg_name}_{name}" for agg_name in _PARTIAL_AGGREGATES}
        )
        for name in columns
    ]


def _mean_expr(name: str, partial_exprs: Mapping[str, str]) -> Column:
    """Build the mean from its partial aggregates.

    A constant group returns its value exactly, so a stuck logger's imputed rows match its other rows.
    """
    case_template = (
        "CASE WHEN {least} = {most} THEN {least}"
        " WHEN greatest(-({least}), {most}) < {limit} AND {coarse} IS NOT NULL AND {fine} IS NOT NULL"
        " THEN ({coarse} + {fine} / 1e9) / ({count} * 1e3)"
        " ELSE nanvl(try_divide({rounded}, {count}), NULL) END"
    )
    return expr(
        case_template.format(limit=f"{_EXACT_MAGNITUDE_LIMIT}D", **partial_exprs)
    ).alias(f"mean_{name}")
