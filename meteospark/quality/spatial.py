"""Spatial consistency checks and outlier clustering for station days."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    trunc,
)

from meteospark.operators.components import connected_components
from meteospark.operators.joins import LookupTable
from meteospark.operators.stations import filter_valid_coordinates, neighbours
from meteospark.schema import STATION_DAY_KEY
from meteospark.workspace import materialize

_CELL_DEGREES = 2
_LONGITUDE_CELL_COUNT = 360 // _CELL_DEGREES

# (day, row, column) offsets to adjacent cells. Edges are undirected, so only half of the offsets are needed.
_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def neighbour_check(
    station_days: DataFrame,
    stations: DataFrame,
    max_neighbours: int = 5,
    max_km: float = 1000,
    tolerance_c: float = 8,
) -> DataFrame:
    """Find station days more than ``tolerance_c`` from the median of at least two nearest neighbours.

    Temperatures are packed into one map per station and calendar month to keep the joins narrow. One station can
    be a neighbour of many others, which skews the join key, so its months are joined through a ``LookupTable``.
    """
    monthly_lookup = LookupTable(
        station_days.filter("avg_temperature_c IS NOT NULL")
        .groupBy(
            col("station_id").alias("neighbour_id"),
            trunc("formatted_date", "month").alias("month_start"),
        )
        .agg(
            expr(
                "map_from_entries(collect_list(struct(formatted_date, avg_temperature_c))) AS by_date"
            )
        ),
        ["neighbour_id", "month_start"],
    )
    station_months = monthly_lookup.table.withColumnRenamed(
        "neighbour_id", "station_id"
    )
    nearest_neighbours = neighbours(stations, max_neighbours, max_km)
    lookup_keys = (
        station_months.select("station_id", "month_start")
        .join(
            (
                nearest_neighbours
                if monthly_lookup.is_small
                else materialize(nearest_neighbours)
            ),
            "station_id",
        )
        .select(
            "station_id", "month_start", explode("neighbour_ids").alias("neighbour_id")
        )
    )
    # Each row explodes into many, so force a sort-merge join to keep parallelism even when one side is small.
    neighbour_temperatures = (
        monthly_lookup.join(lookup_keys, "inner")
        .groupBy("station_id", "month_start")
        .agg(collect_list("by_date").alias("theirs"))
        .join(station_months.hint("merge"), ["station_id", "month_start"])
        .selectExpr(
            "station_id",
            "theirs",
            "explode(by_date) AS (formatted_date, avg_temperature_c)",
        )
        .selectExpr(
            "*",
            "sort_array(array_compact(transform(theirs, other -> other[formatted_date]))) AS around",
        )
    )
    # Wrapping the statistics in inline() blocks predicate pushdown, which would recompute the array.
    stats_expr = (
        "size(around) AS neighbours,"
        " (get(around, (size(around) - 1) DIV 2) + get(around, size(around) DIV 2)) / 2 AS neighbour_median_c"
    )
    return neighbour_temperatures.selectExpr(
        *STATION_DAY_KEY, "avg_temperature_c", f"inline(array(struct({stats_expr})))"
    ).filter(
        f"neighbours >= 2 AND round(abs(nanvl(avg_temperature_c - neighbour_median_c, 0)), 6) > {tolerance_c}"
    )


def outlier_events(outliers: DataFrame, stations: DataFrame) -> DataFrame:
    """Cluster 'low' or 'high' station days that are adjacent in space and time into events.

    Graph nodes are grid cells on a date rather than station days. Regardless of the number of stations,
    each date therefore has at most one node per cell and reason, and each node has at most 26 edges.
    """
    station_cells = filter_valid_coordinates(stations).selectExpr(
        "station_id",
        f"floor(latitude / {_CELL_DEGREES}) AS row",
        f"floor(longitude / {_CELL_DEGREES}) AS column",
    )
    gridded_outliers = materialize(
        outliers.filter("reason IN ('low', 'high')")
        .join(station_cells, "station_id")
        .selectExpr(
            *STATION_DAY_KEY,
            "reason",
            "bigint(unix_date(formatted_date)) AS day",
            "row",
            "column",
        )
        .withColumn("node", expr(_node_id_expr(0, 0, 0)))
    )
    nodes = gridded_outliers.dropDuplicates(["node"])
    adjacent_ids_expr = ", ".join(_node_id_expr(*offset) for offset in _FORWARD_OFFSETS)
    edges = nodes.selectExpr(
        "node AS a", f"explode(array({adjacent_ids_expr})) AS b", "day AS position"
    ).join(nodes.selectExpr("node AS b"), "b", "left_semi")
    event_stations = (
        gridded_outliers.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("event"), "reason", "station_id")
        .agg(
            F.min("formatted_date").alias("first"),
            F.max("formatted_date").alias("last"),
            count("*").alias("days"),
        )
    )
    events = event_stations.groupBy("event", "reason").agg(
        F.min("first").alias("start_date"),
        expr("min(struct(first, station_id)).station_id AS first_station_id"),
        F.max("last").alias("end_date"),
        count("*").alias("stations"),
        F.sum("days").alias("station_days"),
    )
    return events.select(
        "start_date",
        "first_station_id",
        "end_date",
        "reason",
        "stations",
        "station_days",
    )


def _node_id_expr(day_offset: int, row_offset: int, column_offset: int) -> str:
    """Build SQL for a node ID that encodes the reason, date and grid cell at the given offset from the current row."""
    day_reason_expr = f"((day + {day_offset}) * 2 + int(reason = 'high'))"
    return f"({day_reason_expr} * 1000 + row + {row_offset}) * 1000 + pmod(column + {column_offset}, {_LONGITUDE_CELL_COUNT})"
