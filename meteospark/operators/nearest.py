"""Exact k-nearest-neighbour search by great-circle distance, without a cross join.

Points are counted in a hierarchy of cubic grids whose cell size halves at each level. The smallest cell
around a point that still contains enough other points bounds the search radius, and only cells within that
radius are searched. This keeps the number of candidates per point stable as density increases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from meteospark.functions.geo import great_circle_km, to_cartesian_km
from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.workspace import materialize

POINTS_PER_SLICE = 2_000

_LOCATION_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CELL_KEY = ("level", "cell_x", "cell_y", "cell_z")
_FINEST_LEVEL = 31
_LEVELS_PER_PASS = 8
# Refine a cell while its point count exceeds this multiple of the points that a search needs.
_DENSE_CELL_THRESHOLD = 8
_MARGIN_KM = 1e-8


def find_nearest_neighbours(
    points: DataFrame, id_column: str, count: int, max_km: float
) -> DataFrame:
    """Return each point's id and ``neighbour_ids``: up to ``count`` other points within ``max_km``, nearest first.

    Points must have a valid ``latitude`` and ``longitude``. Distance ties are broken by ascending id.
    """
    points = points.selectExpr(
        f"{id_column} AS id",
        "latitude",
        "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END AS longitude",
    )
    # Co-located points share their k nearest points, themselves included, so only the k lowest ids there can qualify.
    k = count + 1
    eligible_points = _limit_per_location(points, ["id"], k).withColumns(
        to_cartesian_km(*_LOCATION_COLUMNS)
    )
    pairs = _find_candidate_pairs(materialize(eligible_points), k, max_km)
    # Round to a micrometre so that equal distances tie despite floating-point error.
    distance = F.round(
        great_circle_km(*_LOCATION_COLUMNS, "other_latitude", "other_longitude"), 9
    )
    pairs_in_range = pairs.withColumn("distance", distance).filter(
        f"distance <= {max_km}D"
    )
    nearest_by_location = (
        _limit_per_location(pairs_in_range, ["distance", "other_id"], k)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, other_id))).other_id AS nearest_ids"
            )
        )
    )
    return join_lookup(
        points, nearest_by_location, _LOCATION_COLUMNS, "inner"
    ).selectExpr(
        f"id AS {id_column}",
        f"slice(array_remove(nearest_ids, id), 1, {count}) AS neighbour_ids",
    )


def _limit_per_location(df: DataFrame, order_by: list[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per location. Spark also applies the limit before the shuffle, avoiding skew."""
    row_number = F.row_number().over(
        Window.partitionBy(*_LOCATION_COLUMNS).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def _refine_grid(
    points: DataFrame, k: int, side: str, first_level: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the grid cells from ``first_level`` on, and the points joined to their cell statistics at each level.

    Each pass aggregates several levels at once. Only points in cells that are still dense enter the next pass.
    """
    last_level = first_level + _LEVELS_PER_PASS - 1
    gridded_points = points.selectExpr(
        "*", f"explode(sequence({first_level}, {last_level})) AS level"
    ).selectExpr("*", *(f"floor({axis} / {side}) AS cell_{axis}" for axis in _AXES))
    bounds = (
        expr(f"{func}({axis}) AS {func}_{axis}")
        for axis in _AXES
        for func in ("min", "max")
    )
    is_dense = expr(f"level = {last_level} AND points > {_DENSE_CELL_THRESHOLD * k}")
    cells = LookupTable(
        gridded_points.groupBy(*_CELL_KEY).agg(expr("count(*) AS points"), *bounds),
        _CELL_KEY,
        count_if(is_dense),
    )
    indexed_points = cells.join(gridded_points, "inner")
    if last_level >= _FINEST_LEVEL or not any(cells.metrics):
        return cells.table, indexed_points
    refined_cells, refined_points = _refine_grid(
        indexed_points.filter(is_dense).select(points.columns), k, side, last_level + 1
    )
    return cells.table.union(refined_cells), indexed_points.union(refined_points)


def _find_candidate_pairs(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Pair each location with the points within its search radius, which include its ``k`` nearest."""
    side = f"({max_km}D / pow(2, level))"
    cells, indexed_points = _refine_grid(points, k, side)

    max_distance_squared = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    search_radius = f"min(least(if(points >= {k}, sqrt({max_distance_squared}), NULL), {max_km}D)) + {_MARGIN_KM}"
    probes = (
        indexed_points.filter(f"place = 1 AND (points >= {k} OR level = 0)")
        .groupBy(*_LOCATION_COLUMNS, *_AXES)
        .agg(F.max("level").alias("level"), expr(search_radius).alias("reach"))
    )
    for axis in _AXES:
        cell_range = f"sequence(floor(({axis} - reach) / {side}), floor(({axis} + reach) / {side}))"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")

    # An isolated point may have to search a cell that contains an entire dense cluster, so salt the join key.
    num_slices = f"ceil(points / {POINTS_PER_SLICE})"
    salted_probes = probes.join(cells, list(_CELL_KEY)).selectExpr(
        *_LOCATION_COLUMNS,
        *_AXES,
        "reach",
        *_CELL_KEY,
        f"explode(sequence(0L, {num_slices} - 1)) AS slice",
    )
    candidates = indexed_points.selectExpr(
        *_CELL_KEY,
        f"pmod(xxhash64(id), {num_slices}) AS slice",
        *(f"{c} AS other_{c}" for c in ("id", *_LOCATION_COLUMNS, *_AXES)),
    )
    chord_squared = " + ".join(f"({a} - other_{a}) * ({a} - other_{a})" for a in _AXES)
    return salted_probes.join(candidates.hint("merge"), [*_CELL_KEY, "slice"]).filter(
        f"{chord_squared} <= reach * reach"
    )
