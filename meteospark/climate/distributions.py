"""Distributions and correlations of the measures, computed from sketches and moments that merge across tasks."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from meteospark.operators.readings import parse_readings, get_latest_readings_by_station
from meteospark.schema import MEASURES

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog sketches with 2 ** 14 registers take 8 kB and have a standard error under 1%.
_SKETCH_PRECISION = 14


def approx_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of each measure per month of year, with a relative rank error of at most ``rank_error``."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch_exprs = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS value_count,"
        f" percentile_approx({name}, array({probabilities}), {round(1 / rank_error)}) AS estimates)"
        for name in MEASURES
    )
    return (
        parse_readings(observations, "month")
        .groupBy("month")
        .agg(expr(f"array({sketch_exprs}) AS sketches"))
        .selectExpr("month", "inline(sketches)")
        .selectExpr("*", "posexplode(estimates) AS (position, estimate)")
        .selectExpr(
            "month",
            "measure",
            f"array({', '.join(map(str, percentiles))})[position] AS percentile",
            "value_count",
            "estimate",
        )
    )


def build_coverage_sketches(observations: DataFrame) -> DataFrame:
    """Aggregate each calendar month into a row count and compact HyperLogLog sketches of stations and readings."""
    return (
        parse_readings(observations, "year", "month", "instant")
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("station_id", _SKETCH_PRECISION).alias("stations"),
            hll_sketch_agg(xxhash64("station_id", "instant"), _SKETCH_PRECISION).alias(
                "readings"
            ),
        )
    )


def estimate_coverage_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct stations and readings per month, per year and overall ('all')."""
    period_expr = "nvl2(year, concat_ws('-', lpad(string(year), 4, '0'), lpad(string(month), 2, '0')), 'all') AS period"
    return (
        sketches.rollup("year", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("approx_readings"),
        )
        .selectExpr(period_expr, "row_count", "approx_stations", "approx_readings")
    )


def compute_measure_correlations(observations: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per station and measure pair, using readings where both are non-null."""
    measure_pairs = list(combinations(sorted(MEASURES), 2))
    stack_args = ", ".join(
        f"{index}, {a}, {b}" for index, (a, b) in enumerate(measure_pairs)
    )
    both_non_null = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    # Detect constant series with min and max, because merged variances of equal values are not always exactly zero.
    both_vary = f"min(x) {both_non_null} < max(x) {both_non_null} AND min(y) {both_non_null} < max(y) {both_non_null}"
    pearson_expr = f"nanvl(try_divide(covar_pop(x, y), stddev_pop(x) {both_non_null} * stddev_pop(y) {both_non_null}), NULL)"
    correlations = (
        get_latest_readings_by_station(observations, MEASURES)
        .union()
        .selectExpr(
            "station_id", f"stack({len(measure_pairs)}, {stack_args}) AS (pair, x, y)"
        )
        .groupBy("station_id", "pair")
        .agg(
            expr("count(x, y) AS pairs"),
            expr(f"CASE WHEN {both_vary} THEN {pearson_expr} END AS r"),
        )
    )
    measure_a_names, measure_b_names = (
        ", ".join(f"'{name}'" for name in side) for side in zip(*measure_pairs)
    )
    return correlations.selectExpr(
        "station_id",
        f"array({measure_a_names})[pair] AS measure_a",
        f"array({measure_b_names})[pair] AS measure_b",
        "pairs",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )
