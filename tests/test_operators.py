import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from meteospark.operators import clipping, hot_keys, nearest
from meteospark.operators.aggregate import mean_by, mode_by
from meteospark.operators.components import connected_components
from meteospark.operators.dedup import deduplicate_keep_last, get_latest_by_key
from meteospark.operators.exact_means import exact_means
from meteospark.operators.fill import impute_with_means
from meteospark.operators.joins import LookupTable
from meteospark.operators.ordered import (
    BLOCK_COLUMN,
    find_equal_value_runs,
    assign_range_blocks,
    assign_time_blocks,
    filter_with_adjacent_rows,
    with_row_number,
    with_running_aggregates,
)
from meteospark.operators.quantiles import compute_exact_quantiles
from meteospark.plans.summaries import station_days
from tests import brute_force
from tests.builders import make_input_df, make_reading, table, utc
from tests.compare import assert_tables_equal


def test_mode_ignores_nulls_and_returns_null_on_tie(spark):
    groups = {
        1: ["rain", "rain", "snow"],
        2: ["rain", "snow"],
        3: [None, None, "snow"],
        4: [None],
        5: ["a", "A", "a "],
    }
    df = table(
        spark,
        "k INT, v STRING",
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert_tables_equal(
        mode_by(df, ["k"], "v"),
        [(1, "rain"), (2, None), (3, "snow"), (4, None), (5, None)],
    )


def test_means_skip_null_keys_and_are_never_nan(spark):
    df = table(
        spark,
        "k INT, v DOUBLE",
        [(1, 1.0), (1, None), (None, 5.0), (2, math.inf), (2, -math.inf)],
    )
    assert_tables_equal(mean_by(df, ["k"], ["v"]), [(1, 1.0), (2, None)])


def test_imputation_preserves_non_null_values_and_all_null_groups(spark):
    df = table(spark, "k INT, v DOUBLE", [(1, 1.0), (1, 4.0), (1, None), (2, None)])
    assert_tables_equal(
        impute_with_means(df, ["v"], ["k"]),
        [(1, 1.0, 0), (1, 4.0, 0), (1, 2.5, 1), (2, None, 0)],
    )


def test_imputed_mean_of_identical_values_is_exact(spark):
    df = table(spark, "v DOUBLE", [(0.1,), (0.1,), (0.1,), (None,)])
    assert {row.v for row in impute_with_means(df, ["v"]).collect()} == {0.1}


def test_latest_by_key_preserves_nulls_in_latest_row(spark):
    df = table(
        spark,
        "k INT, a INT, b INT, v STRING",
        [(1, 1, 9, "old"), (1, 2, 1, "tied"), (1, 2, 2, None)],
    )
    assert_tables_equal(
        get_latest_by_key(df, ["k"], ["a", "b"], ["b", "v"]), [(1, 2, None)]
    )


def test_deduplication_handles_special_characters_in_column_names(spark):
    df = table(spark, "seq INT, v STRING", [(1, None), (3, None), (2, "x")]).toDF(
        "seq", "Wind `dir` (deg.)"
    )
    assert_tables_equal(deduplicate_keep_last(df, "seq"), [(None, 3), ("x", 2)])


@pytest.mark.parametrize("is_hot", [False, True])
@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_of_imputed_rows_is_order_independent(
    spark, monkeypatch, is_hot, partitions
):
    # The exact mean humidity is 0.11, but floating-point summation only gives that for some row orders.
    rows = [
        ("02", 0.01, 10.0),
        ("01", 0.11, 10.0),
        ("01", 0.21, 20.0),
        ("01", None, 10.0),
    ]
    readings = [
        make_reading(
            f"2024-05-{day}",
            station_id=station,
            humidity=humidity,
            temperature_c=temperature,
        )
        for station, permutation in enumerate(permutations(rows))
        for day, humidity, temperature in permutation
    ]
    monkeypatch.setattr(hot_keys, "MIN_ROWS", 1 if is_hot else 100)
    monkeypatch.setattr(hot_keys, "max_hot_keys", lambda spark: 24)
    daily_df = station_days(
        make_input_df(spark, "observations", readings).repartition(partitions)
    )
    assert_tables_equal(
        daily_df.filter("day(formatted_date) = 1").select("avg_temperature_c"),
        [(15,)] * 24,
    )


def test_exact_means_match_decimal_arithmetic_and_handle_extreme_values(spark):
    rng = random.Random(6)
    decimal_strings = [f"{rng.uniform(-50, 1100):.2f}" for _ in range(999)]
    cases = [
        (map(float, decimal_strings), float(sum(map(Fraction, decimal_strings)) / 999)),
        ([0.1 + 0.2] * 3, 0.1 + 0.2),
        ([1e300, 3e300], 2e300),
        ([1.0, math.inf], math.inf),
        ([math.inf, -math.inf], None),
        ([None], None),
    ]
    df = table(
        spark,
        "k INT, v DOUBLE",
        [(key, value) for key, (values, _) in enumerate(cases) for value in values],
    )
    means = df.groupBy("k").agg(*exact_means(["v"])).orderBy("k").collect()
    assert [row.mean_v for row in means] == [mean for _, mean in cases]


def test_lookup_size_threshold_uses_bytes_not_row_count(spark):
    wide_rows_df = spark.range(70).selectExpr("id", "repeat('x', 1024 * 1024) AS text")
    assert not LookupTable(wide_rows_df, ["id"]).is_small
    assert LookupTable(spark.range(100_000), ["id"]).is_small


@pytest.mark.usefixtures("as_if_large")
class TestWithHotKeys:
    @pytest.fixture
    def series(self):
        """Return sorted (key, time, value) rows. Key 0 has about half of them, with a few in most hours."""
        rng = random.Random(3)
        times = [
            utc("2024-01-01") + timedelta(minutes=minute)
            for minute in rng.sample(range(3750), 600)
        ]
        rows = [(rng.choice((0, 0, 0, 0, 1, 2, 3, 4)), time) for time in times]
        return [(*row, rng.choice((1.0, 1.0, 1.0, 2.0, None))) for row in sorted(rows)]

    @pytest.fixture(params=["by time", "by range"])
    def cut(self, request, spark):
        def assign_blocks(rows):
            df = table(spark, "k INT, t TIMESTAMP, v DOUBLE", rows)
            if request.param == "by time":
                blocks_df = assign_time_blocks(
                    hot_keys.split_hot_keys(df, ["k"]), "t"
                ).union()
            else:
                blocks_df = assign_range_blocks(df, ["k", "t"])
            assert blocks_df.filter("k = 0").select(BLOCK_COLUMN).distinct().count() > 1
            return blocks_df

        return assign_blocks

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_lookup_join_matches_regular_join(self, spark, how, monkeypatch):
        monkeypatch.setattr(hot_keys, "max_hot_keys", lambda spark: 3)
        df = table(
            spark,
            "n INT, k INT",
            enumerate([1] * 50 + [None] * 30 + [2] * 20 + [3, 4, 5, 5]),
        )
        lookup_df = table(
            spark,
            "k INT, v STRING",
            [(1, "hot"), (3, "cold"), (None, "never"), (9, "unused")],
        )
        assert_tables_equal(
            LookupTable(lookup_df, ["k"]).join(df, how), df.join(lookup_df, "k", how)
        )

    @pytest.mark.parametrize("keys", [["k"], ["k", "constant"]])
    def test_split_isolates_only_hot_keys_and_preserves_all_rows(self, spark, keys):
        values = [1] * 50 + [2] * 20 + [3] * 5 + [None] * 5
        df = table(spark, "k INT, constant STRING", [(value, "x") for value in values])
        split = hot_keys.split_hot_keys(df, keys)
        assert {row.k for row in split.hot.collect()} == {1, 2}
        assert_tables_equal(split.union(), df)

    def test_imputation_is_consistent_for_hot_and_non_hot_keys(self, spark):
        groups = {
            1: [0.1] * 60 + [None],
            2: [1.0, 4.0] * 20 + [None],
            3: [0.1] * 3 + [None],
            4: [1.0, 4.0, None],
        }
        df = table(
            spark,
            "k INT, v DOUBLE",
            [(key, value) for key, values in groups.items() for value in values],
        )
        imputed_df = impute_with_means(df, ["v"], ["k"]).filter("filled_values = 1")
        assert {row.k: row.v for row in imputed_df.collect()} == {
            1: 0.1,
            2: 2.5,
            3: 0.1,
            4: 2.5,
        }

    def test_running_aggregates_span_block_boundaries(self, series, cut):
        running_df = with_running_aggregates(
            cut(series), ["k"], ["t"], {"total": ("sum", "v")}, {"next": ("min", "t")}
        )
        expected = []
        for key, time, value in series:
            preceding_values = [
                v for k, t, v in series if k == key and t < time and v is not None
            ]
            following_times = [t for k, t, _ in series if k == key and t > time]
            expected.append(
                (
                    key,
                    time,
                    value,
                    sum(preceding_values) if preceding_values else None,
                    min(following_times, default=None),
                )
            )
        assert_tables_equal(running_df, expected)

    def test_adjacent_rows_span_block_boundaries(self, series, cut):
        non_null_rows = [row for row in series if row[2] is not None]
        peaks = filter_with_adjacent_rows(
            cut(non_null_rows), ["k"], "t", ["v"], "v > previous_v AND v >= next_v"
        )
        expected = [
            (row[0], row[1], prev_row[1], next_row[1])
            for prev_row, row, next_row in zip(
                non_null_rows, non_null_rows[1:], non_null_rows[2:]
            )
            if prev_row[0] == next_row[0] and prev_row[2] < row[2] >= next_row[2]
        ]
        assert_tables_equal(peaks.select("k", "t", "previous_t", "next_t"), expected)

    def test_runs_span_block_boundaries_and_skip_nulls(self, series, cut):
        expected = []
        for (key, value), run in groupby(
            (row for row in series if row[2] is not None), lambda row: (row[0], row[2])
        ):
            times = [row[1] for row in run]
            if len(times) >= 3:
                expected.append((key, "v", value, times[0], times[-1], len(times)))
        assert_tables_equal(
            find_equal_value_runs(cut(series), ["k"], "t", ["v"], 3), expected
        )

    def test_row_numbers_have_no_gaps(self, spark):
        shuffled = spark.range(5000).selectExpr("id * 7919 % 5000 AS position")
        assert_tables_equal(
            with_row_number(shuffled, ["position"], "n"),
            [(i, i + 1) for i in range(5000)],
        )

    def test_quantiles_match_numpy(self, spark):
        rng = random.Random(4)
        groups = {
            1: [5.0],
            2: [1.0, 2.0],
            3: [7.0] * 200,
            4: [rng.randint(0, 40) / 3 for _ in range(501)],
        }
        rows = [
            (key, value, n)
            for key, values in groups.items()
            for n, value in enumerate([*values, None])
        ]
        probabilities = {"least": 0.0, "low": 0.013, "median": 0.5, "most": 1.0}
        quantiles = compute_exact_quantiles(
            table(spark, "k INT, v DOUBLE, n INT", rows),
            ["k"],
            "v",
            ["n"],
            probabilities,
        )
        expected = [
            (key, len(values), *np.quantile(values, list(probabilities.values())))
            for key, values in groups.items()
        ]
        assert_tables_equal(quantiles, expected)


def test_nearest_neighbours_match_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "POINTS_PER_SLICE", 20)
    rng = random.Random(5)
    coords = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    coords += [
        (47 + rng.gauss(0, 1e-4), 15 + rng.gauss(0, 1e-4)) for _ in range(150)
    ] + [(50.0, 15.0)]
    coords += [(-41.0, 179.9)] * 150 + [
        (-41.0, -179.9),
        (-41.0, 180.0),
        (-41.0, -180.0),
    ]
    coords += [(90.0, rng.uniform(-180, 180)) for _ in range(10)]
    coords += [(float(lat), float(lon)) for lat in range(-2, 3) for lon in range(-2, 3)]
    rng.shuffle(coords)

    latitudes, longitudes = np.radians(coords).T
    expected = []
    for point_id, (lat, lon) in enumerate(zip(latitudes, longitudes)):
        longitude_term = (
            np.cos(lat) * np.cos(latitudes) * np.sin((longitudes - lon) / 2) ** 2
        )
        haversine = np.sin((latitudes - lat) / 2) ** 2 + longitude_term
        distances_km = np.round(2 * 6371 * np.arcsin(np.sqrt(haversine)), 9)
        in_range = sorted(
            (km, other_id)
            for other_id, km in enumerate(distances_km)
            if km <= 1000 and other_id != point_id
        )
        expected.append((point_id, [other_id for _, other_id in in_range[:5]]))

    points = table(
        spark,
        "point BIGINT, latitude DOUBLE, longitude DOUBLE",
        [(n, *p) for n, p in enumerate(coords)],
    )
    assert (
        sorted(
            map(
                tuple,
                nearest.find_nearest_neighbours(points, "point", 5, 1000).collect(),
            )
        )
        == expected
    )


def test_connected_components_span_many_blocks(spark):
    # Two long paths connected only at their last nodes, a path with a missing edge, and an isolated edge.
    def make_path_edges(node_offset, positions):
        return [
            (node_offset + position, node_offset + position + 1, position)
            for position in positions
        ]

    span = range(-1100, 1100)
    edges = (
        make_path_edges(10_000, span)
        + make_path_edges(20_000, span)
        + [(11_100, 21_100, 1100), (7, 5, 0)]
    )
    edges += make_path_edges(30_000, (position for position in span if position != 31))
    components = connected_components(
        table(spark, "a BIGINT, b BIGINT, position BIGINT", edges)
    ).collect()
    assert Counter(row.component for row in components) == {
        8_900: 4402,
        28_900: 1132,
        30_032: 1069,
        5: 2,
    }


@pytest.mark.parametrize("values_per_task", [1000, 1], ids=["in tasks", "in passes"])
def test_sigma_clipping_matches_exact_arithmetic(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(clipping, "VALUES_PER_TASK", values_per_task)
    rng = random.Random(6)
    groups = {
        "equal": [0.1] * 7,
        "on the limit": [1000.3] * 9 + [1000.7],
        "equal but one": [0.1] * 30 + [5.0],
        "one at a time": [rng.gauss(0, 1) for _ in range(60)] + [10.0, 100.0, 1000.0],
    }
    df = table(
        spark,
        "k STRING, v DOUBLE",
        [(key, value) for key, values in groups.items() for value in values],
    )
    clipped = clipping.sigma_clip(df, ["k"], "v", 3)
    bounds = (expr(f"mean {sign} 3 * deviation") for sign in "-+")
    expected = [(key, *brute_force.clip(values)) for key, values in groups.items()]
    assert_tables_equal(
        clipped.select("k", "passes", "kept", expr("total - kept"), "mean", *bounds),
        expected,
    )
