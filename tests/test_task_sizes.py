"""Tests that the number of rows per task stays bounded as tables grow. All readings are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id
from meteospark.operators import hot_keys
from meteospark.operators.ordered import BLOCK_COLUMN, assign_time_blocks
from meteospark.operators.readings import get_latest_readings_by_station
from meteospark.sources.tables import read_table
from tests.builders import make_reading, table, utc, write_tables
from tests.compare import assert_tables_equal

TASK_ROWS = 200
PER_STATION_OPERATIONS = [
    "time_weighted_utc_daily",
    "fill_by_interpolation",
    "reporting_gaps",
    "duplicate_report",
    "check_min",
    "check_not_null",
    "check_range",
    "load_with_ids",
    "refresh_per_station",
    "extreme_days",
    "station_completeness",
    "temperature_spikes",
    "csv_sink",
    "filter_rows",
    "incremental_daily_refresh",
    "outlier_csv_sink",
]
SKEWED_ROW_COUNT = 6 * TASK_ROWS
DEDUPLICATING_OPERATIONS = [
    "fill_by_interpolation",
    "duplicate_report",
    "check_min",
    "clean_observations",
    "check_not_null",
    "check_range",
    "load_with_ids",
    "refresh_per_station",
    "extreme_days",
    "station_completeness",
    "temperature_spikes",
    "csv_sink",
    "filter_rows",
    "incremental_daily_refresh",
    "outlier_csv_sink",
]


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write 100 stations of 10 readings, each station with a duplicate, a null, a spike, a gap and a correction."""
    series = [
        (0, 1.0),
        (0, 1.0),
        (6, None),
        (12, 2.0),
        (18, 30.0),
        (24, 3.0),
        (30, 4.0),
        (36, 5.0),
        (42, 6.0),
    ]
    observations = [
        make_reading(
            utc("2024-01-01") + timedelta(hours=hours),
            station_id=station,
            temperature_c=temperature,
        )
        for station in range(100)
        for hours, temperature in [*series, (200, 85.0)]
    ]
    corrections = [
        make_reading(
            "2024-01-02",
            station_id=station,
            issued_at=utc("2025-01-01"),
            withdrawn=False,
        )
        for station in range(100)
    ]
    return write_tables(
        tmp_path_factory.mktemp("network"),
        observations=observations,
        corrections=corrections,
    )


@pytest.fixture
def mast_dir(tmp_path, monkeypatch):
    """Write one file of skewed readings: a hot-key station with duplicates, nulls and spikes, and a one-row station."""
    monkeypatch.setattr(hot_keys, "MIN_ROWS", TASK_ROWS)
    temperatures = [1.0, None, 2.0, 300.0, 3.0]
    duplicate_count = 100
    hot_key_rows = [
        make_reading(
            utc("2024-01-01") + timedelta(minutes=10 * n),
            temperature_c=temperatures[n % 5],
            visibility_km=n / 8,
        )
        for n in range(SKEWED_ROW_COUNT - duplicate_count)
    ]
    observations = [
        *hot_key_rows,
        *hot_key_rows[:duplicate_count],
        make_reading("2024-01-01", station_id=2),
    ]
    corrections = [
        make_reading("2024-01-02", issued_at=utc("2025-01-01"), withdrawn=False)
    ]
    return write_tables(tmp_path, observations=observations, corrections=corrections)


def count_rows_per_partition(df):
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", TASK_ROWS, raising=False)


def test_split_hot_keys_isolates_every_key_exceeding_task_row_limit(spark, monkeypatch):
    skewed_keys = range(2 * hot_keys.max_hot_keys(spark))
    df = table(
        spark,
        "k INT",
        [(key,) for key in skewed_keys] * (TASK_ROWS + 1)
        + [(-1,)] * TASK_ROWS
        + [(None,)],
    )
    monkeypatch.setattr(hot_keys, "MIN_ROWS", 2)
    split = hot_keys.split_hot_keys(df, ["k"])
    assert {row.k for row in split.ordinary.collect()} == {-1, None}
    assert_tables_equal(split.union(), df)


def test_hot_key_partitions_are_bounded_without_splitting_time_blocks(spark, mast_dir):
    readings = get_latest_readings_by_station(
        read_table(spark, mast_dir, "observations"), ["temperature_c"]
    )
    hot_df = assign_time_blocks(readings, "instant").hot
    assert max(count_rows_per_partition(hot_df)) <= 2 * TASK_ROWS
    assert (
        hot_df.select(BLOCK_COLUMN, spark_partition_id()).distinct().count()
        == hot_df.select(BLOCK_COLUMN).distinct().count()
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MIN_ROWS", TASK_ROWS)
    duplicates_df = spark.range(SKEWED_ROW_COUNT, numPartitions=60).selectExpr(
        "1 AS k", "'same' AS `odd.name`"
    )
    redistributed = hot_keys.split_hot_keys(duplicates_df, ["k"]).scattered()
    assert max(count_rows_per_partition(redistributed.hot)) <= 2 * TASK_ROWS
    assert_tables_equal(redistributed.union(), duplicates_df)
