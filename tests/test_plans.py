"""Physical plan checks for the queries that are most performance-critical at scale."""

import re

import pytest
from pyspark.sql.functions import expr

from meteospark.catalog import all_queries
from meteospark.operators.readings import get_latest_readings
from meteospark.plans.summaries import build_daily_summary
from meteospark.sources.tables import read_table

QUERIES = all_queries()
PER_STATION_QUERIES = [
    "station_daily_weather",
    "duplicate_report",
    "fill_by_interpolation",
    "stuck_sensor_runs",
    "temperature_spikes",
    "time_weighted_utc_daily",
]


@pytest.fixture(scope="module")
def busy_dir(spark, sample_dir, tmp_path_factory):
    """Write a skewed copy of the sample observations, with about half the rows reassigned to station 7."""
    output_dir = tmp_path_factory.mktemp("busy")
    skewed_station_id = expr("if(xxhash64(row_seq) < 0, 7, station_id)")
    observations = read_table(spark, sample_dir, "observations").withColumn(
        "station_id", skewed_station_id
    )
    observations.write.parquet(f"{output_dir}/observations.parquet")
    return str(output_dir)


def split_plan_branches(plan):
    """Split the plan after its first scan into the non-hot-key branch and the hot-key branch."""
    return re.split(r"(?<=ReadSchema)", plan, maxsplit=1)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_summary_shuffles_full_rows_once_after_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_daily_summary(read_table(spark, sample_dir, "observations")))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\n.*?(\w+)\(", plan)
    # Shuffles from top to bottom: daily sums, deduplication, and monthly sums for mean imputation.
    assert [child_operator for _, child_operator in shuffles] == ["HashAggregate"] * 3
    assert ["note" in keys for keys, _ in shuffles] == [False, True, False]
    assert not re.search("Window|SortMergeJoin|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", PER_STATION_QUERIES)
def test_unskewed_input_is_scanned_once_and_shuffled_once(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("name", PER_STATION_QUERIES)
def test_hot_key_rows_are_partially_aggregated_before_shuffle(
    spark, busy_dir, plan_of, name
):
    non_hot_branch, hot_branch = split_plan_branches(
        plan_of(QUERIES[name](spark, busy_dir))
    )
    assert "Not(EqualTo(station_id,7))" in non_hot_branch
    scan_stages = [
        part.rpartition("Exchange hashpartitioning")[2]
        for part in hot_branch.split("FileScan")[:-1]
    ]
    assert scan_stages and all("HashAggregate" in stage for stage in scan_stages)


@pytest.mark.parametrize(
    "name", ["parse_timestamps", "fill_overall_means", "wind_strength"]
)
def test_row_wise_queries_do_not_shuffle(spark, sample_dir, plan_of, name):
    assert not re.search("Exchange|Python", plan_of(QUERIES[name](spark, sample_dir)))


def test_scans_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["reporting_gaps"](spark, sample_dir))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "station_id:bigint,ts_text:string",
        "station_id:bigint,interval_minutes:int",
    }


@pytest.mark.parametrize("name", ["temperature_spikes", "stuck_sensor_runs"])
def test_hot_key_windows_are_partitioned_by_block(spark, busy_dir, plan_of, name):
    _, hot_branch = split_plan_branches(plan_of(QUERIES[name](spark, busy_dir)))
    windows = re.findall(r"windowspecdefinition\((.*?)ASC", hot_branch)
    assert windows and all("block#" in partitioning for partitioning in windows)


def test_duplicates_with_string_columns_are_dropped_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_latest_readings(read_table(spark, sample_dir, "observations"), ["note"])
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["stratified_reading_sample"](spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
