"""Tests that sketches and samples stay within their error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from meteospark.climate import distributions, queries
from meteospark.operators.sampling import stratified_sample
from tests.brute_force import sql_to_pandas
from tests.builders import make_input_df, make_reading, format_timestamp, utc
from tests.compare import assert_tables_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_estimates_are_within_rank_error_bounds(spark, data_dir):
    estimates = (
        queries.approx_measure_quantiles(spark, data_dir)
        .toPandas()
        .groupby(["month", "measure"])
    )
    values = sql_to_pandas(
        data_dir,
        "SELECT month, measure, value FROM observed_values WHERE dated AND value IS NOT NULL",
    )
    groups = values.groupby(["month", "measure"]).value
    assert set(estimates.groups) == set(groups.groups)
    for key, group in groups:
        quantiles = estimates.get_group(key).sort_values("percentile")
        assert tuple(quantiles.percentile) == distributions.PERCENTILES
        assert (
            quantiles.estimate.is_monotonic_increasing
            and (quantiles.value_count == len(group)).all()
        )
        for probability, estimate in zip(
            quantiles.percentile / 100, quantiles.estimate
        ):
            assert (group < estimate).sum() <= (probability + 0.002) * len(group) + 1
            assert (group <= estimate).sum() >= (probability - 0.002) * len(group) - 1


def test_coverage_estimates_are_close_to_exact_counts(spark, data_dir):
    estimates = (
        queries.approx_station_coverage(spark, data_dir)
        .toPandas()
        .set_index("period")
        .sort_index()
    )
    exact = sql_to_pandas(
        data_dir,
        """
        SELECT period, count(*) AS n, count(DISTINCT station_id) AS stations,
               count(DISTINCT (station_id, instant)) AS readings
        FROM (SELECT *, unnest([ts_text[1:7], ts_text[1:4], 'all']) AS period FROM typed_observations WHERE dated)
        GROUP BY period ORDER BY period
        """,
    ).set_index("period")
    assert estimates.row_count.to_dict() == exact.n.to_dict()
    assert (
        (estimates.approx_stations - exact.stations).abs() <= 0.03 * exact.stations
    ).all()
    assert (
        (estimates.approx_readings - exact.readings).abs() <= 0.03 * exact.readings
    ).all()


def test_reading_duplicated_across_local_months_counts_once_per_year(spark):
    instant = utc("2024-02-01") - timedelta(minutes=30)
    df = make_input_df(
        spark,
        "observations",
        [
            make_reading(None, ts_text=format_timestamp(instant, offset))
            for offset in (0, 60)
        ],
    )
    coverage_df = distributions.estimate_coverage_by_period(
        distributions.build_coverage_sketches(df)
    )
    assert_tables_equal(
        coverage_df,
        [
            ("2024-01", 1, 1, 1),
            ("2024-02", 1, 1, 1),
            ("2024", 2, 1, 1),
            ("all", 2, 1, 1),
        ],
    )


def test_sample_covers_every_stratum_without_position_bias(spark, data_dir):
    sample = queries.stratified_reading_sample(spark, data_dir).toPandas()
    population = sql_to_pandas(
        data_dir,
        """
        SELECT row_seq, station_id, month, temperature_c AS observed, count(*) OVER s AS n,
               (row_number() OVER (s ORDER BY row_seq) - 0.5) / n AS position
        FROM typed_observations WHERE dated WINDOW s AS (PARTITION BY station_id, month)
        """,
    )
    stratum_keys = ["station_id", "month"]
    joined = sample.merge(
        population, on=["row_seq", *stratum_keys], validate="1:1"
    ).sort_values("row_seq")
    assert (
        joined.groupby(stratum_keys).size().to_dict()
        == population.groupby(stratum_keys).size().clip(upper=20).to_dict()
    )
    assert (joined.draw_no == joined.groupby(stratum_keys).cumcount() + 1).all()
    np.testing.assert_array_equal(joined.temperature_c, joined.observed)
    np.testing.assert_allclose(joined.weight, joined.n / joined.n.clip(upper=20))
    assert abs(joined.position.mean() - 0.5) <= 1.5 / np.sqrt(len(joined))


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(3000).selectExpr("id", "id % 3 = 0 AS stratum")
    reordered_df = df.repartition(5).sortWithinPartitions("id", ascending=False)
    assert_tables_equal(
        stratified_sample(reordered_df, ["stratum"], "id", 20),
        stratified_sample(df, ["stratum"], "id", 20),
    )
