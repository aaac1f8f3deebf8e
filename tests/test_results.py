"""Compare exact query results against their reference SQL or brute-force implementations."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from meteospark import definitions
from meteospark.catalog import all_queries
from tests import brute_force
from tests.compare import assert_tables_equal

QUERIES = all_queries()
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name in definitions.names() or name in brute_force.REFERENCE_IMPLEMENTATIONS
]

# These have no exact expected result. test_estimates.py and test_models.py check them against error bounds.
APPROXIMATE_QUERIES = [
    "approx_measure_quantiles",
    "approx_station_coverage",
    "stratified_reading_sample",
    "apparent_temperature_model",
    "precip_type_model",
    "next_day_temperature_forecast",
    "weather_regimes",
    "homogenised_station_series",
    "station_shift_catalogue",
]

# Together, these queries cover every operator that has a separate code path for large tables.
SIZE_DEPENDENT_QUERIES = [
    "download_audit",
    "refresh_from_downloads",
    "clean_observations",
    "station_daily_weather",
    "station_monthly_weather",
    "refresh_per_station",
    "refresh_strict_per_station",
    "load_with_ids",
    "merge_corrections",
    "reading_versions",
    "incremental_daily_refresh",
    "duplicate_report",
    "station_completeness",
    "reporting_gaps",
    "fill_method_errors",
    "fill_by_interpolation",
    "stuck_sensor_runs",
    "temperature_spikes",
    "time_weighted_utc_daily",
    "multivariate_outliers",
    "feed_lateness",
    "percentile_seasonal_bounds",
    "neighbour_check",
    "outlier_events",
    "station_offsets",
    "station_level_shift",
    "stream_daily_weather",
    "stream_seasonal_alerts",
    "stream_corrected_daily",
]


@pytest.fixture(scope="class")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield result futures for the class's selected tests. Small queries are latency-bound, so they run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestAsIfLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir, as_if_large):
        return awkward_dir

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_result_matches_reference(self, name, results, data_dir):
        assert_tables_equal(
            results[name].result(), brute_force.compute_expected_rows(name, data_dir)
        )
