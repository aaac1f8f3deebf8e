"""Tests for unit errors and their effect on climate indices, using a synthetic station network with known faults."""

from datetime import date

import pytest

from meteospark.climate.indices import compute_climate_indices
from meteospark.quality.units import find_fahrenheit_days
from tests.builders import make_input_df, make_reading
from tests.compare import assert_tables_equal

TROPICAL, SPARSE = 5, 6


@pytest.fixture(scope="module")
def observations(spark):
    """Return January observations for six stations with injected anomalies.

    On 10 January, three stations report Fahrenheit, one sensor has failed and another is stuck.
    One station is also unusually warm on 20 January.
    """
    rows = []
    for station in range(1, 7):
        for day in range(1, 29):
            for hour in [12] if station == SPARSE else range(0, 24, 6):
                value = (24 if station == TROPICAL else -2) + hour / 6 + day % 3
                anomalies = {(4, 10): 35.0, (TROPICAL, 10): 85.0, (4, 20): value + 22}
                value = (
                    value * 1.8 + 32
                    if station <= 3 and day == 10
                    else anomalies.get((station, day), value)
                )
                rows.append(
                    make_reading(
                        f"2024-01-{day:02} {hour:02}:00",
                        station_id=station,
                        temperature_c=value,
                    )
                )
    return make_input_df(spark, "observations", rows)


def test_only_fahrenheit_days_are_converted(observations):
    converted_df = find_fahrenheit_days(observations).select(
        "station_id", "formatted_date", "converted_c"
    )
    assert_tables_equal(
        converted_df, [(station, date(2024, 1, 10), 0.5) for station in (1, 2, 3)]
    )


def test_climate_indices_convert_fahrenheit_days_and_include_sparse_days(observations):
    indices_df = compute_climate_indices(observations).filter(
        f"station_id IN (1, {SPARSE})"
    )
    metrics_df = indices_df.select(
        "station_id",
        "day_count",
        "thin_days",
        "converted_days",
        "summer_days",
        "highest_c",
    )
    assert_tables_equal(metrics_df, [(1, 28, 0, 1, 0, 3), (SPARSE, 28, 28, 0, 0, 2)])
