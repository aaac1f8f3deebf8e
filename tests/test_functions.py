import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from meteospark.functions import geo, limits, missing, timestamps, wind
from meteospark.operators.readings import with_parsed_time
from tests.awkward import NAN, INVALID_TIMESTAMPS
from tests.brute_force import parse_time_text
from tests.builders import table, utc
from tests.compare import assert_tables_equal


def evaluate(spark, column, data_type, values):
    """Evaluate a column expression for each value, supplied as input column ``x``."""
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def test_timestamp_parsing_matches_python_parser(spark):
    # Generate synthetic inputs by randomly replacing or deleting characters in valid timestamps.
    rng = random.Random(1)
    texts = set(INVALID_TIMESTAMPS)
    for _ in range(6000):
        chars = list(
            rng.choice(("2024-02-29 23:59:59.999 +1800", "2023-03-12T02:30:00-03:30"))
        )
        for _ in range(rng.randint(0, 3)):
            chars[rng.randrange(1, len(chars))] = rng.choice(
                [*"0123456789" * 3, *"-+:. TZ\n", ""]
            )
        texts.add("".join(chars))

    def build_expected_row(text):
        parsed = parse_time_text(text)
        if not parsed:
            return text, "unreadable", None, None, None, None, None
        offset = parsed.utcoffset() // timedelta(minutes=1)
        return (
            text,
            "ok",
            parsed.replace(tzinfo=None),
            parsed.date(),
            parsed.month,
            offset,
            parsed.astimezone(UTC),
        )

    expected = [build_expected_row(text) for text in texts]
    assert sum(row[1] == "ok" for row in expected) > 300
    assert_tables_equal(
        with_parsed_time(table(spark, "ts_text STRING", [(text,) for text in texts])),
        expected,
    )


def test_strict_parsing_rejects_malformed_timestamps_but_allows_missing(spark):
    df = table(spark, "ts_text STRING", [(None,), ("N/A",), ("soon",)])
    parsed_df = with_parsed_time(
        df.filter("ts_text IS DISTINCT FROM 'soon'"), strict=True
    )
    assert [row.status for row in parsed_df.collect()] == ["missing", "missing"]
    with pytest.raises(SparkRuntimeException, match="Unreadable timestamp: soon"):
        with_parsed_time(df, strict=True).select("instant").collect()


def test_normalizing_custom_formats_preserves_wall_clock_time(spark):
    # 02:30 on this date falls in a DST gap in the session time zone.
    texts = [
        "12.03.2023 02:30",
        "2023-03-12",
        "2023-03-12T02:30:00+01:00",
        "31.02.2023 00:00",
        None,
    ]
    assert evaluate(
        spark,
        timestamps.normalize_timestamp("x", ["dd.MM.yyyy HH:mm", "yyyy-MM-dd"]),
        "STRING",
        texts,
    ) == [
        "2023-03-12 02:30:00.000 +0000",
        "2023-03-12 00:00:00.000 +0000",
        *texts[2:],
    ]


def test_normalizing_iso_timestamps_preserves_wall_clock_time(spark):
    texts = [
        "2023-03-12 02:30",
        "2023-03-12T02:30:00Z",
        "2023-03-12 02:30:00.0 -11:00",
        "2023-02-30",
        "now",
    ]
    normalized = evaluate(
        spark, timestamps.normalize_timestamp("x", [timestamps.ISO]), "STRING", texts
    )
    assert normalized == ["2023-03-12 02:30:00.000 +0000"] * 3 + texts[3:]


def test_utc_dates_round_down_before_the_epoch(spark):
    instants = [utc("1969-12-31 23:59:59.999"), utc("2024-01-01 00:00")]
    assert evaluate(spark, timestamps.utc_date("x"), "TIMESTAMP", instants) == [
        date(1969, 12, 31),
        date(2024, 1, 1),
    ]


def test_instant_maps_to_up_to_three_local_dates(spark):
    instants = [datetime(2024, 1, 2, hour, tzinfo=UTC) for hour in (5, 6, 18)]
    dates = evaluate(spark, timestamps.possible_local_dates("x"), "TIMESTAMP", instants)
    assert [[day.day for day in days] for days in dates] == [[1, 2], [1, 2, 3], [2, 3]]


def test_only_exact_null_markers_become_null(spark):
    non_null_strings = ["none", " NA", "Null", " ", "rain "]
    cleaned = evaluate(
        spark,
        missing.present_text("x"),
        "STRING",
        [*missing.NULL_STRINGS, *non_null_strings],
    )
    assert cleaned == [None] * 19 + non_null_strings


def test_only_decimal_numbers_are_parsed(spark):
    valid_cases = {"1": 1, "-0.5": -0.5, "+.5": 0.5, "2.": 2, "1.0E-4": 0.0001}
    invalid_inputs = [
        "1,5",
        "2f",
        "1d",
        "inf",
        "Infinity",
        "0x1p3",
        " 1",
        "1\n",
        "--",
        ".",
        "١",
    ]
    parsed = evaluate(
        spark, missing.parse_number("x"), "STRING", [*valid_cases, *invalid_inputs]
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_wind_classes_include_upper_bound_and_exclude_zero(spark):
    class_by_speed = {
        -1.0: None,
        0.0: None,
        None: None,
        NAN: None,
        5.4: "Calm",
        5.41: "Light Air",
        11.88: "Light Air",
        38.52: "Moderate Breeze",
        117.36: "Storm",
        117.37: "Violent Storm",
        float("inf"): "Violent Storm",
    }
    assert evaluate(spark, wind.wind_strength("x"), "DOUBLE", class_by_speed) == list(
        class_by_speed.values()
    )


def test_seasonal_limits_are_inclusive_and_null_temperature_is_outlier(spark):
    is_july_outlier = limits.is_seasonal_outlier("x", "7")
    assert evaluate(
        spark, is_july_outlier, "DOUBLE", [-1.01, -1.0, 40.0, 40.01, None]
    ) == [True, False, False, True, True]


def test_seasonal_ranges_must_cover_all_months():
    with pytest.raises(ValueError, match="months 1 to 12"):
        limits.seasonal_limits("month", {1: (0, 1)})


def test_great_circle_distance_handles_antimeridian(spark):
    distances = evaluate(
        spark,
        geo.great_circle_km("0D", "179.5D", "0D", "x"),
        "DOUBLE",
        [-179.5, 179.5, -0.5],
    )
    assert distances == pytest.approx([111.195, 0, 20015.087], abs=0.001)
