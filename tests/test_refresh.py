"""End-to-end tests for the daily refresh job, using a synthetic export with hand-computed summaries."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, month

from meteospark import cli
from meteospark.plans import validation
from meteospark.plans.profiles import STANDARD, STRICT
from meteospark.plans.refresh import (
    NothingToLoadError,
    RefreshJob,
    UnreadableInputError,
    refresh,
)
from meteospark.plans.station_refresh import StationRefreshJob
from meteospark.plans.summaries import Summaries, clean
from meteospark.plans.validation import ValidationError
from meteospark.schema import DAILY_SCHEMA, MONTHLY_SCHEMA, MissingColumnError
from meteospark.sources.csv_files import read_exports
from tests.builders import (
    make_csv_export,
    list_data_files,
    make_download,
    make_input_df,
    make_reading,
    table,
)
from tests.compare import assert_tables_equal
from tests.worked_example import (
    EXPECTED_DAILY,
    EXPORT_CSV,
    EXPECTED_MONTHLY,
    assert_published,
)

RUN_DATE = date(2024, 11, 22)

MAY_DAILY_ROW = (date(2024, 5, 1), 10, 8, 0.5, 12, 10, 1000, "Light Breeze")
MAY_MONTHLY_ROW = (5, 10, 8, 0.5, 10, 1000, "rain")


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return read_exports(spark, str(tmp_path / "export.csv"), numbered=True)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def test_refresh_reports_and_loads_outliers_and_is_idempotent(
    spark, source, target, caplog
):
    for _ in range(2):
        outliers = refresh(source, str(target), RUN_DATE)
        assert_published(spark, target, EXPECTED_DAILY, EXPECTED_MONTHLY)
    assert (outliers.days, outliers.path) == (
        1,
        f"{target}/outliers_daily_weather_22_11_2024.csv",
    )
    assert outliers.path in caplog.text
    (file,) = target.glob("outliers*/*.csv")
    header, row = file.read_text().splitlines()
    assert header.endswith(",wind_strength,Month")
    assert row == "2006-07-01,42.0,44.0,0.25,11.88,16.0,1010.0,Light Air,7"


def test_no_outlier_file_is_written_when_data_is_within_custom_seasonal_ranges(
    source, target
):
    hot_july_profile = replace(
        STANDARD, seasonal_ranges=STANDARD.seasonal_ranges | {7: (0, 42)}
    )
    assert refresh(source, str(target), RUN_DATE, hot_july_profile).days == 0
    assert not list(target.glob("outliers*"))


def test_failed_validation_preserves_tables_and_blocks_load(spark, source, target):
    refresh(
        make_input_df(spark, "observations", [make_reading("2024-05-01")]),
        str(target),
        RUN_DATE,
    )
    with pytest.raises(ValidationError, match="Rule 5") as exc_info:
        refresh(
            source.withColumn("humidity", col("humidity") * 100), str(target), RUN_DATE
        )
    assert (exc_info.value.rule_no, exc_info.value.violations) == (5, 4)
    with pytest.raises(NothingToLoadError):
        RefreshJob(spark, str(target)).load()
    assert_published(spark, target, [MAY_DAILY_ROW], [MAY_MONTHLY_ROW])
    assert not list(target.glob("outliers*"))


def test_interrupted_load_resumes_without_restaging(spark, source, target):
    refresh(source, str(target), RUN_DATE)
    interrupted_job = RefreshJob(spark, str(target))
    interrupted_job.stage(
        make_input_df(spark, "observations", [make_reading("2024-05-01")])
    )
    interrupted_job.validate(RUN_DATE)
    interrupted_job.load_table("daily_weather")
    assert_published(spark, target, [MAY_DAILY_ROW], EXPECTED_MONTHLY)
    staged_files = list_data_files(target / "staged")
    assert cli.main(["load", str(target)]) == 0
    assert_published(spark, target, [MAY_DAILY_ROW], [MAY_MONTHLY_ROW])
    assert list_data_files(target / "staged") == staged_files


def test_missing_column_fails_before_any_write(source, target):
    with pytest.raises(MissingColumnError, match="visibility_km"):
        refresh(source.drop("visibility_km"), str(target), RUN_DATE)
    assert not target.exists()


def test_unparseable_timestamps_are_fatal_or_quarantined(spark, target):
    df = make_input_df(
        spark,
        "observations",
        [make_reading(None, ts_text=text) for text in ("1 May 2024", "soon", "N/A")],
    )
    profile = replace(STANDARD, timestamp_formats=("d MMM yyyy",))
    with pytest.raises(UnreadableInputError, match="soon"):
        refresh(
            df, str(target), RUN_DATE, replace(profile, unreadable_input_fatal=True)
        )
    assert not target.exists()
    refresh(df, str(target), RUN_DATE, profile)
    assert_published(spark, target, [MAY_DAILY_ROW], [MAY_MONTHLY_ROW])
    assert_tables_equal(
        spark.read.parquet(f"{target}/quarantine/unreadable_timestamps"),
        df.filter("ts_text = 'soon'"),
    )


def test_malformed_downloads_are_quarantined_without_truncating_tables(
    spark, target, caplog
):
    # A valid file with a different timestamp format, and a fake error page.
    valid = make_download(
        make_csv_export([make_reading(None, ts_text="2024-05-01T12:00Z")])
    )
    malformed = make_download(
        b"<html>Service unavailable</html>", file_name="other.csv"
    )
    profile = replace(STANDARD, timestamp_formats=("iso",))
    refresh(
        make_input_df(spark, "downloads", [valid, malformed]),
        str(target),
        RUN_DATE,
        profile,
    )
    assert "1 of 2 download(s)" in caplog.text
    for files, fatal in [([malformed], False), ([valid, malformed], True)]:
        with pytest.raises(UnreadableInputError, match="rejected_downloads"):
            source = make_input_df(spark, "downloads", files)
            refresh(
                source,
                str(target),
                RUN_DATE,
                replace(profile, unreadable_input_fatal=fatal),
            )
    assert_published(spark, target, [MAY_DAILY_ROW], [MAY_MONTHLY_ROW])


def test_strict_imputation_includes_undated_rows_and_skips_visibility(source):
    imputed_df = clean(source, STRICT).filter("formatted_date = DATE '2007-01-02'")
    assert_tables_equal(
        imputed_df.select("temperature_c", "visibility_km"), [(18, None)]
    )


def test_strict_run_lists_outliers_in_error_and_writes_no_tables_or_outlier_file(
    source, target
):
    with pytest.raises(ValidationError, match="Rule 1"):
        refresh(source, str(target), RUN_DATE, STRICT)
    with pytest.raises(ValidationError, match=r"Rule 8 .* 2006-07-01 \(42.0 °C\)$"):
        refresh(source.filter("row_seq != 4"), str(target), RUN_DATE, STRICT)
    assert {path.name for path in target.iterdir()} == {"staged", "quarantine"}


def test_first_offset_only_excludes_other_utc_offsets(source):
    dates_df = (
        clean(source, replace(STANDARD, first_offset_only=True))
        .select("formatted_date")
        .distinct()
    )
    assert_tables_equal(dates_df, [(date(2006, 1, 1),), (date(2007, 1, 2),)])


def test_first_failing_validation_rule_stops_run(spark):
    cases = [
        (
            {"avg_apparent_temperature_c": None, "avg_humidity": 1.01},
            {"avg_humidity": None},
            1,
        ),
        ({"avg_temperature_c": 50.01}, {"avg_pressure_millibars": None}, 2),
        ({"avg_temperature_c": -50.01}, {"avg_temperature_c": 51}, 3),
        ({"avg_humidity": 1.01}, {"avg_temperature_c": 50.01}, 4),
        ({"avg_humidity": -0.01}, {"avg_humidity": 2}, 5),
        ({"avg_wind_speed_kmh": -1}, {"avg_humidity": 1.01}, 6),
        ({"avg_wind_speed_kmh": -0.01, "avg_temperature_c": 45}, {}, 7),
        (
            {"avg_temperature_c": 50, "avg_humidity": 1, "avg_wind_speed_kmh": 0},
            {"avg_temperature_c": -50},
            8,
        ),
        (
            {"wind_strength": None},
            {"avg_apparent_temperature_c": None, "mode_precip_type": None},
            None,
        ),
    ]

    def make_summary_df(schema, valid_row, override_index):
        columns = [field.split()[0] for field in schema.split(",")]
        rows = [
            (n, *(dict(zip(columns, valid_row)) | case[override_index]).values())
            for n, case in enumerate(cases)
        ]
        return table(spark, f"n INT, {schema}", rows)

    summaries = Summaries(
        make_summary_df(DAILY_SCHEMA, MAY_DAILY_ROW, 0),
        make_summary_df(MONTHLY_SCHEMA, MAY_MONTHLY_ROW, 1),
    )
    report = validation.build_validation_report(summaries, STRICT, ["n"])
    assert_tables_equal(
        report.filter("stops_run").select("n", "rule_no"),
        [(n, c[2]) for n, c in enumerate(cases) if c[2]],
    )


def test_invalid_station_keeps_existing_rows_while_valid_stations_are_overwritten(
    spark, target
):
    job = StationRefreshJob(spark, str(target))
    job.run(
        make_input_df(
            spark,
            "observations",
            [make_reading("2024-05-01", station_id=s) for s in (1, 2, 3)],
        ),
        RUN_DATE,
    )
    updates = [
        make_reading("2024-06-01", temperature_c=36.0),
        make_reading("2024-06-01", station_id=2, humidity=50.0),
    ]
    job.run(make_input_df(spark, "observations", updates), RUN_DATE)
    assert_tables_equal(
        job.daily.read().select("station_id", month("formatted_date")),
        [(1, 6), (2, 5), (3, 5)],
    )
    assert_tables_equal(
        job.monthly.read().select("station_id", "month"), [(1, 6), (2, 5), (3, 5)]
    )
    assert_tables_equal(job.verdicts.read(), [(1, None, 0), (2, 5, 1)])
    (file,) = target.glob("outliers*/*.csv")
    assert file.read_text().splitlines()[1].startswith("1,2024-06-01,36.0,")


def test_refreshing_one_station_writes_only_its_own_bucket(spark, target):
    job = StationRefreshJob(spark, str(target))
    job.run(
        make_input_df(
            spark,
            "observations",
            [make_reading("2024-05-01", station_id=s) for s in range(20)],
        ),
        RUN_DATE,
    )
    files_before = list_data_files(job.daily.path)
    job.run(
        make_input_df(spark, "observations", [make_reading("2024-06-01")]), RUN_DATE
    )
    assert (
        len(files_before) > 5
        and len(files_before ^ list_data_files(job.daily.path)) == 1
    )
    assert job.daily.read().count() == 20


def test_source_without_parseable_timestamps_preserves_tables(spark, source, target):
    refresh(source, str(target), RUN_DATE)
    with pytest.raises(UnreadableInputError, match="readable timestamp"):
        refresh(
            make_input_df(
                spark,
                "observations",
                [make_reading(None, ts_text="2024-05-01 12:00:00")],
            ),
            str(target),
            RUN_DATE,
        )
    assert cli.main(["validate", str(target)]) == cli.main(["load", str(target)]) == 1
    assert_published(spark, target, EXPECTED_DAILY, EXPECTED_MONTHLY)


def test_rerun_without_outliers_clears_stale_outliers_for_same_run_date(
    spark, source, target
):
    refresh(source, str(target), RUN_DATE)
    assert (
        refresh(
            make_input_df(spark, "observations", [make_reading("2024-05-01")]),
            str(target),
            RUN_DATE,
        ).path
        is None
    )
    assert [
        len(file.read_text().splitlines()) for file in target.glob("outliers*/*.csv")
    ] == [1]
