"""Tests for the CLI commands using synthetic files and tables."""

import sqlite3
from contextlib import closing
from datetime import date

import pyarrow.parquet as pq
import pytest

from meteospark import cli
from meteospark.history.archive import Archive
from meteospark.history.corrections import History
from meteospark.schema import CSV_HEADERS
from meteospark.streaming.corrections import CorrectedDaily
from tests import brute_force
from tests.builders import (
    make_csv_export,
    make_input_table,
    make_reading,
    utc,
    write_tables,
    make_zip,
)
from tests.compare import assert_tables_equal
from tests.worked_example import (
    EXPECTED_DAILY,
    EXPORT_CSV,
    EXPECTED_MONTHLY,
    assert_published,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "export.csv")


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_refresh_reads_zip_and_deduplicates_on_all_columns(spark, tmp_path, target):
    # The summaries now differ, so the second row is no longer a duplicate.
    (tmp_path / "export.zip").write_bytes(
        make_zip({"export.csv": EXPORT_CSV.replace("1000,a", "1000,z", 1).encode()})
    )
    command = ["refresh", tmp_path / "export.zip", target, "--run-date", "2024-11-22"]
    assert run(*command) == 0
    first_day = (date(2006, 1, 1), 2, 0, 2 / 3, 0, 8, 1002, None)
    assert_published(
        spark,
        target,
        [first_day, *EXPECTED_DAILY[1:]],
        [(1, 2, 0.25, 0.6875, 8, 1002.25, "snow"), EXPECTED_MONTHLY[1]],
    )
    assert run(*command, "--strict") == 1


def test_refresh_compares_typed_column_by_value_and_adds_row_ids(
    spark, tmp_path, target
):
    numeric_csv = (
        EXPORT_CSV.replace("1000,a", "1000,1.0", 1)
        .replace(",a\n", ",1\n")
        .replace(",b\n", ",2\n")
        .replace(",c", ",")
    )
    (tmp_path / "export.csv").write_text(numeric_csv)
    assert (
        run(
            "refresh",
            tmp_path / "export.csv",
            target,
            "--column-type",
            "Summary",
            "double",
            "--with-id",
        )
        == 0
    )
    assert_published(
        spark,
        target,
        *(
            [(n, *row) for n, row in enumerate(rows, 1)]
            for rows in (EXPECTED_DAILY, EXPECTED_MONTHLY)
        ),
    )


@pytest.mark.parametrize("source_format", ["files", "csv"])
def test_per_station_refresh_requires_and_groups_by_station_id(
    spark, tmp_path, export, target, source_format
):
    options = ["--per-station", "--format", source_format]
    assert run("refresh", export, target, *options) == 1
    readings = [
        make_reading("2024-05-01", station_id=station, temperature_c=10 * station)
        for station in (1, 2)
    ]
    (tmp_path / "two.csv").write_bytes(
        make_csv_export(readings, [*CSV_HEADERS, "station_id"])
    )
    assert run("refresh", tmp_path / "two.csv", target, *options) == 0
    assert (
        run("table", target / "station_daily_weather", "--output", tmp_path / "days")
        == 0
    )
    daily_df = spark.read.parquet(str(tmp_path / "days"))
    assert_tables_equal(
        daily_df.select("station_id", "avg_temperature_c"), [(1, 10), (2, 20)]
    )


def test_missing_source_fails_before_any_write(tmp_path, target):
    assert (
        run("refresh", tmp_path / "absent", target, "--sqlite", tmp_path / "weather.db")
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_stage_validate_and_load_produce_standalone_sqlite_database(
    tmp_path, export, target
):
    db_path = tmp_path / "weather.db"
    assert run("stage", export, target, "--format", "csv") == 0
    assert run("load", target, "--sqlite", db_path) == 1
    assert run("validate", target, "--seasonal-range", 7, -1, 42) == 0
    assert not list(target.glob("outliers*"))
    assert run("load", target, "--sqlite", db_path) == 0
    with closing(sqlite3.connect(db_path)) as connection:
        daily_rows = connection.execute(
            "SELECT * FROM daily_weather LIMIT 10"
        ).fetchall()
        assert daily_rows == [
            (day.isoformat(), *metrics) for day, *metrics in EXPECTED_DAILY
        ]
        assert (
            connection.execute("SELECT * FROM monthly_weather").fetchall()
            == EXPECTED_MONTHLY
        )


def test_failed_revalidation_blocks_load(export, target):
    assert run("stage", export, target, "--format", "csv") == 0
    assert run("validate", target) == 0
    assert run("validate", target, "--strict") == 1
    assert run("load", target) == 1


def test_archive_and_merge_write_tables_to_target(spark, awkward_dir, tmp_path):
    observation_args = ["--observations", f"{awkward_dir}/observations.parquet"]
    archive_dir = str(tmp_path / "archive")
    history_dir = str(tmp_path / "history")
    assert (
        run(
            "archive",
            archive_dir,
            *observation_args,
            "--feed",
            f"{awkward_dir}/live_readings.parquet",
        )
        == 0
    )
    assert_tables_equal(
        Archive(spark, archive_dir).months(),
        brute_force.compute_expected_rows("archive_by_month", awkward_dir),
    )
    assert (
        run(
            "merge",
            f"{awkward_dir}/corrections.parquet",
            history_dir,
            *observation_args,
        )
        == 0
    )
    assert_tables_equal(
        History(spark, history_dir).read(),
        brute_force.compute_expected_rows("merge_corrections", awkward_dir),
    )


def test_stream_resumes_without_reloading_history(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path / "tables",
        observations=[make_reading("2024-01-15"), make_reading("2024-06-15")],
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, day in enumerate(["2024-01-15", "2024-06-15"]):
        correction = make_reading(
            day,
            correction_id=i,
            issued_at=utc("2025-01-01"),
            withdrawn=False,
            temperature_c=3.0,
        )
        pq.write_table(
            make_input_table("corrections", [correction]), input_dir / f"{i}.parquet"
        )
        assert (
            run("stream", "corrected-daily", input_dir, target, "--data-dir", data_dir)
            == 0
        )
    daily_df = CorrectedDaily(spark, str(target)).result()
    assert_tables_equal(
        daily_df.select("corrected_readings", "avg_temperature_c"), [(1, 3), (1, 3)]
    )


def test_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "reporting_gaps" in capsys.readouterr().out
    assert run("query", "group_means", awkward_dir, "--output", tmp_path / "means") == 0
    assert spark.read.parquet(str(tmp_path / "means")).count() == 12
