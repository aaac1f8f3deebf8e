"""Tests for the data persisted by the history jobs. Query results are covered in test_results.py."""

from collections import Counter
from datetime import date

import pytest

from meteospark.history.archive import Archive
from meteospark.history.corrections import History
from meteospark.history.incremental import CorrectedDays
from meteospark.history.queries import consolidated_station_record
from meteospark.history.record import StationRecord
from meteospark.operators import joins
from meteospark.plans.summaries import station_days
from meteospark.quality.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    quarantine_invalid_readings,
)
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.stores import FolderStore
from meteospark.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    list_data_files,
    make_input_df,
    make_reading,
    format_timestamp,
    utc,
)
from tests.compare import assert_tables_equal


def make_correction(timestamp, withdrawn=False, **overrides):
    return (
        make_reading(timestamp, issued_at=utc("2025-01-01"), withdrawn=withdrawn)
        | overrides
    )


def test_archive_appends_only_new_readings_and_is_idempotent(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add_observations(
        make_input_df(
            spark,
            "observations",
            [make_reading("2024-01-31 23:30"), make_reading(None)],
        )
    )
    files_before = list_data_files(tmp_path / "readings")
    # The first message duplicates the archived reading, but its UTC offset puts the local date in February.
    messages = [
        make_reading(None, ts_text=format_timestamp(utc("2024-01-31 23:30"), 60)),
        make_reading("2024-03-05"),
        make_reading(None),
    ]
    for _ in range(2):
        archive.add_feed(make_input_df(spark, "live_readings", messages))
    assert_tables_equal(
        archive.read().select("month", "origin"), [(1, "history"), (3, "feed")]
    )
    assert_tables_equal(
        archive.quarantine.read().select("origin", "id"), [("history", 2), ("feed", 3)]
    )
    files_after = list_data_files(tmp_path / "readings")
    assert files_before < files_after
    assert all(
        name.startswith("year=2024/month=3/") for name in files_after - files_before
    )


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    history = History(spark, str(tmp_path))
    history.load(
        make_input_df(
            spark,
            "observations",
            [make_reading(f"2024-0{month}-15") for month in (1, 2, 3)],
        )
    )
    january_files = list_data_files(tmp_path / "readings" / "utc_month=202401")
    corrections = [
        make_correction("2024-02-15", temperature_c=None),
        make_correction("2024-03-15", withdrawn=True),
        make_correction("2024-04-15"),
        make_correction(None),
    ]
    for _ in range(2):
        history.merge(make_input_df(spark, "corrections", corrections))
        merged_df = history.read().selectExpr(
            "month(local_time)", "origin", "temperature_c"
        )
        assert_tables_equal(
            merged_df, [(1, "original", 10), (2, "updated", None), (4, "inserted", 10)]
        )
    assert_tables_equal(history.quarantine.read().select("correction_id"), [(4,)])
    assert (
        january_files
        and list_data_files(tmp_path / "readings" / "utc_month=202401") == january_files
    )


def test_incremental_refresh_matches_full_refresh_and_is_idempotent(spark, tmp_path):
    unchanged_readings = [
        make_reading("2023-06-10", temperature_c=None),
        make_reading("2024-01-10"),
        make_reading("2024-06-10", station_id=2),
    ]
    observations_df = make_input_df(
        spark,
        "observations",
        [*unchanged_readings, make_reading("2024-06-10"), make_reading("2024-09-10")],
    )
    temperature_update = make_correction("2024-06-10", temperature_c=20.0)
    corrections_df = make_input_df(
        spark,
        "corrections",
        [temperature_update, make_correction("2024-09-10", withdrawn=True)],
    )
    corrected_days = CorrectedDays(spark, str(tmp_path))
    corrected_days.load(observations_df)
    files_before = list_data_files(corrected_days.days.path)

    changes_df = corrected_days.correct(observations_df, corrections_df)
    assert_tables_equal(
        changes_df.select("formatted_date", "change_type", "new_temperature_c"),
        [
            (date(2023, 6, 10), "updated", 20),
            (date(2024, 6, 10), "updated", 20),
            (date(2024, 9, 10), "deleted", None),
        ],
    )
    assert corrected_days.correct(observations_df, corrections_df).isEmpty()
    assert_tables_equal(
        corrected_days.days.read(),
        station_days(
            make_input_df(
                spark, "observations", [*unchanged_readings, temperature_update]
            )
        ),
    )
    assert (
        len(files_before) == 2
        and len(
            {
                name.split("/")[0]
                for name in list_data_files(corrected_days.days.path) ^ files_before
            }
        )
        == 1
    )


EARLIER_CORRECTIONS = [
    make_correction("2024-06-10", correction_id=1, temperature_c=11.0),
    make_correction("2024-06-11", correction_id=2, withdrawn=True),
    make_correction("2024-06-12", correction_id=3, temperature_c=12.0),
    make_correction("2024-06-13", correction_id=4, temperature_c=13.0),
]
LATER_CORRECTIONS = [
    make_correction(
        "2024-06-10", correction_id=0, issued_at=utc("2025-02-01"), temperature_c=22.0
    ),
    make_correction("2024-06-11", correction_id=5, temperature_c=23.0),
    make_correction("2024-06-12", correction_id=6, withdrawn=True),
]
OBSERVATIONS = [
    make_reading("2024-06-10"),
    make_reading("2024-06-11"),
    make_reading("2024-06-12"),
]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
@pytest.mark.parametrize(
    "runs",
    [
        (EARLIER_CORRECTIONS, LATER_CORRECTIONS),
        (LATER_CORRECTIONS, EARLIER_CORRECTIONS),
    ],
)
def test_merge_keeps_latest_correction_regardless_of_run_order(
    spark, tmp_path, monkeypatch, runs, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    history = History(spark, str(tmp_path))
    history.load(make_input_df(spark, "observations", OBSERVATIONS))
    for corrections in runs:
        history.merge(make_input_df(spark, "corrections", corrections))
    merged_df = history.read().selectExpr("day(local_time)", "origin", "temperature_c")
    assert_tables_equal(
        merged_df, [(10, "updated", 22), (11, "updated", 23), (13, "inserted", 13)]
    )


@pytest.mark.parametrize(
    "runs",
    [
        (EARLIER_CORRECTIONS, LATER_CORRECTIONS),
        (LATER_CORRECTIONS, EARLIER_CORRECTIONS),
    ],
)
def test_incremental_refresh_preserves_corrections_from_previous_runs(
    spark, tmp_path, runs
):
    corrected_days = CorrectedDays(spark, str(tmp_path))
    observations_df = make_input_df(spark, "observations", OBSERVATIONS)
    corrected_days.load(observations_df)
    for corrections in runs:
        corrected_days.correct(
            observations_df, make_input_df(spark, "corrections", corrections)
        )
    daily_df = corrected_days.days.read().selectExpr(
        "day(formatted_date)", "avg_temperature_c"
    )
    assert_tables_equal(daily_df, [(10, 22), (11, 23), (13, 13)])


def test_station_record_is_unaffected_by_input_batching_and_replay(
    spark, awkward_dir, tmp_path
):
    table_names = ("observations", "downloads", "live_readings", "corrections")
    source_dfs = [read_table(spark, awkward_dir, name) for name in table_names]
    record = StationRecord(spark, str(tmp_path))
    for parity in (1, 0, 1):
        record.add(
            *(df.filter(f"pmod({df.columns[0]}, 2) = {parity}") for df in source_dfs)
        )
    expected = brute_force.compute_expected_rows(
        "consolidated_station_record", awkward_dir
    )
    assert_tables_equal(record.daily.read(), expected)

    expected_counts = {
        name: sum(expected[name].to_pylist()) for name in expected.column_names[2:7]
    }
    accepted_counts = {
        f"from_{source}": count
        for source, count in record.accepted().groupBy("source").count().collect()
    }
    assert Counter(accepted_counts, rejected=record.rejected.read().count()) == Counter(
        expected_counts
    )
    undated_df = record.undated.read()
    assert (
        undated_df.count()
        == undated_df.distinct().filter("reasons LIKE '%_time%'").count()
        > 0
    )
    expected_rejections = [
        (row[0], row[2])
        for row in brute_force.download_audit(awkward_dir)
        if row[2] != "ok"
    ]
    assert_tables_equal(
        record.rejected_downloads.read().select("download_id", "reason"),
        expected_rejections,
    )


def test_station_record_deduplicates_and_writes_readings_in_one_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    plans = {}
    original_as_stored = MutableTable._as_stored

    def capture_plan(table, *args):
        df = original_as_stored(table, *args)
        df.explain()
        plans[table.path] = capsys.readouterr().out
        return df

    monkeypatch.setattr(MutableTable, "_as_stored", capture_plan)
    record = StationRecord(spark, str(tmp_path))
    record.add(
        make_input_df(
            spark,
            "observations",
            [*OBSERVATIONS, make_reading("2024-06-10", temperature_c=20.0)],
        )
    )
    assert plans[f"{tmp_path}/readings"].count("Exchange") == 1
    assert "REBALANCE" not in plans[record.daily.path]
    daily_df = record.daily.read().selectExpr(
        "day(formatted_date)", "from_history", "avg_temperature_c"
    )
    assert_tables_equal(daily_df, [(10, 1, 20), (11, 1, 10), (12, 1, 10)])


class TestRecordAsIfLarge:
    def test_skewed_stations_match_brute_force(self, spark, awkward_dir, as_if_large):
        expected = brute_force.compute_expected_rows(
            "consolidated_station_record", awkward_dir
        )
        assert_tables_equal(consolidated_station_record(spark, awkward_dir), expected)


def test_every_observation_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    observations_df = read_table(spark, awkward_dir, "observations")
    store = FolderStore(spark, str(tmp_path))
    quarantine_invalid_readings(observations_df, store)
    assert_tables_equal(
        store.read(ACCEPTED_TABLE).union(store.read(QUARANTINE_TABLE).drop("reasons")),
        observations_df,
    )
