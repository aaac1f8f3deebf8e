"""Tests for streaming jobs with out-of-order rows, duplicates across batches and interrupted runs."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meteospark.definitions import with_definitions
from meteospark.streaming.conditions import LatestConditions, SeasonalAlerts
from meteospark.streaming.corrections import CorrectedDaily
from meteospark.streaming.landing import DownloadIngest, ReadingLanding
from meteospark.streaming.summaries import (
    LiveDailyWeather,
    LivePrecipMode,
    OnTimeHourly,
)
from meteospark.streaming.wind import GaleEpisodes, SlidingWind
from tests import brute_force
from tests.builders import make_input_table, make_reading, utc
from tests.compare import assert_tables_equal, run_sql

JOBS = {
    "stream_download_ingest": DownloadIngest,
    "stream_dedup_readings": ReadingLanding,
    "stream_daily_weather": LiveDailyWeather,
    "stream_monthly_precip_mode": LivePrecipMode,
    "stream_on_time_hourly": OnTimeHourly,
    "stream_latest_conditions": LatestConditions,
    "stream_seasonal_alerts": SeasonalAlerts,
    "stream_sliding_wind": SlidingWind,
    "stream_gale_episodes": GaleEpisodes,
    "stream_corrected_daily": CorrectedDaily,
}


def run_roughly(spark, job_class, data_dir, folder):
    """Run the job on three batches of randomly ordered rows, failing the second between its write and its commit."""
    job_args = (spark, str(folder), data_dir)

    class FailingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError("made-up stop")

    rows = pq.read_table(f"{data_dir}/{job_class.source_table}.parquet")
    shuffled_indices = random.Random(2).sample(range(rows.num_rows), rows.num_rows)
    inbox = folder / "inbox"
    inbox.mkdir()
    for batch_index in range(3):
        pq.write_table(
            rows.take(shuffled_indices[batch_index::3]),
            inbox / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                FailingJob.open(*job_args).catch_up(str(inbox))
        else:
            job_class.open(*job_args).catch_up(str(inbox))
    return job_class.open(*job_args)


@pytest.fixture(scope="module")
def jobs(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_roughly,
                spark,
                job_class,
                awkward_dir,
                tmp_path_factory.mktemp(name),
            )
            for name, job_class in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_order_batching_and_restarts(jobs, awkward_dir, name):
    assert_tables_equal(
        jobs[name].result().result(),
        brute_force.compute_expected_rows(name, awkward_dir),
    )


def test_each_rejected_download_is_quarantined_once(jobs, awkward_dir):
    rejected_df = (
        jobs["stream_download_ingest"]
        .result()
        .rejected.read()
        .select("download_id", "reason")
    )
    assert_tables_equal(
        rejected_df,
        [
            (row[0], row[2])
            for row in brute_force.download_audit(awkward_dir)
            if row[2] != "ok"
        ],
    )


def test_each_undated_message_is_quarantined_once(jobs, awkward_dir):
    undated_sql = with_definitions(
        "SELECT DISTINCT message_id FROM typed_live_readings WHERE NOT dated"
    )
    quarantine = jobs["stream_dedup_readings"].result().quarantine
    assert_tables_equal(
        quarantine.read().select("message_id"), run_sql(awkward_dir, undated_sql)
    )


def test_each_late_message_is_routed_to_late_table_once(jobs, awkward_dir):
    late_sql = "SELECT message_id FROM dated_messages WHERE epoch_us(received_at) > epoch_us(instant + INTERVAL 6 HOUR)"
    late_df = jobs["stream_on_time_hourly"].result().late.read()
    assert_tables_equal(
        late_df.select("message_id"), run_sql(awkward_dir, with_definitions(late_sql))
    )


def test_late_message_merges_two_episodes_in_running_query(spark, tmp_path):
    inbox = Path(tmp_path, "inbox")
    inbox.mkdir()
    job = GaleEpisodes(spark, str(tmp_path))
    query = job.start(job.read_inbox(str(inbox)))

    def ingest_messages(**event_times):
        messages = [
            make_reading(ts, message_id=ord(name), wind_speed_kmh=70.0)
            for name, ts in event_times.items()
        ]
        spark.createDataFrame(
            make_input_table("live_readings", messages)
        ).write.parquet(str(inbox), mode="append")
        query.processAllAvailable()

    try:
        ingest_messages(a="2024-01-01 00:00", b="2024-01-02 00:00")
        assert job.result().count() == 2
        ingest_messages(c="2024-01-01 12:00")
        assert_tables_equal(
            job.result(), [(1, utc("2024-01-01"), utc("2024-01-02"), 3, 70)]
        )
    finally:
        query.stop()


def test_late_file_is_deduplicated_without_dropping_new_messages(spark, tmp_path):
    def make_message(message_id, event_time):
        return make_reading(
            event_time,
            message_id=message_id,
            received_at=utc(event_time),
            wind_speed_kmh=70.0,
        )

    redelivered = make_message(1, "2024-01-01 00:00")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = GaleEpisodes(spark, str(tmp_path))
    for file_index, new_message in enumerate(
        [make_message(2, "2024-01-20 00:00"), make_message(3, "2024-01-01 01:00")]
    ):
        pq.write_table(
            make_input_table("live_readings", [redelivered, new_message]),
            inbox / f"{file_index}.parquet",
        )
        os.utime(
            inbox / f"{file_index}.parquet",
            (new_message["received_at"].timestamp(),) * 2,
        )
        job.catch_up(str(inbox))
    assert_tables_equal(
        job.result().select("episode_start", "messages"),
        [(utc("2024-01-01"), 2), (utc("2024-01-20"), 1)],
    )


@pytest.mark.parametrize(
    "job_class",
    [
        SlidingWind,
        GaleEpisodes,
        LivePrecipMode,
        OnTimeHourly,
        LiveDailyWeather,
        CorrectedDaily,
    ],
)
def test_batch_uses_no_state_store_and_prunes_partitions_of_other_years(
    spark, tmp_path, job_class
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = job_class(spark, str(tmp_path))

    def ingest_batch(year):
        day = utc(f"{year}-06-10")
        metadata = {
            "message_id": year,
            "received_at": day,
            "correction_id": year,
            "issued_at": day,
            "withdrawn": False,
        }
        rows = make_input_table(
            job.source_table, [make_reading(day, wind_speed_kmh=70.0, **metadata)]
        )
        pq.write_table(rows, inbox / f"{year}.parquet")
        query = job.start(job.read_inbox(str(inbox)), availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators

    ingest_batch(2023)
    prior_year_files = list(tmp_path.glob("*/*=2023*/**/part-*"))
    for file in prior_year_files:
        file.write_text("made-up damage, which fails any job that reads this file")
    ingest_batch(2024)
    assert prior_year_files and list(tmp_path.glob("*/*=2024*/**/part-*"))


def test_local_mode_partitions_state_by_core_count_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    message = make_reading("2024-01-01", received_at=utc("2024-01-01"))
    pq.write_table(make_input_table("live_readings", [message]), inbox / "0.parquet")
    job = LatestConditions(session, str(tmp_path))
    query = job.start(job.read_inbox(str(inbox)), availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"
