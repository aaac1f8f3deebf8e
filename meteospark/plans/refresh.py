"""Network-wide daily job: stage, validate and publish the daily and monthly summaries.

The target directory holds ``staged/`` (the summaries as CSV), ``quarantine/`` (rejected input),
the outlier files and, unless another store is given, the two tables.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meteospark import files
from meteospark.functions.timestamps import is_malformed_timestamp, normalize_timestamp
from meteospark.operators.ordered import with_row_number
from meteospark.plans import validation
from meteospark.plans.outlier_file import export_outliers
from meteospark.plans.profiles import STANDARD, CleaningProfile
from meteospark.plans.summaries import Summaries, summarise
from meteospark.schema import (
    DAILY_SCHEMA,
    MONTHLY_SCHEMA,
    REQUIRED_COLUMNS,
    require_columns,
)
from meteospark.sinks.csv_files import write_csv
from meteospark.sinks.stores import FolderStore, TableStore
from meteospark.sources.csv_files import read_summary, cast_columns
from meteospark.sources.downloads import UnpackedDownloads, unpack
from meteospark.workspace import scratch_scope

log = logging.getLogger(__name__)

DAILY_TABLE = "daily_weather"
MONTHLY_TABLE = "monthly_weather"
TABLE_SCHEMAS = {DAILY_TABLE: DAILY_SCHEMA, MONTHLY_TABLE: MONTHLY_SCHEMA}

_TABLE_KEYS = {DAILY_TABLE: "formatted_date", MONTHLY_TABLE: "month"}
_PASSED_MARKER = "passed"
_UNDATED = "undated"

Source = DataFrame | UnpackedDownloads


class UnreadableInputError(ValueError):
    """Raised when all downloads or all timestamps are unreadable, or any are and the profile treats that as fatal."""


class NothingToLoadError(RuntimeError):
    """Raised when the target has no staged summaries that passed validation."""


@dataclass(frozen=True)
class Outliers:
    """Count and export path of a run's non-fatal seasonal outliers."""

    days: int
    path: str | None


def refresh(
    source: Source,
    target: str,
    run_date: date,
    profile: CleaningProfile = STANDARD,
    store: TableStore | None = None,
    with_id: bool = False,
) -> Outliers:
    """Recompute ``daily_weather`` and ``monthly_weather`` and overwrite both if they pass validation.

    ``source`` holds readings, downloads or unpacked files. ``with_id`` adds a leading sequential ``id`` to both tables,
    starting at 1 in date or month order. Raises ``ValidationError`` on a fatal rule violation and ``UnreadableInputError``
    if no row has a parseable timestamp; in both cases the tables are left unchanged. Safe to rerun.
    """
    spark = (
        source.records if isinstance(source, UnpackedDownloads) else source
    ).sparkSession
    job = RefreshJob(spark, target, profile, store, with_id)
    job.stage(source)
    outliers = job.validate(run_date)
    job.load()
    return outliers


class RefreshJob:
    """The individual steps of ``refresh``. State is persisted in the target directory, so a scheduler can run and
    retry each step independently in a new process.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        profile: CleaningProfile = STANDARD,
        store: TableStore | None = None,
        with_id: bool = False,
    ):
        if not target:
            raise ValueError("The target folder is empty")
        self.spark = spark
        self.target = target
        self.profile = profile
        self.store = store or FolderStore(spark, target)
        self.with_id = with_id
        # Staging overwrites this directory first, so a stale validation marker never applies to newer summaries.
        self._verdict = f"{self._staged_path(DAILY_TABLE)}/_VERDICT"

    @scratch_scope()
    def stage(self, source: Source) -> None:
        """Clean and aggregate the source, and write both summaries as CSV."""
        readings = validate_source(source, f"{self.target}/quarantine", self.profile)
        daily, monthly = summarise(readings, self.profile)
        write_csv(daily, self._staged_path(DAILY_TABLE), ["formatted_date"])
        write_csv(monthly, self._staged_path(MONTHLY_TABLE), ["month"])
        if daily.isEmpty() and not readings.isEmpty():
            files.write_text(self.spark, self._verdict, _UNDATED)
        log.info("Staged both summaries in %s", self.target)

    def staged(self) -> Summaries:
        return Summaries(
            self._read_staged(DAILY_TABLE), self._read_staged(MONTHLY_TABLE)
        )

    def validate(self, run_date: date) -> Outliers:
        """Validate the staged summaries, export seasonal outliers and mark the summaries as ready to load."""
        staged = self.staged()
        # Empty summaries pass every rule, so loading them would wipe the published tables.
        if self._has_verdict(_UNDATED):
            raise UnreadableInputError("No row of the source has a readable timestamp")
        files.write_text(self.spark, self._verdict, "open")
        outlier_count = validation.enforce_rules(staged, self.profile)[
            validation.SEASONAL_RULE
        ]
        path = export_outliers(
            staged.daily, self.target, run_date, self.profile.seasonal_ranges
        )
        files.write_text(self.spark, self._verdict, _PASSED_MARKER)
        log.info(
            "The summaries passed validation, with %d seasonal outlier(s)",
            outlier_count,
        )
        return Outliers(outlier_count, path)

    def load(self) -> None:
        """Overwrite both tables. If interrupted between the two writes, retrying this step completes the run."""
        for table_name in TABLE_SCHEMAS:
            self.load_table(table_name)

    def is_validated(self) -> bool:
        return self._has_verdict(_PASSED_MARKER)

    def load_table(self, table_name: str) -> None:
        if not self.is_validated():
            raise NothingToLoadError(
                f"No validated summaries are staged in {self.target}"
            )
        df = self._read_staged(table_name)
        if self.with_id:
            df = with_row_number(df, [_TABLE_KEYS[table_name]], "id").select(
                "id", *df.columns
            )
        self.store.replace(table_name, df)
        log.info("Replaced %s", table_name)

    def _has_verdict(self, status: str) -> bool:
        return (
            files.exists(self.spark, self._verdict)
            and files.read_text(self.spark, self._verdict) == status
        )

    def _staged_path(self, table_name: str) -> str:
        return f"{self.target}/staged/{table_name}.csv"

    def _read_staged(self, table_name: str) -> DataFrame:
        return read_summary(
            self.spark, self._staged_path(table_name), TABLE_SCHEMAS[table_name]
        )


def validate_source(
    source: Source, quarantine_dir: str, profile: CleaningProfile = STANDARD
) -> DataFrame:
    """Validate the source, write unreadable input to quarantine and return the typed readings."""
    if isinstance(source, UnpackedDownloads):
        return _validate_downloads(source, quarantine_dir, profile)
    if "file_bytes" in source.columns:
        return _validate_downloads(
            unpack(source, profile.cell_rules), quarantine_dir, profile
        )
    return _validate_readings(
        cast_columns(source, profile.column_types), quarantine_dir, profile
    )


def _validate_readings(
    readings: DataFrame, quarantine_dir: str, profile: CleaningProfile
) -> DataFrame:
    require_columns(readings, REQUIRED_COLUMNS, "The source")
    if profile.timestamp_formats:
        readings = readings.withColumn(
            "ts_text", normalize_timestamp("ts_text", profile.timestamp_formats)
        )
    malformed = readings.filter(is_malformed_timestamp("ts_text"))
    if not profile.unreadable_input_fatal:
        malformed.write.parquet(
            f"{quarantine_dir}/unreadable_timestamps", mode="overwrite"
        )
    elif sample_row := malformed.first():
        raise UnreadableInputError(f"Unreadable timestamp: {sample_row.ts_text!r}")
    return readings


def _validate_downloads(
    unpacked: UnpackedDownloads, quarantine_dir: str, profile: CleaningProfile
) -> DataFrame:
    path = f"{quarantine_dir}/rejected_downloads"
    unpacked.rejected().write.parquet(path, mode="overwrite")
    if unpacked.rejected_count:
        message = f"{unpacked.rejected_count} of {unpacked.count} download(s) cannot be read; {path} says why"
        # Empty summaries pass every rule, so a run with no usable files would wipe the published tables.
        if profile.unreadable_input_fatal or unpacked.rejected_count == unpacked.count:
            raise UnreadableInputError(message)
        log.warning("%s", message)
    return unpacked.current_records().drop(
        "download_id", "file_name", "fetched_at", "member", "record_no"
    )
