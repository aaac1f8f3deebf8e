"""Command-line interface. Run ``python -m meteospark`` or pass this module to ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meteospark.catalog import STREAMING_JOBS, all_queries
from meteospark.history.archive import Archive
from meteospark.history.corrections import History
from meteospark.plans.profiles import STANDARD, STRICT, CleaningProfile
from meteospark.plans.refresh import (
    NothingToLoadError,
    RefreshJob,
    Source,
    UnreadableInputError,
    refresh,
)
from meteospark.plans.station_refresh import StationRefreshJob
from meteospark.plans.validation import ValidationError
from meteospark.schema import MissingColumnError
from meteospark.session import build_session
from meteospark.sinks.mutable_table import read_current
from meteospark.sinks.partitioned import STATION_BUCKETS
from meteospark.sinks.sqlite import SqliteStore
from meteospark.sinks.stores import CatalogStore, FolderStore, JdbcStore, TableStore
from meteospark.sources.csv_files import read_exports
from meteospark.sources.export_files import unpack_files
from meteospark.workspace import materialize

log = logging.getLogger("meteospark")

_EXPECTED_ERRORS = (
    MissingColumnError,
    NothingToLoadError,
    UnreadableInputError,
    ValidationError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if the input is missing or rejected, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except _EXPECTED_ERRORS as expected_error:
        log.error("%s", expected_error)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s", error.getMessage())
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meteospark", description="Weather readings to validated summaries."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_cmd = add_command("refresh", _run_refresh)
    stage_cmd = add_command("stage", _run_stage)
    validate_cmd = add_command("validate", _run_validate)
    load_cmd = add_command("load", _run_load)
    for command in (refresh_cmd, stage_cmd):
        _add_source_args(command)
    for command in (refresh_cmd, stage_cmd, validate_cmd, load_cmd):
        command.add_argument(
            "target",
            help="the folder for staged summaries, quarantine, outliers and tables",
        )
    for command in (refresh_cmd, stage_cmd, validate_cmd):
        _add_rule_args(command)
    _add_destination_args(load_cmd)
    _add_destination_args(refresh_cmd).add_argument(
        "--per-station", action="store_true", help="treat each station by itself"
    )
    refresh_cmd.add_argument(
        "--buckets",
        type=int,
        default=STATION_BUCKETS,
        help="partitions of the station tables",
    )
    for command in (refresh_cmd, load_cmd):
        command.add_argument(
            "--with-id",
            action="store_true",
            help="give both network tables a leading running id",
        )

    archive_cmd = add_command("archive", _run_archive)
    archive_cmd.add_argument("target", help="the folder of the archive")
    archive_cmd.add_argument(
        "--observations", help="a Parquet table of landed readings to add"
    )
    archive_cmd.add_argument("--feed", help="a Parquet table of live messages to add")

    merge_cmd = add_command("merge", _run_merge)
    merge_cmd.add_argument("corrections", help="a Parquet table of corrections")
    merge_cmd.add_argument("target", help="the folder of the stored history")
    merge_cmd.add_argument(
        "--observations", help="first replace the history with this Parquet table"
    )

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=STREAMING_JOBS)
    stream_cmd.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_cmd.add_argument(
        "target", help="the folder for the job's tables and checkpoint"
    )
    stream_cmd.add_argument(
        "--data-dir",
        default=".",
        help="the static tables for 'alerts' and 'corrected-daily'",
    )
    stream_cmd.add_argument(
        "--every", help="keep running with a batch at this interval, such as '1 minute'"
    )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query_cmd.add_argument("data_dir")
    table_cmd = add_command("table", _run_table)
    table_cmd.add_argument("path", help="the folder of a table in a job's target")
    for command in (query_cmd, table_cmd):
        command.add_argument(
            "--output",
            help="a new folder for the rows as plain Parquet; without it, some are shown",
        )

    add_command("list", _list_queries)
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="a file, folder or glob")
    parser.add_argument(
        "--format",
        choices=("files", "csv", "csv-lines", "parquet"),
        default="files",
        help="files: any mix of plain and zipped exports (default); csv: plain exports with one header, in one pass;"
        " csv-lines: the same without line breaks inside fields, so that many tasks can share a file;"
        " parquet: a table of readings or downloads",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="also read timestamps like this: 'iso', or a pattern such as 'dd.MM.yyyy HH:mm'; may be repeated",
    )
    parser.add_argument(
        "--column-type",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "TYPE"),
        help="compare an extra column by value, as an SQL type such as double; may be repeated",
    )
    parser.add_argument(
        "--fail-on-unreadable", action="store_true", help="fail instead of quarantining"
    )


def _add_rule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="names the outlier file",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fill with overall means and refuse seasonal outliers",
    )
    parser.add_argument(
        "--seasonal-range",
        nargs=3,
        type=float,
        action="append",
        default=[],
        metavar=("MONTH", "LOW", "HIGH"),
        help="other limits in °C for a month's daily means; may be repeated",
    )


def _add_destination_args(parser: argparse.ArgumentParser):
    destination = parser.add_mutually_exclusive_group()
    destination.add_argument(
        "--database", help="publish to this existing catalog database instead"
    )
    destination.add_argument(
        "--jdbc-url", help="publish to this relational database instead"
    )
    destination.add_argument(
        "--sqlite",
        help="publish to this SQLite file instead, on the machine that runs the job",
    )
    return destination


def _read_source(
    spark: SparkSession, options: argparse.Namespace, profile: CleaningProfile
) -> Source:
    """Read the source. A refresh scans it several times, so CSV input is materialized to avoid reparsing."""
    if options.format == "parquet":
        return spark.read.parquet(options.source)
    if options.format == "files":
        return unpack_files(spark, options.source, profile.cell_rules)
    return materialize(
        read_exports(spark, options.source, quoted_line_breaks=options.format == "csv")
    )


def _build_rules_profile(options: argparse.Namespace) -> CleaningProfile:
    profile = STRICT if options.strict else STANDARD
    range_overrides = {
        int(month): (low, high) for month, low, high in options.seasonal_range
    }
    return replace(
        profile, seasonal_ranges={**profile.seasonal_ranges, **range_overrides}
    )


def _build_profile(options: argparse.Namespace) -> CleaningProfile:
    return replace(
        _build_rules_profile(options),
        timestamp_formats=tuple(options.time_format),
        unreadable_input_fatal=options.fail_on_unreadable,
        compare_unknown_columns=options.format == "files",
        column_types=dict(options.column_type),
    )


@contextmanager
def _store(spark: SparkSession, options: argparse.Namespace) -> Iterator[TableStore]:
    if options.sqlite:
        with closing(SqliteStore(spark, options.sqlite)) as store:
            yield store
    elif options.jdbc_url:
        yield JdbcStore(spark, options.jdbc_url)
    elif options.database:
        yield CatalogStore(spark, options.database)
    else:
        yield FolderStore(spark, options.target)


def _run_refresh(options: argparse.Namespace) -> None:
    """Recompute, validate and publish the daily and monthly tables."""
    spark = build_session()
    profile = _build_profile(options)
    if options.per_station:
        job = StationRefreshJob(spark, options.target, profile, options.buckets)
        job.run(_read_source(spark, options, job.profile), options.run_date)
        return
    source = _read_source(spark, options, profile)
    with _store(spark, options) as store:
        refresh(
            source, options.target, options.run_date, profile, store, options.with_id
        )


def _run_stage(options: argparse.Namespace) -> None:
    """Step 1 of a refresh: clean the source and stage both summaries."""
    spark = build_session()
    profile = _build_profile(options)
    RefreshJob(spark, options.target, profile).stage(
        _read_source(spark, options, profile)
    )


def _run_validate(options: argparse.Namespace) -> None:
    """Step 2 of a refresh: validate the staged summaries and report seasonal outliers."""
    RefreshJob(build_session(), options.target, _build_rules_profile(options)).validate(
        options.run_date
    )


def _run_load(options: argparse.Namespace) -> None:
    """Step 3 of a refresh: publish the validated summaries. This also completes an interrupted run."""
    spark = build_session()
    with _store(spark, options) as store:
        RefreshJob(spark, options.target, store=store, with_id=options.with_id).load()


def _run_archive(options: argparse.Namespace) -> None:
    """Add readings that are not already in the archive."""
    spark = build_session()
    archive = Archive(spark, options.target)
    if options.observations:
        archive.add_observations(spark.read.parquet(options.observations))
    if options.feed:
        archive.add_feed(spark.read.parquet(options.feed))


def _run_merge(options: argparse.Namespace) -> None:
    """Merge corrections into the stored history."""
    spark = build_session()
    corrections = spark.read.parquet(options.corrections)
    history = History(spark, options.target)
    if options.observations:
        history.load(spark.read.parquet(options.observations))
    history.merge(corrections)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrived since its last run."""
    job = STREAMING_JOBS[options.job].open(
        build_session(), options.target, options.data_dir
    )
    if options.every:
        job.start(
            job.read_inbox(options.inbox), processingTime=options.every
        ).awaitTermination()
    else:
        job.catch_up(options.inbox)


def _run_query(options: argparse.Namespace) -> None:
    """Run a query over a folder of input tables."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _run_table(options: argparse.Namespace) -> None:
    """Show or export the current rows of a table maintained by a job."""
    _write_or_show(read_current(build_session(), options.path), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_queries(options: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


if __name__ == "__main__":
    sys.exit(main())
