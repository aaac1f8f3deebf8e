"""Report whether refreshes succeeded and what the target contains afterwards."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meteospark.plans.profiles import STANDARD, CleaningProfile
from meteospark.plans.refresh import (
    TABLE_SCHEMAS,
    Source,
    UnreadableInputError,
    refresh,
)
from meteospark.plans.validation import ValidationError
from meteospark.sinks.stores import FolderStore
from meteospark.workspace import materialize, create_temp_folder

log = logging.getLogger(__name__)


def try_refresh(
    source: Source,
    target: str,
    run_date: date,
    profile: CleaningProfile = STANDARD,
    **options,
) -> int | None:
    """Run ``refresh`` and return the number of the failed validation rule, if any. Unreadable input is only logged."""
    try:
        refresh(source, target, run_date, profile, **options)
    except UnreadableInputError as exc:
        log.warning("%s", exc)
    except ValidationError as exc:
        return exc.rule_no
    return None


def read_published_rows(
    spark: SparkSession, target: str, with_id: bool = False
) -> DataFrame:
    """Read the daily and monthly tables in a target folder, labelling rows with ``table_name`` and ``period``."""
    store = FolderStore(spark, target)
    schema_prefix = "id BIGINT, " if with_id else ""
    tables = (
        store.read_or_empty(name, schema_prefix + schema)
        for name, schema in TABLE_SCHEMAS.items()
    )
    published_df = union_by_period(*tables, *TABLE_SCHEMAS)
    return (
        published_df.selectExpr("table_name", "id", "* EXCEPT (table_name, id)")
        if with_id
        else published_df
    )


def union_by_period(
    daily: DataFrame, monthly: DataFrame, daily_name: str, monthly_name: str
) -> DataFrame:
    """Union a daily and a monthly table, with the date or the two-digit month as ``period``."""
    labelled_daily = daily.selectExpr(
        f"'{daily_name}' AS table_name", "string(formatted_date) AS period", "*"
    )
    labelled_monthly = monthly.selectExpr(
        f"'{monthly_name}' AS table_name", "lpad(string(month), 2, '0') AS period", "*"
    )
    return labelled_daily.unionByName(labelled_monthly, allowMissingColumns=True).drop(
        "formatted_date", "month"
    )


def run_successive_refreshes(
    spark: SparkSession, sources: Sequence[DataFrame], run_date: date
) -> DataFrame:
    """Refresh one target from each source in turn, returning one row of status and table metrics per run."""
    target = create_temp_folder(spark, "refresh")
    run_summaries = []
    for run_no, source in enumerate(sources, 1):
        failed_rule = try_refresh(source, target, run_date)
        daily_filter, monthly_filter = (
            f"FILTER (WHERE table_name = '{name}')" for name in TABLE_SCHEMAS
        )
        run_summary = read_published_rows(spark, target).selectExpr(
            f"{run_no} AS run_no",
            f"int({failed_rule or 'NULL'}) AS failed_rule",
            f"{failed_rule is None} AS loaded",
            f"count(*) {daily_filter} AS daily_rows",
            f"count(*) {monthly_filter} AS monthly_rows",
            f"max(avg_humidity) {daily_filter} AS max_daily_humidity",
            f"max(avg_humidity) {monthly_filter} AS max_monthly_humidity",
        )
        # Materialize the metrics now, since the next run may overwrite the tables.
        run_summaries.append(materialize(run_summary))
    return reduce(DataFrame.union, run_summaries)
