"""Merge corrections into stored readings and build their version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lead, lit, row_number

from meteospark.operators.joins import LookupTable
from meteospark.operators.ordered import assign_range_blocks, with_running_aggregates
from meteospark.operators.readings import parse_readings, get_latest_readings, undated
from meteospark.schema import (
    CONTENT_COLUMNS,
    CONTENT_SCHEMA,
    INPUT_SCHEMAS,
    READING_KEY,
    column_names,
)
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.partitioned import AppendOnlyTable, by_utc_month
from meteospark.workspace import scratch_scope

ISSUE_ORDER = ("issued_at", "correction_id")

_STORED_COLUMNS = ("local_time", *CONTENT_COLUMNS)
_STORED_READING_SCHEMA = (
    f"station_id BIGINT, instant TIMESTAMP, local_time TIMESTAMP_NTZ, {CONTENT_SCHEMA}"
)
_CORRECTION_STATE_SCHEMA = (
    "was_observed BOOLEAN, issued_at TIMESTAMP, correction_id BIGINT, withdrawn BOOLEAN"
)


def latest_corrections(corrections: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest correction for each station and instant, with its ``withdrawn`` flag."""
    return get_latest_readings(corrections, ["withdrawn", *columns], ISSUE_ORDER)


class History:
    """A table of the current reading for each station and instant.

    Corrected readings store their latest correction and withdrawn readings remain as tombstones, so a
    late-arriving older correction has no effect. The table is partitioned by UTC month, which depends only on
    the reading's key and not on its UTC offset.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._stored = MutableTable(
            spark,
            f"{folder}/readings",
            f"{_STORED_READING_SCHEMA}, {_CORRECTION_STATE_SCHEMA}",
            by_utc_month("instant"),
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine/undated", INPUT_SCHEMAS["corrections"]
        )

    def read(self) -> DataFrame:
        """Return the active readings with their ``origin``: 'original', 'updated' or 'inserted'."""
        origin = "CASE WHEN correction_id IS NULL THEN 'original' WHEN was_observed THEN 'updated' ELSE 'inserted' END"
        active_readings = self._stored.read().filter("withdrawn IS NOT TRUE")
        return active_readings.selectExpr(
            *READING_KEY, *_STORED_COLUMNS, f"{origin} AS origin"
        )

    def load(self, observations: DataFrame) -> None:
        """Overwrite the table with these observations, discarding any merged corrections."""
        initial_state = dict.fromkeys(
            column_names(_CORRECTION_STATE_SCHEMA), lit(None)
        ) | {"was_observed": lit(True)}
        self._stored.overwrite(
            get_latest_readings(observations, _STORED_COLUMNS).withColumns(
                initial_state
            )
        )

    @scratch_scope()
    def merge(self, corrections: DataFrame) -> None:
        """Upsert and soft-delete readings, rewriting only the affected month partitions.

        The merge is idempotent, and its result does not depend on how corrections are batched or ordered.
        """
        self.quarantine.insert_absent(undated(corrections), ["correction_id"])
        latest = LookupTable(
            latest_corrections(corrections, [*_STORED_COLUMNS, *ISSUE_ORDER]),
            READING_KEY,
        )

        def apply_corrections(existing: DataFrame) -> DataFrame:
            if not latest.is_small:
                return _merge_latest_corrections(existing, latest.table)
            # With few corrections, unaffected readings are copied to the new files without a shuffle.
            merged = _merge_latest_corrections(
                latest.join(existing, "left_semi"), latest.table
            )
            return latest.join(existing, "left_anti").unionByName(merged)

        self._stored.update(
            self._stored.partitions_of(latest.table),
            apply_corrections,
            is_clustered=True,
        )


def _merge_latest_corrections(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Keep the most recently issued row per key. Each input must have at most one row per key.

    A single range shuffle on time co-locates matching rows, splits skewed months evenly, and limits the number
    of month partitions each task writes.
    """
    key = ("instant", "station_id")
    latest_first_window = Window.partitionBy(*key).orderBy(*map(desc, ISSUE_ORDER))
    was_observed = coalesce(
        "was_observed", lead("was_observed").over(latest_first_window), lit(False)
    )
    return (
        existing.unionByName(corrections, allowMissingColumns=True)
        .repartitionByRange(*key)
        .withColumns(
            {
                "place": row_number().over(latest_first_window),
                "was_observed": was_observed,
            }
        )
        .filter("place = 1")
        .drop("place")
    )


def reading_versions(observations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return all versions of each corrected reading with validity intervals (SCD Type 2); 0 is the original."""
    parsed_corrections = (
        parse_readings(corrections, "instant")
        .selectExpr(
            *READING_KEY,
            "correction_id",
            "issued_at AS valid_from",
            "withdrawn",
            "if(withdrawn, NULL, temperature_c) AS temperature_c",
        )
        .distinct()
    )
    order_by = ["valid_from", "correction_id"]
    blocks = assign_range_blocks(parsed_corrections, [*READING_KEY, *order_by])
    corrected_versions = with_running_aggregates(
        blocks,
        READING_KEY,
        order_by,
        before={"earlier": ("sum", "1")},
        after={"valid_to": ("min", "valid_from")},
    ).withColumn("version", expr("int(coalesce(earlier, 0) + 1)"))
    first_correction_times = blocks.groupBy(*READING_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    original_versions = (
        get_latest_readings(observations, ["temperature_c"])
        .join(first_correction_times, list(READING_KEY))
        .withColumns({"version": lit(0), "withdrawn": lit(False)})
    )
    return corrected_versions.unionByName(
        original_versions, allowMissingColumns=True
    ).select(
        *READING_KEY,
        "version",
        "correction_id",
        "valid_from",
        "valid_to",
        "withdrawn",
        "temperature_c",
    )
