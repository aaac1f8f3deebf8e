"""Incrementally consolidate and validate readings from all sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from meteospark.history.incremental import get_affected_station_months
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.hot_keys import (
    count_rows_by_key,
    split_hot_keys,
    estimate_task_count,
)
from meteospark.operators.joins import join_lookup
from meteospark.operators.readings import parse_readings, undated
from meteospark.plans.summaries import station_days
from meteospark.quality.quarantine import violated_rules_expr
from meteospark.schema import (
    MEASURES,
    READING_COLUMNS,
    READING_KEY,
    READING_SCHEMA,
    STATION_KEY,
    STATION_DAY_KEY,
    double_columns_ddl,
)
from meteospark.sinks.mutable_table import MutableTable
from meteospark.sinks.partitioned import BY_MONTH_OF_YEAR, AppendOnlyTable, by_utc_month
from meteospark.sources.downloads import REJECTED_SCHEMA, unpack
from meteospark.workspace import scratch_scope

# Sources in ascending priority, each with its sort expressions: time, id, archive member and record number.
_SOURCE_ORDER = {
    "feed": ("NULL", "message_id", "''", "0"),
    "downloads": ("fetched_at", "download_id", "member", "record_no"),
    "history": ("NULL", "row_seq", "''", "0"),
    "corrections": ("issued_at", "correction_id", "''", "0"),
}
_PROVENANCE_TYPES = {
    "source_time": "TIMESTAMP",
    "source_id": "BIGINT",
    "member": "STRING",
    "record_no": "BIGINT",
}
_RANK_COLUMNS = ("trust", *_PROVENANCE_TYPES)
_ROW_SCHEMA = (
    f"source STRING, trust INT, {', '.join(map(' '.join, _PROVENANCE_TYPES.items()))}, "
    f"withdrawn BOOLEAN, station_id BIGINT, {READING_SCHEMA}, reasons STRING"
)
_COUNT_CONDITIONS = {
    f"from_{name}": f"source = '{name}' AND reasons = ''"
    for name in reversed(_SOURCE_ORDER)
}
_COUNT_CONDITIONS["rejected"] = "reasons != ''"
_DAY_SCHEMA = (
    f"station_id BIGINT, formatted_date DATE, {', '.join(f'{name} BIGINT' for name in _COUNT_CONDITIONS)}, "
    f"{double_columns_ddl(MEASURES, 'avg_')}, wind_strength STRING"
)


class StationRecord:
    """The highest-ranked row for each station and instant, and the daily summaries derived from those rows.

    The top row is stored with its source and rank even if it is withdrawn or rejected, so a lower-ranked row
    cannot replace it later. The result is therefore independent of how the sources are batched, and every run
    is idempotent and safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_ROW_SCHEMA}, instant TIMESTAMP, formatted_date DATE"
        by_month = by_utc_month("instant")
        self._winners = MutableTable(spark, f"{folder}/readings", schema, by_month)
        self.daily = MutableTable(
            spark, f"{folder}/station_days", _DAY_SCHEMA, BY_MONTH_OF_YEAR
        )
        self.rejected = MutableTable(
            spark, f"{folder}/quarantine/rejected_readings", schema, by_month
        )
        self.undated = AppendOnlyTable(
            spark, f"{folder}/quarantine/undated", _ROW_SCHEMA
        )
        self.rejected_downloads = AppendOnlyTable(
            spark, f"{folder}/quarantine/rejected_downloads", REJECTED_SCHEMA
        )

    def accepted(self) -> DataFrame:
        """Return the valid, non-withdrawn readings with their ``source``."""
        return (
            self._winners.read()
            .filter("NOT withdrawn AND reasons = ''")
            .drop("trust", "withdrawn", "reasons")
        )

    @scratch_scope()
    def add(
        self,
        observations: DataFrame | None = None,
        downloads: DataFrame | None = None,
        feed: DataFrame | None = None,
        corrections: DataFrame | None = None,
    ) -> None:
        """Ingest new rows from any of the sources, rewriting only the affected month partitions."""
        records = None if downloads is None else self._usable_records(downloads)
        inputs = {
            "history": observations,
            "downloads": records,
            "feed": feed,
            "corrections": corrections,
        }
        source_dfs = [
            _with_provenance(df, source)
            for source, df in inputs.items()
            if df is not None
        ]
        if not source_dfs:
            return
        raw_df = reduce(DataFrame.union, source_dfs).withColumn(
            "reasons", violated_rules_expr()
        )
        self.undated.insert_absent(
            undated(raw_df), ["source", "source_id", "member", "record_no"]
        )
        incoming = parse_readings(raw_df, "instant", "formatted_date")
        self._keep_winners(raw_df, incoming)
        self._summarise(incoming)

    def _usable_records(self, downloads: DataFrame) -> DataFrame:
        unpacked = unpack(downloads)
        self.rejected_downloads.insert_absent(unpacked.rejected(), ["download_id"])
        return unpacked.accepted_records()

    def _keep_winners(self, raw_df: DataFrame, incoming: DataFrame) -> None:
        """Upsert ``incoming`` (the rows of ``raw_df`` with valid timestamps), keeping the highest-ranked row per key.

        A single range shuffle on month, station and time co-locates duplicates and limits the number of month
        partitions each task writes. Only hot-key stations can have enough duplicates of one instant to overload
        a task, so their rows are deduplicated first.
        """
        value_columns = [name for name in incoming.columns if name not in READING_KEY]
        skew_split = split_hot_keys(
            incoming, STATION_KEY, count_rows_by_key(raw_df, STATION_KEY)
        )
        candidates = skew_split.map(
            lambda df: df,
            lambda df: get_latest_by_key(df, READING_KEY, _RANK_COLUMNS, value_columns),
        ).union()
        partitioning = self._winners.partitioning
        key = (partitioning.name, *READING_KEY)

        def merge_candidates(existing: DataFrame) -> DataFrame:
            return (
                existing.unionByName(candidates)
                .withColumn(partitioning.name, partitioning.derive())
                .repartitionByRange(
                    estimate_task_count(
                        existing.sparkSession, existing.count() + raw_df.count()
                    ),
                    *key,
                )
                .withColumn(
                    "place",
                    row_number().over(
                        Window.partitionBy(*key).orderBy(*map(desc, _RANK_COLUMNS))
                    ),
                )
                .filter("place = 1")
            )

        months = self._winners.partitions_of(incoming)
        self._winners.update(months, merge_candidates, is_clustered=True)
        self.rejected.overwrite(
            self._winners.read(months).filter("NOT withdrawn AND reasons != ''"), months
        )

    def _summarise(self, incoming: DataFrame) -> None:
        """Recompute daily summaries for each station and month of year whose imputation means may have changed."""
        affected = get_affected_station_months(incoming)
        # A local month can overlap the previous and next UTC months.
        scan_months = {
            (month + offset) % 12
            for month in self.daily.partitions_of(affected.table)
            for offset in (-1, 0, 1)
        }
        existing = self._winners.read(
            [
                month
                for month in self._winners.partitions()
                if month % 100 % 12 in scan_months
            ]
        )
        # A month bitmask keeps the lookup to one row per station, so even large networks avoid shuffling readings here.
        month_masks = affected.table.groupBy(*STATION_KEY).agg(
            F.expr("bit_or(shiftleft(1, month)) AS months")
        )
        active_readings = join_lookup(
            existing.filter("NOT withdrawn"), month_masks, STATION_KEY, "inner"
        )
        readings = active_readings.filter("bit_get(months, month(formatted_date)) = 1")
        counts = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
        means = station_days(
            readings.filter("reasons = ''").select("station_id", *READING_COLUMNS)
        )
        daily_summaries = (
            readings.groupBy(*STATION_DAY_KEY)
            .agg(*counts)
            .join(means, list(STATION_DAY_KEY), "left")
        )
        # There are only twelve month-of-year partitions, so tasks can write their rows without repartitioning.
        self.daily.replace(affected.table, daily_summaries, is_clustered=True)


def _with_provenance(df: DataFrame, source: str) -> DataFrame:
    provenance_fields = zip(_SOURCE_ORDER[source], _PROVENANCE_TYPES.items())
    return df.selectExpr(
        f"'{source}' AS source",
        f"{list(_SOURCE_ORDER).index(source)} AS trust",
        *(
            f"CAST({expr} AS {data_type}) AS {name}"
            for expr, (name, data_type) in provenance_fields
        ),
        "withdrawn" if source == "corrections" else "false AS withdrawn",
        "station_id",
        *READING_COLUMNS,
    )
