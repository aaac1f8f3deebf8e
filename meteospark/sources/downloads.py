"""Parse downloaded exports, plain or zipped, into typed readings. Each download is accepted or rejected as a whole."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    map_filter,
    nullif,
    struct,
    to_json,
    when,
)

from meteospark.functions.missing import NULL_STRINGS, parse_as, present_text
from meteospark.functions.timestamps import is_malformed_timestamp, normalize_timestamp
from meteospark.operators.dedup import get_latest_by_key
from meteospark.operators.joins import join_lookup, with_group_aggregates
from meteospark.schema import MEASURES, READING_COLUMNS, column_names
from meteospark.sources.unpack import (
    BAD_RECORD,
    RECORD_SCHEMA,
    STATUSES,
    unpack_batches,
)
from meteospark.workspace import materialize, materialize_with_metrics

_DOWNLOAD_SCHEMA = (
    "download_id BIGINT, station_id BIGINT, file_name STRING, fetched_at TIMESTAMP"
)
_CELL_MAP_TYPE = "MAP<STRING, STRING>"

DOWNLOAD_COLUMNS = column_names(_DOWNLOAD_SCHEMA)
CELLS_SCHEMA = f"{_DOWNLOAD_SCHEMA}, {RECORD_SCHEMA}".replace(
    "other_cells STRING", f"other_cells {_CELL_MAP_TYPE}"
)
REJECTED_SCHEMA = f"{_DOWNLOAD_SCHEMA}, reason STRING"


@dataclass(frozen=True)
class ParsingRules:
    """Options for parsing non-standard columns and timestamp formats.

    Each header in ``column_types`` becomes a column of that SQL type, null for files without it; a bigint
    ``station_id`` defaults to the download's station. Other unknown columns are ignored, unless ``keep_other_cells``
    collects their non-missing values as JSON in ``other_cells``. ``time_formats`` lists extra timestamp formats.
    """

    column_types: Mapping[str, str] = field(default_factory=dict)
    keep_other_cells: bool = False
    time_formats: Sequence[str] = ()


@dataclass(frozen=True)
class UnpackedDownloads:
    """The materialized records of all downloads, and the validation status of each download."""

    records: DataFrame
    verdicts: DataFrame
    count: int
    rejected_count: int

    def rejected(self) -> DataFrame:
        """Return the downloads that failed validation, with their ``reason``."""
        return self.verdicts.filter("status != 'ok'").selectExpr(
            *DOWNLOAD_COLUMNS, "status AS reason"
        )

    def accepted_records(self) -> DataFrame:
        """Return the records of all valid downloads, including those superseded by a later fetch."""
        return join_lookup(
            self.records,
            self.rejected().select("download_id"),
            ["download_id"],
            "left_anti",
        )

    def current_records(self) -> DataFrame:
        """Return the records of the latest valid download for each station and file name."""
        return join_lookup(
            self.records,
            _get_current_download_ids(self.verdicts),
            ["download_id"],
            "left_semi",
        )


def unpack(
    downloads: DataFrame, rules: ParsingRules = ParsingRules()
) -> UnpackedDownloads:
    """Unpack and validate the downloads."""
    return validate_downloads(
        materialize(cast_records(extract_raw_records(downloads, rules), rules)), rules
    )


def validate_downloads(typed_df: DataFrame, rules: ParsingRules) -> UnpackedDownloads:
    """Assign each download its most severe status from the materialized output of ``cast_records``."""
    status_df, *counts = materialize_with_metrics(
        _aggregate_statuses(typed_df), F.count("*"), expr("count_if(status != 'ok')")
    )
    declared_columns = {
        header: col("declared")[header] for header in rules.column_types
    }
    if rules.column_types.get("station_id") == "bigint":
        declared_columns["station_id"] = coalesce(
            declared_columns["station_id"], "station_id"
        )
    records_df = (
        typed_df.filter("record_no IS NOT NULL")
        .withColumns(declared_columns)
        .drop("finding", "declared")
    )
    return UnpackedDownloads(records_df, status_df, *counts)


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report each download's validation status, which earlier download it duplicates and whether it is current."""
    status_df = materialize(
        _aggregate_statuses(cast_records(extract_raw_records(downloads)))
    )
    digests_df = downloads.filter("file_bytes IS NOT NULL").selectExpr(
        "download_id",
        "station_id",
        "substring(file_bytes, 1, 2) = binary('PK') AS is_zip",
        "unhex(sha2(file_bytes, 256)) AS digest",
    )
    first_download_id = F.min("download_id").alias("first_copy")
    with_first_id_df = with_group_aggregates(
        materialize(digests_df), ["station_id", "digest"], [first_download_id]
    )
    return (
        status_df.join(with_first_id_df.drop("station_id"), "download_id", "left")
        .join(
            _get_current_download_ids(status_df).withColumn("is_current", lit(True)),
            "download_id",
            "left",
        )
        .selectExpr(
            "download_id",
            "station_id",
            "status",
            "coalesce(is_zip, false) AS is_zip",
            "if(status = 'ok', records, NULL) AS records",
            "nullif(first_copy, download_id) AS same_as",
            "coalesce(is_current, false) AS is_current",
        )
    )


def extract_raw_records(
    downloads: DataFrame, rules: ParsingRules = ParsingRules()
) -> DataFrame:
    """Unpack downloads into ``CELLS_SCHEMA`` rows: raw string records plus status-only rows."""
    unpack_fn = partial(
        unpack_batches,
        keep_other_cells=rules.keep_other_cells or bool(rules.column_types),
    )
    contents_df = _repartition_downloads(
        downloads.select(*DOWNLOAD_COLUMNS, "file_bytes")
    )
    raw_df = contents_df.mapInArrow(unpack_fn, f"{_DOWNLOAD_SCHEMA}, {RECORD_SCHEMA}")
    return raw_df.withColumn("other_cells", from_json("other_cells", _CELL_MAP_TYPE))


def cast_records(raw_df: DataFrame, rules: ParsingRules = ParsingRules()) -> DataFrame:
    """Cast raw records and flag those with invalid values. Typed extra columns go into the ``declared`` struct."""
    if rules.time_formats:
        raw_df = raw_df.withColumn(
            "ts_text", normalize_timestamp("ts_text", rules.time_formats)
        )
    extra_columns = {
        f"extra_{index}": header for index, header in enumerate(rules.column_types)
    }
    dtypes = dict.fromkeys(MEASURES, "double") | {
        name: rules.column_types[header] for name, header in extra_columns.items()
    }
    untyped_cells = map_filter(
        "other_cells",
        lambda key, value: ~(
            key.isin(*extra_columns.values()) | value.isin(*NULL_STRINGS)
        ),
    )
    # A value is invalid if it is non-null as a string but null after parsing.
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in dtypes)
    is_invalid = expr(f"{non_null_count} < written_values") | is_malformed_timestamp(
        "ts_text"
    )
    typed_df = (
        raw_df.withColumns(
            {name: col("other_cells")[header] for name, header in extra_columns.items()}
        )
        .withColumns(
            {name: present_text(name) for name in (*READING_COLUMNS, *extra_columns)}
        )
        .withColumns(
            {"written_values": expr(non_null_count)}
            | {name: parse_as(name, dtype) for name, dtype in dtypes.items()}
        )
        .withColumn("finding", when(is_invalid, BAD_RECORD).otherwise(col("finding")))
        .withColumn("other_cells", nullif(to_json(untyped_cells), lit("{}")))
    )
    if extra_columns:
        typed_df = typed_df.withColumn(
            "declared",
            struct(
                *(col(name).alias(header) for name, header in extra_columns.items())
            ),
        )
    return typed_df.drop(
        "written_values",
        *extra_columns,
        *([] if rules.keep_other_cells else ["other_cells"]),
    )


def _repartition_downloads(downloads: DataFrame) -> DataFrame:
    """Repartition to at least one partition per core, since downloads expand to many times their stored size."""
    num_cores = downloads.sparkSession.sparkContext.defaultParallelism
    return (
        downloads.repartition(num_cores, "download_id")
        if downloads.rdd.getNumPartitions() < num_cores
        else downloads
    )


def _aggregate_statuses(df: DataFrame) -> DataFrame:
    status_literals = ", ".join(f"'{status}'" for status in STATUSES)
    return df.groupBy(*DOWNLOAD_COLUMNS).agg(
        expr(f"array({status_literals})[min(finding)] AS status"),
        F.count("record_no").alias("records"),
    )


def _get_current_download_ids(status_df: DataFrame) -> DataFrame:
    valid_df = status_df.filter("status = 'ok'")
    latest_df = get_latest_by_key(
        valid_df,
        ["station_id", "file_name"],
        ["fetched_at", "download_id"],
        ["download_id"],
    )
    return latest_df.select("download_id")
