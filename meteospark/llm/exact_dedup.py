"""Sort-based exact text deduplication, implemented with native Spark expressions only.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes equal texts adjacent
within a range, and each is compared in full with the previous one, so hash collisions cannot cause false matches.

Each range bound is a fixed-width key: the text's prefix bytes, its digest, then a hash of the id. To limit skew,
the digest spreads out texts with a common prefix, and the id hash splits large duplicate groups across ranges.
Runs of duplicates at a range bound, at most two per range, are merged afterwards, again by comparing full texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lag,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    substring,
    when,
    xxhash64,
)

from meteospark.llm.expressions import constant_array, bisect_right, text_or_empty
from meteospark.llm.joins import apply_dedup_decisions, row_key, shuffle_partitions
from meteospark.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_PREFIX_BYTES = 32
_SAMPLES_PER_RANGE = 40
_MAX_SAMPLES = 1_000_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignore_pattern: str = WHITESPACE_PATTERN,
    prefer_longest: bool = True,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each input row.

    Texts are duplicates if they are identical after removing all matches of ``ignore_pattern``; null is treated
    as empty. Each group keeps the longest original text, breaking ties by smallest id. If ``prefer_longest`` is
    false, only the id is used. Null ids sort last. Exactly one row per group is marked ``kept``, even among
    identical rows. The digest is computed on the normalised text. Other columns are ignored, and empty input
    returns no rows.
    """
    text = text_or_empty(text_column)
    rows = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        (-length(text) if prefer_longest else lit(0)).alias("rank"),
        regexp_replace(text, ignore_pattern, "").alias("content"),
    ).withColumn("text_sha256", sha2("content", 256))
    runs = materialize(_assign_duplicate_runs(rows, _sample_range_bounds(rows)))
    return runs.join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).select(
        col("row_key.id").alias(id_column),
        coalesce("group_head", "head")["id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("is_head") & coalesce("leads_group", lit(True))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return apply_dedup_decisions(
        docs,
        find_exact_duplicates(docs, id_column, text_column),
        id_column,
        text_column,
    )


def _text_sort_key() -> Column:
    prefix = substring(col("content").cast("binary"), 1, _PREFIX_BYTES)
    return concat(
        rpad(F.hex(prefix), 2 * _PREFIX_BYTES, "0"), substring("text_sha256", 1, 24)
    )


def _row_sort_key() -> Column:
    return concat(_text_sort_key(), lpad(F.hex(xxhash64("row_key.id")), 16, "0"))


def _sample_range_bounds(rows: DataFrame) -> list[str]:
    """Sample bounds for one range per shuffle partition. They affect partition balance only, never results."""
    num_ranges = shuffle_partitions(rows)
    sample_modulus = 1 + rows.count() // min(
        num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES
    )
    sample = (
        rows.filter(pmod(F.hash("row_key"), lit(sample_modulus)) == 0)
        .select(_row_sort_key())
        .distinct()
    )
    sort_keys = sorted(key for (key,) in sample.collect())
    return sorted(
        {
            sort_keys[len(sort_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sort_keys
        }
    )


def _assign_duplicate_runs(rows: DataFrame, range_bounds: list[str]) -> DataFrame:
    """Assign each row to a run of adjacent equal texts. Retain text only on the first row of each boundary run."""
    rows_with_range = rows.withColumn(
        "range", bisect_right(_row_sort_key(), range_bounds, "string")
    )
    sort_window = Window.partitionBy("range").orderBy("content", "preference")
    bounds_array = constant_array(range_bounds, "string")
    at_bound = [
        get(bounds_array, col("range") + offset).startswith(_text_sort_key())
        for offset in (-1, 0)
    ]
    run_window = Window.partitionBy("range", "run")
    return (
        rows_with_range.repartitionById(len(range_bounds) + 1, "range")
        .withColumn(
            "preference",
            expr(
                "struct(rank, row_key.id IS NULL AS unnamed, row_key.id, row_key.text_hash)"
            ),
        )
        .withColumns(
            {
                "is_head": ~lag("content").over(sort_window).eqNullSafe(col("content")),
                "position": row_number().over(sort_window),
            }
        )
        .withColumn(
            "content",
            when(col("is_head") & (at_bound[0] | at_bound[1]), col("content")),
        )
        .withColumn(
            "run",
            count_if("is_head").over(Window.partitionBy("range").orderBy("position")),
        )
        .withColumns(
            {
                "head": F.min("preference").over(run_window),
                "run_size": count("*").over(run_window),
            }
        )
        .drop("rank", "preference", "position")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Resolve the full duplicate group for each run that may continue in another range."""
    content_window = Window.partitionBy("content")
    return runs.filter("content IS NOT NULL").select(
        "range",
        "run",
        F.min("head").over(content_window).alias("group_head"),
        F.sum("run_size").over(content_window).alias("group_size"),
        (row_number().over(content_window.orderBy("head")) == 1).alias("leads_group"),
    )
