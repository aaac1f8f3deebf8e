"""Skew-resistant joins for applying deduplication decisions to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, xxhash64

from meteospark.operators.hot_keys import GROUP_SIZE_COLUMN
from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.schema import quoted


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_column: str
) -> DataFrame:
    """Left join to a lookup table with at most one row per key, using salting to handle key skew in ``df``.

    The salt is a hash of ``salt_column``, and each lookup row is replicated only for the salts that occur with its
    key. Neither side is broadcast. ``df`` is read twice.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_column), lit(shuffle_partitions(df)))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key from the id and text hash that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col(quoted(id_column)).alias("id"),
        xxhash64(quoted(text_column)).alias("text_hash"),
    )


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` marked ``kept``.

    ``decisions`` must cover every row. Only dropped or duplicated keys are looked up, so the corpus is not shuffled
    as long as those keys fit in a broadcast. Duplicate rows are deduplicated map-side before they are shuffled.
    """
    join_keys = ["id_hash", "text_hash"]

    def flatten(key: Column) -> list[Column]:
        return [
            xxhash64(key["id"]).alias("id_hash"),
            key["text_hash"].alias("text_hash"),
        ]

    by_key = decisions.groupBy(flatten(col("row_key"))).agg(
        count("*").alias(GROUP_SIZE_COLUMN), F.max("kept").alias("kept")
    )
    duplicate_lookup = LookupTable(
        by_key.filter(f"NOT kept OR {GROUP_SIZE_COLUMN} > 1"),
        join_keys,
        count_if("kept"),
    )
    keyed = docs.select(
        *flatten(row_key(id_column, text_column)), struct("*").alias("document")
    )
    deduplicated = duplicate_lookup.join(keyed, "left_anti")
    (num_duplicate_keys,) = duplicate_lookup.metrics
    if num_duplicate_keys:
        duplicates = join_lookup(
            keyed, duplicate_lookup.table.filter("kept"), join_keys, "left_semi"
        )
        deduplicated = deduplicated.union(duplicates.dropDuplicates(join_keys))
    return deduplicated.select("document.*")
