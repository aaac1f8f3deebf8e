"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

SYLLABLES = {
    "en": "th er on an re ed in es st ing",
    "de": "sch ung ein ver keit ch ü ö tz ge",
    "ru": "ов на пр ст ен ко ть ль ж ы",
}

# Null, empty, whitespace-only, non-alphabetic, multibyte and control-character inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !!",
    "İstanbul 雪 😀 é",
    "a\x00b\x1c\x85c d",
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "rank",
    "score",
    "shard",
    "row",
    "row_key",
    "document",
    "document_key",
    "kept",
    "licenses",
    "a.b",
]


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int) -> str:
    words = prose(seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 60)][
        seed % 3
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to catch name collisions."""
    docs_df = table(spark, f"doc_id BIGINT, text STRING{extra_schema}", rows).coalesce(
        3
    )
    return docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
