"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from meteospark.llm.expressions import text_or_empty
from meteospark.llm.sharing import create_local_table
from meteospark.schema import quoted


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 10_000
    text_bytes: int = 48 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame | None,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return a class-balanced sample of untruncated texts as ``draw`` (0, 1, ...), ``label`` and ``text``.

    Labels are joined by id, or read from ``docs`` if ``labels`` is None. Each label gets a roughly equal share of
    the first n draws until its documents are exhausted. The sample depends only on row contents, not on row order
    or partitioning. Null ids and null labels are excluded, and duplicate rows count once. Only the sampled
    texts are shuffled.
    """
    doc_id = col(quoted(id_column)).alias("id")
    label = col(quoted(label_column)).alias("label")
    text = text_or_empty(text_column)
    doc_key = xxhash64(doc_id, text).alias("key")
    text_size = octet_length(text).alias("size")
    if labels is None:
        labels = candidates = docs.select(doc_id, label, doc_key, text_size).dropna(
            subset=["id", "label"]
        )
    else:
        labels = labels.select(doc_id, label).dropna()
        candidates = docs.select(doc_id, doc_key, text_size).join(
            labels.distinct(), "id"
        )
    label_counts = labels.groupBy("label").count().collect()
    frequency = (
        create_map(*map(lit, chain(*label_counts)))[col("label")]
        if label_counts
        else lit(1)
    )
    sort_key = shiftrightunsigned("key", 1).cast("double") * frequency
    top_df = (
        candidates.select("key", "label", "size")
        .distinct()
        .orderBy(sort_key, "key", "label")
        .limit(limits.rows)
    )

    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for key, label_value, text_bytes in top_df.collect():
        if text_bytes <= remaining_bytes:
            sampled_rows.append((key, len(sampled_rows), label_value))
            remaining_bytes -= text_bytes
    schema = (
        f"key BIGINT, draw INT, label {labels.schema['label'].dataType.simpleString()}"
    )
    sampled_keys = create_local_table(docs.sparkSession, sampled_rows, schema)
    texts = docs.select(doc_key, text.alias("text"))
    return (
        texts.join(broadcast(sampled_keys), "key")
        .select("draw", "label", "text")
        .distinct()
    )
