"""Queries that run each operator with its production settings on the text tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text). Large outputs are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meteospark.llm.chat import ChatTemplate, format_conversations
from meteospark.llm.decontamination import as_completion_items, document_key, find_leaks
from meteospark.llm.exact_dedup import find_exact_duplicates
from meteospark.llm.expressions import text_or_empty
from meteospark.llm.language import fit_language_model, with_language
from meteospark.llm.licenses import with_licenses
from meteospark.llm.packing import SequenceLimits, pack_examples
from meteospark.llm.pii import find_pii
from meteospark.llm.pii_rules import PII_KINDS
from meteospark.llm.quality import QualityModel, fit_quality_model, with_quality_score
from meteospark.llm.sharding import HashRing, assign_shards, write_shards
from meteospark.llm.simhash import SimHashConfig, find_near_duplicates
from meteospark.operators.joins import join_lookup
from meteospark.workspace import create_temp_folder

MIN_QUALITY = 0.3
NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=128, loss_tokens=1024)
MAX_PADDING = 4
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARD_RING = HashRing(shards=24)


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_completion_items(read_text_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and metrics for the strongest match.

    ``item_ids`` is sorted, and ``question_overlaps``, ``answer_overlaps`` and ``scores`` follow its order.
    Each row is evaluated on its own text, even when ids are null or duplicated.
    """
    docs = read_text_table(spark, data_dir, "documents")
    match_columns = ("question_overlap", "answer_overlap", "score", "item_id")
    best_match = (
        F.max(struct(*match_columns))[name].alias(name) for name in match_columns
    )
    leaks = find_leaks(docs, read_benchmark_items(spark, data_dir)).distinct()
    sorted_matches = sort_array(collect_list(struct("item_id", *match_columns[:-1])))
    match_arrays = (sorted_matches[name].alias(f"{name}s") for name in match_columns)
    leak_stats = leaks.groupBy("document_key").agg(
        count("*").alias("n_items"), *best_match, *match_arrays
    )
    array_exprs = (f"coalesce({name}s, array()) AS {name}s" for name in match_columns)
    return join_lookup(
        docs.select("doc_id", document_key("doc_id", "text")),
        leak_stats,
        ["document_key"],
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *match_columns,
        *array_exprs,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each segment with its ``token_ids`` and their checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_examples(
        docs, tokenizer_path, SEQUENCE_LIMITS, max_padding=MAX_PADDING
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed 1,024-token sequences."""
    return pack_documents(read_text_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_text_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the license with the highest coverage."""
    best_match = expr(
        "array_max(transform(licenses, found -> struct(found.coverage, -found.start, found.license)))"
    )
    return with_licenses(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        size("licenses").cast("bigint").alias("n_notices"),
        "licenses",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards balanced by row count and read the assignments back from the files."""
    sharded_df = assign_shards(
        read_text_table(spark, data_dir, "documents"), SHARD_RING
    )
    text_bytes = text_or_empty("text").cast("binary")
    return write_shards(
        sharded_df, f"{create_temp_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labels from four of five folds, holding out the remaining fold."""
    labels = read_text_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(_assign_fold(5) != 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_text_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = with_quality_score(docs, train_quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(
        read_text_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return components.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def compute_formatting_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the conversations, extract the turns and loss-masked text from the output, and hash both.

    Hashing needs the complete text, so only conversations that were split during formatting are reassembled.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed_turns = template.parse(formatted, col("continued_role"))
    parts = format_conversations(turns, template).withColumn("turns", parsed_turns)
    parts = parts.select(
        "conv_id",
        "part",
        array_join(lines, "").alias("turn_text"),
        template.masked_text(formatted, col("loss_spans")).alias("loss_text"),
        size("turns").cast("bigint").alias("n_turns"),
        length(formatted).cast("bigint").alias("formatted_chars"),
        "n_messages",
        "is_cut",
    )
    ordered_concat_sql = (
        "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '') AS {0}"
    )
    texts = (
        expr(ordered_concat_sql.format(name)) for name in ("turn_text", "loss_text")
    )
    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_messages")
    )
    reassembled_df = parts.filter("is_cut").groupBy("conv_id").agg(*texts, *totals)
    conversations = (
        parts.filter("NOT is_cut").drop("part", "is_cut").unionByName(reassembled_df)
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turn_text, 256) AS turns_sha256",
        "CAST(length(loss_text) AS BIGINT) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
        "n_messages",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII, along with all detected spans."""

    def serialize_spans(spans: str) -> Column:
        return expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    count_sql = (
        "CAST(size(filter(spans, span -> span.kind = '{0}')) AS BIGINT) AS n_{0}"
    )
    return find_pii(read_text_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(expr(count_sql.format(kind.name)) for kind in PII_KINDS if kind.certain),
        sha2(serialize_spans("filter(spans, span -> span.certain)"), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
