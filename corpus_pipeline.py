"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve the input schema, regardless
of column names. Null text is treated as empty, null ids are passed through, and empty input produces empty output.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from meteospark import files
from meteospark.llm import queries
from meteospark.llm.decontamination import drop_contaminated
from meteospark.llm.exact_dedup import drop_exact_duplicates
from meteospark.llm.quality import drop_low_quality
from meteospark.llm.simhash import drop_near_duplicates
from meteospark.workspace import create_temp_folder, scratch_scope

_FINISHED = "_FINISHED"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset. Keep all if none are labelled."""
    return drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row per group: the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep all if the benchmark is empty."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its chunks with their token ids and positions in the packed sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output to Parquet for the next stage to read.

    By default, outputs go to a new shared temporary directory that lasts until the application ends. With ``target``,
    they persist in one subdirectory per stage, and a rerun skips the completed stages and overwrites the rest.
    """
    output_dir = target or create_temp_folder(spark, "corpus")
    docs = queries.read_text_table(spark, sf_dir, "documents")
    is_resuming = True
    for stage_name, stage in STAGES:
        stage_path = f"{output_dir}/{stage_name}"
        is_resuming = is_resuming and files.exists(spark, f"{stage_path}/{_FINISHED}")
        if not is_resuming:
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(stage_path, mode="overwrite")
            files.write_text(spark, f"{stage_path}/{_FINISHED}")
        docs = spark.read.parquet(stage_path)
    return docs
