"""Temporary storage in the cluster's shared folder for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meteospark import files

_scoped_folders: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteospark-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named temporary folder under the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when the application ends.
    """
    folder = f"{get_shared_folder(spark)}/meteospark-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    temp_folders = _scoped_folders.get()
    if temp_folders is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_folders.append((file_system, hadoop_path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders created by ``create_temp_folder`` within the block or decorated call."""
    temp_folders = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, hadoop_path in temp_folders:
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates lineage, freezes values that a recomputation could round differently, and gives the
    optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by the values of the aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {f"metric_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    return materialized_df, *(observation.get[name] for name in named_metrics)
