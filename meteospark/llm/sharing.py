"""Helpers for distributing models, indexes and small tables to executors."""

import pickle

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


class _PickleByValue:
    """Wrapper that serializes an object with its class definitions and unpickles as that object."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker loads it once, without needing the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def create_local_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that joining to it starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(row_type))), row_type
    )
