import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meteospark.operators import hot_keys, joins
from meteospark.session import build_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession with a half-hour UTC offset and DST to catch results that depend on the time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.network())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def as_if_large(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs by disabling broadcast joins and lowering the hot-key threshold."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(hot_keys, "MIN_ROWS", 2)
        patch.setattr(hot_keys, "max_hot_keys", lambda spark: 8)
        for key, value in spark_conf.items():
            spark.conf.set(key, value)
        yield
        for key in spark_conf:
            spark.conf.unset(key)
