import math
from contextlib import closing
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from meteospark import files, workspace
from meteospark.sinks import csv_files, sqlite
from meteospark.sinks.batch_log import BatchLog
from meteospark.sinks.csv_files import write_csv
from meteospark.sinks.mutable_table import MutableTable, read_current
from meteospark.sinks.partitioned import (
    AppendOnlyTable,
    by_expression,
    expand_day_partitions,
)
from meteospark.sinks.stores import FolderStore, JdbcStore, create_temp_catalog
from meteospark.sources.csv_files import read_summary
from tests.builders import list_data_files, table
from tests.compare import assert_tables_equal

SCHEMA = "k INT, v STRING"
TENS_PARTITIONING = by_expression("tens", "int(k DIV 10)")

# Synthetic strings that exercise CSV quoting, escaping and encoding.
LINE_BREAK_STRINGS = ["two\nlines", "two\r\nlines", "lone\rreturn"]
EDGE_CASE_STRINGS = [
    " rain ",
    'a "b", c',
    *LINE_BREAK_STRINGS,
    "back\\",
    '\\"',
    "#",
    '""',
    "雪",
    None,
]


@pytest.fixture
def stored(spark, tmp_path):
    """Return a mutable table with keys 1, 2, 11 and 21, partitioned by `k DIV 10`."""
    mutable_table = MutableTable(
        spark, str(tmp_path / "table"), SCHEMA, TENS_PARTITIONING
    )
    mutable_table.overwrite(
        table(spark, SCHEMA, [(key, "old") for key in (1, 2, 11, 21)])
    )
    return mutable_table


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    schema = "k INT, number DOUBLE, text STRING"
    numbers = [0.1 + 0.2, 5e-324, -1e300, math.inf, None]
    rows = [(key, numbers[key % 5], text) for key, text in enumerate(EDGE_CASE_STRINGS)]
    write_csv(table(spark, schema, rows), str(tmp_path / "out"))
    assert (
        sorted(map(tuple, read_summary(spark, str(tmp_path / "out"), schema).collect()))
        == rows
    )


def test_csv_overwrites_output_with_header_and_sorted_rows(spark, tmp_path):
    write_csv(table(spark, SCHEMA, [(9, "earlier")]), str(tmp_path / "out"))
    write_csv(table(spark, SCHEMA, [(2, None), (1, "a")]), str(tmp_path / "out"), ["k"])
    assert [path.read_text() for path in (tmp_path / "out").glob("*.csv")] == [
        "k,v\n1,a\n2,\n"
    ]


def test_csv_splits_into_ordered_files_at_record_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 4, raising=False)
    rows = list(enumerate(EDGE_CASE_STRINGS))
    write_csv(table(spark, SCHEMA, rows), str(tmp_path / "out"), ["k"])
    parts = [
        read_summary(spark, str(path), SCHEMA).collect()
        for path in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert [len(part) for part in parts] == [4, 4, 3]
    assert [tuple(row) for part in parts for row in part] == rows


@pytest.fixture
def folder_store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


@pytest.fixture
def catalog_store(spark):
    return create_temp_catalog(spark)


@pytest.fixture
def jdbc_store(spark, tmp_path):
    """Return a JDBC store backed by Spark's bundled Derby database, running in memory in the test session."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcStore(spark, "jdbc:derby:memory:figures;create=true")


@pytest.fixture
def sqlite_store(spark):
    with closing(sqlite.SqliteStore(spark)) as store:
        yield store


@pytest.mark.parametrize("kind", ["folder", "catalog", "jdbc", "sqlite"])
def test_store_replaces_rows_and_schema(spark, request, kind):
    store = request.getfixturevalue(f"{kind}_store")
    store.replace("figures", table(spark, "id BIGINT", [(1,), (2,)]))
    rows = [
        (key, 0.1 + 0.2 if key else None, text)
        for key, text in enumerate(EDGE_CASE_STRINGS)
    ]
    store.replace("figures", table(spark, "k INT, number DOUBLE, text STRING", rows))
    assert sorted(map(tuple, store.read("figures").collect())) == rows


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)],
        [(date(2024, 2, 29), "007", 2.0), (None, "1.0", math.inf)],
    ],
)
def test_sqlite_preserves_column_types_regardless_of_values(spark, sqlite_store, rows):
    input_df = table(spark, "day DATE, text STRING, number DOUBLE", rows)
    sqlite_store.replace("figures", input_df)
    assert_tables_equal(sqlite_store.read("figures"), input_df)


def test_sqlite_loads_large_table_and_preserves_it_after_failed_replace(
    spark, sqlite_store
):
    sqlite_store.replace("figures", spark.range(200_001))
    with pytest.raises(Exception, match="made-up failure"):
        sqlite_store.replace(
            "figures",
            spark.range(99).selectExpr(
                "if(id < 98, id, raise_error('made-up failure')) k"
            ),
        )
    assert sqlite_store.read("figures").count() == 200_001


def test_upsert_writes_only_affected_partitions_once(spark, stored):
    before = list_data_files(Path(stored.path).parent)
    stored.upsert(
        table(spark, "k STRING, v STRING", [("2", "new"), ("31", "new")]).selectExpr(
            "bigint(k)", "v"
        ),
        ["k"],
    )
    assert_tables_equal(
        stored.read(), [(1, "old"), (2, "new"), (11, "old"), (21, "old"), (31, "new")]
    )
    assert sorted(
        name.split("/")[1]
        for name in before ^ list_data_files(Path(stored.path).parent)
    ) == ["tens=0", "tens=3"]


def test_deleted_last_row_of_partition_does_not_reappear(spark, stored):
    stored.replace(
        table(spark, "k INT", [(11,), (1,), (41,)]), table(spark, SCHEMA, [])
    )
    assert_tables_equal(read_current(spark, stored.path), [(2, "old"), (21, "old")])
    stored.upsert(table(spark, SCHEMA, [(12, "new")]), ["k"])
    assert_tables_equal(stored.read([1]), [(12, "new")])


def test_insert_absent_is_idempotent(spark, tmp_path):
    append_table = AppendOnlyTable(
        spark, str(tmp_path / "table"), SCHEMA, TENS_PARTITIONING
    )
    append_table.insert_absent(
        table(spark, SCHEMA, [(1, "old"), (2, "old"), (11, "old")]), ["k"]
    )
    for _ in range(2):
        append_table.insert_absent(
            table(spark, SCHEMA, [(1, "new"), (3, "new"), (3, "new")]), ["k"]
        )
    assert_tables_equal(append_table.read([0]), [(1, "old"), (2, "old"), (3, "new")])


def test_interrupted_commit_is_invisible_to_readers_and_can_be_retried(
    spark, stored, monkeypatch
):
    write_text = files.write_text
    updates_df = table(spark, SCHEMA, [(2, "new"), (21, "new")])

    def write_partial_then_fail(spark, path, text):
        write_text(spark, path, text[:20])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", write_partial_then_fail)
        stored.upsert(updates_df, ["k"])
    snapshot_df = stored.read()
    stored.upsert(updates_df, ["k"])
    assert_tables_equal(snapshot_df, [(1, "old"), (2, "old"), (11, "old"), (21, "old")])
    assert_tables_equal(
        read_current(spark, stored.path),
        [(1, "old"), (2, "new"), (11, "old"), (21, "new")],
    )


def test_update_is_idempotent_per_batch_id(stored):
    for batch_id in (0, 0, 1):
        stored.update(
            [1], lambda df: df.selectExpr("k", "v || '+' AS v"), batch_id=batch_id
        )
    assert_tables_equal(stored.read([1]), [(11, "old++")])


def test_incompatible_table_layout_is_rejected(spark, stored, tmp_path):
    stored.read().write.parquet(str(tmp_path / "plain"))
    for path in (stored.path, str(tmp_path / "plain")):
        with pytest.raises(ValueError, match="another layout"):
            MutableTable(spark, path, SCHEMA).read()


def test_expand_day_partitions_handles_month_boundaries_and_extreme_years():
    assert expand_day_partitions([20240301], before=1, after=1) == [
        20240229,
        20240301,
        20240302,
    ]
    assert expand_day_partitions([10101, 100000101], before=1, after=0) == [
        1231,
        10101,
        99991231,
        100000101,
    ]
    assert expand_day_partitions([], before=1, after=1) == []


def test_failure_before_commit_leaves_table_unchanged(spark, stored):
    before = list_data_files(stored.path)
    failing_df = spark.range(1, 2).selectExpr(
        "int(id) AS k", "string(raise_error('made-up failure')) AS v"
    )
    with pytest.raises(Exception, match="made-up failure"):
        stored.upsert(failing_df, ["k"])
    assert stored.read().count() == 4
    assert list_data_files(stored.path) == before


def test_batch_log_overwrites_retried_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().isEmpty()
    for batch_id, value in [(0, "first"), (1, "attempt"), (1, "second")]:
        log.write(batch_id, table(spark, SCHEMA, [(batch_id, value)]))
    assert_tables_equal(log.read(), [(0, "first"), (1, "second")])


def test_temp_folders_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    unscoped_dir = Path(workspace.create_temp_folder(spark, "test"))
    with workspace.scratch_scope():
        scoped_dir = Path(workspace.create_temp_folder(spark, "test"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
