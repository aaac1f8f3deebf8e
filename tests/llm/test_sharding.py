from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from meteospark.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    collect_sorted_tuples,
)


def make_doc_ids_df(spark, num_rows, num_partitions=3):
    return spark.range(num_rows, numPartitions=num_partitions).toDF("doc_id")


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert set(assignments) == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }


@pytest.mark.parametrize("ring", [HashRing(7, 8), HashRing(7, 8, slack=0.1)])
def test_rows_are_assigned_to_first_clockwise_shard_with_capacity(spark, ring):
    rows = collect_sorted_tuples(
        assign_shards(make_doc_ids_df(spark, 3001), ring),
        xxhash64("doc_id"),
        "shard",
        "slot",
    )
    assert_contiguous_slots([row[1:] for row in rows])
    shard_sizes = Counter(shard for _, shard, _ in rows)
    capacities = ring.capacities(3001)
    assert len(rows) == 3001 and all(
        shard_sizes[shard] <= capacities[shard] for shard in shard_sizes
    )
    assert ring.slack or max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    positions, owners = zip(*ring.nodes())
    for position, shard, _ in rows:
        probe_order = (owners * 2)[bisect_right(positions, position) :]
        assert all(
            shard_sizes[skipped] == capacities[skipped]
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_assignment_ignores_partitioning_and_adding_shard_moves_few_rows(spark):
    baseline, repartitioned, resharded = (
        set(
            collect_sorted_tuples(
                assign_shards(
                    make_doc_ids_df(spark, 12_000, num_partitions), HashRing(num_shards)
                ),
                "doc_id",
                "shard",
            )
        )
        for num_shards, num_partitions in [(24, 3), (24, 1), (25, 3)]
    )
    assert baseline == repartitioned
    assert 1 / 25 <= len(resharded - baseline) / 12_000 < 0.1


def test_hot_key_is_spread_across_shards_and_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = make_doc_ids_df(session, 6000).withColumn(
        "source", expr("if(doc_id % 2 = 0, NULL, doc_id)")
    )
    assigned_df = assign_shards(skewed_df, HashRing(6), key_column="source")
    assert get_query_plan(assigned_df, capsys).count(" Exchange ") == 1
    assignments = collect_sorted_tuples(
        assigned_df, "shard", "slot", spark_partition_id()
    )
    assert_contiguous_slots([row[:2] for row in assignments])
    assert set(Counter(row[0] for row in assignments).values()) == {1000}
    assert max(Counter(row[2] for row in assignments).values()) < 800


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000)]),
            (1, ""),
            (None, "a"),
            (None, "b"),
        ],
    )
    stored_df = write_shards(
        assign_shards(docs, HashRing(12)), str(tmp_path / "shards")
    )
    assert collect_sorted_tuples(
        stored_df.drop("shard", "slot"), "*"
    ) == collect_sorted_tuples(docs.drop("shard"), "*")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 10
