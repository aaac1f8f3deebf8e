import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from meteospark.llm import components, simhash
from meteospark.llm.simhash import (
    SimHashConfig,
    assign_tiles,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, collect_sorted_tuples

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall("[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_components_match_brute_force(spark):
    variants = [
        f"{prose(seed, 400)} {prose(edit, edit)}"
        for seed in range(4)
        for edit in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        "one\ttwo",
        "É",
        "é",
        "a b c d",
        prose(9, 30_000),
        *variants,
    ]
    rows = [*enumerate(texts), (7, "one TWO"), (None, "one"), (None, "no name")]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    clusters = groups(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints)
    )
    assert max(map(len, clusters.values())) > 2

    def get_component_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in clusters[value] and doc_id is not None
            ),
            default=None,
        )

    actual = collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sorted(
        (
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ),
        key=repr,
    ) == sorted(
        ((doc_id, value, get_component_id(value)) for doc_id, value in fingerprints),
        key=repr,
    )


@pytest.mark.parametrize("undivided_points", [1, 256])
@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(max_distance=2, segment_bits=8)]
)
def test_connectivity_is_preserved_in_dense_cells_and_across_batches(
    spark, monkeypatch, settings, undivided_points
):
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    neighbours = [
        flip_random_bits(centre, 1 + i % 4) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[5], rng.randint(2, 4)) for _ in range(300)
    ]
    fingerprints = (
        np.array(list({*centres, *neighbours, *dense_cluster}), np.uint64)
        .view(np.int64)
        .tolist()
    )
    monkeypatch.setattr(simhash, "CELL_POINTS", 16)
    monkeypatch.setattr(simhash, "UNDIVIDED_POINTS", undivided_points)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")

    edges = link_fingerprints(
        session.createDataFrame(pa.table({"fingerprint": fingerprints})), settings
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, settings.max_distance)
    )


def test_unrelated_fingerprints_at_same_point_are_partitioned_without_replication(
    spark,
):
    low_bits = f"xxhash64(id) & {int('01' * 32, 2)}"
    one_bit_per_segment = f"({low_bits}) | shiftleft(~{low_bits}, 1) AS fingerprint"
    tile_sizes_df = (
        assign_tiles(
            spark.range(10_000).selectExpr(one_bit_per_segment), SimHashConfig()
        )
        .groupBy("tile")
        .count()
    )
    total_rows, max_tile_size = tile_sizes_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    assert total_rows == 20 * 10_000
    assert max_tile_size < 10


def test_graph_contraction_labels_chains_and_stars_above_task_edge_limit(
    spark, monkeypatch
):
    nodes = random.Random(1).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    monkeypatch.setattr(components, "TASK_LINKS", 50)
    labels = components.connected_components(
        table(spark, "a BIGINT, b BIGINT", edges)
    ).collect()
    assert len(labels) == len(nodes)
    assert len({row.component for row in labels}) == 52
    assert groups(nodes, labels) == groups(nodes, edges)


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    docs = documents(
        spark,
        [
            (2, "Some words"),
            (1, "some  WORDS"),
            (1, "some  WORDS"),
            (None, "others"),
            (3, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,), (None,)]


def test_rejects_config_that_allows_false_negatives():
    with pytest.raises(ValueError, match="max_distance"):
        SimHashConfig(max_distance=6, segment_bits=8)
