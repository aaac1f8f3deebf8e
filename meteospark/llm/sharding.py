"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A row is assigned to the shard of the next virtual node clockwise from its key's hash. If that shard is full, the
row overflows to the next node, and so on. No shard exceeds its capacity, and adding a shard reassigns little more
than that shard's share of the rows.

Rows in the same arc (between two adjacent nodes) follow the same probe sequence. Overflow is therefore planned
from row counts alone. The number of counts is roughly the number of virtual nodes plus shuffle partitions, and
the rows themselves are shuffled only once.
"""

import math
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from meteospark.llm.expressions import constant_array, bisect_right
from meteospark.llm.joins import shuffle_partitions
from meteospark.llm.sharing import create_local_table
from meteospark.schema import quoted

_ROUTES_SCHEMA = "arc INT, block INT, runs ARRAY<STRUCT<first_rank BIGINT, shard INT, first_slot BIGINT>>"


@dataclass(frozen=True)
class HashRing:
    """Consistent-hash ring with bounded loads.

    ``slack`` is the fraction by which a shard may exceed the mean load. At zero, loads differ by at most one row.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs shards and virtual nodes, and its slack cannot be negative"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return the signed 64-bit position and the shard of each virtual node, in clockwise order."""
        return sorted(
            (xxh64_intdigest(f"{shard}/{replica}".encode()) - (1 << 63), shard)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    id_column: str = "doc_id",
    key_column: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    The shard key defaults to the id column. A hot key overflows like any other and is split across tasks by id.
    Null is a valid key, and duplicate rows each get their own slot. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input returns no rows. The keys are scanned three times, so ``df`` must produce them
    deterministically.
    """
    positions, node_shards = zip(*ring.nodes())
    position = xxhash64(quoted(key_column or id_column))
    row_id = col(quoted(id_column))
    hashed_df = df.select(
        struct(*map(quoted, df.drop("shard", "slot").columns)).alias("row"),
        struct(position, xxhash64(row_id).alias("id_hash"), row_id.alias("id")).alias(
            "order"
        ),
        (bisect_right(position, positions, "bigint") % len(positions)).alias("arc"),
    )
    hashed_df = hashed_df.withColumn("block", _block(hashed_df, node_shards))
    routes = _plan_routes(
        ring, node_shards, sorted(hashed_df.groupBy("arc", "block").count().collect())
    )

    rank = row_number().over(Window.partitionBy("block", "arc").orderBy("order")) - 1
    return (
        hashed_df.repartitionById(shuffle_partitions(hashed_df), "block")
        .withColumn("rank", rank)
        .join(
            broadcast(create_local_table(df.sparkSession, routes, _ROUTES_SCHEMA)),
            ["arc", "block"],
        )
        .withColumn(
            "run", expr("element_at(filter(runs, run -> run.first_rank <= rank), -1)")
        )
        .selectExpr(
            "row.*",
            "run.shard AS shard",
            "run.first_slot + rank - run.first_rank AS slot",
        )
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet partitioned by shard, and read it back."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


def _block(hashed_df: DataFrame, node_shards: tuple[int, ...]) -> Column:
    """Assign rows to blocks of roughly equal size, one per task.

    Small arcs of the same shard share a block, and a large arc is split across several.
    """
    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    rows_per_block = 1 + sum(arc_counts.values()) // shuffle_partitions(hashed_df)
    first_block = [0] * len(node_shards)
    block_counts = [1] * len(node_shards)
    row_offset = 0
    for arc in sorted(arc_counts, key=lambda arc: (node_shards[arc], arc)):
        first_block[arc], block_counts[arc] = row_offset // rows_per_block, math.ceil(
            arc_counts[arc] / rows_per_block
        )
        row_offset += arc_counts[arc]
    start_block, num_blocks = (
        constant_array(values, "int")[col("arc")]
        for values in (first_block, block_counts)
    )
    return start_block + pmod(F.hash("order.id_hash"), num_blocks)


def _plan_routes(
    ring: HashRing, node_shards: tuple[int, ...], counts: list[tuple[int, int, int]]
) -> list[tuple]:
    """Map the rank ranges of each (arc, block) to a target shard and starting slot."""
    capacities = ring.capacities(sum(count for _, _, count in counts))
    loads = [0] * ring.shards
    routes = [(arc, block, []) for arc, block, _ in counts]
    pending = deque(
        (runs, arc, 0, count) for (arc, _, count), (_, _, runs) in zip(counts, routes)
    )
    while pending:
        runs, node, rank, count = pending.popleft()
        shard = node_shards[node % len(node_shards)]
        num_assigned = min(count - rank, capacities[shard] - loads[shard])
        if num_assigned:
            runs.append((rank, shard, loads[shard]))
            loads[shard] += num_assigned
        if rank + num_assigned < count:
            pending.append((runs, node + 1, rank + num_assigned, count))
    return routes
