"""SimHash near-duplicate detection using a grid range join on the popcounts of fingerprint segments.

Each fingerprint maps to a point with one axis per segment, whose coordinate is that segment's number of set bits.
Flipping a bit moves the point by one, so Manhattan distance is a lower bound on Hamming distance.

A single grid over so many axes would have thousands of neighbouring cells. Instead, the axes are split round-robin
into ``max_distance + 3`` groups. Points within the distance match on at least three groups, so they share a cell
in one of the grids that span three groups each. A sweep through each cell finds candidate pairs by Manhattan
distance, which are then verified by Hamming distance. There are no false negatives.

Cells grow with the corpus. An oversized cell is split by the exact fingerprint bits on the same axes, on which
near-duplicate fingerprints also match. Only subcells that are still oversized are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh64_digest

from meteospark.llm.components import connected_components, local_connected_components
from meteospark.llm.expressions import constant_array
from meteospark.llm.joins import apply_dedup_decisions, row_key, salted_join
from meteospark.llm.texts import map_texts
from meteospark.operators.joins import LookupTable, join_lookup
from meteospark.workspace import materialize

SEED = 42

# A cell with more distinct fingerprints than this is split into subcells.
UNDIVIDED_POINTS = 256
# A subcell larger than this is split into parts of this size, and each pair of parts is compared in a task.
CELL_POINTS = 2048
_SAMPLES_PER_PART = 32
_GROUPS_PER_GRID = 3
_SUBCELL_EXPR = "xxhash64(cell, fingerprint & axes)"


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between near duplicates, and bits per segment.

    The segment width does not affect results. Popcounts of wide segments cluster around their mean and occupy few
    cells: two unrelated fingerprints collide with probability 1e-3 at four bits and 4e-6 at two.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or self.segment_bits not in (2, 4, 8):
            raise ValueError(
                "A shingle has at least one word, and a segment 2, 4 or 8 bits"
            )
        if not 0 <= self.max_distance <= 64 // self.segment_bits - _GROUPS_PER_GRID:
            raise ValueError(
                "max_distance must lie between 0 and the number of segments less three"
            )

    @property
    def shifts(self) -> range:
        return range(0, 64, self.segment_bits)

    @property
    def segment_mask(self) -> int:
        return (1 << self.segment_bits) - 1


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint. A bit is set if it is set in over half of the text's shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words is a single shingle.
    A null text or one with no words has fingerprint zero.
    """

    def compute_simhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digests = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        return int.from_bytes(
            np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
        )

    return map_texts(
        lambda texts: [compute_simhash(text) for text in texts], text_column, "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` of each input row.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Empty and
    null texts are matched like any other. A null id is used only if the component has no other id. Duplicate rows
    get identical results. Other columns are ignored, and empty input returns no rows.
    """
    simhash = fingerprint(text_column, settings.shingle_words)
    hashed_df = materialize(
        docs.select(
            row_key(id_column, text_column).alias("row_key"),
            simhash.alias("fingerprint"),
        )
    )
    # Deduplicate map-side, before any shuffle, so only distinct fingerprints enter the join.
    min_key = expr("min(struct(row_key.id IS NULL AS unnamed, row_key)) AS first")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(min_key, count("*").alias("copies"))
    )

    components = connected_components(
        link_fingerprints(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        distinct_df.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_df = duplicates.groupBy("component").agg(
        F.min("first")["row_key"].alias("keeper")
    )
    canonical_lookup = salted_join(
        duplicates, canonical_df, "component", "fingerprint"
    ).select("fingerprint", "keeper")
    canonical_key = coalesce("keeper", "row_key")
    return salted_join(hashed_df, canonical_lookup, "fingerprint", "row_key").select(
        col("row_key.id").alias(id_column),
        "fingerprint",
        canonical_key["id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per component of ``find_near_duplicates``, preserving all columns."""
    return apply_dedup_decisions(
        docs,
        find_near_duplicates(docs, settings, id_column, text_column),
        id_column,
        text_column,
    )


def link_fingerprints(distinct_df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return ``fingerprint`` edges ``a``-``b`` with the same connected components as all near-duplicate pairs.

    Tasks return a spanning forest of the pairs they find, so the edge count of a dense cluster is linear in
    its size rather than quadratic.
    """
    tiles = assign_tiles(distinct_df, settings)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", bit_count("fingerprint")
    )
    points = sorted_tiles.withColumn("point", _segment_popcounts(settings))
    return points.mapInArrow(partial(_link_tiles, settings), "a BIGINT, b BIGINT")


def assign_tiles(distinct_df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Assign each ``fingerprint`` to every ``tile`` it is compared in. Every near-duplicate pair shares a tile.

    Cell sizes are estimated from a sample, which affects tile sizes but never which pairs match.
    """
    stride = max(1, CELL_POINTS // _SAMPLES_PER_PART)
    sample = _assign_grid_cells(
        distinct_df.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0), settings
    )
    estimated_size = count("*") * stride
    split_flags = sample.groupBy("cell").agg(
        (estimated_size > UNDIVIDED_POINTS).alias("is_divided")
    )
    split_lookup = LookupTable(split_flags.filter("is_divided"), ["cell"])

    def refine_cells(cells: DataFrame) -> DataFrame:
        return split_lookup.join(cells).selectExpr(
            "fingerprint", f"if(is_divided, {_SUBCELL_EXPR}, cell) AS cell"
        )

    num_parts = ceil(estimated_size / CELL_POINTS).cast("int").alias("parts")
    oversized_cells = (
        refine_cells(sample).groupBy("cell").agg(num_parts).filter("parts > 1")
    )
    return (
        join_lookup(
            refine_cells(_assign_grid_cells(distinct_df, settings)),
            oversized_cells,
            ["cell"],
        )
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
            "fingerprint",
        )
    )


def _segment_popcounts(settings: SimHashConfig) -> Column:
    """Return the fingerprint with each segment replaced by its popcount."""
    popcount_sql = f"CAST(bit_count(shiftrightunsigned(fingerprint, {{0}}) & {settings.segment_mask}) AS BIGINT)"
    return expr(
        " | ".join(
            f"shiftleft({popcount_sql.format(shift)}, {shift})"
            for shift in settings.shifts
        )
    )


def _assign_grid_cells(df: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return one row per ``fingerprint`` and grid, with its ``cell`` and the grid's ``axes`` bitmask."""
    num_groups = settings.max_distance + _GROUPS_PER_GRID
    masks = [
        sum(settings.segment_mask << shift for shift in settings.shifts[i::num_groups])
        for i in range(num_groups)
    ]
    grids = np.array(
        [sum(axes) for axes in combinations(masks, _GROUPS_PER_GRID)], np.uint64
    ).view(np.int64)
    points = df.withColumn("point", _segment_popcounts(settings)).withColumn(
        "axes", explode(constant_array(grids, "bigint"))
    )
    return points.selectExpr(
        "fingerprint", "axes", "xxhash64(axes, point & axes) AS cell"
    )


def _link_tiles(
    settings: SimHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning-forest edges per batch, carrying over the last tile because it may continue in the next batch."""
    carryover = np.empty((3, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                np.array([column.to_numpy() for column in batch.columns]).view(
                    np.uint64
                ),
            ]
        )
        nodes, roots = local_connected_components(
            *_find_close_pairs(settings, *rows, first_new=carryover.shape[1])
        )
        edges = [
            endpoints[nodes != roots].view(np.int64) for endpoints in (nodes, roots)
        ]
        yield pa.record_batch(edges, ["a", "b"])
        carryover = rows[:, rows[0] == rows[0, -1]]


def _find_close_pairs(
    settings: SimHashConfig,
    tiles: np.ndarray,
    fingerprints: np.ndarray,
    points: np.ndarray,
    first_new: int,
) -> np.ndarray:
    """Find fingerprint pairs within ``max_distance`` using a vectorized sweep.

    Rows from ``first_new`` on are compared with earlier rows at lag 1, 2, ... until none can be in range.
    """
    popcounts = np.bitwise_count(fingerprints).astype(np.int16)
    pairs = [np.empty((2, 0), np.uint64)]
    row_idx = lag_idx = np.arange(first_new, len(tiles))
    while len(row_idx):
        lag_idx = lag_idx - 1
        in_tile = (lag_idx >= 0) & (tiles[lag_idx] == tiles[row_idx])
        in_band = in_tile & (
            popcounts[row_idx] - popcounts[lag_idx] <= settings.max_distance
        )
        row_idx = row_idx[in_band]
        lag_idx = lag_idx[in_band]
        in_range = _within_manhattan(settings, points[row_idx], points[lag_idx])
        candidates = np.array(
            [fingerprints[row_idx[in_range]], fingerprints[lag_idx[in_range]]]
        )
        pairs.append(
            candidates[
                :,
                np.bitwise_count(candidates[0] ^ candidates[1])
                <= settings.max_distance,
            ]
        )
    return np.hstack(pairs)


def _within_manhattan(
    settings: SimHashConfig, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of point pairs whose Manhattan distance is at most ``max_distance``.

    Most pairs differ on too many axes and are filtered out before the distance is computed.
    """
    idx = np.flatnonzero(
        np.bitwise_count(left ^ right)
        <= settings.max_distance * settings.segment_bits.bit_length()
    )
    shifts = np.array(settings.shifts, np.uint64)
    mask = np.uint64(settings.segment_mask)
    left, right = (
        ((side[idx, None] >> shifts) & mask).astype(np.int8) for side in (left, right)
    )
    return idx[np.abs(left - right).sum(axis=1) <= settings.max_distance]
