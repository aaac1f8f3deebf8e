"""Pack training examples into sequences using vector bin packing with the dot-product heuristic.

An example consumes three resources in a sequence: tokens, one segment, and loss tokens. Sequences are filled
greedily: among the examples that fit, pick the one whose demand has the largest weighted dot product with the
remaining capacity. For instance, a sequence with many tokens but few loss tokens remaining favours a long prompt.

Each task tokenises and packs its own rows, one bounded pool at a time, so no shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from meteospark.llm.expressions import text_or_empty
from meteospark.llm.sharing import broadcast_by_value
from meteospark.llm.texts import iter_slices
from meteospark.llm.tokenization import CachingTokenizer
from meteospark.schema import quoted

# Maximum number of examples packed together. Only the last sequence in a pool runs out of candidates.
POOL_ROWS = 4096
BUFFER_BYTES = 4 << 20

_NUMERIC_COLUMNS = (
    "sequence_id",
    "offset",
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    end_id: int = 0,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenise and pack examples, returning one row per segment in sequence order.

    An example consists of its prompt tokens (excluded from the loss), its text tokens, and ``end_id``. By default
    it is split only if it exceeds a limit on its own. With ``max_padding``, an example is also split to fill a
    sequence that has more than that many free tokens and cannot fit any whole example.

    Each segment has the example id, ``sequence_id``, ``offset`` in the sequence, ``start`` in the example,
    ``length``, ``loss_tokens`` (the number of trailing tokens included in the loss), ``example_tokens`` and
    ``token_ids`` (little-endian uint32). Sequence ids are unique but not consecutive. Packing is deterministic
    for the same partitioning and order, as when reading a table's files; write shuffled input to storage first.

    Null texts are treated as empty and still produce ``end_id``. Null ids and duplicate rows are packed normally,
    ties go to the earlier row, other columns are ignored, and empty input produces no rows.
    """
    tokenizer = broadcast_by_value(
        examples.sparkSession, CachingTokenizer(tokenizer_path)
    )
    input_df = examples.select(
        col(quoted(id_column)).alias("id"),
        (text_or_empty(prompt_column) if prompt_column else lit("")).alias("prompt"),
        text_or_empty(text_column).alias("text"),
        monotonically_increasing_id().alias("serial"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = None
        for batch in filter(len, batches):
            if next_sequence_id is None:
                next_sequence_id = _get_partition_id(batch["serial"][0].as_py()) << 32
            row_bytes = pc.add(
                pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
            ).to_numpy()
            for pool_slice in iter_slices(row_bytes, BUFFER_BYTES, POOL_ROWS):
                ids, lengths, prompt_lengths = _encode(
                    batch[pool_slice], tokenizer.value, end_id
                )
                segments = plan_sequences(lengths, prompt_lengths, limits, max_padding)
                segments[:, 0] += next_sequence_id
                next_sequence_id = segments[-1, 0] + 1
                yield _build_segment_batch(
                    batch["id"][pool_slice], ids, lengths, prompt_lengths, segments
                )

    numeric_fields = ", ".join(f"`{name}` BIGINT" for name in _NUMERIC_COLUMNS)
    schema = f"id {input_df.schema['id'].dataType.simpleString()}, {numeric_fields}, token_ids BINARY"
    return input_df.mapInArrow(pack_partition, schema).withColumnRenamed(
        "id", id_column
    )


def plan_sequences(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None,
) -> np.ndarray:
    """Assign examples to sequences, returning (sequence id, offset, example index, start, length) per segment."""
    chunks = np.array(
        list(_split_to_limits(lengths.tolist(), prompt_lengths.tolist(), limits))
    )
    is_full = chunks[:, 2] == limits.tokens
    segments = [
        (sequence_id, 0, *chunk)
        for sequence_id, chunk in enumerate(chunks[is_full, :3].tolist())
    ]
    example_indices, starts, token_counts, loss_counts = chunks[~is_full].T
    capacity = np.array(astuple(limits), float)
    demand = np.array([token_counts, np.ones_like(token_counts), loss_counts], float)
    # Normalise demand and remaining capacity by total capacity, and give scarcer resources a higher weight.
    weights = demand.sum(axis=1) / capacity**3

    sequence_id, remaining, is_pending = (
        len(segments),
        capacity.copy(),
        np.ones(len(example_indices), bool),
    )
    while is_pending.any():
        fits = is_pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
        best = np.argmax((weights * remaining) @ demand * fits)
        num_tokens = demand[0, best] * fits[best]
        if not num_tokens and max_padding is not None and remaining[0] > max_padding:
            # Split the shortest example, since it leaves the smallest remainder, which is the easiest to pack.
            best = np.argmin(np.where(is_pending, demand[0], np.inf))
            num_tokens = min(
                remaining[0], demand[0, best] - demand[2, best] + remaining[2]
            )
        if num_tokens:
            num_loss_tokens = max(0, num_tokens - (demand[0, best] - demand[2, best]))
            segments.append(
                (
                    sequence_id,
                    capacity[0] - remaining[0],
                    example_indices[best],
                    starts[best],
                    num_tokens,
                )
            )
            remaining -= (num_tokens, 1, num_loss_tokens)
            demand[:, best] -= (num_tokens, 0, num_loss_tokens)
            starts[best] += int(num_tokens)
            is_pending[best] = demand[0, best] > 0
        if not (num_tokens and remaining[0] and remaining[1]):
            sequence_id, remaining = sequence_id + 1, capacity.copy()
    return np.array(segments, np.int64)


def _get_partition_id(first_row_id: int) -> int:
    """Derive a unique partition id from the ``monotonically_increasing_id`` of the partition's first row.

    The task id is unsuitable because a downstream ``coalesce`` runs several partitions in one task. Row ids store
    the partition above the lowest 33 bits, except in a local relation, where rows are numbered consecutively.
    """
    return sum(divmod(first_row_id, 1 << 33))


def _split_to_limits(
    lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (example index, start, token count, loss token count) for the longest chunks that fit an empty sequence."""
    for example_idx, (length, prompt_length) in enumerate(zip(lengths, prompt_lengths)):
        start = 0
        while start < length:
            remaining_prompt_tokens = max(0, prompt_length - start)
            num_tokens = min(
                length - start,
                limits.tokens,
                remaining_prompt_tokens + limits.loss_tokens,
            )
            yield example_idx, start, num_tokens, max(
                0, num_tokens - remaining_prompt_tokens
            )
            start += num_tokens


def _encode(
    pool: pa.RecordBatch, tokenizer: CachingTokenizer, end_id: int
) -> tuple[np.ndarray, ...]:
    """Tokenise a pool and return the concatenated token ids, example lengths and prompt lengths."""
    (prompt_ids, prompt_lengths), (text_ids, text_lengths) = tokenizer.encode(
        pool["prompt"]
    ), tokenizer.encode(pool["text"])
    lengths = prompt_lengths + text_lengths + 1
    # Boolean masks use one byte per token, whereas index arrays would use eight.
    run_lengths = np.column_stack(
        [prompt_lengths, text_lengths, np.ones_like(text_lengths)]
    ).ravel()
    ids = np.full(lengths.sum(), end_id, "<u4")
    ids[np.tile([True, False, False], len(pool)).repeat(run_lengths)] = prompt_ids
    ids[np.tile([False, True, False], len(pool)).repeat(run_lengths)] = text_ids
    return ids, lengths, prompt_lengths


def _build_segment_batch(
    example_ids: pa.Array,
    ids: np.ndarray,
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    segments: np.ndarray,
) -> pa.RecordBatch:
    sequence_id, offset, example_idx, start, length = segments.T
    token_starts = (lengths.cumsum() - lengths)[example_idx] + start
    token_ids = pa.array(
        [
            ids[begin:end].tobytes()
            for begin, end in zip(token_starts, token_starts + length)
        ],
        pa.binary(),
    )
    loss_tokens = np.clip(start + length - prompt_lengths[example_idx], 0, length)
    columns = [
        example_ids.take(example_idx),
        sequence_id,
        offset,
        start,
        length,
        loss_tokens,
        lengths[example_idx],
        token_ids,
    ]
    return pa.record_batch(columns, ["id", *_NUMERIC_COLUMNS, "token_ids"])
