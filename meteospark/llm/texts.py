"""Text batches as NumPy arrays of characters and words, for vectorized processing on executors.

A task's memory is bounded by one slice of a batch, or by its longest text. Texts are never truncated.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meteospark.llm.expressions import text_or_empty

# Small enough for the arrays of one slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 128

_MULTIPLIER = 0x9E3779B97F4A7C15


class WordBatch(NamedTuple):
    """Word hashes and offsets for a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class CharacterBatch:
    """Concatenated code points of a batch of texts, each prefixed with a newline."""

    def __init__(self, texts: Sequence[str], lower: bool = False):
        if lower:
            # The dotted capital I is the only letter that gets longer when lowercased, which would shift offsets.
            texts = [text.replace("İ", "I").lower() for text in texts]
        self.points = np.frombuffer(
            "\n".join(["", *texts]).encode("utf-32-le"), np.uint32
        )
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def are(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate a predicate such as ``np.strings.isalpha`` for each character."""
        alphabet = np.arange(self.points.max(initial=0) + 1, dtype=np.uint32).view("U1")
        return predicate(alphabet).take(self.points)

    def words(self, word_mask: np.ndarray | None = None) -> WordBatch:
        """Extract words as maximal runs of characters selected by ``word_mask`` (alphanumeric by default)."""
        word_mask = self.are(np.strings.isalnum) if word_mask is None else word_mask
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        # Compute a polynomial hash of each word, scaled to be independent of its offset in the batch.
        size = len(self.points)
        powers = np.full(size, _MULTIPLIER, np.uint64).cumprod()
        sums = np.add.reduceat(powers * (self.points * word_mask), starts)
        hashes = (
            sums
            * powers[size - 1 - starts]
            * np.uint64(pow(_MULTIPLIER, -size, 1 << 64))
        )
        return WordBatch(
            mix_hash64(hashes), starts, ends, np.searchsorted(starts, self.bounds)
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that their high bits make well-distributed bucket indices."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(_MULTIPLIER)


def group_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the boundaries of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def iter_slices(
    sizes: np.ndarray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within the byte and row limits. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_end = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_bytes,
                "right",
            )
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def map_texts(
    func: Callable[[list[str]], Sequence], text_column: str, result_type: str
) -> Column:
    """Apply ``func`` to a text column in slices. It must return one result per text. Nulls are treated as empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def scan_texts(texts: pa.Array) -> pa.Array:
        slices = iter_slices(pc.binary_length(texts).to_numpy())
        results = [
            pa.array(func(texts[row_slice].to_pylist()), arrow_type)
            for row_slice in slices
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return scan_texts(text_or_empty(text_column))
