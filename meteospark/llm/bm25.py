"""A BM25 inverted index that uses block-max WAND to find all entries scoring at or above a threshold.

Blocks are fixed ranges of entries shared by all terms, so their upper bounds can be summed for a whole batch of
queries at once, and only the remaining candidate blocks are evaluated (Ding and Suel 2011;
Dimopoulos, Nepomnyachiy and Suel 2013). Pruning never drops an entry that reaches the threshold.

Common terms occur in nearly every block and query, so summing their bounds would cost as much as scoring every
entry. Instead, each block has a query-independent bound on their total contribution to any one of its entries.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd

from meteospark.llm.texts import group_ids_from_bounds, concat_ranges, iter_slices

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# Passages are long queries that share common words with every entry, so only small blocks have tight bounds.
BLOCK_ENTRIES = 4

_MAX_BOUNDS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index with impacts normalized per entry, so a query containing all of an entry's terms scores 1."""

    def __init__(
        self,
        entries: list[np.ndarray],
        idf: pd.Series,
        mean_length: float,
        common_fraction: float = 0.0,
    ):
        """Index ``entries``, one token array each. ``idf`` and ``mean_length`` may come from a larger corpus."""
        lengths = np.array([len(tokens) for tokens in entries])
        vocabulary, terms = np.unique(np.concatenate(entries), return_inverse=True)
        postings, counts = np.unique(
            terms * len(entries) + np.arange(len(entries)).repeat(lengths),
            return_counts=True,
        )
        terms, self._entries = np.divmod(postings, len(entries))
        saturation = (
            counts
            * (K1 + 1)
            / (counts + K1 * (1 - B + B * lengths[self._entries] / mean_length))
        )
        weights = idf.loc[vocabulary].to_numpy()[terms] * saturation
        self._impacts = weights / np.bincount(self._entries, weights)[self._entries]
        self._vocabulary = pd.Index(vocabulary)
        self._term_postings = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
        self._term_max = np.maximum.reduceat(self._impacts, self._term_postings[:-1])
        self._counts = counts
        self._entry_count = len(entries)
        self._block_count = (len(entries) - 1) // BLOCK_ENTRIES + 1
        self.grant_common_terms(common_fraction)

    def grant_common_terms(self, fraction: float | np.ndarray) -> None:
        """Precompute query-independent block bounds for each entry's most common terms, up to ``fraction`` of its score.

        This does not affect results. Search is fastest when ``fraction`` is about half the search threshold.
        """
        terms = group_ids_from_bounds(self._term_postings)
        is_rare = (
            self._shares_from_commonest(terms)
            > np.broadcast_to(fraction, self._entry_count)[self._entries]
        )
        common_scores = np.bincount(
            self._entries, self._impacts * ~is_rare, self._entry_count
        )
        self._block_granted = np.maximum.reduceat(
            common_scores, np.arange(0, self._entry_count, BLOCK_ENTRIES)
        )
        terms = terms[is_rare]
        blocks = self._entries[is_rare] // BLOCK_ENTRIES
        block_starts = np.flatnonzero(
            np.diff(terms * self._block_count + blocks, prepend=-1)
        )
        self._blocks, self._block_max = blocks[block_starts], np.maximum.reduceat(
            self._impacts[is_rare], block_starts
        )
        self._term_blocks = np.searchsorted(
            terms[block_starts], np.arange(len(self._vocabulary) + 1)
        )
        # The trailing zero is a sentinel for term id -1, which marks out-of-vocabulary tokens.
        self._term_widths = np.append(np.diff(self._term_blocks), 0)

    def least_scores(self, overlap_counts: np.ndarray) -> np.ndarray:
        """Return each entry's score lower bound for queries matching ``overlap_counts`` of its terms, counting repeats."""
        entries = self._entries.repeat(self._counts)
        impacts = (self._impacts / self._counts).repeat(self._counts)
        order = np.lexsort((impacts, entries))
        entries, impacts = entries[order], impacts[order]
        ranks = np.arange(len(entries)) - np.searchsorted(entries, entries)
        return np.bincount(entries, impacts * (ranks < overlap_counts[entries]))

    def search(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        threshold: float | np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every score at or above ``threshold``.

        Each query is the set of terms in ``tokens[start:end]``. ``threshold`` is a scalar or a per-entry array.
        """
        thresholds = np.broadcast_to(threshold, self._entry_count) - _ROUNDING_TOLERANCE
        block_thresholds = np.minimum.reduceat(
            thresholds, np.arange(0, self._entry_count, BLOCK_ENTRIES)
        )
        term_ids = self._vocabulary.get_indexer(tokens)
        queries, terms = self._rare_terms(term_ids, starts, ends)
        query_offsets = np.searchsorted(queries, np.arange(len(starts) + 1))
        block_counts = self._term_widths[terms]
        rare_thresholds = block_thresholds - self._block_granted
        query_costs = self._block_count + np.bincount(
            queries, block_counts, len(starts)
        ).astype(np.int64)
        for batch in iter_slices(query_costs, _MAX_BOUNDS_PER_BATCH, len(starts)):
            pairs = slice(query_offsets[batch.start], query_offsets[batch.stop])
            bound_idx = concat_ranges(
                self._term_blocks[terms[pairs]], block_counts[pairs]
            )
            flat_idx = ((queries[pairs] - batch.start) * self._block_count).repeat(
                block_counts[pairs]
            ) + self._blocks[bound_idx]
            upper_bounds = np.bincount(
                flat_idx,
                self._block_max[bound_idx],
                (batch.stop - batch.start) * self._block_count,
            )
            is_candidate = (
                upper_bounds.reshape(-1, self._block_count) >= rare_thresholds
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                query = batch.start + row
                query_terms = np.unique(term_ids[starts[query] : ends[query]])
                candidate_blocks = np.flatnonzero(is_candidate[row])
                hits = self._wand(
                    query_terms[query_terms >= 0],
                    candidate_blocks.tolist(),
                    float(block_thresholds[candidate_blocks].min()),
                )
                yield from (
                    (query, entry, score)
                    for entry, score in hits
                    if score >= thresholds[entry]
                )

    def _shares_from_commonest(self, terms: np.ndarray) -> np.ndarray:
        """Return each posting's cumulative impact within its entry, summed by descending document frequency."""
        order = np.lexsort((-np.diff(self._term_postings)[terms], self._entries))
        entries = self._entries[order]
        prefix_sums = np.append(0, self._impacts[order].cumsum())
        cumulative_impacts = np.empty(len(order))
        cumulative_impacts[order] = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(entries, entries)]
        )
        return cumulative_impacts

    def _rare_terms(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (query, term) pairs for terms that have their own block-max bounds."""
        rare_positions = np.flatnonzero(self._term_widths[terms])
        lo = np.searchsorted(rare_positions, starts)
        hi = np.searchsorted(rare_positions, ends)
        queries = np.arange(len(starts)).repeat(hi - lo)
        pairs = np.sort(
            queries << 32 | terms[rare_positions][concat_ranges(lo, hi - lo)]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _wand(
        self, terms: np.ndarray, candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND with one cursor per term, skipping pruned blocks, and yield (entry, score) for each match."""
        entries = memoryview(self._entries)
        impacts = memoryview(self._impacts)
        starts = self._term_postings[terms]
        ends = self._term_postings[terms + 1]
        # Each cursor is (current entry, posting position, posting list end, maximum impact of the term).
        cursors = list(
            zip(
                *(
                    field.tolist()
                    for field in (
                        self._entries[starts],
                        starts,
                        ends,
                        self._term_max[terms],
                    )
                )
            )
        )
        while True:
            cursors.sort()
            pivot = bisect_left(
                list(accumulate(max_impact for _, _, _, max_impact in cursors)),
                threshold,
            )
            if pivot == len(cursors):
                return
            candidate_idx = bisect_left(
                candidate_blocks, cursors[pivot][0] // BLOCK_ENTRIES
            )
            if candidate_idx == len(candidate_blocks):
                return
            target = max(
                cursors[pivot][0], candidate_blocks[candidate_idx] * BLOCK_ENTRIES
            )
            if cursors[0][0] == target:
                score = sum(
                    impacts[pos] for entry, pos, _, _ in cursors if entry == target
                )
                if score >= threshold:
                    yield target, min(score, 1.0)
                target += 1
            num_lagging = bisect_left(cursors, (target,))
            advanced = (
                (bisect_left(entries, target, pos, end), end, max_impact)
                for _, pos, end, max_impact in cursors[:num_lagging]
            )
            cursors[:num_lagging] = [
                (entries[pos], pos, end, max_impact)
                for pos, end, max_impact in advanced
                if pos < end
            ]
