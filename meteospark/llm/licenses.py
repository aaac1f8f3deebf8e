"""Detect license notices by aligning texts to license templates with the patience diff algorithm.

Words that occur exactly once in both the template and a text window are anchors. The longest increasing
subsequence of anchors is kept, and the gaps between them are aligned recursively, since more words are unique
within a gap. Coverage is the fraction of template words that are aligned.

A matrix product prefilters texts that are missing too many template words to reach the minimum coverage.
Words are case-insensitive runs of letters and digits. Scanning does not require a shuffle.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from meteospark.llm.license_templates import TEMPLATES
from meteospark.llm.texts import CharacterBatch, map_texts, group_ids_from_bounds

# Maximum notice length relative to its template, to allow for filled-in names and dates.
MAX_WINDOW_RATIO = 1.5
# Extra words allowed even for short templates, e.g. for a clause that names the publisher.
MIN_SLACK_WORDS = 20

_MATCHES_SCHEMA = (
    "array<struct<license STRING, coverage DOUBLE, start BIGINT, end BIGINT>>"
)

Pair = tuple[int, int]


class _Match(NamedTuple):
    """A template match between the inclusive word indices ``first`` and ``last``.

    ``merit`` is the match score: the number of aligned words minus the unaligned words in the template and the span.
    """

    merit: int
    license: str
    coverage: float
    first: int
    last: int


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with the license notices detected in each text.

    Each notice has ``license``, ``coverage``, and the code point offsets ``start`` and ``end`` (exclusive).
    Notices are ordered by position. Overlaps are resolved by match score (aligned minus unaligned words), with
    ties broken by license name. Null and empty texts have no notices. An existing ``licenses`` column is
    replaced; other columns and duplicate rows are preserved.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError("A scan needs templates, and a coverage above 0 and at most 1")
    scanner = _LicenseScanner(
        [
            _Template(name, template_text, min_coverage)
            for name, template_text in templates
        ]
    )
    return docs.withColumn(
        "licenses", map_texts(scanner.scan, text_column, _MATCHES_SCHEMA)
    )


def patience_align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the (left, right) index pairs of aligned words, increasing in both indices."""
    pairs = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        anchors = _find_anchors(left[left_start:left_end], right[right_start:right_end])
        anchors = [
            (left_start + left_idx, right_start + right_idx)
            for left_idx, right_idx in anchors
        ]
        pairs += anchors
        for left_idx, right_idx in [*anchors, (left_end, right_end)] if anchors else ():
            if left_idx > left_start and right_idx > right_start:
                gaps.append((left_start, left_idx, right_start, right_idx))
            left_start, right_start = left_idx + 1, right_idx + 1
    return sorted(pairs)


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs that increases in the second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    result, chain = [], chains[-1] if chains else None
    while chain:
        pair, chain = chain
        result.append(pair)
    return result[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return order-preserving index pairs for words that occur exactly once in each sequence.

    If there are none, fall back to the first occurrence of the least frequent shared word.
    """
    left_counts = Counter(left)
    right_counts = Counter(right)
    positions = {
        word: i
        for i, word in enumerate(right)
        if right_counts[word] == 1 == left_counts[word]
    }
    if positions:
        return longest_increasing_subsequence(
            [(i, positions[word]) for i, word in enumerate(left) if word in positions]
        )
    shared_words = sorted(
        left_counts & right_counts,
        key=lambda word: left_counts[word] + right_counts[word],
    )
    return [(left.index(word), right.index(word)) for word in shared_words[:1]]


class _Template:
    def __init__(self, name: str, template_text: str, min_coverage: float):
        words = CharacterBatch(re.split("[{}]", template_text), lower=True).words()
        if not len(words.hashes):
            raise ValueError(f"The template of {name} has no words")
        self.name = name
        self.words = words.hashes.view(np.int64).tolist()
        self.required = set(
            np.flatnonzero(group_ids_from_bounds(words.bounds) % 2).tolist()
        )
        self.needed = math.ceil(min_coverage * len(self.words) - 1e-9)
        self._phrases = [
            (start, end - 1)
            for start, end in zip(words.bounds[1::2], words.bounds[2::2])
            if end > start
        ]
        self._narrow = math.ceil(MAX_WINDOW_RATIO * len(self.words))
        self._wide = max(self._narrow, len(self.words) + MIN_SLACK_WORDS)

    def matches(self, word_hashes: np.ndarray) -> Iterator[_Match]:
        """Yield matches from windows that begin with a possible start word and contain enough template words."""
        hits = np.flatnonzero(np.isin(word_hashes, self.words))
        window_ends = hits + self._wide
        has_enough_hits = (
            np.searchsorted(hits, window_ends) - np.arange(len(hits)) >= self.needed
        )
        start_words = set(self.words[: len(self.words) - self.needed + 1])
        skip_until = 0
        for start, end in zip(
            hits[has_enough_hits].tolist(), window_ends[has_enough_hits].tolist()
        ):
            if start < skip_until or word_hashes[start] not in start_words:
                continue
            if pairs := self._align(word_hashes[start:end].tolist()):
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                num_unaligned = len(self.words) + (last - first + 1) - 2 * len(pairs)
                yield _Match(
                    len(pairs) - num_unaligned,
                    self.name,
                    len(pairs) / len(self.words),
                    first,
                    last,
                )
                skip_until = skip_until if num_unaligned else last + 1

    def _align(self, window: list[int]) -> list[Pair]:
        """Return the aligned index pairs for a notice in the window, or an empty list if there is no match.

        Try the narrow window first, because words after a notice can make its anchors ambiguous. A phrase in
        braces is a name and must fit within the narrow width: its words mean something else when spread across
        a sentence.
        """
        for width in sorted({self._narrow, self._wide}):
            pairs = patience_align(self.words, self._one_copy(window[:width]))
            positions = dict(pairs)
            is_covered = len(pairs) >= self.needed and self.required <= positions.keys()
            if is_covered and all(
                positions[last] - positions[first] < self._narrow
                for first, last in self._phrases
            ):
                return pairs
        return []

    def _one_copy(self, window: list[int]) -> list[int]:
        """Truncate the window after its last matching word, matching each template word occurrence at most once.

        Return an empty list if too few words match to reach the minimum coverage.
        """
        remaining_counts = Counter(self.words)
        matched_indices = []
        for i, word in enumerate(window):
            if remaining_counts.get(word):
                remaining_counts[word] -= 1
                matched_indices.append(i)
        return (
            window[: matched_indices[-1] + 1]
            if len(matched_indices) >= self.needed
            else []
        )


class _LicenseScanner:
    def __init__(self, templates: list[_Template]):
        self._templates = templates
        self._vocabulary = pd.Index(
            sorted({word for template in templates for word in template.words})
        )
        self._uses, self._requires = np.zeros(
            (2, len(self._vocabulary), len(templates)), np.float32
        )
        for template_idx, template in enumerate(templates):
            term_ids = self._vocabulary.get_indexer(template.words)
            np.add.at(self._uses[:, template_idx], term_ids, 1)
            self._requires[term_ids[sorted(template.required)], template_idx] = 1
        self._needed = np.array([template.needed for template in templates])

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        characters = CharacterBatch(texts, lower=True)
        words = characters.words()
        hashes = words.hashes.view(np.int64)
        # Out-of-vocabulary words get index -1, which maps to an extra last column that is then dropped.
        presence = np.zeros((len(texts), len(self._vocabulary) + 1), np.float32)
        presence[
            group_ids_from_bounds(words.bounds), self._vocabulary.get_indexer(hashes)
        ] = 1
        presence = presence[:, :-1]
        is_candidate = (presence @ self._uses >= self._needed) & (
            presence @ self._requires == self._requires.sum(axis=0)
        )

        notices = [[] for _ in texts]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            word_slice = slice(*words.bounds[row : row + 2])
            templates = (
                self._templates[template_idx]
                for template_idx in np.flatnonzero(is_candidate[row])
            )
            matches = _select_non_overlapping(
                [
                    match
                    for template in templates
                    for match in template.matches(hashes[word_slice])
                ]
            )
            starts, ends = (
                offsets[word_slice] - characters.bounds[row] - 1
                for offsets in (words.starts, words.ends)
            )
            notices[row] = [
                (name, coverage, starts[first], ends[last])
                for _, name, coverage, first, last in matches
            ]
        return notices


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda match: (-match.merit, match.license, match.first)
    ):
        positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(positions):
            selected.append(match)
            covered_positions.update(positions)
    return sorted(selected, key=lambda match: match.first)
