"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

Documents are split into passages with 50% overlap, and questions into index entries of at most half a passage, so
a quoted entry is always fully contained in some passage. The answer is indexed instead when the question is too
short to indicate a leak on its own. Each passage is run as a query against the index, and hits that reach the score
threshold are verified by n-gram overlap with the item's question and answer.

The index terms are the same word n-grams, and each entry's threshold is derived from the minimum overlap that
verification accepts. Retrieval therefore finds every leak that a brute-force check of all item-passage pairs would.

Words are case-insensitive sequences of letters and digits. Documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    inline_outer,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from meteospark.llm.bm25 import BlockMaxIndex
from meteospark.llm.expressions import text_or_empty
from meteospark.llm.sharing import broadcast_by_value
from meteospark.llm.texts import (
    CharacterBatch,
    WordBatch,
    map_texts,
    concat_ranges,
    mix_hash64,
)
from meteospark.operators.joins import join_lookup
from meteospark.schema import quoted
from meteospark.workspace import materialize, materialize_with_metrics

# Target number of benchmark words indexed and broadcast per shard. Each shard requires a scan of the documents.
INDEX_WORDS = 2_000_000

_LEAKS_SCHEMA = "array<struct<item_key BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE>>"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length ``run_words`` that
    also occur in a passage, extended on both sides by the item's length. Either both overlaps must reach
    ``min_overlap``, or the question overlap must reach ``min_question_overlap``. Items shorter than
    ``min_item_words`` words are ignored because they can match by chance. A question below that length is also
    insufficient on its own if its answer is longer.
    """

    entry_words: int = 64
    run_words: int = 3
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_item_words: int = 5

    def __post_init__(self):
        if (
            min(self.entry_words, self.run_words, self.min_item_words) < 1
            or not 0 < self.least_overlap <= 1
        ):
            raise ValueError(
                "Word counts must be positive, and the lesser overlap above 0 and at most 1"
            )

    @property
    def least_overlap(self) -> float:
        return min(self.min_overlap, self.min_question_overlap)

    def holds(self, question: float, answer: float, needs_answer: bool = False) -> bool:
        return min(question, answer) >= self.min_overlap or (
            question >= self.min_question_overlap and not needs_answer
        )


def as_completion_items(benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Split each text into a ``question`` and an ``answer``, which is its last third aligned to a word boundary."""
    text = text_or_empty(text_column)
    answer = regexp_replace(right(text, (length(text) / 3).cast("int")), r"^\S*", "")
    return benchmark.withColumns(
        {"question": left(text, length(text) - length(answer)), "answer": answer}
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item it contains.

    ``items`` must have ``item_id``, ``question`` and ``answer``. The output has the document id, ``item_id``, the
    best match's ``score``, ``question_overlap`` and ``answer_overlap``, and ``document_key``. The score is the BM25
    score normalised by the retrieved entry's score against itself.

    Null texts are treated as empty and never match. An item missing its question or answer is matched on the other.
    Null ids are preserved. Duplicate documents are reported once per occurrence, while items are deduplicated. Other
    columns are ignored, and no rows are returned if either input is empty.
    """
    hash_cols = [_hash_word_ngrams(name).alias(name) for name in ("question", "answer")]
    hash_cols += [
        _hash_word_ngrams(name, rule.run_words).alias(f"{name}_runs")
        for name in ("question", "answer")
    ]
    needs_answer = f"size(question) < least({rule.min_item_words}, size(answer))"
    hashed_items = items.select("item_id", *hash_cols).selectExpr(
        "item_id",
        "question",
        "answer",
        "concat(question, answer) AS words",
        f"{needs_answer} AS needs_answer",
        f"if({needs_answer}, answer_runs, question_runs) AS runs",
    )
    hashed_items, num_words, num_ngrams, num_entries = materialize_with_metrics(
        hashed_items.where(size("words") >= rule.min_item_words)
        .distinct()
        .withColumns(
            {
                "item_key": xxhash64("item_id", "words", size("answer")),
                "entries": _entries(rule),
            }
        ),
        *(coalesce(F.sum(size(name)), lit(0)) for name in ("words", "runs", "entries")),
    )
    postings = hashed_items.selectExpr("explode(entries) AS entry").selectExpr(
        "explode(array_distinct(entry)) AS term"
    )
    idf = postings.groupBy("term").agg(
        expr(f"log1p(({num_entries} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf")
    )

    def match_shard(shard: DataFrame) -> DataFrame:
        shard_idf = idf.join(
            shard.selectExpr("explode(runs) AS term").distinct(), "term", "left_semi"
        )
        detector = broadcast_by_value(
            docs.sparkSession,
            _LeakDetector(shard, shard_idf, num_ngrams / max(num_entries, 1), rule),
        )
        leaks = inline_outer(
            map_texts(
                lambda texts: detector.value.find(texts), text_column, _LEAKS_SCHEMA
            )
        )
        scanned = docs.select(
            col(quoted(id_column)).alias("id"),
            document_key(id_column, text_column),
            leaks,
        )
        shard_matches = materialize(scanned.where("score IS NOT NULL"))
        detector.unpersist()
        return shard_matches.join(
            broadcast(shard.select("item_key", "item_id")), "item_key"
        )

    num_shards = max(1, math.ceil(num_words / INDEX_WORDS))
    matches = (
        match_shard(hashed_items.where(pmod("item_key", lit(num_shards)) == i))
        for i in range(num_shards)
    )
    return reduce(DataFrame.union, matches).select(
        col("id").alias(id_column),
        "item_id",
        "score",
        "question_overlap",
        "answer_overlap",
        "document_key",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    contaminated_keys = (
        find_leaks(docs, items, rule, id_column, text_column)
        .select("document_key")
        .distinct()
    )
    keyed = docs.select(
        document_key(id_column, text_column), struct("*").alias("document")
    )
    return join_lookup(keyed, contaminated_keys, ["document_key"], "left_anti").select(
        "document.*"
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build the key for joining leaks back to documents, even when ids are null or duplicated."""
    return xxhash64(quoted(id_column), quoted(text_column)).alias("document_key")


def _hash_word_ngrams(column: str, run_words: int = 1) -> Column:
    """Hash each n-gram of ``run_words`` words. A shorter text is treated as a single n-gram."""

    def hash_batch(texts: list[str]) -> list[np.ndarray]:
        words = CharacterBatch(texts, lower=True).words()
        return [
            _runs(hashes, min(run_words, len(hashes)))
            for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]

    return map_texts(hash_batch, column, "array<bigint>")


def _runs(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    ngram_hashes = word_hashes
    for offset in range(1, ngram_size):
        ngram_hashes = mix_hash64(ngram_hashes[:-1]) + word_hashes[offset:]
    return ngram_hashes.view(np.int64)


def _entries(rule: LeakRule) -> Column:
    """Split an item's n-grams (``runs``) evenly into the fewest index entries that fit ``rule.entry_words``."""
    num_ngrams = size("runs").cast("bigint")
    num_entries = ceil(num_ngrams / rule.entry_words)

    def slice_entry(idx: Column) -> Column:
        start, end = (
            floor(num_ngrams * bound / num_entries).cast("int")
            for bound in (idx, idx + 1)
        )
        return F.slice("runs", start + 1, end - start)

    return transform(sequence(lit(0), num_entries - 1), slice_entry)


class _LeakDetector:
    """Leak detector for one benchmark shard, backed by a BM25 index."""

    def __init__(
        self, shard: DataFrame, idf: DataFrame, mean_length: float, rule: LeakRule
    ):
        selected = shard.selectExpr(
            "item_key",
            "words",
            "size(question) AS question_words",
            "entries",
            "needs_answer",
        )
        items = selected.toArrow().sort_by("item_key")
        entries = items["entries"].combine_chunks()
        idf_weights = idf.toArrow().to_pandas().set_index("term")["idf"]
        entry_ngrams = list(entries.flatten().to_numpy(zero_copy_only=False))
        self._rule = rule
        self._keys, self._words, self._question_words = (
            column.to_numpy() for column in items.columns[:3]
        )
        self._entry_items = entries.value_parent_indices().to_numpy()
        self._index = (
            BlockMaxIndex(entry_ngrams, idf_weights, mean_length)
            if entry_ngrams
            else None
        )
        if not self._index:
            return

        item_lengths = np.array([len(words) for words in self._words])
        answer_lengths = item_lengths - self._question_words
        self._needs_answer = items["needs_answer"].to_numpy()
        indexed_lengths = np.where(
            self._needs_answer, answer_lengths, self._question_words
        )
        ngram_sizes = np.minimum(indexed_lengths, rule.run_words)
        self._run_lengths = np.unique(ngram_sizes).tolist()
        self._reach = np.ceil(item_lengths / rule.entry_words).astype(np.int64)
        # A leak matches the fewest n-grams when none of them overlap. The matches fall within ``_reach`` strides of
        # a passage, a span covered by ``_reach + 1`` passages. By the pigeonhole principle, one of those passages
        # contains at least a proportional share of the matches for some entry.
        min_matches = np.ceil(
            rule.least_overlap * indexed_lengths / ngram_sizes - _ROUNDING_TOLERANCE
        )
        min_ratios = (
            min_matches / (indexed_lengths - ngram_sizes + 1) / (self._reach + 1)
        )
        min_hits = np.ceil(
            min_ratios[self._entry_items] * [len(terms) for terms in entry_ngrams]
            - _ROUNDING_TOLERANCE
        )
        self._thresholds = self._index.least_scores(min_hits)
        self._index.grant_common_terms(self._thresholds / 2)

    def find(self, texts: list[str]) -> list[list[tuple]]:
        best_matches = [{} for _ in texts]
        for doc_idx, item_key, *scores in self._verified(texts) if self._index else ():
            best_matches[doc_idx][item_key] = max(
                scores, best_matches[doc_idx].get(item_key, scores), key=sum
            )
        return [
            [(item_key, *scores) for item_key, scores in leaks.items()]
            for leaks in best_matches
        ]

    def _verified(self, texts: list[str]) -> Iterator[tuple]:
        words = CharacterBatch(texts, lower=True).words()
        hashes = words.hashes.view(np.int64)
        bounds = words.bounds
        stride = self._rule.entry_words
        passage_counts = np.maximum(1, (np.diff(bounds) - 1) // stride)
        doc_indices = np.arange(len(texts)).repeat(passage_counts)
        starts = bounds[doc_indices] + stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + 2 * stride, bounds[doc_indices + 1])
        for (passage, item), score in self._candidates(
            words, doc_indices, starts, ends
        ).items():
            doc_idx = doc_indices[passage]
            item_words = self._words[item].tolist()
            question_length = self._question_words[item]
            context_start = starts[passage] - len(item_words)
            context_end = ends[passage] + len(item_words)
            context = hashes[
                max(context_start, bounds[doc_idx]) : min(
                    context_end, bounds[doc_idx + 1]
                )
            ].tolist()
            parts = (
                item_words[:question_length] or item_words,
                item_words[question_length:] or item_words,
            )
            overlaps = [
                _compute_ngram_overlap(part, context, self._rule.run_words)
                for part in parts
            ]
            if self._rule.holds(
                *overlaps, needs_answer=question_length > 0 and self._needs_answer[item]
            ):
                yield doc_idx, int(self._keys[item]), score, *overlaps

    def _candidates(
        self,
        words: WordBatch,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> dict:
        """Return the best score per candidate (passage, item) pair, including passages within ``_reach`` of a hit."""
        scores = {}
        for ngram_size in self._run_lengths:
            ngram_ends = np.clip(
                words.bounds[doc_indices + 1] - ngram_size + 1, starts, ends
            )
            hits = self._index.search(
                _runs(words.hashes, ngram_size), starts, ngram_ends, self._thresholds
            )
            for hit, entry, score in hits:
                item = self._entry_items[entry]
                for idx in range(
                    max(hit - self._reach[item], 0),
                    min(hit + self._reach[item] + 1, len(doc_indices)),
                ):
                    if doc_indices[idx] == doc_indices[hit]:
                        scores[idx, item] = max(score, scores.get((idx, item), 0))
        return scores


def _compute_ngram_overlap(
    target: list[int], context: list[int], run_words: int
) -> float:
    """Return the fraction of words in ``target`` covered by an n-gram that also occurs in ``context``."""
    n = min(run_words, len(target))
    target_ngrams, context_ngrams = (
        zip(*(words[start:] for start in range(n))) for words in (target, context)
    )
    context_set = set(context_ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(target_ngrams)
        if ngram in context_set
        for offset in range(n)
    }
    return len(covered) / len(target)
