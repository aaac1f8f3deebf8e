import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from meteospark.llm import decontamination
from meteospark.llm.bm25 import BlockMaxIndex
from meteospark.llm.decontamination import (
    LeakRule,
    as_completion_items,
    drop_contaminated,
    find_leaks,
)
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


@pytest.mark.parametrize("common_share", [0.0, 0.3, 0.6, 2.0])
@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7, 1.0])
def test_pruned_search_matches_exhaustive_scoring(threshold, common_share):
    rng = np.random.default_rng(4)
    entries = [rng.zipf(1.3, rng.integers(1, 30)) % 500 for _ in range(150)]
    queries = [
        *(rng.zipf(1.3, rng.integers(0, 80)) % 600 for _ in range(200)),
        *entries[:20],
    ]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    idf = {
        term: math.log1p((150 - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    expected = {}
    for entry_id, entry in enumerate(entries):
        norm = 1.2 * (0.25 + 0.75 * len(entry) / 15)
        weights = {
            term: idf[term] * count / (count + norm)
            for term, count in Counter(entry).items()
        }
        for query_id, query_terms in enumerate(queries):
            score = sum(weights.get(term, 0) for term in set(query_terms)) / sum(
                weights.values()
            )
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    offsets = np.cumsum([0, *map(len, queries)])
    index = BlockMaxIndex(entries, pd.Series(idf), 15, common_share)
    hits = index.search(np.concatenate(queries), offsets[:-1], offsets[1:], threshold)
    assert expected and {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [1_000_000, 700])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    items = [
        (item_id, prose(item_id, 25), prose(-item_id - 500, 10))
        for item_id in range(20)
    ]
    items += [
        (20, prose(20, 400), "yes"),
        (21, None, prose(21, 12)),
        (22, "th er", None),
        (23, None, None),
        items[0],
    ]
    items.append((None, prose(24, 12), ""))
    item_texts = [f"{question or ''}\n{answer or ''}" for _, question, answer in items]
    edited_words = item_texts[2].split()
    edited_words[8] = edited_words[30] = "changed"
    contaminated = [
        (
            f"{prose(1000 + offset, offset)} {item_texts[0]} {prose(2000 + offset, 150)}",
            0,
        )
        for offset in range(0, 140, 7)
    ]
    contaminated += [
        ("!! ".join(item_texts[1].upper().split()), 1),
        (" ".join(edited_words), 2),
        (items[3][1], 3),
        (f"{prose(3000, 150_000)} {item_texts[4]}", 4),
        (f"{prose(3001)} {item_texts[20]}", 20),
        (item_texts[21], 21),
        (item_texts[-1], None),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "th er",
        items[5][2],
        " ".join(sorted(item_texts[6].split())),
        *map(prose, range(100, 200)),
    ]
    rows = [
        *enumerate([text for text, _ in contaminated] + clean_texts),
        (None, item_texts[7]),
        (None, item_texts[7]),
    ]

    leaks = find_leaks(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    expected = [
        (doc_id, item_id) for doc_id, (_, item_id) in enumerate(contaminated)
    ] + [(None, 7)] * 2
    assert Counter((leak.doc_id, leak.item_id) for leak in leaks) == Counter(expected)
    overlaps = {
        leak.item_id: (leak.question_overlap, leak.answer_overlap) for leak in leaks
    }
    assert [overlaps[item_id] for item_id in (1, 2, 3, 20)] == [
        (1, 1),
        (0.96, 0.9),
        (1, 0),
        (1, 1),
    ]


def reference_contains_item(doc_words, question, answer, rule):
    def compute_overlap(words, window_text):
        n = min(rule.run_words, len(words))
        match_starts = [
            i
            for i in range(len(words) - n + 1)
            if f" {' '.join(words[i : i + n])} " in window_text
        ]
        return len({i + offset for i in match_starts for offset in range(n)}) / len(
            words
        )

    stride = rule.entry_words
    margin = len(question + answer)
    for start in range(0, max(1, len(doc_words) - stride), stride):
        window_text = f" {' '.join(doc_words[max(0, start - margin) : start + 2 * stride + margin])} "
        if rule.holds(
            compute_overlap(question, window_text), compute_overlap(answer, window_text)
        ):
            return True
    return False


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(entry_words=8), LeakRule(run_words=1), LeakRule(run_words=7)],
)
def test_partial_overlap_detection_matches_brute_force(spark, rule):
    rng = random.Random(3)
    lengths = [(5, 3), (6, 6), (10, 60), (24, 12), (25, 10), (40, 20), (150, 30)]
    items = [
        (prose(n, question_len).split(), prose(n + 50, answer_len).split())
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    items += [
        (prose(70, 12).split() + prose(n, 12).split(), prose(n + 50, 6).split())
        for n in range(10, 16)
    ]
    items.append(
        (prose(80, 3).split() * 4 + prose(81, 12).split(), prose(82, 6).split())
    )

    def make_filler(max_words):
        return prose(rng.randrange(100, 10**9), rng.randint(0, max_words)).split()

    def interleave_filler(words, max_gap):
        return [
            word
            for i in range(0, len(words), 6)
            for word in words[i : i + 3] + make_filler(max_gap)
        ]

    texts = []
    for question, answer in items:
        excerpts = [
            question,
            question[: math.ceil(0.8 * len(question))],
            question[: len(question) // 2],
            answer,
        ]
        excerpts.append(
            question[len(question) // 2 :] + answer[: math.ceil(len(answer) / 2)]
        )
        excerpts += [
            interleave_filler(question, gap) + interleave_filler(answer, gap)
            for gap in (0, 5, 10, 20, 40, 60, 80, 120)
        ]
        texts += [
            make_filler(150) + excerpt + make_filler(150) for excerpt in excerpts
        ] + excerpts[:5]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(n, *map(" ".join, item)) for n, item in enumerate(items)],
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if reference_contains_item(text, *item, rule)
    }
    assert (
        expected
        and set(
            collect_sorted_tuples(
                find_leaks(docs_df, benchmark_df, rule), "doc_id", "item_id"
            )
        )
        == expected
    )


def test_short_question_requires_answer_overlap(spark):
    items_df = table(spark, BENCHMARK_SCHEMA, [(1, "Why?", prose(1, 30))])
    docs_df = documents(
        spark, enumerate([f"Why {prose(2)}", f"Why {prose(1, 15)}", prose(1, 30)])
    )
    assert collect_sorted_tuples(
        find_leaks(docs_df, items_df), "doc_id", "question_overlap", "answer_overlap"
    ) == [(1, 1, 0.5)]


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    benchmark_df = table(
        spark, "item_id BIGINT, text STRING", [(1, prose(1, 30)), (2, None)]
    )
    items_df = as_completion_items(benchmark_df)
    assert all(
        item.question + item.answer == (item.text or "") for item in items_df.collect()
    )
    docs_df = documents(
        spark,
        [
            (1, prose(1, 50)),
            (1, "clean"),
            (None, prose(1, 30)),
            (None, None),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (None, None),
        (None, None),
    ]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
