import hashlib
import re
from collections import defaultdict

import pytest

from meteospark.llm import exact_dedup
from meteospark.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meteospark.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    collect_sorted_tuples,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    decisions = [
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, member in enumerate(sorted(group))
    ]
    return sorted(decisions, key=repr)


@pytest.fixture
def sorted_runs(monkeypatch):
    """Capture the sorted DataFrame before and after materialization, to inspect its plan and rows."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.extend([df, materialize(df)])
        return captured_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    return captured_dfs


def test_edge_case_rows_match_brute_force(spark):
    long_text = prose(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\x0b\x0cb",
        "a b",
        "A b",
        "😀 ",
        " 😀",
        long_text,
        long_text + "x",
    ]
    rows = [
        *enumerate(texts),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "twice"),
        (None, "alone"),
    ]
    rows.append((-1, long_text.replace(" ", "\n")))
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == reference_deduplicate(rows)


def test_large_group_and_common_prefix_use_one_shuffle_without_skew(
    spark, sorted_runs, capsys
):
    rows = [
        (n, "the same" + " " * (n % 7) if n % 3 else "x" * 200 + prose(n % 300, 3))
        for n in range(3000)
    ]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == reference_deduplicate(rows)
    sorted_df, materialized_df = sorted_runs
    assert (
        max(count for _, count in materialized_df.groupBy("range").count().collect())
        < 1200
    )
    plan = get_query_plan(sorted_df, capsys)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("doc_id", [None, 5])
def test_duplicate_ids_do_not_skew_partitions(spark, sorted_runs, doc_id):
    rows = [(doc_id, f"text {n}") for n in range(3000)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == reference_deduplicate(rows)
    assert (
        max(count for _, count in sorted_runs[1].groupBy("range").count().collect())
        < 1200
    )


def test_keeps_smallest_id_when_prefer_longest_is_disabled(spark):
    decisions_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "a b")]), prefer_longest=False
    )
    assert collect_sorted_tuples(decisions_df, "doc_id", "keep_id") == [(1, 1), (2, 1)]


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "b "), (None, "c"), (None, "d"), (4, None)],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "a"),
        (3, "b "),
        (4, None),
        (None, "c"),
        (None, "d"),
    ]
