import re
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from meteospark.llm.license_templates import TEMPLATES
from meteospark.llm.licenses import (
    longest_increasing_subsequence,
    patience_align,
    with_licenses,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_query_plan, prose


def scan(spark, texts, **options):
    notices_by_doc = dict(
        with_licenses(documents(spark, enumerate(texts)), **options)
        .select("doc_id", "licenses")
        .collect()
    )
    return [
        [
            (notice.license, round(notice.coverage, 2), text[notice.start : notice.end])
            for notice in notices_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


@given(st.lists(st.integers(0, 20), unique=True, max_size=8))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert (
        subsequence
        == sorted(subsequence)
        == sorted(subsequence, key=lambda pair: pair[1])
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in zip(pairs, pairs[1:])
    )
    assert len(patience_align(left, left)) == len(left)


def test_aligns_repeated_words_between_anchors():
    assert patience_align("aXaYaZ", "ZaXbaYa") == [
        (0, 1),
        (1, 2),
        (2, 4),
        (3, 5),
        (4, 6),
    ]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{prose(1)}\n{re.sub('[{}]', '', template)}\n{prose(2)}"
        for _, template in TEMPLATES
    ]
    assert [[notice[:2] for notice in notices] for notices in scan(spark, texts)] == [
        [(name, 1)] for name, _ in TEMPLATES
    ]


def test_locates_notices_despite_surrounding_text_and_edits(spark):
    notice = "Released under the MIT License"
    uppercase_notice = "RELEASED!! UNDER!! THE!! MIT!! LICENSE"
    texts = [
        f"İ😀 {uppercase_notice}!!",
        f"{notice}. {notice}.",
        f"{prose(1, 200_000)} {notice}",
        "Given under the MIT license",
    ]
    unlicensed_texts = [
        *EDGE_CASE_TEXTS,
        "Released under the Foo License. MIT",
        "License MIT the under released",
    ]
    assert scan(spark, texts + unlicensed_texts) == [
        [("MIT", 1, uppercase_notice)],
        [("MIT", 1, notice)] * 2,
        [("MIT", 1, notice)],
        [("MIT", 0.8, "under the MIT license")],
        *([] for _ in unlicensed_texts),
    ]


def test_matches_short_notice_with_inserted_clause(spark):
    gnu = "Licensed under the GNU %sGeneral Public License as published by the Free Software Foundation, version 3"
    mit = f"Released under {prose(3, 20)} the MIT License"
    notices = {"GPL-3.0": gnu % "", "LGPL-3.0": gnu % "Lesser ", "MIT": mit}
    texts = [f"{prose(1)} {notice}. {prose(2)}" for notice in notices.values()]
    assert scan(spark, texts) == [
        [(name, 1, notice)] for name, notice in notices.items()
    ]


def test_distant_words_do_not_affect_notice_matching(spark):
    scattered_keywords = "All passengers have rights, but a few seats are reserved"
    notice_with_suffix = "Given under the MIT license, which is just that same old MIT license under which the rest was released"
    notices = scan(spark, [scattered_keywords, notice_with_suffix])
    assert notices == [[], [("MIT", 0.8, "under the MIT license")]]


def test_handles_custom_templates_duplicate_rows_and_null_ids_without_shuffle(
    spark, capsys
):
    docs_df = documents(spark, [(None, "for house use only")] * 2)
    result_df = with_licenses(
        docs_df, [("House", "For {house} use and nothing else")], min_coverage=0.5
    )
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert result_df.columns == docs_df.columns
    assert [row.licenses for row in result_df.collect()] == [
        [("House", 0.5, 0, 13)]
    ] * 2
