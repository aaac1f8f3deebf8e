"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, size

from meteospark.llm.chat import ChatTemplate, format_conversations
from meteospark.llm.queries import compute_formatting_digests
from meteospark.llm.statements import FORMATTING_DIGESTS_SQL
from tests.builders import table
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_query_plan,
    prose,
    collect_sorted_tuples,
)


def conversations(spark, rows):
    turns_df = table(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows
    )
    return turns_df.withColumns(
        {name: lit("extra") for name in ("entry", "turns", "stretch", "formatted")}
    )


def test_sorts_merges_and_masks_turns_in_one_shuffle_without_udfs(spark, capsys):
    rows = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "a < b"),
        (1, 2, "assistant", "</turn>"),
        (1, 1, "user", "\\n"),
    ]
    formatted_df = format_conversations(conversations(spark, rows))
    plan = get_query_plan(formatted_df, capsys)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    expected = r"<turn>user<text>a < b<text>\n</turn><turn>assistant<text><\/turn><text>😀</turn>"
    assert collect_sorted_tuples(
        formatted_df, "n_messages", "formatted", "loss_spans"
    ) == [(2, expected, [(57, 65), (71, 72)])]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|start|]", "[|sep|]\n", "[|end|]\n")]
)
def test_arbitrary_texts_and_roles_round_trip(spark, template):
    rng = random.Random(5)
    markers = [template.opening, template.text, template.closing]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        markers[0][0],
        "\\",
        "\\",
        "$1",
        "\n",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        *(make_adversarial_text() for _ in range(1500)),
    ]
    rows = [
        (
            n % 50,
            n // 50,
            rng.choice(["assistant", "user", make_adversarial_text()]),
            text,
        )
        for n, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        conversations(spark, rng.sample(rows, len(rows))), template
    )
    text = col("formatted")
    parsed_rows = collect_sorted_tuples(
        formatted_df,
        "conv_id",
        template.parse(text),
        template.masked_text(text, col("loss_spans")),
    )
    assert len(parsed_rows) == 50
    for conv_id, turns, masked_text in parsed_rows:
        assert turns == [
            (role, text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert masked_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_ordering_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 0, None, None),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
    ]
    rows.append((None, None, "assistant", "last"))
    expected = "<turn><text></turn><turn>user<text>a<text>a<text>b</turn><turn>assistant<text>last</turn>"
    assert collect_sorted_tuples(
        format_conversations(conversations(spark, rows[::-1])), "formatted"
    ) == [(expected,)]


def test_long_conversation_is_split_into_bounded_parts_with_one_digest(spark):
    rows = [(1, n, "assistant" if n % 3 else "user", f"text {n}") for n in range(2500)]
    rows += [(2, 0, "assistant", "again")] * 1500 + [(3, 0, "user", "short")]
    turns_df = conversations(spark, rows)
    part_sizes = collect_sorted_tuples(
        format_conversations(turns_df),
        "conv_id",
        size(ChatTemplate().parse(col("formatted"))),
    )
    assert part_sizes == [(1, 1024), (1, 1024), (1, 452), (2, 1024), (2, 476), (3, 1)]

    def compute_digest(conv_id):
        lines = [
            f"{role}\n{text}\n"
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        return conv_id, len(lines), hashlib.sha256("".join(lines).encode()).hexdigest()

    assert collect_sorted_tuples(
        compute_formatting_digests(turns_df), "conv_id", "n_turns", "turns_sha256"
    ) == list(map(compute_digest, (1, 2, 3)))


def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark):
    short_rows = [
        (1, turn, "user", text)
        for turn, text in [(-5000, "a"), (3, "b"), (10**12, "c"), (None, "d")]
    ]
    long_rows = [(None, turn, "user", str(turn)) for turn in (None, 0, 1, 2, 3, 4)]
    formatted_df = format_conversations(
        conversations(spark, short_rows + long_rows), part_turns=4
    ).orderBy("conv_id", "part")
    assert [(row.is_cut, row.formatted) for row in formatted_df.collect()] == [
        (True, "<turn>user<text>0<text>1<text>2<text>3"),
        (True, "<text>4"),
        (True, "<text>None</turn>"),
        (False, "<turn>user<text>a<text>b<text>c<text>d</turn>"),
    ]


def test_long_conversations_match_sql_regardless_of_turn_numbering(spark, tmp_path):
    rng = random.Random(8)
    rows = [(1, n, "assistant", f"text {n}") for n in range(1500)]
    turn_numbers_by_conv = {
        2: range(-1100, 1100),
        3: range(0, 1100 * 5000, 5000),
        None: [0] * 1100 + [None] * 1100,
    }
    for conv_id, turn_numbers in turn_numbers_by_conv.items():
        rows += [
            (conv_id, n, rng.choice(["assistant", "user", None]), f"</turn> {n}")
            for n in turn_numbers
        ]
    turns_table = pa.table(dict(zip(("conv_id", "turn", "role", "text"), zip(*rows))))
    expected = run_sql(str(tmp_path), FORMATTING_DIGESTS_SQL, conversations=turns_table)
    assert_tables_equal(
        compute_formatting_digests(conversations(spark, rows)), expected
    )


def test_concatenated_parts_match_unsplit_text_and_loss_mask(spark):
    rng = random.Random(9)
    rows = [
        (1, rng.randrange(-30, 30), rng.choice(["assistant", "<turn>"]), f"<text>{n}")
        for n in range(90)
    ]
    turns_df = conversations(spark, rows)
    (unsplit,) = format_conversations(turns_df).collect()
    text, spans, n_messages = "", [], 0
    for part in format_conversations(turns_df, part_turns=3).orderBy("part").collect():
        spans += [
            (len(text) + start, len(text) + end) for start, end in part.loss_spans
        ]
        text, n_messages = text + part.formatted, n_messages + part.n_messages
    assert (text, spans, n_messages) == (
        unsplit.formatted,
        unsplit.loss_spans,
        unsplit.n_messages,
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate("### ", "#:", "#end")
