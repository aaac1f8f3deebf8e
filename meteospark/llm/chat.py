"""Format conversations for training and compute their loss masks, using only native Spark expressions.

The turns of each conversation are collected and sorted, consecutive turns with the same role are merged into one
message, and the messages are concatenated::

    <turn>user<text>Hello<text>Anyone there?</turn><turn>assistant<text>Yes.</turn>

Markers inside a text are escaped by inserting a backslash after their first character, even if there are already
backslashes there. Escaping is lossless, prevents turn injection, and leaves all other text unchanged.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from meteospark.llm.expressions import let, prefix_sums, text_or_empty
from meteospark.operators.hot_keys import GROUP_SIZE_COLUMN, count_rows_by_key
from meteospark.operators.joins import LookupTable

TURNS_PER_PART = 1024

_LAST_CHUNK_ID = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that open a message, precede each of its texts, and close it.

    All markers must start with the same character, which may not appear elsewhere in them. No marker may be a
    prefix of another.
    """

    opening: str = "<turn>"
    text: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers, prefix = astuple(self), self.opening[:1]
        is_invalid = any(
            len(marker) < 2 or marker.rfind(prefix) != 0 or "\\" in marker
            for marker in markers
        )
        if is_invalid or any(
            left.startswith(right) for left, right in permutations(markers, 2)
        ):
            raise ValueError(f"These markers cannot be escaped reversibly: {markers}")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._lead_of_marker(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._lead_of_marker(r"\\"), "$1")

    def parse(self, formatted: Column, continued_role: Column | None = None) -> Column:
        """Parse formatted text back into its unmerged turns, as an array of ``role`` and ``text`` structs.

        If the text starts mid-message, that message's turns are assigned ``continued_role``.
        """

        def parse_message(message: Column, idx: Column) -> Column:
            def build_turns(fields: Column) -> Column:
                role = (
                    when(idx > 0, self.unescape(fields[0]))
                    .otherwise(continued_role)
                    .alias("role")
                )
                return transform(
                    _array_tail(fields),
                    lambda text: struct(role, self.unescape(text).alias("text")),
                )

            return let(split(message, re.escape(self.text)), build_turns)

        messages = split(replace(formatted, lit(self.closing)), re.escape(self.opening))
        return flatten(transform(messages, parse_message))

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

        def extract_spans(text: Column) -> Column:
            return transform(
                spans,
                lambda span: self.unescape(
                    text.substr(span.start + 1, span.end - span.start)
                ),
            )

        return array_join(let(formatted, extract_spans), "")

    def _lead_of_marker(self, escape_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        return rf"({re.escape(self.opening[0])}){escape_pattern}(?=\\*+(?:{suffixes}))"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with loss spans.

    Returns ``conv_id``, ``part``, ``n_messages``, ``formatted``, ``loss_spans``, ``is_cut`` and ``continued_role``.
    Each span holds the ``start`` and exclusive ``end`` offsets, in code points, of a text whose role is in
    ``loss_roles``.

    A conversation with at most ``part_turns`` turns produces one row, regardless of gaps in its turn numbers. Longer
    conversations are flagged ``is_cut`` and split at turn numbers that are multiples of ``part_turns``; chunks that
    are still too large because of duplicate turn numbers are split again. Concatenating the rows in ``part`` order
    reproduces the unsplit text. A message that spans several rows is counted in the first, and the later rows carry
    its role in ``continued_role``, which is otherwise null.

    Null roles and texts are treated as empty strings. Ties on turn number are broken by role and text, and null turn
    numbers sort last. Duplicate rows are retained, and rows with a null id form a single conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    entry = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    chunk_keys = ("conv_id", "is_cut", "stretch")
    rank = row_number().over(Window.partitionBy(*chunk_keys).orderBy("entry")) - 1
    flagged, needs_split = _flag_long_conversations(
        turns.select("conv_id", entry.alias("entry")), part_turns
    )
    grouped = (
        flagged.withColumn(
            "stretch",
            expr(
                f"if(is_cut, coalesce(entry.turn DIV {part_turns}, {_LAST_CHUNK_ID}), 0)"
            ),
        )
        .withColumn("overflow", floor(rank / part_turns))
        .groupBy(*chunk_keys, "overflow")
        .agg(sort_array(collect_list("entry")).alias("turns"))
    )
    parts = grouped.withColumns({"continues": lit(False), "stays_open": lit(False)})
    if needs_split:
        parts = parts.filter("NOT is_cut").unionByName(
            _flag_part_boundaries(grouped.filter("is_cut"))
        )
    continues = col("continues")
    return (
        parts.withColumn("messages", _merge_consecutive_turns(col("turns")))
        .withColumn(
            "pieces",
            _render_segments(
                col("messages"), continues, col("stays_open"), template, loss_roles
            ),
        )
        .select(
            "conv_id",
            struct("stretch", "overflow").alias("part"),
            (size("messages") - continues.cast("bigint")).alias("n_messages"),
            array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
            "is_cut",
            when(continues, col("turns")[0].role).alias("continued_role"),
        )
    )


def _flag_long_conversations(
    turns: DataFrame, part_turns: int
) -> tuple[DataFrame, bool]:
    """Return the turns with an ``is_cut`` flag, and whether any conversation exceeds ``part_turns``.

    Counting reads only the id column. The join key is a hash of the id so that null ids match.
    """
    keyed = turns.withColumn("conv_key", xxhash64("conv_id"))
    turn_counts = count_rows_by_key(keyed, ["conv_key"]).withColumn(
        "is_cut", col(GROUP_SIZE_COLUMN) > part_turns
    )
    oversized = LookupTable(turn_counts.filter("is_cut"), ["conv_key"], F.count("*"))
    (count,) = oversized.metrics
    flagged = (
        oversized.join(keyed).fillna({"is_cut": False})
        if count
        else turns.withColumn("is_cut", lit(False))
    )
    return flagged, count > 0


def _flag_part_boundaries(parts: DataFrame) -> DataFrame:
    """Flag parts that start mid-message (``continues``) or end mid-message (``stays_open``).

    The per-conversation window shuffles only each part's first and last role to a single task, never the texts.
    """
    # A struct join key is null-safe: structs compare equal even when both contain a null id.
    keyed = parts.withColumn("part_key", struct("conv_id", "stretch", "overflow"))
    roles = keyed.selectExpr(
        "part_key",
        "turns[0].role AS first_role",
        "element_at(turns, -1).role AS last_role",
    )
    conv_window = Window.partitionBy("part_key.conv_id").orderBy(
        "part_key.stretch", "part_key.overflow"
    )
    boundary_flags = roles.select(
        "part_key",
        lag("last_role")
        .over(conv_window)
        .eqNullSafe(col("first_role"))
        .alias("continues"),
        lead("first_role")
        .over(conv_window)
        .eqNullSafe(col("last_role"))
        .alias("stays_open"),
    )
    return keyed.join(boundary_flags, "part_key", "left").drop("part_key")


def _merge_consecutive_turns(turns: Column) -> Column:
    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        extended_message = last_message.withField(
            "texts", array_append(last_message.texts, turn.text)
        )
        merged = array_append(
            F.slice(messages, 1, size(messages) - 1), extended_message
        )
        appended = array_append(
            messages, struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        )
        return when(last_message.role == turn.role, merged).otherwise(appended)

    return aggregate(
        turns,
        F.array().cast("array<struct<role STRING, texts ARRAY<STRING>>>"),
        merge_turn,
    )


def _render_segments(
    messages: Column,
    continues: Column,
    stays_open: Column,
    template: ChatTemplate,
    loss_roles: Sequence[str],
) -> Column:
    """Render messages as an array of segments, each with its ``text`` and a ``loss`` flag."""

    def segment(text: Column, loss: Column | bool = False) -> Column:
        return F.array(struct(text.alias("text"), lit(loss).alias("loss")))

    def render_message(msg: Column, idx: Column) -> Column:
        def render_text(text: Column) -> Column:
            return concat(
                segment(lit(template.text)),
                segment(template.escape(text), msg.role.isin(*loss_roles)),
            )

        opening = concat(lit(template.opening), template.escape(msg.role))
        header = when(continues & (idx == 0), "").otherwise(opening)
        footer = when(stays_open & (idx == size(messages) - 1), "").otherwise(
            template.closing
        )
        return concat(
            segment(header), flatten(transform(msg.texts, render_text)), segment(footer)
        )

    return flatten(transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def build_spans(offsets: Column) -> Column:
        def to_span(segment: Column, idx: Column) -> Column:
            return when(
                segment.loss,
                struct(offsets[idx].alias("start"), offsets[idx + 1].alias("end")),
            )

        return F.filter(transform(segments, to_span), isnotnull)

    return let(
        prefix_sums(transform(segments, lambda segment: length(segment.text))),
        build_spans,
    )


def _array_tail(array: Column) -> Column:
    return F.filter(array, lambda _, idx: idx > 0)
