"""Detect personally identifiable information (PII) with weak supervision, using native Spark expressions.

Regex patterns extract candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates the labelers' accuracies from their agreement across all spans in the corpus.
The resulting soft labels train a logistic classifier, which also uses the span's kind and shape as features and
makes the final prediction.

Texts are read once and never shuffled. A span's evidence is a small bitmask of features, so the corpus aggregates
to a bounded number of distinct bitmasks and their counts. Both models are fitted on those counts.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exp,
    flatten,
    get,
    getbit,
    inline,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meteospark.llm.expressions import constant_array, let, prefix_sums, text_or_empty
from meteospark.llm.label_model import estimate_accuracies, fit_logistic
from meteospark.llm.pii_rules import PII_KINDS, LABELERS, dispatch_by_kind
from meteospark.schema import quoted
from meteospark.workspace import materialize

CONTEXT_CHARS = 40

_SHAPE_PATTERNS = {"is_long": "^.{16}", "has_letter": r"\p{L}", "has_space": " "}

# Features in a span's evidence bitmask, starting from the least significant bit.
FEATURE_NAMES = (*LABELERS, *_SHAPE_PATTERNS, *(kind.name for kind in PII_KINDS))


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler and the classifier weight of each feature."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self, evidence: Column) -> Column:
        terms = (
            getbit(evidence, lit(bit)) * self.weights[feature]
            for bit, feature in enumerate(FEATURE_NAMES)
        )
        return 1 / (1 + exp(-reduce(add, terms)))


def find_pii(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id and detected PII ``spans``, sorted by start and then by ``PII_KINDS`` order.

    Each span has ``kind``, the code point offsets ``start`` and ``end`` (exclusive), ``probability``, and
    ``certain``, which marks kinds that bypass the probability threshold. Spans of different kinds may overlap.
    If no ``model`` is given, one is fitted on ``docs``.

    Null and empty texts have no spans. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input produces no rows.
    """
    candidates = find_candidate_spans(docs, id_column, text_column)
    if model is None:
        candidates = materialize(candidates)
        model = fit_span_model(candidates)

    def score_span(span: Column) -> Column:
        return struct(
            constant_array([kind.name for kind in PII_KINDS], "string")[
                span.kind
            ].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            model.probability(span.evidence).alias("probability"),
            constant_array([kind.certain for kind in PII_KINDS], "boolean")[
                span.kind
            ].alias("certain"),
        )

    spans = transform("candidates", score_span)
    spans = F.filter(
        spans, lambda span: span.certain | (span.probability > min_probability)
    )
    return candidates.select(col("id").alias(id_column), spans.alias("spans"))


def find_candidate_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ``id`` and a sorted array of PII ``candidates``.

    Each candidate has ``start``, ``kind``, ``end`` and ``evidence``. The matched text is not included.
    """
    text = col("text")
    triggers = list(dict.fromkeys(kind.trigger for kind in PII_KINDS))

    def extract_matches_by_kind(is_triggered: Column) -> Column:
        return array(
            *(
                when(
                    is_triggered[triggers.index(kind.trigger)],
                    _extract_matches(text, kind_idx, kind.pattern),
                )
                for kind_idx, kind in enumerate(PII_KINDS)
            )
        )

    def passes_check(span: Column) -> Column:
        return dispatch_by_kind(
            span, lambda kind: kind.check(span.value) if kind.check else None, True
        )

    matches = F.filter(
        let(array(*map(text.rlike, triggers)), extract_matches_by_kind), isnotnull
    )
    spans = F.filter(flatten(transform(matches, _locate_matches)), passes_check)
    input_df = docs.select(
        col(quoted(id_column)).alias("id"), text_or_empty(text_column).alias("text")
    )
    return input_df.select(
        "id", sort_array(transform(spans, _with_evidence)).alias("candidates")
    )


def fit_span_model(
    candidates: DataFrame, max_unsupported_probability: float = 0.1
) -> SpanModel:
    """Fit the label model and classifier on all spans from ``find_candidate_spans``.

    Each labeler votes for only one class, so the class balance cannot be estimated from the votes and a uniform
    prior is used. Soft labels for spans with no positive vote are capped at ``max_unsupported_probability``.
    """
    evidence_counts = sorted(
        candidates.select(inline("candidates")).groupBy("evidence").count().collect()
    )
    evidence, counts = np.array(evidence_counts, np.int64).reshape(-1, 2).T
    features = (evidence[:, None] >> np.arange(len(FEATURE_NAMES))) & 1
    votes = features[:, : len(LABELERS)] * [vote for vote, _ in LABELERS.values()]
    accuracies, soft_labels = estimate_accuracies(votes, counts, positive_share=0.5)
    soft_labels = np.where(
        (votes > 0).any(axis=1),
        soft_labels,
        soft_labels.clip(max=max_unsupported_probability),
    )
    weights = fit_logistic(features, soft_labels, counts)
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(FEATURE_NAMES, weights.tolist())),
    )


def _extract_matches(text: Column, kind_idx: int, pattern: str) -> Column:
    """Return a struct of ``kind``, matched ``values`` and the ``gaps`` around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        matches = struct(
            lit(kind_idx).alias("kind"),
            values.alias("values"),
            split(text, pattern).alias("gaps"),
        )
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _locate_matches(found: Column) -> Column:
    """Convert matches to spans with surrounding context, computing end offsets from cumulative lengths."""
    values, gaps = found["values"], found["gaps"]

    def build_spans(end_offsets: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            preceding_text = concat_ws("", get(values, i - 1), gaps[i])
            return struct(
                found.kind.alias("kind"),
                value.alias("value"),
                end_offsets[i + 1].alias("end"),
                right(preceding_text, lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        return transform(values, build_span)

    return let(
        prefix_sums(
            transform(values, lambda value, i: length(gaps[i]) + length(value))
        ),
        build_spans,
    )


def _with_evidence(span: Column) -> Column:
    flags = [
        *(predicate(span) for _, predicate in LABELERS.values()),
        *map(span.value.rlike, _SHAPE_PATTERNS.values()),
    ]
    kind_bit = constant_array(
        [1 << bit for bit in range(len(flags), len(FEATURE_NAMES))], "bigint"
    )[span.kind]
    evidence = reduce(
        add,
        (flag.cast("bigint") * (1 << bit) for bit, flag in enumerate(flags)),
        kind_bit,
    )
    start = span.end - length(span.value)
    return struct(
        start.alias("start"),
        span.kind.alias("kind"),
        span.end.alias("end"),
        evidence.alias("evidence"),
    )
