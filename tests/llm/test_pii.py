"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from meteospark.llm.label_model import estimate_accuracies, fit_logistic
from meteospark.llm.pii import find_pii, find_candidate_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, get_query_plan, prose


def extract_digits(text):
    return [int(digit) for digit in re.sub("[^0-9]", "", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    return [
        spans
        for _, spans in sorted(find_pii(documents(spark, enumerate(texts))).collect())
    ]


def test_high_confidence_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        "a@b.c",
        "1.2.3.4",
        "4111 1111-1111 1111",
        "+1 (212) 555-0100",
        "256",
        "000255",
        *"@.._-+ 07x😀\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]
    actual = [
        [span[:3] for span in spans if span.certain]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        HIGH_CONFIDENCE_PATTERNS
    )


def test_classifier_adds_only_spans_supported_by_labeling_functions(spark):
    pii_cases = [
        ("Please ask {} today", "name", "Maria Schneider"),
        ("Ask Dr. {} today", "name", "Zorvan Quibble"),
        ("or call {} now", "local_phone", "(212) 555-0100"),
        ("with SSN {}.", "national_id", "219-09-9999"),
        ("was born on {} here", "birth_date", "1980-02-29"),
        ("who lives at {}, alone", "address", "12 Quiet Meadow Lane"),
        ("set password={} first", "secret", "e3b3ed3cc8548923d6"),
        ('set token = "{}" first', "secret", "hunter2hunter"),
        ("pay to {} soon", "account", "4111987611112223"),
    ]
    hard_negatives = [
        "the Golden Gate Bridge",
        "Lorem Ipsum dolor",
        "on 2020-01-01 it rained",
        "ISBN 9780306406157",
    ]
    clean_texts = [
        *hard_negatives,
        *EDGE_CASE_TEXTS,
        *map(prose, range(10)),
        *map(junk, range(3)),
        "Word Word Word Word",
    ]
    texts = [template.format(value) for template, _, value in pii_cases] + clean_texts
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, collect_pii_spans(spark, texts))
    ]
    assert actual == [[(kind, value)] for _, kind, value in pii_cases] + [[]] * len(
        clean_texts
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "x@" + "y." * 100_000 + "z",
        "a@b.cd, " * 5000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        0,
        0,
        0,
        1,
        5000,
    ]


def test_handles_duplicate_rows_and_null_ids_without_shuffle_or_udfs(spark, capsys):
    docs_df = documents(spark, [(None, "a@b.cd")] * 2)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_query_plan(find_candidate_spans(docs_df), capsys),
    )
    assert [(row.doc_id, len(row.spans)) for row in find_pii(docs_df).collect()] == [
        (None, 1)
    ] * 2


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates, soft_labels = estimate_accuracies(patterns, counts, 0.3)
    assert estimates == pytest.approx(accuracies, abs=0.02)
    weights = fit_logistic(
        np.column_stack([patterns, np.ones(len(counts))]), soft_labels, counts
    )
    assert weights[:5] == pytest.approx(np.log(estimates / (1 - estimates)), abs=0.01)
