import numpy as np
import pytest

from meteospark.llm import language
from meteospark.llm.language import fit_language_model, with_language
from meteospark.llm.quality import (
    drop_low_quality,
    fit_linear_svm,
    fit_quality_model,
    ngram_indicators,
    with_quality_score,
)
from meteospark.llm.sampling import SampleLimits
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    junk,
    get_query_plan,
    prose,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=60))

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ weights[:3] + weights[3])).sum()
        )

    solution = np.append(
        *fit_linear_svm(
            [np.arange(3)] * 60,
            list(features),
            labels,
            3,
            0.5,
            tolerance=1e-7,
            max_passes=5000,
        )
    )
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (500, 4))
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a a", "a", "", "a b c d e f g h i j", "雪 !", ""]
    batch_features = zip(
        ngram_indicators(texts), language.compute_ngram_presence(texts, 4)
    )
    for text, (indicators, presence) in zip(texts, batch_features):
        assert np.array_equal(indicators, ngram_indicators([text])[0])
        assert np.array_equal(presence, language.compute_ngram_presence([text], 4)[0])


def test_predicts_quality_of_unseen_texts(spark, capsys):
    rows = [(n, junk(n) if n % 4 == 0 else prose(n, 10 + n % 150)) for n in range(600)]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (2, 0),
        (None, 0),
        (401, None),
        (9999, 0),
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (601, prose(1, 200_000)),
        rows[0],
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    model = fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), SampleLimits(rows=300)
    )

    scored_df = with_quality_score(docs_df, model)
    assert scored_df.columns == docs_df.columns and "Exchange" not in get_query_plan(
        scored_df, capsys
    )
    scores = collect_sorted_tuples(scored_df, "doc_id", "score")
    assert len(scores) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all((score >= 0.5) == (n % 4 > 0) for n, score in scores if (n or 0) >= 400)
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        score >= 0.5 for _, score in scores
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0)], 0, 0.1)]
)
def test_scores_are_uniform_when_a_label_class_is_missing(spark, labels, low, high):
    model = fit_quality_model(
        documents(spark, [(1, "some text")]), table(spark, LABELS_SCHEMA, labels)
    )
    assert all(
        low <= score <= high for score in model.scores(["", "some text", "other"])
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f"  {text.lower()}  "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        } - {" ", "  "}

    texts = ["banana band", "Ban an ant", "zzz"]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(
        language._build_landmark_kernel(texts, 3).apply(texts)[0], expected
    )


def test_predicts_language_of_unseen_texts_without_truncation(spark, capsys):
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 5 + n % 40, languages[n % 3]), languages[n % 3])
        for n in range(450)
    ]
    invalid_rows = [
        (500, "123", "numbers"),
        (501, "words", None),
        (None, "words", "nameless"),
        (502, None, "en"),
        rows[0],
    ]
    model = fit_language_model(
        documents(spark, rows[:300] + invalid_rows, ", lang STRING"), landmarks=40
    )
    assert model.languages == ("de", "en", "ru")

    long_prefix_row = (600, "1234 " * 200_000 + prose(1, 50, "de"), "de")
    holdout_rows = [
        *rows[300:],
        rows[300],
        long_prefix_row,
        *((None, text, "und") for text in EDGE_CASE_TEXTS[:4]),
    ]
    predictions_df = with_language(
        documents(spark, holdout_rows, ", lang STRING"), model
    )
    plan = get_query_plan(predictions_df, capsys)
    assert plan.count("scan_texts") == 1 and "Exchange" not in plan
    results = collect_sorted_tuples(predictions_df, "lang", "lang_pred", "score")
    assert len(results) == len(holdout_rows) and all(
        label == prediction for label, prediction, _ in results
    )
    assert all(
        score == 0 if prediction == "und" else 0.4 < score <= 1
        for _, prediction, score in results
    )
