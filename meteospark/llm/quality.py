"""Text quality classification using an SVM with Naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented by binary indicators for its word and word-shape n-grams. Each indicator is scaled by the
log ratio of its frequency in high- and low-quality texts. A linear hinge-loss model is fitted on a bounded sample
by dual coordinate descent (Hsieh et al. 2008). Scoring is a single pass over the full texts, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from meteospark.llm.sampling import SampleLimits, sample_labelled_texts
from meteospark.llm.sharing import broadcast_by_value
from meteospark.llm.texts import (
    CharacterBatch,
    map_texts,
    group_ids_from_bounds,
    mix_hash64,
)

# Word shapes capture all-caps text, symbols and repeated words regardless of vocabulary.
# Their low cardinality makes longer n-grams practical.
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3, 4, 6, 8)

# Word and shape n-grams are hashed into separate ranges of this many bits each.
_HASH_BITS = 19
_NUM_FEATURES = 2 << _HASH_BITS

# Sigmoid slope that maps margins of -1 and +1 to scores of about 0.05 and 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        margins = [
            self.weights[features] @ _normalize_ratios(self.ratios, features)
            for features in ngram_indicators(texts)
        ]
        return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * (np.array(margins) + self.bias) / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    cost: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a binary classifier (label 1 versus the rest) on a sample bounded by ``sample_limits``.

    ``cost`` is the SVM C parameter, which trades off hinge loss against regularisation. Rows with a null id or
    label are ignored, and a document with both labels counts towards both classes. With no labels, every score
    is 0.5; with only one class, every score is biased towards that class.
    """
    sample_df = sample_labelled_texts(
        docs, labels, sample_limits, id_column, text_column, label_column
    )
    features = map_texts(ngram_indicators, "text", "array<int>").alias("features")
    table = sample_df.select("draw", sample_df["label"].cast("int"), features).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    feature_indices = list(table["features"].to_numpy()[order])
    targets = np.where(table["label"].to_numpy()[order] == 1, 1.0, -1.0)
    ratios = log_count_ratios(feature_indices, targets)
    feature_values = [
        _normalize_ratios(ratios, indices).astype(np.float32)
        for indices in feature_indices
    ]
    return QualityModel(
        ratios,
        *fit_linear_svm(feature_indices, feature_values, targets, _NUM_FEATURES, cost)
    )


def with_quality_score(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 (higher is better) that depends only on the text.

    Null and empty texts have no n-grams, so their score comes from the bias term alone. An existing
    ``score_column`` is replaced; other columns and duplicate rows are preserved.
    """
    return docs.withColumn(score_column, _score(docs, model, text_column))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Keep rows that score at least ``min_score`` (see ``with_quality_score``), leaving their columns unchanged."""
    return docs.filter(_score(docs, model, text_column) >= min_score)


def ngram_indicators(texts: list[str]) -> list[np.ndarray]:
    """Return the distinct hashed n-gram feature indices for each text.

    Words are split on whitespace, preserving case and punctuation.
    """
    characters = CharacterBatch(texts)
    words = characters.words(~characters.are(np.strings.isspace))
    text_ids = group_ids_from_bounds(words.bounds)
    is_repeat = np.zeros(len(text_ids), np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    first_class, last_class = (
        _character_classes(characters.points[idx])
        for idx in (words.starts, words.ends - 1)
    )
    shapes = mix_hash64(
        first_class << np.uint64(22) | last_class << np.uint64(1) | is_repeat
    )

    keys = []
    for namespace, (tokens, ngram_sizes) in enumerate(
        [(words.hashes, WORD_NGRAM_SIZES), (shapes, SHAPE_NGRAM_SIZES)]
    ):
        ngrams = tokens
        key_offsets = text_ids * _NUM_FEATURES + (namespace << _HASH_BITS)
        for n in range(1, max(ngram_sizes) + 1):
            if n in ngram_sizes:
                buckets = (ngrams >> np.uint64(64 - _HASH_BITS)).view(np.int64)
                keys.append(
                    (key_offsets[: len(ngrams)] + buckets)[
                        text_ids[: len(ngrams)] == text_ids[n - 1 :]
                    ]
                )
            ngrams = mix_hash64(ngrams[:-1]) + tokens[n:]
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    split_indices = np.searchsorted(keys, np.arange(1, len(texts)) * _NUM_FEATURES)
    return np.split((keys & (_NUM_FEATURES - 1)).astype(np.int32), split_indices)


def log_count_ratios(
    feature_indices: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in the positive and negative classes.

    Smoothing adds two pseudo-documents, split in proportion to the class sizes, so unseen features are neutral.
    """
    counts = np.zeros((2, _NUM_FEATURES))
    for indices, target in zip(feature_indices, targets):
        counts[int(target > 0), indices] += 1
    class_sizes = np.bincount(targets > 0, minlength=2)
    if not class_sizes.all():
        return np.zeros(_NUM_FEATURES)
    negative_freq, positive_freq = counts / class_sizes[:, None] + 2 / len(targets)
    return np.log(positive_freq / negative_freq)


def fit_linear_svm(
    feature_indices: list[np.ndarray],
    feature_values: list[np.ndarray],
    targets: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse rows by dual coordinate descent and return its weights and bias."""
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(targets))
    hessian_diagonal = [1.0 + float(row @ row) for row in feature_values]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_violation = 0.0
        for row in rng.permutation(len(targets)):
            gradient = (
                targets[row]
                * (weights.take(feature_indices[row]) @ feature_values[row] + bias)
                - 1
            )
            step = (
                min(max(duals[row] - gradient / hessian_diagonal[row], 0), cost)
                - duals[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[feature_indices[row]] += (
                    step * targets[row] * feature_values[row]
                )
                bias += step * targets[row]
        if max_violation < tolerance:
            break
    return weights, float(bias)


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return map_texts(
        lambda texts: broadcast_model.value.scores(texts), text_column, "double"
    )


def _normalize_ratios(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """L2-normalise a text's log-count ratios so that scores are comparable across text lengths."""
    values = ratios.take(features)
    return values / (np.sqrt(values @ values) or 1.0)


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    """Map uppercase letters to ``A``, other letters to ``a`` and digits to ``0``, leaving the rest unchanged."""
    characters = code_points.view("U1")
    conditions = [
        np.strings.isupper(characters),
        np.strings.isalpha(characters),
        np.strings.isdigit(characters),
    ]
    return np.select(
        conditions, list(map(ord, "Aa0")), code_points.astype(np.int64)
    ).astype(np.uint64)
