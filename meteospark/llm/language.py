"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share. It
is normalised so that self-similarity is 1. A one-vs-rest kernel ridge regression is fitted on a small set of
landmark texts (Nystroem approximation). Fitting and scoring use batched matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array

from meteospark.llm.sampling import SampleLimits, sample_labelled_texts
from meteospark.llm.sharing import broadcast_by_value
from meteospark.llm.texts import (
    CharacterBatch,
    map_texts,
    group_ids_from_bounds,
    iter_slices,
)
from meteospark.workspace import materialize_with_metrics, scratch_scope

UNDETERMINED = "und"

# Number of bits in an n-gram hash, which determines the width of the feature matrices.
_HASH_BITS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum number of partial sums of the normal equations collected to the driver.
_NUM_PARTIAL_SUMS = 16


@dataclass(frozen=True)
class KernelMap:
    """Linear map over a text's kernel values with the landmarks, with one weight per landmark n-gram and output."""

    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def apply(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs for each text and a mask of the texts that contain a letter."""
        presence = compute_ngram_presence(texts, self.max_gram)
        ngram_counts = np.array([np.count_nonzero(row) for row in presence])
        features = presence.take(self.grams, axis=1).astype(self.weights.dtype)
        return (
            features @ self.weights / np.sqrt(np.maximum(ngram_counts, 1))[:, None],
            ngram_counts > 0,
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...] = ()
    decision: KernelMap | None = None

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if self.decision is None:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores, has_letter = self.decision.apply(texts)
        return [
            (self.languages[best_idx], score) if is_valid else (UNDETERMINED, 0.0)
            for best_idx, score, is_valid in zip(
                scores.argmax(axis=1), scores.max(axis=1).clip(0, 1), has_letter
            )
        ]


@scratch_scope()
def fit_language_model(
    docs: DataFrame,
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=128 << 20),
    landmarks: int = 384,
    max_gram: int = 4,
    ridge: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on labelled texts, sampled up to the limits in ``sample``.

    The first texts sampled are used as landmarks. Rows with a null id or label and texts without letters are
    excluded. If no rows remain, the model predicts ``UNDETERMINED`` for every text.
    """
    train_df = sample_labelled_texts(
        docs, None, sample, id_column, text_column, label_column
    )
    train_df = train_df.withColumn("label", col("label").cast("string")).filter(
        col("text").rlike(r"\p{L}")
    )
    train_df, languages = materialize_with_metrics(
        train_df, sort_array(collect_set("label"))
    )
    if not languages:
        return LanguageModel()
    train_df = train_df.coalesce(_NUM_PARTIAL_SUMS)
    kernel = _build_landmark_kernel(
        [row.text for row in train_df.orderBy("draw").limit(landmarks).collect()],
        max_gram,
    )
    gram_matrix, moments = _compute_normal_equations(train_df, kernel, languages)
    # Use least squares because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * (kernel.weights.T @ kernel.weights), moments, rcond=1e-10
    )[0]
    return LanguageModel(
        tuple(languages),
        KernelMap(max_gram, kernel.grams, kernel.weights @ coefficients),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score`` in [0, 1], based solely on each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0. Ties are broken by language name. Existing
    columns with the same names are overwritten; all other columns and duplicate rows are preserved.
    """
    model_bc = broadcast_by_value(docs.sparkSession, model)
    result = map_texts(
        lambda texts: model_bc.value.predict(texts),
        text_column,
        "struct<lang STRING, score DOUBLE>",
    )
    return docs.withColumns({"lang_pred": result["lang"], "score": result["score"]})


def compute_ngram_presence(texts: list[str], max_gram: int) -> np.ndarray:
    """Return a boolean matrix of each text's hashed n-grams, ignoring case and treating non-letters as spaces."""
    characters = CharacterBatch(
        [text + " " * (max_gram - 1) for text in texts], lower=True
    )
    letters = characters.points * characters.are(np.strings.isalpha)
    row_offsets = group_ids_from_bounds(characters.bounds) << _HASH_BITS
    presence = np.zeros((len(texts), 1 << _HASH_BITS), bool)
    hashes = np.ones(len(letters), np.uint32)
    has_letter = np.zeros(len(letters), bool)
    # Each n-gram ends in its own text and extends back no further than the previous text's trailing padding.
    for lag in range(max_gram):
        shifted = np.roll(letters, lag)
        hashes = (hashes ^ hashes >> np.uint32(15) ^ shifted) * _MULTIPLIER
        has_letter |= shifted > 0
        presence.reshape(-1)[
            row_offsets + (hashes >> np.uint32(32 - _HASH_BITS)).clip(1) * has_letter
        ] = True
    presence[:, 0] = False
    return presence


def _build_landmark_kernel(texts: list[str], max_gram: int) -> KernelMap:
    """Build a map from a text to its kernel value with each of the landmark ``texts``."""
    landmark_ngrams = [
        np.flatnonzero(compute_ngram_presence([text], max_gram)) for text in texts
    ]
    vocabulary = np.unique(np.concatenate(landmark_ngrams))
    weights = np.zeros((len(vocabulary), len(texts)), np.float32)
    for landmark_idx, ngrams in enumerate(landmark_ngrams):
        weights[np.searchsorted(vocabulary, ngrams), landmark_idx] = (
            max(len(ngrams), 1) ** -0.5
        )
    return KernelMap(max_gram, vocabulary, weights)


def _compute_normal_equations(
    sample: DataFrame, kernel: KernelMap, languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    kernel_bc = broadcast_by_value(sample.sparkSession, kernel)
    num_landmarks = kernel.weights.shape[1]

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            for chunk in iter_slices(pc.binary_length(batch["text"]).to_numpy()):
                kernel_values, _ = kernel_bc.value.apply(
                    batch["text"][chunk].to_pylist()
                )
                targets = np.equal.outer(batch["label"][chunk].to_pylist(), languages)
                total += kernel_values.T @ np.hstack([kernel_values, targets])
        yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    partial_sums = sample.mapInArrow(compute_partial_sum, "total BINARY").collect()
    kernel_bc.destroy()
    return np.hsplit(
        sum(np.frombuffer(row.total) for row in partial_sums).reshape(
            num_landmarks, -1
        ),
        [num_landmarks],
    )
