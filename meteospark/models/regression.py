"""Linear and logistic models, fitted on Spark and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr

from meteospark.workspace import materialize_with_metrics

# Models are trained on dates before this cutoff and evaluated on the rest.
TRAINING_END = date(2024, 7, 1)

# Just enough regularisation to keep coefficients finite when the classes are separable.
_REG_PARAM = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients for ``features``, which are SQL expressions that must be finite and non-null."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    rms_error: float | None = None

    def prediction(self) -> Column:
        terms = (
            f"double('{weight}') * ({feature})"
            for weight, feature in zip(self.coefficients, self.features)
        )
        return expr(" + ".join([f"double('{self.intercept}')", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.prediction()))


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(expr(f"array({', '.join(features)})")).alias("features")


def fit_linear(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit an ordinary least squares model, or return None if the input is empty.

    The normal equations are built in a single codegen aggregation, several times faster than converting
    each row to an MLlib vector. Collinear features yield the minimum-norm solution.
    """
    terms = ["1D", *features, label]
    pairs = np.transpose(np.triu_indices(len(terms)))
    terms_df = training_df.selectExpr(
        *(f"double({term}) AS x{idx}" for idx, term in enumerate(terms))
    )
    sums = terms_df.selectExpr(*(f"sum(x{i} * x{j})" for i, j in pairs)).first()
    if sums[0] is None:
        return None
    moments = np.empty((len(terms), len(terms)))
    moments[pairs[:, 0], pairs[:, 1]] = moments[pairs[:, 1], pairs[:, 0]] = np.divide(
        sums, sums[0]
    )
    solution = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0]
    rms_error = math.sqrt(max(moments[-1, -1] - solution @ moments[:-1, -1], 0))
    return LinearModel(features, solution[1:].tolist(), float(solution[0]), rms_error)


def fit_linear_trimmed(
    training_df: DataFrame, features: Sequence[str], label: str, num_stddevs: float = 3
) -> LinearModel | None:
    """Fit a linear model, then refit without the rows that have large residuals, such as sensor faults."""
    initial_model = fit_linear(training_df, features, label)
    if initial_model is None:
        return None
    is_inlier = (
        F.abs(initial_model.prediction() - expr(label))
        <= num_stddevs * initial_model.rms_error
    )
    return fit_linear(training_df.filter(is_inlier), features, label) or initial_model


def fit_logistic(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a logistic regression for a boolean label, or return None if the input is empty.

    Duplicate examples are first aggregated into one weighted example. With rounded features, the
    optimizer then iterates over a table whose size no longer grows with the input.
    """
    feature_cols = [f"x{idx}" for idx in range(len(features))]
    weighted_df = (
        training_df.selectExpr(*features, f"double({label})")
        .toDF(*feature_cols, "label")
        .groupBy(*feature_cols, "label")
        .count()
    )
    examples_df, example_count = materialize_with_metrics(weighted_df, count("*"))
    if not example_count:
        return None
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=_REG_PARAM, tol=1e-5
    )
    model = estimator.fit(
        examples_df.select(feature_vector(feature_cols), "label", "count")
    )
    return LinearModel(features, model.coefficients.toArray().tolist(), model.intercept)
