"""Linear models fitted with MLlib and scored with native column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

logger = logging.getLogger(__name__)

# Safety limit for fits that do not converge; training normally stops at its tolerance.
MAX_ITERATIONS = 500
# Minimal L2 regularization to handle constant, collinear or perfectly separating features.
_RIDGE = 1e-3


def fit_mean_model(training_data: DataFrame, features: Sequence[str]) -> Column:
    """Fit a linear regression and return an expression predicting ``label`` (0 if no data)."""
    if (constant := _get_constant_prediction(training_data, otherwise=0.0)) is not None:
        return lit(constant)
    estimator = LinearRegression(
        regParam=_RIDGE, solver="normal", maxIter=MAX_ITERATIONS
    )
    return _fit(estimator, training_data, features)


def fit_probability_model(training_data: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return an expression for P(``label`` = 1) (0.5 if no data)."""
    if (constant := _get_constant_prediction(training_data, otherwise=0.5)) is not None:
        return lit(constant)
    estimator = LogisticRegression(regParam=_RIDGE, tol=1e-4, maxIter=MAX_ITERATIONS)
    return 1 / (1 + exp(-_fit(estimator, training_data, features)))


def warn_if_not_converged(model: object, iterations: int) -> None:
    """Log a warning if training reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        logger.warning(
            "%s did not converge in %d iterations", type(model).__name__, iterations
        )


def _get_constant_prediction(
    training_data: DataFrame, otherwise: float
) -> float | None:
    """Return the label if constant, ``otherwise`` if there are no labels, or None if they vary."""
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return otherwise
    return float(min_label) if min_label == max_label else None


def _fit(
    estimator: LinearRegression | LogisticRegression,
    training_data: DataFrame,
    features: Sequence[str],
) -> Column:
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_data
    )
    model = estimator.fit(vectors.select("features", "label"))
    warn_if_not_converged(model, model.summary.totalIterations)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
