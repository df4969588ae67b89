"""Logistic regression on a ``features`` array column, trained with MLlib and applied as a column expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

REGULARIZATION = 0.01


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame) -> LogisticModel:
        """Train on rows with ``features`` and a ``label`` of 0 or 1. Both classes must be present."""
        vectors = examples.select(
            "label", array_to_vector("features").alias("features")
        )
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(vectors)
        return cls(model.intercept, tuple(map(float, model.coefficients)))

    def probability(self) -> Column:
        terms = [col("features")[i] * weight for i, weight in enumerate(self.weights)]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
