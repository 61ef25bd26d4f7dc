"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.sources.stored import SnapshotTable

# Keeps probabilities strictly between 0 and 1, even if all examples had the same label.
MAX_LOG_ODDS = 35.0


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and weights keyed by column name. The default model is untrained and predicts 0.5."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        input_cols: Sequence[str],
        label: Column,
        weight: Column | None = None,
        penalty: float = 0.0,
        tolerance: float = 1e-6,
    ) -> LogisticModel:
        """Fit by maximum likelihood with a ridge `penalty`. `weight` is the number of examples a row represents."""
        weight = F.lit(1) if weight is None else weight
        [(positive_rate,)] = examples.agg(
            F.sum(label.cast("int") * weight) / F.sum(weight)
        ).collect()
        if positive_rate is None:
            return cls()
        if positive_rate in (0, 1):
            return cls(MAX_LOG_ODDS if positive_rate else -MAX_LOG_ODDS)
        if not input_cols:
            return cls(math.log(positive_rate / (1 - positive_rate)))
        training_data = examples.select(
            array_to_vector(
                F.array(*(F.col(name).cast("double") for name in input_cols))
            ).alias("features"),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
        regression = LogisticRegression(
            family="binomial", weightCol="weight", regParam=penalty, tol=tolerance
        )
        model = regression.fit(training_data)
        return cls(
            model.intercept,
            dict(zip(input_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        [(intercept, weights)] = SnapshotTable(spark, path).read().collect()
        return cls(intercept, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        weights = F.create_map(
            *(F.lit(part) for entry in self.weights.items() for part in entry)
        )
        model_df = spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"),
            weights.cast("map<string, double>").alias("weights"),
        )
        SnapshotTable(spark, path).replace(model_df)

    def log_odds(self) -> Column:
        logit = sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            F.lit(self.intercept),
        )
        return F.least(F.greatest(logit, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))

    def log_loss(self, label: Column) -> Column:
        """Return the negative natural log of the probability predicted for the true `label`."""
        return F.log1p(F.exp(F.when(label, -1).otherwise(1) * self.log_odds()))
