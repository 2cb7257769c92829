"""Shared training utilities: holdout splits, linear regression and scoring against a baseline."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.functions.utc import DAY, period_index
from skyledger.sources.scratch import materialize

log = logging.getLogger(__name__)

# Pseudo-count that shrinks a small group's estimate towards that of its parent group.
PRIOR_WEIGHT = 10

_ERROR_METRICS = {
    "mae": "avg(abs({0}))",
    "mse": "avg(pow({0}, 2))",
    "rmse": "sqrt(avg(pow({0}, 2)))",
}


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the prediction as a native SQL expression, which stays in whole-stage codegen."""
        terms = (f"{weight!r}D * {feature}" for feature, weight in self.weights.items())
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))


@dataclass(frozen=True)
class Backtest:
    """Holdout predictions, with the model and baseline errors."""

    predictions: DataFrame
    metric: str
    error: float | None
    baseline_error: float | None


def holdout_start(df: DataFrame, timestamp_col: str, days: int) -> Column:
    """Return the start of the period of ``days`` UTC dates ending on the latest date in ``df``."""
    last_day = df.agg(F.max(period_index(timestamp_col, DAY))).first()[0] or 0
    return F.expr(f"timestamp_seconds({(last_day - days + 1) * DAY}L)")


def clip_symmetric(expr: str, limit: float) -> Column:
    """Clip ``expr`` to ``[-limit, limit]`` so that a single bad reading cannot dominate a fit."""
    return F.expr(f"double(greatest(least({expr}, {limit}), -{limit}))")


def fit_linear(
    examples: DataFrame,
    features: Collection[str],
    label: str,
    weight: str | None = None,
    fallback: float = 0.0,
) -> LinearModel:
    """Fit a least-squares linear model using the normal equations.

    Empty input returns a constant model that predicts ``fallback``. A small ridge penalty keeps the
    equations solvable when features are collinear.
    """
    if examples.isEmpty():
        return LinearModel(fallback, {})
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    regression = LinearRegression(labelCol=label, solver="normal", regParam=1e-3)
    model = (regression.setWeightCol(weight) if weight else regression).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))


def backtest(
    predictions: DataFrame, metric: str, actual: str, predicted: str, baseline: str
) -> Backtest:
    """Materialize and score predictions in one pass. Rows with a null ``actual`` are not scored."""
    observation = Observation()
    errors = (
        F.expr(_ERROR_METRICS[metric].format(f"{estimate} - {actual}")).alias(name)
        for name, estimate in {"error": predicted, "baseline_error": baseline}.items()
    )
    materialized = materialize(predictions.observe(observation, *errors))
    result = Backtest(materialized, metric, **observation.get)
    log.info(
        "Test %s of %s: %s, naive: %s",
        metric,
        predicted,
        result.error,
        result.baseline_error,
    )
    return result
