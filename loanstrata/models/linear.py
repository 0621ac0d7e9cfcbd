"""L2-regularized linear and logistic regression for small feature sets, with model persistence.

With so few features, a single aggregation yields the full gradient and Hessian. Newton's method then
reaches the exact optimum in about six scans, and several models can share those scans. MLlib's
quasi-Newton solver needs dozens of scans per model to reach the same precision.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.sql import literals
from loanstrata.sources import storage
from loanstrata.sources.tables import create_small_table

INTERCEPT = "intercept"

_SCHEMA = "feature string, coefficient double, training_rows bigint"
_MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the error after a step this small is about its square.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearModel:
    """Fitted feature coefficients and intercept; all None if the training data could not be fitted."""

    coefficients: Mapping[str, float | None]
    training_rows: int

    @classmethod
    def of(
        cls, features: Sequence[str], weights: np.ndarray | None, training_rows: int
    ) -> "LinearModel":
        """Build a model from one weight per feature, followed by the intercept."""
        names = [*features, INTERCEPT]
        values = [None] * len(names) if weights is None else weights.tolist()
        return cls(dict(zip(names, values, strict=True)), training_rows)

    def prediction(self) -> Column:
        """Return the linear predictor over a row's feature columns; for a logistic model, this is the log odds."""
        weights = {
            name: F.lit(value).cast("double")
            for name, value in sorted(self.coefficients.items())
        }
        intercept = weights.pop(INTERCEPT)
        return sum(
            (weight * F.col(name) for name, weight in weights.items()), intercept
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per coefficient."""
        return create_small_table(
            spark,
            [(*entry, self.training_rows) for entry in self.coefficients.items()],
            _SCHEMA,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        storage.write_records(self.to_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        rows = storage.read_records(spark, path, _SCHEMA, "model").collect()
        return cls(
            {row.feature: row.coefficient for row in rows}, rows[0].training_rows
        )


class _Loss(NamedTuple):
    """SQL expressions for the per-row loss and its first two derivatives, given prediction `z` and label `y`."""

    value: str
    slope: str
    curvature: str


_SQUARED_ERROR = _Loss("(z - y) * (z - y)", "2 * (z - y)", "2")
_LOG_LOSS = _Loss(
    "greatest(z, 0) - y * z + log1p(exp(-abs(z)))",
    "1 / (1 + exp(-z)) - y",
    "1 / (2 + exp(z) + exp(-z))",
)


class _LossEvaluation(NamedTuple):
    """The result of evaluating a model at its current weights in one scan."""

    rows: int
    label_mean: float
    objective: float
    newton_step: np.ndarray


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Minimize the mean squared error plus `penalty` times the squared coefficients, excluding the intercept."""
    initial_weights = {0: np.zeros(len(features) + 1)}
    result = _evaluate_loss(
        _explode_subsets(df, features, label, [F.lit(True)]),
        features,
        initial_weights,
        _SQUARED_ERROR,
        penalty,
    ).get(0)
    return (
        LinearModel.of(features, result.newton_step, result.rows)
        if result
        else LinearModel.of(features, None, 0)
    )


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    subsets: Sequence[Column] | None = None,
) -> list[LinearModel]:
    """Minimize the mean log loss plus `penalty` times the squared coefficients, excluding the intercept.

    Return one model per condition in `subsets`, or a single model for all rows if it is omitted. A model's
    coefficients are None unless its training data contains both classes.
    """
    subsets = [F.lit(True)] if subsets is None else subsets
    examples = _explode_subsets(df, features, label, subsets)
    models = [LinearModel.of(features, None, 0)] * len(subsets)
    trial_weights = {
        subset: np.zeros(len(features) + 1) for subset in range(len(subsets))
    }
    best: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(_MAX_ITERATIONS):
        if not trial_weights:
            return models
        current_weights, trial_weights = trial_weights, {}
        for subset, result in _evaluate_loss(
            examples, features, current_weights, _LOG_LOSS, penalty
        ).items():
            weights = current_weights[subset]
            if result.label_mean in (0, 1):
                models[subset] = LinearModel.of(features, None, result.rows)
            elif np.abs(result.newton_step).max() < _STEP_TOLERANCE:
                models[subset] = LinearModel.of(
                    features, weights + result.newton_step, result.rows
                )
            elif subset in best and result.objective > best[subset][0]:
                trial_weights[subset] = (weights + best[subset][1]) / 2
            else:
                best[subset], trial_weights[subset] = (
                    result.objective,
                    weights,
                ), weights + result.newton_step
    raise ArithmeticError(
        f"The logistic regression has not converged after {_MAX_ITERATIONS} scans"
    )


def _explode_subsets(
    df: DataFrame, features: Sequence[str], label: str, subsets: Sequence[Column]
) -> DataFrame:
    memberships = F.posexplode(F.array(*subsets)).alias("subset", "is_member")
    return df.select(
        *features, F.col(label).cast("double").alias("y"), memberships
    ).filter("is_member")


def _evaluate_loss(
    examples: DataFrame,
    features: Sequence[str],
    trial_weights: Mapping[int, np.ndarray],
    loss: _Loss,
    penalty: float,
) -> dict[int, _LossEvaluation]:
    """Evaluate each subset at its trial weights, collecting only a few dozen aggregates per subset to the driver."""
    inputs = [*features, "1"]
    map_entries = ", ".join(
        f"{subset}, array({literals(weights.tolist())})"
        for subset, weights in trial_weights.items()
    )
    prediction = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(inputs)
    )
    terms = [
        "y",
        "loss",
        *[f"slope * {name}" for name in inputs],
        *[
            f"curvature * {left} * {right}"
            for left, right in combinations_with_replacement(inputs, 2)
        ],
    ]
    sums = (
        examples.selectExpr(
            "*", f"try_element_at(map({map_entries}), subset) AS weights"
        )
        .filter(all_not_null("weights"))
        .selectExpr("*", f"{prediction} AS z")
        .selectExpr(
            "*",
            f"{loss.value} AS loss",
            f"{loss.slope} AS slope",
            f"{loss.curvature} AS curvature",
        )
        .groupBy("subset")
        .agg(
            F.count("*"),
            F.expr(f"array({', '.join(f'sum({term})' for term in terms)})"),
        )
    )

    penalties = np.array([penalty] * len(features) + [0.0])
    num_weights = len(inputs)
    results = {}
    for subset, row_count, totals in sums.collect():
        weights = trial_weights[subset]
        (label_mean, mean_loss), gradient, upper_triangle = np.split(
            np.array(totals) / row_count, [2, 2 + num_weights]
        )
        hessian = np.zeros((num_weights, num_weights))
        hessian[np.triu_indices(num_weights)] = upper_triangle
        hessian += np.triu(hessian, 1).T + np.diag(2 * penalties)
        step = -np.linalg.solve(hessian, gradient + 2 * penalties * weights)
        results[subset] = _LossEvaluation(
            row_count, label_mean, mean_loss + penalties @ weights**2, step
        )
    return results
