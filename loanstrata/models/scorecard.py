"""Scorecard model that expresses the log odds of an outcome as a sum of per-attribute points.

Numeric features are binned by quantile and categorical values are used as is, so each row maps to exactly
one *level* per attribute. Level 0 holds nulls and categories that were rare or unseen in training. A
logistic regression assigns points to each level. Because the points are additive, they explain a
score exactly.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from itertools import chain

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.sql import identifier, literal, literals
from loanstrata.operators.columns import unpivot_as
from loanstrata.sources import storage
from loanstrata.sources.tables import create_small_table

_SCHEMA = (
    "base double, attributes array<struct<name: string, edges: array<double>, labels: array<string>, "
    "points: array<double>>>"
)


@dataclass(frozen=True)
class Attribute:
    """A scorecard feature with numeric bin `edges` or categorical `labels`, and the points for each level."""

    name: str
    edges: Sequence[float] | None = None
    labels: Sequence[str] | None = None
    points: Sequence[float] = ()

    @property
    def level_count(self) -> int:
        return len(self.edges) + 2 if self.labels is None else len(self.labels) + 1

    def level(self) -> Column:
        """Return the row's level index, which is never null."""
        column = identifier(self.name)
        if self.labels is None:
            conditions = [
                *(f"{column} <= {literal(edge)}" for edge in self.edges),
                f"{column} IS NOT NULL",
            ]
        else:
            conditions = [
                f"string({column}) = {literal(label)}" for label in self.labels
            ]
        branches = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(conditions, start=1)
        )
        return F.expr(f"CASE {branches} ELSE 0 END" if conditions else "0")

    def score(self) -> Column:
        """Return the row's points: this attribute's log-odds contribution relative to the training average."""
        return F.get(F.expr(f"array({literals(self.points)})"), self.level())


@dataclass(frozen=True)
class Scorecard:
    """A fitted scorecard: baseline log odds (the training average) plus per-attribute contributions."""

    base: float
    attributes: Sequence[Attribute]

    def log_odds(self) -> Column:
        """Return the row's log odds, which are never null."""
        return sum((attr.score() for attr in self.attributes), F.lit(self.base))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorecard and its encodings to `path`, overwriting any existing model."""
        storage.write_records(create_small_table(spark, [astuple(self)], _SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a saved scorecard."""
        base, attributes = storage.read_records(
            spark, path, _SCHEMA, "scorecard"
        ).first()
        return cls(base, [Attribute(*attr) for attr in attributes])


def fit_scorecard(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    label_col: str,
    num_bins: int = 10,
    min_frequency: float = 0.002,
    prior_stddev: float = 0.15,
) -> Scorecard:
    """Fit the levels and their points on rows with a binary (0 or 1) `label_col`.

    Points are L2-regularised using a zero-mean prior with standard deviation `prior_stddev`. This shrinks
    sparse levels and weakens as the row count grows. `min_frequency` is the fraction of rows a category
    needs to get its own level, which bounds cardinality.
    """
    fractions = [i / num_bins for i in range(1, num_bins)]
    quantiles = [
        F.percentile_approx(F.col(name).cast("double"), fractions, 1000)
        for name in numeric_cols
    ]
    row_count, positives, *edges = df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1), *quantiles
    ).first()
    categories = _collect_frequent_categories(
        df, categorical_cols, row_count * min_frequency
    )
    attributes = [
        *[
            Attribute(name, edges=sorted(set(splits or [])))
            for name, splits in zip(numeric_cols, edges, strict=True)
        ],
        *[
            Attribute(name, labels=categories.get(name, []))
            for name in categorical_cols
        ],
    ]
    if positives in (0, row_count):
        smoothed_log_odds = float(
            np.log((positives + 0.5) / (row_count - positives + 0.5))
        )
        return Scorecard(
            smoothed_log_odds,
            [replace(attr, points=[0.0] * attr.level_count) for attr in attributes],
        )
    return _fit_points(
        df, attributes, label_col, penalty=1 / (row_count * prior_stddev**2)
    )


def _collect_frequent_categories(
    df: DataFrame, columns: Sequence[str], min_rows: float
) -> dict[str, list[str]]:
    counts_df = (
        unpivot_as(df, [], columns, "name", "string").groupBy("name", "value").count()
    )
    frequent_df = (
        counts_df.filter(F.col("count") >= min_rows)
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("value")))
    )
    return dict(frequent_df.collect())


def _fit_points(
    df: DataFrame, attributes: Sequence[Attribute], label_col: str, penalty: float
) -> Scorecard:
    tokens = F.array(
        *[
            F.concat(F.lit(f"{attr.name}="), attr.level().cast("string"))
            for attr in attributes
        ]
    )
    train_df = storage.materialize(
        df.select(tokens.alias("tokens"), label_col), "scorecard-levels"
    )
    vocabulary = {
        attr.name: [f"{attr.name}={level}" for level in range(attr.level_count)]
        for attr in attributes
    }
    encoder = CountVectorizerModel.from_vocabulary(
        list(chain(*vocabulary.values())), "tokens", "features"
    )
    estimator = LogisticRegression(
        labelCol=label_col, regParam=penalty, standardization=False, tol=1e-4
    )
    model = estimator.fit(encoder.transform(train_df))

    coefficients = dict(
        zip(
            chain(*vocabulary.values()),
            model.coefficients.toArray().tolist(),
            strict=True,
        )
    )
    token_counts = Counter(
        dict(
            train_df.select(F.explode("tokens").alias("token"))
            .groupBy("token")
            .count()
            .collect()
        )
    )
    base, centred_attributes = model.intercept, []
    for attr in attributes:
        points = np.array([coefficients[token] for token in vocabulary[attr.name]])
        mean_points = float(
            np.average(
                points, weights=[token_counts[token] for token in vocabulary[attr.name]]
            )
        )
        centred_attributes.append(replace(attr, points=(points - mean_points).tolist()))
        base += mean_points
    return Scorecard(base, centred_attributes)
