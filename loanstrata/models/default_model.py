"""Probability of default model: a six-feature logistic regression that a credit officer can interpret."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_active, is_defaulted, is_settled
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import logistic
from loanstrata.functions.text import map_values
from loanstrata.models.features import (
    FEATURES,
    FEATURE_INPUTS,
    is_held_out,
    with_complete_features,
    with_features,
)
from loanstrata.models.linear import LinearModel, fit_logistic
from loanstrata.plans.cleaning import reads_columns
from loanstrata.plans.lake import Lake
from loanstrata.sources.storage import materialize, publish

L2_PENALTY = 0.0005
BACKTEST_YEARS = range(2013, 2019)

_MODEL_NAME = "default"


def _prepare_training_data(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Return settled loans with complete features, materialized because fitting scans them repeatedly."""
    settled_df = with_complete_features(silver.filter(is_settled()))
    return materialize(
        settled_df.select(*extra_columns, *FEATURES, "is_default"), "training-rows"
    )


@reads_columns("is_default", *FEATURE_INPUTS)
def train(silver: DataFrame, lake: Lake) -> LinearModel:
    """Fit the model on settled loans with complete features, and save it."""
    [model] = fit_logistic(
        _prepare_training_data(silver), FEATURES, "is_default", L2_PENALTY
    )
    model.save(silver.sparkSession, lake.model(_MODEL_NAME))
    return model


def load(spark: SparkSession, lake: Lake) -> LinearModel:
    """Load the most recently saved model."""
    return LinearModel.load(spark, lake.model(_MODEL_NAME))


def odds_ratios(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the factor by which a one-unit increase in each feature multiplies the odds of default."""
    return model.to_table(spark).select(
        "feature", F.exp("coefficient").alias("odds_ratio"), "training_rows"
    )


def with_default_probability(silver: DataFrame, model: LinearModel) -> DataFrame:
    """Add `default_probability` to silver rows; it is null if any feature is null."""
    return (
        with_features(silver)
        .withColumn("default_probability", logistic(model.prediction()))
        .drop(*FEATURES)
    )


@reads_columns("id", "issue_d", "sub_grade", "is_default", *FEATURE_INPUTS)
def score_open_loans(silver: DataFrame, lake: Lake) -> DataFrame:
    """Score every open loan with the saved model, and overwrite the score table."""
    scored_df = with_default_probability(
        silver.filter(is_active()), load(silver.sparkSession, lake)
    )
    scores = scored_df.select("id", "issue_d", "sub_grade", "default_probability")
    return publish(scores, lake.gold("default_scores"))


@reads_columns("issue_year", "is_default", *FEATURE_INPUTS)
def backtest(silver: DataFrame, years: Sequence[int] = BACKTEST_YEARS) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year's loans with a model fitted only on earlier years."""
    settled_df = _prepare_training_data(silver, "issue_year")
    year = F.col("issue_year")
    training_filters = [year < test_year for test_year in years]
    models = dict(
        zip(
            years,
            fit_logistic(
                settled_df, FEATURES, "is_default", L2_PENALTY, training_filters
            ),
            strict=True,
        )
    )
    log_odds = F.coalesce(
        *[
            F.when(year == test_year, model.prediction())
            for test_year, model in models.items()
        ]
    )
    training_rows = map_values(
        "test_year",
        {test_year: model.training_rows for test_year, model in models.items()},
    )
    probability = F.col("chance")
    return (
        settled_df.withColumn("chance", logistic(log_odds))
        .groupBy(year.alias("test_year"))
        .agg(
            F.count(probability).alias("test_rows"),
            F.avg("is_default").alias("observed_rate"),
            F.avg(probability).alias("predicted_rate"),
            F.avg((probability - F.col("is_default")) ** 2).alias("brier_score"),
            F.avg(
                -F.log(F.when(is_defaulted(), probability).otherwise(1 - probability))
            ).alias("log_loss"),
        )
        .filter(F.col("test_rows") > 0)
        .withColumn("training_rows", training_rows.cast("bigint"))
        .select(
            "test_year",
            "training_rows",
            "test_rows",
            "observed_rate",
            "predicted_rate",
            "brier_score",
            "log_loss",
        )
    )


@reads_columns("issue_month", "is_default", *FEATURE_INPUTS)
def calibration(silver: DataFrame, bands: int = 20) -> DataFrame:
    """Compare predicted and observed default rates on the holdout set, in equal-width probability bands.

    `z_score` measures excess defaults in standard deviations; beyond about 3, the band is miscalibrated.
    """
    settled_df = _prepare_training_data(silver, "issue_month")
    probability = F.col("chance")
    [model] = fit_logistic(
        settled_df.filter(~is_held_out()), FEATURES, "is_default", L2_PENALTY
    )
    return (
        settled_df.withColumn("chance", logistic(model.prediction()))
        .filter(is_held_out() & all_not_null("chance"))
        .groupBy((F.floor(probability * bands) / bands).alias("band_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(probability).alias("predicted_rate"),
            F.avg("is_default").alias("observed_rate"),
            F.try_divide(
                F.sum(F.col("is_default") - probability),
                F.sqrt(F.sum(probability * (1 - probability))),
            ).alias("z_score"),
        )
    )
