"""Model queries that train on a data directory and persist any outputs to a fresh lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanstrata.concurrency import repartition_small_scan
from loanstrata.models import challenger, default_model, recovery_model, segments
from loanstrata.plans.cleaning import clean_loans
from loanstrata.plans.lake import Lake
from loanstrata.plans.silver import apply_to_silver
from loanstrata.sources.tables import read_bronze


def default_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default model, and return its odds ratios."""
    return default_model.odds_ratios(
        spark, apply_to_silver(spark, data_dir, default_model.train, Lake.fresh(spark))
    )


def default_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default model, then score open loans with the saved model."""
    silver = clean_loans(
        read_bronze(spark, data_dir), default_model.score_open_loans.columns
    )
    lake = Lake.fresh(spark)
    default_model.train(silver, lake)
    return default_model.score_open_loans(silver, lake)


def default_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's out-of-sample accuracy by year."""
    return apply_to_silver(spark, data_dir, default_model.backtest)


def default_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed defaults on held-out loans by probability bin."""
    return apply_to_silver(spark, data_dir, default_model.calibration)


def default_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the challenger model, then score held-out loans with the saved model."""
    return _train_and_apply_challenger(spark, data_dir, challenger.score_held_out)


def default_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the challenger model, then return the risk drivers for each open loan."""
    return _train_and_apply_challenger(spark, data_dir, challenger.explain_open_loans)


def _train_and_apply_challenger(
    spark: SparkSession, data_dir: str, apply_model: Callable[..., DataFrame]
) -> DataFrame:
    columns = list(dict.fromkeys([*challenger.train.columns, *apply_model.columns]))
    silver = clean_loans(repartition_small_scan(read_bronze(spark, data_dir)), columns)
    lake = Lake.fresh(spark)
    challenger.train(silver, lake)
    return apply_model(silver, lake)


def recovery_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the recovery model, and return its fit metrics by grade."""
    return apply_to_silver(spark, data_dir, recovery_model.train, Lake.fresh(spark))


def borrower_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into six segments, save the assignments, and return the segment profiles."""
    return apply_to_silver(
        spark, data_dir, segments.segment_borrowers, Lake.fresh(spark)
    )
