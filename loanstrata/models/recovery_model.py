"""Ridge regression model for the recovery rate of defaulted loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_defaulted
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import clamp
from loanstrata.models.features import FEATURE_INPUTS, FEATURES, with_complete_features
from loanstrata.models.linear import fit_ridge
from loanstrata.plans.cleaning import reads_columns
from loanstrata.plans.lake import Lake
from loanstrata.sources.storage import materialize

L2_PENALTY = 0.001


@reads_columns("grade", "is_default", "funded_amnt", "recoveries", *FEATURE_INPUTS)
def train(silver: DataFrame, lake: Lake) -> DataFrame:
    """Fit and save the model, and return observed and predicted recovery rates with RMSE by grade."""
    defaulted_df = silver.filter(
        is_defaulted() & (F.col("funded_amnt") > 0) & all_not_null("recoveries")
    )
    recovery_rate = clamp(F.col("recoveries") / F.col("funded_amnt"), 0, 1).alias(
        "share"
    )
    train_df = materialize(
        with_complete_features(defaulted_df).select("grade", *FEATURES, recovery_rate),
        "training-rows",
    )

    model = fit_ridge(train_df, FEATURES, "share", L2_PENALTY)
    model.save(silver.sparkSession, lake.model("recovery"))
    return (
        train_df.withColumn("predicted", model.prediction())
        .groupBy("grade")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("share").alias("observed_share"),
            F.avg("predicted").alias("predicted_share"),
            F.sqrt(F.avg((F.col("predicted") - F.col("share")) ** 2)).alias("rmse"),
        )
    )
