"""Challenger to the default model: a scorecard using all information available at loan origination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstrata.functions.loans import is_active, is_settled
from loanstrata.functions.numbers import logistic
from loanstrata.models.features import is_held_out
from loanstrata.models.scorecard import Scorecard, fit_scorecard
from loanstrata.plans.cleaning import reads_columns
from loanstrata.plans.lake import Lake
from loanstrata.sources.storage import materialize, publish

NUMERIC_FEATURES = (
    "int_rate",
    "loan_amnt",
    "annual_inc",
    "dti",
    "fico_mid",
    "revol_util",
    "revol_bal",
    "open_acc",
    "total_acc",
    "delinq_2yrs",
    "pub_rec",
    "credit_history_months",
    "emp_length_num",
)
CATEGORICAL_FEATURES = (
    "grade",
    "term_months",
    "purpose",
    "home_ownership",
    "verification_status",
    "application_type",
    "addr_state",
    "issue_year",
)

_MODEL_NAME = "challenger"
_PAYMENT_TO_INCOME = "payment_to_income"
_INPUT_COLUMNS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "installment")

# Recent vintages settle mostly by early default. Issue year corrects for that bias but says nothing about a borrower.
_EXCLUDED_REASON_FEATURES = ("issue_year",)


def _with_payment_to_income(silver: DataFrame) -> DataFrame:
    return silver.withColumn(
        _PAYMENT_TO_INCOME, F.try_divide(F.col("installment") * 12, "annual_inc")
    )


@reads_columns("issue_month", "is_default", *_INPUT_COLUMNS)
def train(silver: DataFrame, lake: Lake) -> Scorecard:
    """Fit the scorecard on settled loans outside the holdout set, and save it."""
    numeric_features = (*NUMERIC_FEATURES, _PAYMENT_TO_INCOME)
    training_df = _with_payment_to_income(
        silver.filter(is_settled() & ~is_held_out())
    ).select(*numeric_features, *CATEGORICAL_FEATURES, "is_default")
    scorecard = fit_scorecard(
        materialize(training_df, "training-rows"),
        numeric_features,
        CATEGORICAL_FEATURES,
        "is_default",
    )
    scorecard.save(silver.sparkSession, lake.model(_MODEL_NAME))
    return scorecard


def load(spark: SparkSession, lake: Lake) -> Scorecard:
    """Load the most recently saved scorecard."""
    return Scorecard.load(spark, lake.model(_MODEL_NAME))


@reads_columns("id", "issue_d", *train.columns)
def score_held_out(silver: DataFrame, lake: Lake) -> DataFrame:
    """Publish the settled holdout loans with their outcome and the saved model's `default_probability`."""
    probability = logistic(load(silver.sparkSession, lake).log_odds()).alias(
        "default_probability"
    )
    holdout_df = _with_payment_to_income(silver.filter(is_settled() & is_held_out()))
    return publish(
        holdout_df.select("id", "issue_d", "int_rate", "is_default", probability),
        lake.gold("held_out"),
    )


@reads_columns("id", "issue_d", "sub_grade", "is_default", *_INPUT_COLUMNS)
def explain_open_loans(silver: DataFrame, lake: Lake, reasons: int = 3) -> DataFrame:
    """Publish each open loan's `default_probability` and reason codes, the attributes that increase it most.

    `reason_n` is an attribute name and `effect_n` is its log-odds contribution relative to the average
    training loan. If a loan has fewer than `reasons` adverse attributes, the remaining columns are null.
    """
    scorecard = load(silver.sparkSession, lake)
    loan_columns = ["id", "issue_d", "sub_grade"]
    contributions = {
        attribute.name: attribute.score() for attribute in scorecard.attributes
    }
    effect_exprs = [
        f"struct({name} AS effect, '{name}' AS reason)"
        for name in contributions
        if name not in _EXCLUDED_REASON_FEATURES
    ]
    reason_exprs = [
        f"if(get(ranked, {rank}).effect > 0, get(ranked, {rank}).{field}, NULL) AS {field}_{rank + 1}"
        for rank in range(reasons)
        for field in ("reason", "effect")
    ]
    explained_df = (
        _with_payment_to_income(silver.filter(is_active()))
        .withColumns(contributions)
        .withColumn(
            "default_probability",
            logistic(scorecard.base + F.expr(" + ".join(contributions))),
        )
        .withColumn(
            "ranked", F.sort_array(F.array(*map(F.expr, effect_exprs)), asc=False)
        )
        .selectExpr(*loan_columns, "default_probability", *reason_exprs)
    )
    return publish(explained_df, lake.gold("risk_reasons"))
