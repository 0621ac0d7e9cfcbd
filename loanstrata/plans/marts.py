"""The four data marts that feed the dashboard.

All metrics, including volumes, cover settled loans only and exclude loans with a null grouping
key. Rows are not deduplicated. Each mart scans silver itself, unless it is also passed that table's
precomputed `shared_totals`.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions import measures
from loanstrata.functions.loans import is_settled, risk_band_position, vintage_quarter
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.text import map_values
from loanstrata.plans.cleaning import reads_columns

log = logging.getLogger(__name__)

MONTH_KEYS = ("issue_year", "issue_quarter", "issue_month")
_SUMMARY_MEAN_COLUMNS = ("loan_amnt", "int_rate", "dti", "fico_mid")
SUMMARY_AMOUNTS = ("funded_amnt", *_SUMMARY_MEAN_COLUMNS, "recoveries")
_SUMMARY_INPUTS = (
    *MONTH_KEYS,
    "id",
    "is_default",
    "funded_amnt",
    *_SUMMARY_MEAN_COLUMNS,
)

# Grouping keys for each mart's partial totals.
_GROUPING_KEYS = {
    "credit_summary": (*MONTH_KEYS, "is_default"),
    "vintage_analysis": ("issue_year", "issue_quarter", "grade"),
    "grade_performance": ("grade", "sub_grade", "risk_band"),
    "geo_distribution": ("addr_state", "purpose"),
}


def _partial_total_exprs(silver: DataFrame) -> list[Column]:
    amount_columns = [name for name in SUMMARY_AMOUNTS if name in silver.columns]
    return [F.count("*").alias("rows"), *measures.partial_totals(*amount_columns)]


@reads_columns(
    *_SUMMARY_INPUTS,
    optional=[
        "recoveries",
        *_GROUPING_KEYS["grade_performance"],
        *_GROUPING_KEYS["geo_distribution"],
    ]
)
def shared_totals(silver: DataFrame) -> DataFrame:
    """Compute the partial totals for every `mart` in a single scan."""
    keys = sorted(set().union(*_GROUPING_KEYS.values()))
    # Spark's grouping ID has one bit per key, set to 1 if the grouping set omits that key.
    marts_by_grouping_id = {
        int("".join("0" if key in mart_keys else "1" for key in keys), 2): mart
        for mart, mart_keys in _GROUPING_KEYS.items()
    }
    return (
        silver.withColumns(
            {
                key: F.lit(None).cast("string")
                for key in keys
                if key not in silver.columns
            }
        )
        .filter(is_settled())
        .groupingSets(list(map(list, _GROUPING_KEYS.values())), *keys)
        .agg(
            map_values(F.grouping_id().cast("int"), marts_by_grouping_id).alias("mart"),
            *_partial_total_exprs(silver)
        )
    )


def _compute_partial_totals(
    silver: DataFrame, mart: str, shared: DataFrame | None
) -> DataFrame:
    """Return one mart's partial totals over settled loans, including groups with null keys."""
    if shared is not None:
        return shared.filter(F.col("mart") == mart)
    keys = [key for key in _GROUPING_KEYS[mart] if key in silver.columns]
    return silver.filter(is_settled()).groupBy(keys).agg(*_partial_total_exprs(silver))


def _with_null_keys(silver: DataFrame, mart: str, *keys: str) -> DataFrame:
    """Add missing key columns as nulls, so that the mart is empty but keeps its schema."""
    missing_keys = [name for name in keys if name not in silver.columns]
    if missing_keys:
        log.warning(
            "%s is empty because silver lacks %s", mart, ", ".join(missing_keys)
        )
    return silver.withColumns(
        {name: F.lit(None).cast("string") for name in missing_keys}
    )


@reads_columns(*_SUMMARY_INPUTS, optional=["recoveries"])
def credit_summary(silver: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Aggregate volume, pricing, defaults and recoveries by issue month, in chronological order."""
    return credit_summary_from_totals(
        _compute_partial_totals(silver, "credit_summary", shared)
    )


def credit_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build `credit_summary` from partial totals grouped by issue month and outcome."""
    agg_exprs = [
        measures.loan_count().alias("total_loans"),
        measures.total("funded_amnt").alias("total_funded"),
        *map(measures.mean, _SUMMARY_MEAN_COLUMNS),
        measures.default_count().alias("total_defaults"),
        measures.default_rate().alias("default_rate"),
    ]
    if "recoveries_sum" in totals.columns:
        agg_exprs.append(measures.recovery_rate().alias("avg_recovery_rate"))
    return (
        totals.filter(is_settled())
        .groupBy(*MONTH_KEYS)
        .agg(*agg_exprs)
        .orderBy(*MONTH_KEYS)
    )


@reads_columns(
    "grade",
    "id",
    "is_default",
    *measures.KPI_AMOUNT_COLUMNS,
    optional=["issue_year", "issue_quarter"]
)
def vintage_analysis(silver: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Aggregate size, exposure, pricing and default rate by cohort (issue quarter and grade)."""
    keyed_df = _with_null_keys(
        silver, "vintage_analysis", "issue_year", "issue_quarter"
    )
    return (
        _compute_partial_totals(keyed_df, "vintage_analysis", shared)
        .filter(all_not_null("issue_year", "issue_quarter", "grade"))
        .groupBy("issue_year", "issue_quarter", vintage_quarter(), "grade")
        .agg(
            measures.loan_count().alias("cohort_size"),
            measures.default_count().alias("total_defaults"),
            measures.mean("int_rate"),
            measures.mean("loan_amnt"),
            measures.total("funded_amnt").alias("total_exposure"),
            measures.default_rate().alias("default_rate"),
        )
        .drop("issue_year", "issue_quarter")
        .orderBy("vintage_quarter", "grade")
    )


@reads_columns(
    "grade",
    "sub_grade",
    "id",
    "is_default",
    "funded_amnt",
    *_SUMMARY_MEAN_COLUMNS,
    optional=["risk_band"]
)
def grade_performance(silver: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Aggregate risk metrics by grade and sub-grade, with the sub-grade's most common credit score band.

    That band is computed over all of the sub-grade's loans, including those with a different or null
    grade. Ties resolve to the worse band.
    """
    totals = _compute_partial_totals(silver, "grade_performance", shared).filter(
        all_not_null("sub_grade")
    )
    agg_exprs = [
        measures.loan_count().alias("loan_count"),
        measures.default_count().alias("total_defaults"),
        *map(measures.mean, ("int_rate", "dti", "fico_mid", "loan_amnt")),
        measures.total("funded_amnt").alias("total_exposure"),
        measures.default_rate().alias("default_rate"),
    ]
    if "risk_band" in silver.columns:
        band = F.col("risk_band")
        sub_grade_window = Window.partitionBy("sub_grade")
        band_window = sub_grade_window.orderBy(band).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        dominant_band = measures.most_frequent(
            band, F.col("band_rows"), risk_band_position(band)
        )
        totals = totals.withColumn("band_rows", F.sum("rows").over(band_window))
        totals = totals.withColumn("dominant", dominant_band.over(sub_grade_window))
        agg_exprs.append(F.max("dominant").alias("risk_band_dominant"))
    return (
        totals.filter(all_not_null("grade"))
        .groupBy("grade", "sub_grade")
        .agg(*agg_exprs)
        .orderBy("grade", "sub_grade")
    )


@reads_columns(
    "id", "is_default", *measures.KPI_AMOUNT_COLUMNS, optional=["addr_state", "purpose"]
)
def geo_distribution(silver: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Aggregate volume, pricing, default rate and most common purpose by state, ordered by descending loan count."""
    keyed_df = _with_null_keys(silver, "geo_distribution", "addr_state")
    agg_exprs = [
        measures.loan_count().alias("loan_count"),
        measures.total("funded_amnt").alias("total_funded"),
        measures.mean("int_rate"),
        measures.mean("loan_amnt"),
        measures.default_count().alias("total_defaults"),
        measures.default_rate().alias("default_rate"),
    ]
    if "purpose" in silver.columns:
        purpose = F.col("purpose")
        agg_exprs.append(
            measures.most_frequent(purpose, F.col("rows"), purpose).alias(
                "dominant_purpose"
            )
        )
    return (
        _compute_partial_totals(keyed_df, "geo_distribution", shared)
        .filter(all_not_null("addr_state"))
        .groupBy("addr_state")
        .agg(*agg_exprs)
        .orderBy(F.desc("loan_count"), "addr_state")
    )


MARTS = {
    "credit_summary": credit_summary,
    "vintage_analysis": vintage_analysis,
    "grade_performance": grade_performance,
    "geo_distribution": geo_distribution,
}
