"""Entry points that build the layers and marts from the tables in a directory. Jobs write to a new lake."""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.operators.imputation import FillPolicy
from loanstrata.plans import gold, marts, sample, silver, star
from loanstrata.plans.cleaning import clean_loans
from loanstrata.plans.lake import Lake
from loanstrata.plans.silver import apply_to_silver
from loanstrata.sources.tables import read_bronze, read_state_regions

APPROXIMATE_MEDIANS = FillPolicy(rank_error=0.001)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze loans, write them to the silver layer and return the stored rows."""
    return silver.write_silver(read_bronze(spark, data_dir), Lake.fresh(spark)).loans


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver layer imputed with approximate medians, and return the imputed columns and their fill values."""
    lake = Lake.fresh(spark)
    silver.write_silver(read_bronze(spark, data_dir), lake, APPROXIMATE_MEDIANS)
    return silver.load_fill_report(spark, lake)


def credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly credit summary mart."""
    return apply_to_silver(spark, data_dir, marts.credit_summary)


def vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vintage cohort mart."""
    return apply_to_silver(spark, data_dir, marts.vintage_analysis)


def grade_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grade and sub-grade performance mart."""
    return apply_to_silver(spark, data_dir, marts.grade_performance)


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state-level distribution mart."""
    return apply_to_silver(spark, data_dir, marts.geo_distribution)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, publish the four marts from it and return the union of their stored rows."""
    lake = Lake.fresh(spark)
    silver.write_silver(read_bronze(spark, data_dir), lake)
    return gold.combine_marts(gold.run_gold(spark, lake))


def stratified_loan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted 10% stratified sample of silver, and return its main columns."""
    sample_df = sample.write_sample(
        clean_loans(read_bronze(spark, data_dir)), Lake.fresh(spark)
    )
    return sample_df.select(
        *sample.STRATA,
        "id",
        "issue_month",
        "loan_amnt",
        "int_rate",
        "is_default",
        "sample_weight"
    )


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, publish it as a star schema, and return the stored fact table joined to its dimensions."""
    lake = Lake.fresh(spark)
    silver.write_silver(read_bronze(spark, data_dir), lake)
    return star.join_star(
        star.publish_star(spark, lake, read_state_regions(spark, data_dir))
    )
