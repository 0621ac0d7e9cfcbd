"""Entry points that run the data quality checks on the tables in a directory. Jobs write to a new lake."""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.concurrency import repartition_small_scan
from loanstrata.operators import profiling
from loanstrata.plans import cleaning
from loanstrata.plans.gold import run_gold
from loanstrata.plans.lake import Lake
from loanstrata.plans.silver import (
    apply_to_unimputed_silver,
    write_quarantine,
    write_silver,
)
from loanstrata.quality import (
    bronze_checks,
    export_checks,
    feed_checks,
    gold_checks,
    silver_checks,
    sketches,
)
from loanstrata.sources.tables import (
    read_bronze,
    read_export_lines,
    read_feed,
    read_state_regions,
)


def source_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived export against its footer totals."""
    return export_checks.control_totals(read_export_lines(spark, data_dir))


def source_damaged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived records that repeat their export's header or do not match its field count."""
    return export_checks.damaged_records(read_export_lines(spark, data_dir))


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each bronze column."""
    return profiling.null_profile(read_bronze(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each bronze column."""
    return profiling.distinct_profile(read_bronze(spark, data_dir))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that fail to parse during cleaning."""
    return bronze_checks.parse_failures(read_bronze(spark, data_dir))


def repeated_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs in bronze."""
    return bronze_checks.repeated_ids(read_bronze(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows retained and dropped during cleaning."""
    return bronze_checks.row_reconciliation(read_bronze(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per outcome."""
    return bronze_checks.outcome_distribution(read_bronze(spark, data_dir))


def unusable_loan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows rejected during cleaning."""
    return write_quarantine(read_bronze(spark, data_dir), Lake.fresh(spark))


def loan_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each consistency rule."""
    return apply_to_unimputed_silver(
        spark,
        data_dir,
        silver_checks.rule_violations,
        read_state_regions(spark, data_dir),
    )


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values still missing after cleaning and imputation."""
    return silver_checks.null_profile_after_imputation(
        cleaning.typed_loans(repartition_small_scan(read_bronze(spark, data_dir)))
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count of each numeric column and the medians used for imputation."""
    return silver_checks.imputation_report(
        cleaning.typed_loans(repartition_small_scan(read_bronze(spark, data_dir)))
    )


def outcome_imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing the outcome would change each year's default rate."""
    return apply_to_unimputed_silver(
        spark, data_dir, silver_checks.outcome_imputation_impact
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer code to each value of silver's categorical columns."""
    return apply_to_unimputed_silver(spark, data_dir, silver_checks.category_dictionary)


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of income, funded amount and revolving balance per state."""
    return apply_to_unimputed_silver(spark, data_dir, sketches.state_quantiles)


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent titles for each loan purpose."""
    return apply_to_unimputed_silver(spark, data_dir, sketches.frequent_titles)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and publish the marts, then reconcile the stored marts against stored silver."""
    lake = Lake.fresh(spark)
    silver = write_silver(read_bronze(spark, data_dir), lake).loans
    return gold_checks.reconcile_marts(silver, run_gold(spark, lake))


def feed_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the publish latency of servicing messages per month."""
    return feed_checks.feed_timeliness(read_feed(spark, data_dir))
