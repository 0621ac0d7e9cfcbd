"""Data quality checks for the bronze layer: invalid rows, parse failures and duplicate loan IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.loans import employment_years, loan_key, outcome_flag
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import percent
from loanstrata.functions.text import first_integer, strip
from loanstrata.operators.columns import (
    nans_to_nulls,
    select_existing,
    stack,
    strip_text,
)
from loanstrata.operators.joins import lookup_join
from loanstrata.plans import cleaning
from loanstrata.sources.storage import materialize

_PARSERS = {**cleaning.PARSERS, "emp_length": employment_years, "term": first_integer}


def row_reconciliation(bronze: DataFrame) -> DataFrame:
    """Count input, output and dropped rows. A dropped row is counted under each required field it is missing."""
    return bronze.agg(
        F.count("*").alias("rows_in"),
        F.count_if(cleaning.is_valid_loan()).alias("rows_out"),
        F.count_if(~cleaning.is_valid_loan()).alias("rows_dropped"),
        F.count_if(~cleaning.has_amount()).alias("missing_amount"),
        F.count_if(~cleaning.has_status()).alias("missing_status"),
        F.count_if(~cleaning.has_issue_date()).alias("missing_issue_date"),
    )


def outcome_distribution(bronze: DataFrame) -> DataFrame:
    """Count rows per outcome, including active loans, before filtering and imputation."""
    outcome = outcome_flag(strip("loan_status"))
    return bronze.groupBy(outcome.alias("is_default")).agg(
        F.count("*").alias("row_count")
    )


def parse_failures(bronze: DataFrame) -> DataFrame:
    """Return the values that fail to parse, with their share of the column's non-null values."""
    trimmed = strip_text(select_existing(bronze, list(_PARSERS)))
    failure_exprs = {
        name: {
            "present": F.col(name).isNotNull(),
            "value": F.when(_PARSERS[name](name).isNull(), F.col(name)),
        }
        for name in trimmed.columns
    }
    # All parseable values are grouped under a null `value`, so only unparseable strings are shuffled.
    grouped = stack(trimmed, [], "column", failure_exprs).groupBy("column", "value")
    counts = materialize(
        grouped.agg(F.count_if("present").alias("row_count")), "parse-failures"
    )
    totals = counts.groupBy("column").agg(F.sum("row_count").alias("values"))
    return (
        counts.filter(all_not_null("value"))
        .join(totals, "column")
        .select(
            "column",
            "value",
            "row_count",
            percent("row_count", "values").alias("share_pct"),
        )
    )


def repeated_ids(bronze: DataFrame) -> DataFrame:
    """Return each duplicate loan ID with its row count, distinct row count and the columns that differ.

    Duplicate IDs are identified first, so only their rows are compared across all columns.
    """
    value_cols = [name for name in bronze.columns if name != "id"]
    loans = (
        nans_to_nulls(bronze).withColumn("id", loan_key()).filter(all_not_null("id"))
    )
    duplicates = materialize(
        loans.groupBy("id").count().filter(F.col("count") > 1), "repeated-ids"
    )
    versions = (
        lookup_join(loans, duplicates, ["id"], "left_semi", counted="count")
        .groupBy("id", *value_cols)
        .count()
    )

    def name_if_differing(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(name) != F.max(name)), name)

    return versions.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        F.array_compact(F.array(*map(name_if_differing, value_cols))).alias(
            "differing_columns"
        ),
    )
