"""Data quality checks for the raw CSV exports, run on a table of lines: `file_id`, `line_no`, `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.csv_fields import split_fields
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero
from loanstrata.sources import exports

# Footer totals are given in whole currency units.
_AMOUNT_TOLERANCE = 1


def control_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each export's loans against its footer totals to detect truncated or corrupt files."""
    records = exports.drop_blank_lines(lines)
    file_summaries = exports.summarize_exports(records)
    loans = exports.parse_loans(
        exports.select_loan_records(records, file_summaries),
        "file_id",
        columns=["funded_amnt"],
    )
    funded_totals = loans.groupBy("file_id").agg(F.sum("funded_amnt").alias("funded"))

    count_matches = F.col("rows") == F.col("declared_loans")
    amount_matches = (
        F.abs(or_zero("funded") - F.col("declared_funded")) < _AMOUNT_TOLERANCE
    )
    status = (
        F.when(F.col("declared_loans").isNull(), "no_footer")
        .when(count_matches & amount_matches, "match")
        .otherwise("mismatch")
    )
    all_files = (
        lines.select("file_id").distinct().join(file_summaries, "file_id", "left")
    )
    return all_files.join(funded_totals, "file_id", "left").select(
        "file_id",
        or_zero("rows").alias("loans_read"),
        or_zero("funded").alias("funded_read"),
        "declared_loans",
        "declared_funded",
        status.alias("verdict"),
    )


def damaged_records(lines: DataFrame) -> DataFrame:
    """Find ingested records that repeat the header or do not match its field count."""
    records = exports.drop_blank_lines(lines)
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    error_type = (
        F.when(exports.is_repeated_header(), "repeated_header")
        .when(actual < expected, "too_few_fields")
        .when(actual > expected, "too_many_fields")
    )
    # Exploding the count stops Spark from inlining the expensive split at every reference in the filter.
    field_count = F.explode(F.array(F.size(split_fields(F.col("line_text")))))
    return (
        exports.select_loan_records(records, exports.summarize_exports(records))
        .withColumnRenamed("header_fields", "expected_fields")
        .withColumn("found_fields", field_count)
        .select("file_id", "line_no", error_type.alias("fault"), expected, actual)
        .filter(all_not_null("fault"))
    )


def broken_quoting(
    loan_records: DataFrame, broken: DataFrame, names: DataFrame
) -> DataFrame:
    """Summarize the records with malformed quoting and the well-formed loans in each scanned export."""
    well_formed = exports.parse_loans(
        loan_records.filter(~F.col("is_broken")), "file_id", columns=["funded_amnt"]
    )
    well_formed = well_formed.groupBy("file_id").agg(
        F.count("*").alias("rows"), F.sum("funded_amnt").alias("funded")
    )
    malformed = broken.groupBy("file_id").agg(
        F.count("*").alias("broken"),
        F.min("line_no").alias("first_broken_line"),
        F.max("line_no").alias("last_broken_line"),
    )
    return (
        names.join(malformed, "file_id", "left")
        .join(well_formed, "file_id", "left")
        .select(
            "file_name",
            or_zero("broken").alias("broken_records"),
            "first_broken_line",
            "last_broken_line",
            or_zero("rows").alias("sound_rows"),
            or_zero("funded").alias("sound_funded"),
        )
    )
