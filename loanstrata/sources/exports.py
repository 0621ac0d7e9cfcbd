"""Parsing of loan exports, which consist of a header, loan records and two footer records.

The functions take *records*: a DataFrame of `file_id`, `line_no` and `line_text` without blank lines,
from `csv_files.scan_exports` or from an archive of export lines. Each export is parsed using its own
header, so exports with different layouts can share one scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.functions.csv_fields import (
    is_blank,
    null_word_to_null,
    split_fields,
    unquote,
    unquote_all,
)
from loanstrata.functions.nulls import all_not_null
from loanstrata.functions.numbers import or_zero
from loanstrata.functions.sql import literals
from loanstrata.functions.text import parse_decimal
from loanstrata.operators.columns import apply_to
from loanstrata.operators.joins import lookup_join
from loanstrata.schema import BRONZE_COLUMNS, BRONZE_TYPES
from loanstrata.sources.storage import materialize

FOOTER_RECORDS = 2
LAYOUT_SCHEMA = (
    "source_file string, file_name string, rows bigint, columns array<string>, "
    "missing_columns array<string>, ignored_columns int"
)

_FLOAT_COLUMNS = [name for name, dtype in BRONZE_TYPES.items() if dtype == "float"]
_CHUNK_BITS = 14


def bronze_column_array() -> Column:
    """Return the bronze column names as an array column."""
    return F.expr(f"array({literals(BRONZE_COLUMNS)})")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Convert an archive of export lines to records by dropping blank lines."""
    return lines.filter(~is_blank(F.col("line_text")))


def summarize_exports(records: DataFrame) -> DataFrame:
    """Materialize one fixed-size summary row per export.

    - `records`: the number of records after the header, and `rows`: the number of loans among them.
    - `header_line`, `footer_line`: the exclusive line number bounds of the loan records.
    - `positions`: the 1-based field position of each bronze column; 0 if it is missing.
    - `header_fields`, `ignored_columns`, `header_bytes`, `header_digest`: header metadata.
    - `declared_loans`, `declared_funded`: the footer's control totals; null unless both are present.
    """
    bounds = records.groupBy("file_id").agg(
        (F.count("*") - 1).alias("records"),
        F.min("line_no").alias("header_line"),
        F.max("line_no").alias("last_line"),
    )
    line_no = F.col("line_no")
    inner_line_no = F.when(
        (line_no > F.col("header_line")) & (line_no < F.col("last_line")), line_no
    )

    def get_line_text(line_column: str) -> Column:
        """Return the text at a line number. Unlike `max`, `collect_list` avoids a sort-based aggregation."""
        return F.collect_list(
            F.when(line_no == F.col(line_column), F.col("line_text"))
        )[0]

    summaries = (
        _join_export_summary(records, materialize(bounds, "export-ends"))
        .groupBy("file_id", "records", "header_line")
        .agg(
            F.max(inner_line_no).alias("footer_line"),
            get_line_text("header_line").alias("header"),
            _parse_control_total(F.max_by("line_text", inner_line_no), "Loans").alias(
                "declared_loans"
            ),
            _parse_control_total(get_line_text("last_line"), "Funded").alias(
                "declared_funded"
            ),
        )
    )
    return _build_export_summaries(summaries)


def summarize_boundary_records(boundary_records: DataFrame) -> DataFrame:
    """Like `summarize_exports`, but from only each export's header, last two records and `records` count."""
    sorted_records = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    header = F.col("ends")[0]
    last_record = F.get("ends", 2)
    footer = F.when(last_record.isNotNull(), F.get("ends", 1))
    summaries = boundary_records.groupBy("file_id", "records").agg(
        sorted_records.alias("ends")
    )
    summary_columns = {
        "header_line": header.line_no,
        "footer_line": footer.line_no,
        "header": header.line_text,
        "declared_loans": _parse_control_total(footer.line_text, "Loans"),
        "declared_funded": _parse_control_total(last_record.line_text, "Funded"),
    }
    return _build_export_summaries(summaries.withColumns(summary_columns))


def _build_export_summaries(exports: DataFrame) -> DataFrame:
    exports = exports.withColumn("names", split_fields(F.col("header"))).withColumn(
        "names", unquote_all("names")
    )
    expected_names = bronze_column_array()
    header_names = F.col("names")
    has_footer = all_not_null("declared_loans", "declared_funded")
    summaries = exports.select(
        "file_id",
        "records",
        F.greatest(F.col("records") - FOOTER_RECORDS, F.lit(0)).alias("rows"),
        "header_line",
        "footer_line",
        F.transform(
            expected_names,
            lambda name: F.array_position(header_names, name).cast("int"),
        ).alias("positions"),
        F.size(header_names).alias("header_fields"),
        F.size(
            F.filter(header_names, lambda name: ~F.array_contains(expected_names, name))
        ).alias("ignored_columns"),
        F.octet_length("header").alias("header_bytes"),
        _digest("header").alias("header_digest"),
        F.when(has_footer, F.col("declared_loans")).alias("declared_loans"),
        F.when(has_footer, F.col("declared_funded")).alias("declared_funded"),
    )
    return materialize(summaries, "export-outline")


def _join_export_summary(records: DataFrame, summaries: DataFrame) -> DataFrame:
    return lookup_join(records, summaries, ["file_id"], counted="records")


def _parse_control_total(footer_text: Column, label: str) -> Column:
    return F.regexp_extract(
        footer_text, rf"^{label} in this export: (-?[0-9]{{1,18}})\z", 1
    ).try_cast("bigint")


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def is_repeated_header() -> Column:
    """Return whether a record from `select_loan_records` is a duplicate of its export's header."""
    same_size = F.octet_length("line_text") == F.col("header_bytes")
    return same_size & (_digest("line_text") == F.col("header_digest"))


def describe_layouts(file_names: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build one `LAYOUT_SCHEMA` row per export from the results of `export_names` and `summarize_exports`.

    An export without a header has no summary row, so all its columns are reported as missing.
    """
    present_columns = F.filter(
        bronze_column_array(), lambda _, index: F.col("positions")[index] > 0
    )
    return file_names.join(summaries, "file_id", "left").select(
        "source_file",
        "file_name",
        or_zero("rows").alias("rows"),
        present_columns.alias("columns"),
        F.array_except(bronze_column_array(), present_columns).alias("missing_columns"),
        or_zero("ignored_columns").alias("ignored_columns"),
    )


def select_loan_records(records: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join records to their export summary and drop each export's header and last two records, regardless of content."""
    line_no = F.col("line_no")
    return _join_export_summary(records, summaries).filter(
        (line_no > F.col("header_line")) & (line_no < F.col("footer_line"))
    )


def take_first_records(
    records: DataFrame, summaries: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` records in file order, including footers, with `record_no` and their export summary.

    Records are counted per chunk of lines. Only the chunks that start within the limit are then
    numbered, each in its own window partition.
    """
    chunked = (
        _join_export_summary(records, summaries)
        .filter(F.col("line_no") > F.col("header_line"))
        .withColumn("chunk", F.shiftright("line_no", _CHUNK_BITS))
    )
    chunk_keys = ["file_id", "chunk"]
    preceding = Window.orderBy(*chunk_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        chunked.groupBy(chunk_keys)
        .count()
        .select(*chunk_keys, or_zero(F.sum("count").over(preceding)).alias("before"))
    )
    chunk_window = Window.partitionBy(chunk_keys).orderBy("line_no")
    return (
        chunked.join(
            materialize(offsets.filter(F.col("before") < limit), "first-chunks"),
            chunk_keys,
        )
        .withColumn("record_no", F.col("before") + F.row_number().over(chunk_window))
        .filter(F.col("record_no") <= limit)
    )


def parse_loans(
    records: DataFrame,
    *passthrough_columns: str,
    columns: Sequence[str] = BRONZE_COLUMNS,
) -> DataFrame:
    """Parse bronze columns from records joined to their export summary.

    A column is null if it is missing from the export or the record has too few fields.
    """
    field_exprs = [
        f"get(fields, positions[{BRONZE_COLUMNS.index(name)}] - 1) AS {name}"
        for name in columns
    ]
    return (
        records.withColumn("fields", split_fields(F.col("line_text")))
        .selectExpr(*passthrough_columns, *field_exprs)
        .transform(apply_to, columns, unquote)
        .transform(
            apply_to,
            [name for name in columns if name not in _FLOAT_COLUMNS],
            null_word_to_null,
        )
        .transform(apply_to, _FLOAT_COLUMNS, parse_decimal)
    )
