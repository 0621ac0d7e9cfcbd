"""Shared test helpers for building synthetic loans and messages and comparing results against DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from loanstrata.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, FEED_SCHEMA
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.tables import create_small_table
from loanstrata.sql_definitions import SqlDefinitions

SQL_DEFINITIONS = SqlDefinitions()

# A synthetic loan with no missing or unusual values.
DEFAULT_LOAN = {
    "id": "1",
    "loan_status": "Fully Paid",
    "grade": "B",
    "sub_grade": "B2",
    "loan_amnt": 10_000.0,
    "funded_amnt": 10_000.0,
    "funded_amnt_inv": 10_000.0,
    "int_rate": "10.5%",
    "installment": 325.0,
    "total_pymnt": 11_700.0,
    "recoveries": 0.0,
    "annual_inc": 60_000.0,
    "emp_length": "5 years",
    "home_ownership": "RENT",
    "verification_status": "Verified",
    "purpose": "car",
    "title": "A car",
    "dti": 15.0,
    "addr_state": "CA",
    "zip_code": "900xx",
    "delinq_2yrs": 0.0,
    "fico_range_low": 700.0,
    "fico_range_high": 704.0,
    "open_acc": 8.0,
    "pub_rec": 0.0,
    "revol_bal": 4_000.0,
    "revol_util": "45.5%",
    "total_acc": 20.0,
    "earliest_cr_line": "Jan-2000",
    "issue_d": "Jan-2015",
    "last_pymnt_d": "Jan-2018",
    "last_credit_pull_d": "Feb-2018",
    "term": " 36 months",
    "application_type": "Individual",
}


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_loan(**overrides) -> dict:
    """Return a copy of DEFAULT_LOAN with the given columns overridden."""
    assert set(overrides) <= set(BRONZE_COLUMNS)
    return {**DEFAULT_LOAN, **overrides}


def make_message(
    update_id: int, reported_at: str, published_at: str | None = None, **overrides
) -> dict:
    """Build a servicing message for DEFAULT_LOAN with the given columns overridden."""
    timestamps = {
        "reported_at": parse_utc(reported_at),
        "published_at": parse_utc(published_at or reported_at),
    }
    return {"update_id": update_id, **timestamps, **make_loan(**overrides)}


def make_bronze_df(spark: SparkSession, loans: Iterable[Mapping]) -> DataFrame:
    return create_small_table(
        spark, [list(row.values()) for row in loans], BRONZE_SCHEMA
    )


def make_feed_df(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    return create_small_table(
        spark, [list(row.values()) for row in messages], FEED_SCHEMA
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, registering the Parquet tables it references in `data_dir` as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in statement:
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(statement))


def run_definition_as_arrow(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition `name` against the tables in `data_dir`."""
    return run_sql(data_dir, SQL_DEFINITIONS.statement(name))


def run_definition_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_definition_as_arrow(data_dir, name).to_pandas()


def store_sql_result(
    spark: SparkSession, data_dir: str, name: str, path: Path
) -> DataFrame:
    pq.write_table(run_definition_as_arrow(data_dir, name), path, row_group_size=20_000)
    return spark.read.parquet(str(path))


@contextmanager
def stopped_before_commit(raised: type[Exception] = InterruptedError) -> Iterator[None]:
    """Inject a failure between a batch's writes and its commit, and assert that the block raises."""
    with patch.object(
        BatchStore, "commit", side_effect=InterruptedError("made-up stop")
    ):
        with pytest.raises(raised, match="made-up stop"):
            yield


def _normalize_arrow_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_list(dtype) or pa.types.is_large_list(dtype):
        return pa.list_(_normalize_arrow_type(dtype.value_type))
    return (
        pa.string()
        if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
        else dtype
    )


def _normalize_table(table: pa.Table | DataFrame) -> pa.Table:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return arrow_table.cast(
        pa.schema(
            [
                (field.name, _normalize_arrow_type(field.type))
                for field in arrow_table.schema
            ]
        )
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding error cannot reorder rows that differ in other columns."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), float(f"{value:.7g}"))
        for value in row
        if isinstance(value, float)
    ]


def to_sorted_rows(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Return rows as deterministically sorted tuples, optionally selecting `columns`. Timestamps are in UTC."""
    normalized = _normalize_table(table.select(list(columns)) if columns else table)
    return sorted(
        zip(*(column.to_pylist() for column in normalized.columns), strict=True),
        key=_sort_key,
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_tables_equal(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = _normalize_table(actual)
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(records, actual.schema))


def get_io_record_counts(spark: SparkSession) -> tuple[int, int]:
    """Return the session's cumulative file I/O as (records read, records written), from Spark's executor metrics."""
    [source] = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
    )
    return tuple(
        source.metricRegistry().counter(name).getCount()
        for name in ("recordsRead", "recordsWritten")
    )
