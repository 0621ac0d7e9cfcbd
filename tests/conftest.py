from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanstrata.plans.cleaning import typed_loans
from loanstrata.plans.lake import Lake
from loanstrata.session import build_session
from loanstrata.sources.tables import create_small_table
from tests import odd_tables
from tests.support import make_bronze_df, make_loan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def silver_with(spark) -> Callable[[str, Iterable[tuple]], DataFrame]:
    """Return a factory that builds silver rows by overriding the given columns of a cleaned baseline loan."""
    cleaned_df = typed_loans(make_bronze_df(spark, [make_loan()]))
    base_row = cleaned_df.first().asDict()
    schema = ", ".join(map(" ".join, cleaned_df.dtypes))

    def make_silver_df(column_names: str, rows: Iterable[tuple]) -> DataFrame:
        records = [
            base_row | dict(zip(column_names.split(), row, strict=True)) for row in rows
        ]
        return create_small_table(spark, [row.values() for row in records], schema)

    return make_silver_df


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables with nulls, malformed values, ties and duplicates."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """Return a directory with empty loan, update and CSV export tables, and populated lookup tables."""
    tables = {
        **odd_tables.generate_tables(),
        "loans_raw": [],
        "loan_updates": [],
        "loan_csv_lines": [],
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)
