"""Tests that physical plans are suitable for large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanstrata.operators.joins import lookup_join
from loanstrata.plans import marts, queries
from loanstrata.risk import factors
from loanstrata.session import with_defaults
from loanstrata.sources.storage import materialize
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    to_sorted_rows,
    store_sql_result,
)

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("plans") / "silver.parquet"
    return store_sql_result(spark, get_data_dir("sf0.001"), "silver_clean", path)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with with_defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", marts.MARTS)
def test_mart_uses_single_pruned_scan_with_pushdown_and_no_joins(silver, name):
    plan = get_final_plan(marts.MARTS[name](silver))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == set(
        marts.MARTS[name].columns
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(is_default\)", plan)
    assert "Join" not in plan and "partial_sum" in plan


def test_mart_built_from_bronze_reads_only_required_columns(spark):
    plan = get_final_plan(queries.geo_distribution(spark, get_data_dir("sf0.001")))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 8 and "IsNotNull(loan_status)" in plan


def test_ranking_scans_once_and_avoids_single_partition_shuffle(silver):
    plan = get_final_plan(factors.score_ranking_power(silver))
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("how", "hot_key", "counted"),
    [
        ("inner", 7, "count"),
        ("left_semi", 7, None),
        ("left", None, None),
        ("left_anti", 8, None),
    ],
)
def test_lookup_join_mitigates_skew_and_matches_regular_join(
    spark, how, hot_key, counted
):
    join_key = F.when(F.col("id") % 3 < 2, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(0, 6000, 1, 16).select(join_key.alias("key"), "id")
    lookup_df = materialize(
        skewed_df.filter("key % 2 = 1").groupBy("key").count(), "lookup"
    )
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(skewed_df, lookup_df, ["key"], how, counted)
    )

    with with_defaults(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, counted)
        assert "Broadcast" not in get_final_plan(joined_df)
        assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = Counter(
            to_sorted_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()
