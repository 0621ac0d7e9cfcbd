"""Change data capture (CDC) by diffing two full snapshots of the loan book, for sources without a change feed."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.operators.joins import lookup_join
from loanstrata.plans.cleaning import typed_loans
from loanstrata.sources import storage

# Limits memory per task: each compared value takes an entry in the task's hash table.
_VALUES_PER_TASK = 1_000_000


def capture_changes(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Diff two bronze snapshots after cleaning, without imputation, and return one row per changed `id`.

    `change` is inserted, updated or deleted, and the `old_rows` and `new_rows` counts include duplicates. For updates,
    `changed_columns` lists the columns whose distinct values differ. Rows without an id are excluded. The result is
    written to `changes` in `folder`, alongside `new_rows`, which holds the cleaned new rows of inserted and updated loans.

    Loans are compared by row hash first. Only updated loans are then compared value by value, in tasks of bounded size.
    """
    before, after = (
        typed_loans(snapshot).filter(F.col("id") != "") for snapshot in (old, new)
    )
    # Adding 0 normalizes -0.0 to 0.0, so the two compare equal as strings.
    cast_exprs = [
        f"string({name} + 0)" if dtype == "float" else f"string({name})"
        for name, dtype in after.dtypes
    ]
    select_exprs = ("id", "is_new", f"array({', '.join(cast_exprs)}) AS values")
    changed_columns = F.filter(
        F.lit(after.columns), lambda _, index: F.array_contains("places", index)
    )

    changed = storage.materialize(
        _find_changed_loans(_union_snapshots(before, after).selectExpr(*select_exprs)),
        "changed-loans",
    )
    updated = changed.filter("change = 'updated'")
    value_count = len(cast_exprs) * (
        updated.agg(F.expr("sum(old_rows + new_rows)")).first()[0] or 0
    )

    changes_path = f"{folder}/changes"
    rows_path = f"{folder}/new_rows"
    with storage.replacing(
        old.sparkSession, [changes_path, rows_path]
    ) as staging_paths:
        new_rows = storage.write_dataset(
            lookup_join(after, changed, ["id"], "left_semi"), staging_paths[rows_path]
        )
        diff_input = _repartition_by_value_count(
            lookup_join(
                _union_snapshots(before, new_rows), updated, ["id"], "left_semi"
            ),
            value_count,
        )
        changed_indices = _differing_places(diff_input.selectExpr(*select_exprs))
        changes = (
            changed.join(changed_indices, "id", "left")
            .withColumn("changed_columns", changed_columns)
            .drop("places")
        )
        storage.write_dataset(changes, staging_paths[changes_path])
    return storage.read_with_schema_of(changes, changes_path)


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )


def _repartition_by_value_count(rows: DataFrame, value_count: int) -> DataFrame:
    """Repartition based on the total value count, since updated loans are often clustered in a few small files."""
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(value_count / _VALUES_PER_TASK),
    )
    # Avoid skew: hashing all columns spreads a loan's distinct rows, and the source partition ID spreads duplicates.
    return rows.repartition(num_partitions, F.spark_partition_id(), *rows.columns)


def _find_changed_loans(sides: DataFrame) -> DataFrame:
    change_expr = "CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted' ELSE 'updated' END AS change"
    return (
        sides.groupBy("id", F.unhex(F.md5(F.to_json("values"))))
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
        .groupBy("id")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.expr("any(old != new) AS differs"),
        )
        .filter("differs")
        .selectExpr("id", change_expr, "old_rows", "new_rows")
    )


def _differing_places(sides: DataFrame) -> DataFrame:
    """For each loan, return the indices (`places`) of the columns with a value found in only one snapshot."""
    # With a non-outer explode, Spark would infer a filter on the whole array and push it down through every cleaning step.
    return (
        sides.select(
            "id", "is_new", F.posexplode_outer("values").alias("place", "value")
        )
        .groupBy("id", "place", "value")
        .agg(F.expr("min(is_new) = max(is_new) AS one_sided"))
        .filter("one_sided")
        .groupBy("id")
        .agg(F.collect_set("place").alias("places"))
    )
