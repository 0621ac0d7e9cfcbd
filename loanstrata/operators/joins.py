"""Skew-aware lookup joins and null-safe joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.sql import literals
from loanstrata.functions.text import map_values
from loanstrata.session import estimated_bytes

# Keys outside this limit each account for under 0.1% of the rows and are not salted.
_MAX_HOT_KEYS = 1000
# Split hot keys into buckets this many times smaller than an average partition so they distribute evenly.
_SALTS_PER_SHARE = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays parallel when `df` has skewed keys.

    The lookup table is broadcast if it fits within Spark's broadcast threshold. Otherwise, hot keys are
    salted and their lookup rows are replicated for each salt. Adaptive query execution is not sufficient:
    it detects skew by compressed size, and duplicate rows compress to almost nothing.

    Detecting hot keys requires a scan of `df`, unless `counted` names a lookup column containing each
    key's row count. The join keys must have the same types on both sides.
    """
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)

    key_hash = F.xxhash64(*join_keys)
    total_rows, top_keys = (
        _hot_keys_from_counts(lookup_df, key_hash, counted)
        if counted
        else _estimate_hot_keys(df, key_hash)
    )
    rows_per_partition = total_rows / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key: math.ceil(_SALTS_PER_SHARE * count / rows_per_partition)
        for key, count in top_keys
        if count > rows_per_partition
    }
    if not salt_counts:
        return df.join(lookup_df, list(join_keys), how)

    # Row content distributes distinct rows and the partition ID distributes duplicates. Both are stable on task retry.
    num_salts = F.when(
        F.expr(f"_digest IN ({literals(salt_counts)})"),
        map_values("_digest", salt_counts),
    ).otherwise(1)
    row_salt = F.when(
        F.col("_salts") > 1,
        F.pmod(F.hash(F.spark_partition_id(), *df.columns), "_salts"),
    ).otherwise(0)
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = input_df.withColumn("_digest", key_hash).withColumn(
            "_salts", num_salts
        )
        return hashed_df.withColumn("_salt", salt).drop("_digest", "_salts")

    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, lookup_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _hot_keys_from_counts(
    lookup_df: DataFrame, key_hash: Column, counted: str
) -> tuple[int, list[tuple[int, int]]]:
    total_rows = lookup_df.agg(F.sum(counted)).first()[0] or 0
    return total_rows, lookup_df.select(key_hash, counted).orderBy(
        F.desc(counted)
    ).take(_MAX_HOT_KEYS)


def _estimate_hot_keys(
    df: DataFrame, key_hash: Column
) -> tuple[int, list[tuple[int, int]]]:
    return df.agg(
        F.count("*"), F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    ).first()


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join on identically named keys using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )
