"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.concurrency import before_fan_out
from loanstrata.functions.numbers import or_zero
from loanstrata.operators.joins import join_null_safe
from loanstrata.sources.storage import materialize

# Number of leading sampling key bits used as the bucket ID. Only one bucket per stratum is ever sorted.
_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly `ceil(n / one_in)` of each stratum's `n` rows and add their `sample_weight`.

    Each row gets a pseudo-random sampling key, hashed from its values and its index among duplicates.
    The rows with the lowest keys are selected. The sample therefore depends on the data and the seed,
    but not on row order, partitioning or task retries.
    """
    keyed_df = materialize(_with_sampling_keys(df, seed), "sample-tickets")
    keyed_df = keyed_df.withColumn("_cell", F.shiftright("_ticket", 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.ceil(stratum_size / one_in)
    preceding_rows = or_zero(
        F.sum("count").over(
            stratum_window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    cutoff_buckets = (
        keyed_df.groupBy(*strata, "_cell")
        .count()
        .withColumns(
            {
                "_places": sample_size - preceding_rows,
                "sample_weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(*strata, F.col("_cell").alias("_last_cell"), "_places", "sample_weight")
    )
    candidates = join_null_safe(
        keyed_df, materialize(cutoff_buckets, "sample-quotas"), strata
    )

    below_cutoff_df = candidates.filter(F.col("_cell") < F.col("_last_cell"))
    at_cutoff_df = (
        candidates.filter(F.col("_cell") == F.col("_last_cell"))
        .withColumn(
            "_place",
            F.row_number().over(stratum_window.orderBy("_ticket", *df.columns)),
        )
        .filter(F.col("_place") <= F.col("_places"))
    )
    output_columns = [*df.columns, "sample_weight"]
    return below_cutoff_df.select(output_columns).unionByName(
        at_cutoff_df.select(output_columns)
    )


def _with_sampling_keys(df: DataFrame, seed: int) -> DataFrame:
    distinct_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    sampling_key = F.xxhash64(F.lit(seed), "_copy", *df.columns)
    return repeat_rows(distinct_df, "_copies", "_copy").select(
        *df.columns, sampling_key.alias("_ticket")
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = 65_536
) -> DataFrame:
    """Repeat each row `count_col` times, with a zero-based copy index in `index_col`.

    Copies beyond a row's first `chunk` are generated in other tasks, one chunk at a time.
    """
    last_index = F.col(count_col) - 1
    first_chunks = df.withColumn("_start", F.lit(0).cast("bigint"))
    chunk_starts = F.when(
        last_index >= chunk, F.sequence(F.lit(chunk), last_index, F.lit(chunk))
    )
    remaining_chunks = before_fan_out(df.withColumn("_start", F.explode(chunk_starts)))
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + chunk - 1, last_index)
    )
    return (
        first_chunks.unionByName(remaining_chunks)
        .withColumn(index_col, F.explode(copy_indices))
        .drop("_start")
    )
