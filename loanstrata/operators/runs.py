"""Find runs of consecutive equal values (gaps and islands) without sorting a hot key's rows in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.operators.joins import lookup_join
from loanstrata.sources.storage import materialize


def find_runs(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    bucket: Column,
    skew_threshold: int = 1000,
) -> DataFrame:
    """Return one row per run: `key`, a 1-based `run_no`, `value_col`, `starts`, `ends` and the number of `rows`.

    A run ends where the next starts; the last has a null end. `order_col` must be unique within a key,
    and `bucket` must be non-decreasing in `order_col`. Regular keys need one shuffle. Keys with more than
    `skew_threshold` rows are split by bucket to mitigate skew, which produces the same runs.
    """
    df = df.select(key, order_col, value_col, bucket.alias("_cell"))
    hot_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > skew_threshold), "hot-keys"
    )
    if hot_keys.isEmpty():
        return _find_runs_by_key(df, key, order_col, value_col)
    regular_df, skewed_df = (
        lookup_join(df, hot_keys, [key], how, counted="count")
        for how in ("left_anti", "left_semi")
    )
    return _find_runs_by_key(regular_df, key, order_col, value_col).unionByName(
        _find_runs_by_bucket(skewed_df, key, order_col, value_col)
    )


def _find_runs_by_key(
    df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Keep the first row of each run and derive the run length from the row number of the next run's start."""
    key_window = Window.partitionBy(key).orderBy(order_col)
    row_number = F.row_number().over(key_window)
    is_run_start = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(key_window)) | (
        row_number == 1
    )
    end_exclusive = F.count("*").over(Window.partitionBy(key)) + 1
    run_starts = df.withColumns(
        {"_place": row_number, "_changes": is_run_start, "_past_last": end_exclusive}
    ).filter("_changes")
    return run_starts.select(
        key,
        row_number.cast("long").alias("run_no"),
        value_col,
        F.col(order_col).alias("starts"),
        F.lead(order_col).over(key_window).alias("ends"),
        (
            F.coalesce(F.lead("_place").over(key_window), "_past_last")
            - F.col("_place")
        ).alias("rows"),
    )


def _find_runs_by_bucket(
    df: DataFrame, key: str, order_col: str, value_col: str
) -> DataFrame:
    """Find runs within each bucket, then merge them across buckets using only one summary row per bucket."""
    bucket_window = Window.partitionBy(key, "_cell").orderBy(order_col)
    is_run_start = ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(bucket_window)
    ) | (F.row_number().over(bucket_window) == 1)
    annotated_df = df.withColumns(
        {"_changes": is_run_start, "_next": F.lead(order_col).over(bucket_window)}
    )
    annotated_df = annotated_df.withColumn(
        "_local_run", F.count_if("_changes").over(bucket_window)
    )

    key_window = Window.partitionBy(key).orderBy("_cell")
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(key_window)) & (
        F.row_number().over(key_window) > 1
    )
    bucket_offsets = (
        annotated_df.groupBy(key, "_cell")
        .agg(
            F.min(order_col).alias("_from"),
            F.min_by(value_col, order_col).alias("_first"),
            F.max_by(value_col, order_col).alias("_last"),
            F.count_if("_changes").alias("_runs"),
        )
        .withColumn("_new_runs", F.col("_runs") - continues_run.cast("int"))
        .select(
            key,
            "_cell",
            (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias("_offset"),
            F.lead("_from").over(key_window).alias("_next_cell"),
        )
    )
    return (
        annotated_df.join(bucket_offsets, [key, "_cell"])
        .groupBy(
            key, (F.col("_offset") + F.col("_local_run")).alias("run_no"), value_col
        )
        .agg(
            F.min(order_col).alias("starts"),
            F.max_by(F.coalesce("_next", "_next_cell"), order_col).alias("ends"),
            F.count("*").alias("rows"),
        )
    )
