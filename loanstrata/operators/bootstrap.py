"""Single-pass bootstrap confidence intervals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import before_fan_out
from loanstrata.operators.sampling import repeat_rows

# A Poisson(1) draw exceeds this with probability below 1e-9.
_MAX_DRAW = 11


def _poisson_draw(uniform: Column) -> Column:
    """Convert a uniform sample in [0, 1) to a Poisson(1) count using the inverse CDF."""
    cdf = math.exp(-1)
    draw = F.when(uniform < cdf, 0)
    for count in range(1, _MAX_DRAW):
        cdf += math.exp(-1) / math.factorial(count)
        draw = draw.when(uniform < cdf, count)
    return draw.otherwise(_MAX_DRAW)


def ratio_interval(
    df: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    confidence: float,
    num_resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Return each group's `row_count`, `ratio` of two sums, and percentile interval (`low`, `high`).

    Uses the Poisson bootstrap for massive data (Chamandy et al., 2012): each resample weights every row
    by a Poisson count. The weight is derived from a hash of the row's values and its duplicate index, so
    the result is independent of partitioning and row order. Resamples are partially aggregated before the
    shuffle. Empty resamples, which only occur in tiny groups, are ignored.
    """
    value_exprs = [
        F.col(numerator).cast("double").alias("top"),
        F.col(denominator).cast("double").alias("bottom"),
    ]
    indexed_df = repeat_rows(df.groupBy(*keys, *value_exprs).count(), "count", "copy")
    hashed_df = before_fan_out(indexed_df).withColumn(
        "row", F.xxhash64(F.lit(seed), *keys, "top", "bottom", "copy")
    )
    is_original = F.col("resample") == 0
    uniform = F.shiftrightunsigned(F.xxhash64("row", "resample"), 11) / float(2**53)
    weight = F.col("weight")
    ratios_df = (
        hashed_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("uniform", uniform)
        .withColumn(
            "weight", F.when(is_original, 1).otherwise(_poisson_draw(F.col("uniform")))
        )
        .groupBy(*keys, "resample")
        .agg(
            F.count("*").alias("rows"),
            F.try_divide(
                F.sum(weight * F.col("top")), F.sum(weight * F.col("bottom"))
            ).alias("ratio"),
        )
    )
    tail_probability = (1 - confidence) / 2
    resampled_ratio = F.when(~is_original, F.col("ratio"))
    return ratios_df.groupBy(*keys).agg(
        F.max("rows").alias("row_count"),
        F.max(F.when(is_original, F.col("ratio"))).alias("ratio"),
        F.percentile(resampled_ratio, tail_probability).alias("low"),
        F.percentile(resampled_ratio, 1 - tail_probability).alias("high"),
    )
