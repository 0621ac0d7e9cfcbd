"""Concentration risk by ZIP code and loan segment."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanstrata.concurrency import before_fan_out
from loanstrata.functions.loans import is_settled
from loanstrata.functions.numbers import percent
from loanstrata.functions.sql import literals
from loanstrata.operators.ordered import with_running_totals
from loanstrata.plans.cleaning import reads_columns
from loanstrata.sources.storage import materialize

SEGMENT_ATTRIBUTES = (
    "grade",
    "term_months",
    "purpose",
    "home_ownership",
    "verification_status",
    "risk_band",
    "addr_state",
)


@reads_columns("issue_year", "zip_code", "funded_amnt")
def zip_concentration(silver: DataFrame) -> DataFrame:
    """Compute each year's ZIP code Herfindahl index, top-ten share and number of ZIP codes covering half of funding."""
    amount = F.col("amount")
    zip_count = F.col("areas")
    exposures_df = (
        silver.filter((F.col("zip_code") != "") & (F.col("funded_amnt") > 0))
        .groupBy("issue_year", "zip_code")
        .agg(F.sum("funded_amnt").alias("amount"))
        .groupBy("issue_year", "amount")
        .agg(F.count("*").alias("areas"))
    )
    # Floating-point sums can vary slightly between runs, so materialize to give both passes the same values.
    exposures_df = materialize(exposures_df, "area-sizes").withColumn(
        "funded", amount * zip_count
    )

    def clamp_to_zip_count(count: Column) -> Column:
        return F.greatest(F.least(count, zip_count), F.lit(0))

    share = amount / F.col("funded_total")
    remaining_to_half = F.col("funded_total") / 2 - F.col("funded_before")
    return (
        with_running_totals(exposures_df, ["issue_year"], -amount, ["areas", "funded"])
        .groupBy("issue_year")
        .agg(
            F.sum(zip_count).alias("areas"),
            F.sum(zip_count * share * share).alias("herfindahl"),
            F.sum(clamp_to_zip_count(10 - F.col("areas_before")) * share).alias(
                "top_ten_share"
            ),
            F.sum(F.ceil(clamp_to_zip_count(remaining_to_half / amount))).alias(
                "areas_for_half"
            ),
        )
    )


@reads_columns("is_default", optional=SEGMENT_ATTRIBUTES)
def riskiest_segments(
    silver: DataFrame,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    max_attributes: int = 3,
    min_rows: int = 20,
    min_share: float = 0.002,
    top: int = 50,
) -> DataFrame:
    """Return the segments with the highest default rates among those meeting `min_rows` and `min_share`.

    A segment is defined by the values of up to `max_attributes` attributes. Loans are pre-aggregated
    by all attributes, so only the aggregated counts are exploded into segments.
    """
    bits = {name: 1 << position for position, name in enumerate(attributes)}
    segment_masks = [
        sum(subset)
        for size in range(max_attributes + 1)
        for subset in combinations(bits.values(), size)
    ]
    segment_mask = F.col("profile")
    null_mask = sum(F.isnull(name).cast("int") * bit for name, bit in bits.items())
    group_cols = [
        F.when(segment_mask.bitwiseAND(bit) > 0, F.col(name)).alias(name)
        for name, bit in bits.items()
    ]
    labels = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in attributes
    ]
    segments_df = (
        silver.filter(is_settled())
        .groupBy(*attributes)
        .agg(F.count("*").alias("rows"), F.sum("is_default").alias("bad"))
        .transform(before_fan_out)
        .withColumn("profile", F.explode(F.expr(f"array({literals(segment_masks)})")))
        .filter(segment_mask.bitwiseAND(null_mask) == 0)
        .groupBy(group_cols)
        .agg(F.sum("rows").alias("row_count"), F.sum("bad").alias("defaults"))
        .filter(F.col("row_count") >= min_rows)
        .select(F.concat_ws(" & ", *labels).alias("segment"), "row_count", "defaults")
    )
    segments_df = materialize(segments_df, "segments")

    # The segment with no attributes is the grand total, so it has the largest row count.
    total_rows = segments_df.agg(F.max("row_count")).scalar()
    risk_order = [
        (F.col("defaults") / F.col("row_count")).desc(),
        F.desc("row_count"),
        F.asc("segment"),
    ]
    return (
        segments_df.filter(
            (F.col("segment") != "") & (F.col("row_count") / total_rows >= min_share)
        )
        .orderBy(risk_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(risk_order)).alias("place"),
            "*",
            percent("defaults", "row_count").alias("default_pct"),
        )
    )
