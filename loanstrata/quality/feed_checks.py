"""Data quality checks for the servicing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.functions.dates import MICROS_PER_HOUR, utc_date
from loanstrata.functions.numbers import percent
from loanstrata.operators.ordered import quantile, with_running_totals
from loanstrata.sources.storage import materialize

_DELAY_QUANTILES = {"p50_hours": 0.5, "p95_hours": 0.95, "p99_hours": 0.99}


def feed_timeliness(feed: DataFrame) -> DataFrame:
    """Summarize message publish latency per month, to show when each month's reporting can be closed.

    Messages are deduplicated, and `resent` counts the duplicates. Delays are rounded up to whole hours and
    quantiles are exact. `after_month_end_pct` is the share that a report run at month end would have missed.
    """
    month, sent_month = (
        F.trunc(utc_date(F.col(column)), "month")
        for column in ("reported_at", "published_at")
    )
    delay_hours = F.ceil(
        (F.unix_micros("published_at") - F.unix_micros("reported_at")) / MICROS_PER_HOUR
    )
    delays = (
        feed.groupBy("update_id", "reported_at", "published_at")
        .count()
        .groupBy(month.alias("month_start"), delay_hours.alias("hours"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("count").alias("copies"),
            F.count_if(sent_month > month).alias("missed"),
        )
    )
    return (
        with_running_totals(
            materialize(delays, "delays"), ["month_start"], F.col("hours"), ["rows"]
        )
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("messages"),
            F.sum(F.col("copies") - F.col("rows")).alias("resent"),
            *[
                quantile("hours", fraction).alias(name)
                for name, fraction in _DELAY_QUANTILES.items()
            ],
            F.max("hours").alias("max_hours"),
            percent(F.sum("missed"), F.sum("rows")).alias("after_month_end_pct"),
        )
    )
