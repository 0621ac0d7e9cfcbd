"""A stratified sample of silver for exploration. Unlike the first records of a file, it is representative."""

from pyspark.sql import DataFrame

from loanstrata.operators.sampling import stratified_sample
from loanstrata.plans.lake import Lake
from loanstrata.schema import require_columns
from loanstrata.sources.storage import publish

STRATA = ("issue_year", "grade")


def write_sample(
    silver: DataFrame, lake: Lake, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Write one in every `sampling_interval` loans per year and grade, with all columns and a `sample_weight`."""
    require_columns(silver, STRATA, "Sampling")
    return publish(
        stratified_sample(silver, STRATA, sampling_interval, seed), lake.sample
    )
