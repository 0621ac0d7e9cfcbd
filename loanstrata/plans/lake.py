"""Storage paths for the data lake layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from loanstrata.sources.storage import new_work_folder


@dataclass(frozen=True)
class Lake:
    """Dataset paths under one storage root. Jobs need no other information about previous runs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared directory, for runs that do not specify a root."""
        return cls(new_work_folder(spark, "lake"))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/loans"

    @property
    def lineage(self) -> str:
        """Path to the JSON lineage record of the last ingestion."""
        return f"{self.root}/bronze/lineage"

    @property
    def file_lineage(self) -> str:
        """Path to the per-export JSON lineage records of the last ingestion."""
        return f"{self.root}/bronze/file_lineage"

    @property
    def broken_records(self) -> str:
        """Path to the list of records with malformed quoting in the last ingestion."""
        return f"{self.root}/bronze/broken_records"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/loans"

    @property
    def fills(self) -> str:
        """Path to the medians used for imputation in the last cleaning run."""
        return f"{self.root}/silver/fill_values"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine"

    @property
    def sample(self) -> str:
        return f"{self.root}/silver/sample"

    def gold(self, name: str) -> str:
        """Return the path to a mart or another published table."""
        return f"{self.root}/gold/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def state(self, job: str) -> str:
        """Return the directory where an incremental job persists its state between batches."""
        return f"{self.root}/state/{job}"
