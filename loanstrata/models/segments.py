"""Borrower segmentation using k-means on interest rate, debt, credit score and income."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.models.features import get_input_columns, with_complete_features
from loanstrata.operators.clustering import assign_clusters, fit_centroids
from loanstrata.plans.cleaning import reads_columns
from loanstrata.plans.lake import Lake
from loanstrata.sources import storage
from loanstrata.sources.tables import create_small_table

SEGMENT_FEATURES = ("rate", "debt", "score", "income")

_CENTROIDS_SCHEMA = "segment int, " + ", ".join(
    f"{name} double" for name in SEGMENT_FEATURES
)


@reads_columns("id", "issue_d", "is_default", *get_input_columns(SEGMENT_FEATURES))
def segment_borrowers(silver: DataFrame, lake: Lake, segments: int = 6) -> DataFrame:
    """Save the centroids and each loan's segment, and return segment sizes and default rates.

    Segments are numbered from 1 in ascending order of interest rate.
    """
    features_df = with_complete_features(silver, SEGMENT_FEATURES).select(
        "id", "issue_d", "is_default", *SEGMENT_FEATURES
    )
    features_df = storage.materialize(features_df, "segment-points")
    centroids = fit_centroids(features_df, SEGMENT_FEATURES, segments)

    centroid_rows = [
        (segment_id, *centroid)
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    centroids_df = create_small_table(
        silver.sparkSession, centroid_rows, _CENTROIDS_SCHEMA
    )
    storage.write_records(centroids_df, lake.model("segments"))
    assignments_df = (
        assign_clusters(features_df, SEGMENT_FEATURES, centroids)
        .withColumnRenamed("cluster", "segment")
        .drop(*SEGMENT_FEATURES)
    )
    metrics_df = (
        storage.publish(assignments_df, lake.gold("borrower_segments"))
        .groupBy("segment")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("squared_distance").alias("within_ss"),
            (F.avg("is_default") * 100).alias("default_pct"),
        )
    )
    return centroids_df.join(metrics_df, "segment")
