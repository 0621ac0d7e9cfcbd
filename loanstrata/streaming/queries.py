"""Entry points that run each streaming job over all available feed data, using a new work directory."""

from pyspark.sql import DataFrame, SparkSession

from loanstrata.models import default_model
from loanstrata.operators.imputation import apply_fills
from loanstrata.plans import cleaning, silver
from loanstrata.plans.lake import Lake
from loanstrata.sources.storage import new_work_folder
from loanstrata.sources.tables import read_bronze, read_state_regions, table_path
from loanstrata.streaming.dashboards import LiveGradeKpis, WeeklyRegionArrears
from loanstrata.streaming.defaults import ArrearsToDefault, DefaultAlerts
from loanstrata.streaming.job import StreamJob, read_feed_stream
from loanstrata.streaming.messages import CleanMessages, LandMessages, ScoreMessages


def _run_stream_job(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob], *job_args
) -> DataFrame:
    feed = read_feed_stream(spark, table_path(data_dir, "loan_updates"))
    return job_cls(spark, new_work_folder(spark, job_cls.__name__), *job_args).catch_up(
        feed
    )


def stream_land_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw message exactly once."""
    return _run_stream_job(spark, data_dir, LandMessages)


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and persist fill values from the bronze loans, then use them to clean each message."""
    lake = Lake.fresh(spark)
    silver.write_fill_values(
        cleaning.typed_loans(read_bronze(spark, data_dir)), lake.fills
    )
    return _run_stream_job(
        spark, data_dir, CleanMessages, silver.load_fill_values(spark, lake)
    )


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and persist fill values and the default model from the bronze loans, then score active loan messages."""
    lake = Lake.fresh(spark)
    typed_df = cleaning.select_typed_columns(
        read_bronze(spark, data_dir), default_model.train.columns
    )
    default_model.train(
        apply_fills(typed_df, silver.write_fill_values(typed_df, lake.fills)), lake
    )
    return _run_stream_job(
        spark,
        data_dir,
        ScoreMessages,
        silver.load_fill_values(spark, lake),
        default_model.load(spark, lake),
    )


def stream_live_grade_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live KPIs per grade, initialized from the bronze loans."""
    return _run_stream_job(spark, data_dir, LiveGradeKpis, read_bronze(spark, data_dir))


def stream_weekly_region_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrears and defaults per week and region."""
    return _run_stream_job(
        spark, data_dir, WeeklyRegionArrears, read_state_regions(spark, data_dir)
    )


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each newly defaulted loan."""
    return _run_stream_job(spark, data_dir, DefaultAlerts, read_bronze(spark, data_dir))


def stream_arrears_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match early arrears warnings to defaults that follow within 180 days."""
    return _run_stream_job(spark, data_dir, ArrearsToDefault)
