"""Streaming jobs produce the same result regardless of arrival order and recover from any interruption."""

import os
import random
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from loanstrata.models.default_model import with_default_probability
from loanstrata.models.features import FEATURES
from loanstrata.models.linear import INTERCEPT, LinearModel
from loanstrata.session import with_defaults
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.tables import read_bronze, read_feed
from loanstrata.streaming.dashboards import LiveGradeKpis, WeeklyRegionArrears
from loanstrata.streaming.defaults import ArrearsToDefault, DefaultAlerts
from loanstrata.streaming.job import BatchStoreJob, read_feed_stream
from loanstrata.streaming.messages import (
    CleanMessages,
    LandMessages,
    ScoreMessages,
    clean_messages,
)
from tests import odd_tables
from tests.support import (
    assert_tables_equal,
    make_message,
    to_sorted_rows,
    run_definition_as_arrow,
    stopped_before_commit,
)

MODEL = LinearModel({**dict.fromkeys(FEATURES, 0.25), INTERCEPT: -1.0}, training_rows=0)
IN_MEMORY_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


@pytest.fixture(scope="module")
def fills(odd_folder) -> dict[str, float]:
    report = to_sorted_rows(run_definition_as_arrow(odd_folder, "imputation_report"))
    return {column: value for column, _, imputed, value in report if imputed} | {
        "is_default": 1.0
    }


def stop_after_commit(store: BatchStore, commit=BatchStore.commit) -> None:
    commit(store)
    raise InterruptedError("made-up stop")


def run_with_restarts(spark, base_dir: Path, job_class, *job_args):
    """Stream the shuffled edge-case feed as three files with decreasing modification times, restarting the job.

    A BatchStoreJob is also interrupted once before and once after a commit.
    """
    messages = odd_tables.generate_tables()["loan_updates"]
    random.Random(0).shuffle(messages)
    input_dir = base_dir / "feed"
    input_dir.mkdir()

    def write_feed_file(part: int) -> None:
        odd_tables.write_rows(
            input_dir / f"{part}.parquet", "loan_updates", messages[part::3]
        )
        mtime = time.time() - timedelta(days=30 * part).total_seconds()
        os.utime(input_dir / f"{part}.parquet", (mtime, mtime))

    def run_job():
        job = job_class(spark, str(base_dir / "job"), *job_args)
        job.catch_up(read_feed_stream(spark, str(input_dir), max_files_per_batch=1))
        return job

    write_feed_file(0)
    if issubclass(job_class, BatchStoreJob):
        with stopped_before_commit(StreamingQueryException):
            run_job()
        with patch.object(BatchStore, "commit", stop_after_commit), pytest.raises(
            StreamingQueryException
        ):
            run_job()
    else:
        run_job()
    write_feed_file(1)
    write_feed_file(2)
    return run_job()


def test_streaming_scores_match_batch_scores(spark, odd_folder, tmp_path, fills):
    open_loans_df = clean_messages(
        read_feed(spark, odd_folder).distinct(), fills
    ).filter("is_default IS NULL")
    expected_df = with_default_probability(open_loans_df, MODEL).select(
        "update_id", "id", "default_probability"
    )
    assert expected_df.dropna().count() > 50
    assert_tables_equal(
        run_with_restarts(spark, tmp_path, ScoreMessages, fills, MODEL).read(),
        expected_df,
    )


def test_checkpoint_out_of_sync_with_tables_raises(spark, tmp_path):
    odd_tables.write_rows(
        tmp_path / "feed.parquet", "loan_updates", [make_message(1, "2019-01-01")]
    )
    job = LandMessages(spark, str(tmp_path / "job"))
    job.store.commit()
    job.store.commit()
    with pytest.raises(
        StreamingQueryException, match="is at batch 0, but its tables at 2"
    ):
        job.catch_up(read_feed_stream(spark, str(tmp_path / "feed.parquet")))


def run_arrears_join(spark, base_dir: Path, messages: list[dict]):
    """Run one micro-batch and return the arrears-to-default pairs and the join's state operator metrics."""
    odd_tables.write_rows(base_dir / "feed.parquet", "loan_updates", messages)
    job = ArrearsToDefault(spark, str(base_dir / "job"))
    query = job.start(read_feed_stream(spark, str(base_dir / "feed.parquet")))
    query.awaitTermination()
    [join_metrics] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "symmetricHashJoin"
    ]
    return to_sorted_rows(job.read()), join_metrics


@pytest.mark.parametrize(
    ("settings", "stores"),
    [({}, 1), (IN_MEMORY_STATE_CONF, 4)],
    ids=["on disk", "in memory"],
)
def test_stream_stream_join_uses_minimum_state_stores_for_provider(
    spark, tmp_path, settings, stores
):
    arrears_message = make_message(1, "2019-01-01", loan_status="In Grace Period")
    with with_defaults(spark, settings):
        pairs, join_metrics = run_arrears_join(
            spark,
            tmp_path,
            [arrears_message, make_message(2, "2019-01-31", loan_status="Default")],
        )
    assert pairs == [(1, 2, "1", 30)]
    assert (
        join_metrics.numStateStoreInstances
        == stores * join_metrics.numShufflePartitions
    )


def test_arrears_join_bounds_state_rows_and_emits_each_pair_once(spark, tmp_path):
    arrears_messages = [
        make_message(update_id, "2019-01-01", loan_status="In Grace Period")
        for update_id in range(20)
    ]
    default_messages = [
        make_message(update_id, "2019-01-31", loan_status="Default")
        for update_id in range(20, 40)
    ]
    pairs, join_metrics = run_arrears_join(
        spark, tmp_path, arrears_messages + default_messages
    )
    assert sorted(pairs) == [
        (arrears_id, default_id, "1", 30)
        for arrears_id in range(20)
        for default_id in range(20, 40)
    ]
    assert join_metrics.numRowsUpdated == 4 * 40


def test_arrears_join_ignores_duplicates_missing_keys_and_out_of_window_events(
    spark, tmp_path
):
    event_times = [
        "2018-12-31",
        "2019-01-01",
        "2019-01-01 00:00:01",
        "2019-06-30",
        "2019-06-30 00:00:01",
    ]
    messages = [
        make_message(1, "2019-01-01", id=" 1", loan_status="Late (16-30 days) "),
        *[
            make_message(update_id, event_time, loan_status="Charged Off")
            for update_id, event_time in enumerate(event_times, start=2)
        ],
        make_message(7, "2019-02-01", loan_status=None),
        *[
            make_message(
                update_id, "2019-01-01", id=loan_id, loan_status="In Grace Period"
            )
            for update_id, loan_id in [(8, None), (9, "")]
        ],
        *[
            make_message(update_id, "2019-02-01", id=loan_id, loan_status="Default")
            for update_id, loan_id in [(10, None), (11, " ")]
        ],
    ]
    pairs, _ = run_arrears_join(spark, tmp_path, messages * 2)
    assert pairs == [(1, 4, "1", 0), (1, 5, "1", 180)]
