"""Incremental jobs match a full rebuild regardless of batch boundaries, ordering, replays or interruptions."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanstrata.plans.cleaning import SILVER_COLUMNS, clean_loans
from loanstrata.plans.marts import credit_summary
from loanstrata.servicing import snapshots
from loanstrata.servicing.arrivals import GrowingBronze
from loanstrata.servicing.book import LoanBook
from loanstrata.servicing.live_mart import LiveCreditSummary
from loanstrata.servicing.snapshots import capture_changes
from loanstrata.servicing.statuses import StatusHistory
from loanstrata.session import with_defaults
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.storage import write_dataset
from loanstrata.sources.tables import read_bronze
from loanstrata.streaming.defaults import ArrearsToDefault
from tests.odd_tables import build_export_lines
from tests.support import (
    assert_rows,
    assert_tables_equal,
    make_bronze_df,
    make_feed_df,
    make_loan,
    make_message,
    get_io_record_counts,
    to_sorted_rows,
    stopped_before_commit,
)
from tests.test_plans import LARGE_TABLE_CONF


def test_exports_are_ingested_exactly_once_after_interrupted_run(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table = GrowingBronze(spark, str(tmp_path / "bronze"))
    input_dir.mkdir()
    assert table.ingest_new(str(input_dir)) == 0
    (input_dir / "1.csv").write_text(
        "\n".join(build_export_lines([make_loan(), make_loan()]))
    )
    assert table.ingest_new(str(input_dir)) == 1

    (input_dir / "0.csv").write_text(
        "\n".join(build_export_lines([make_loan(funded_amnt=5.0)]))
    )
    (input_dir / "2.csv").write_text("")
    with stopped_before_commit():
        table.ingest_new(str(input_dir))
    assert table.loans().count() == 2

    assert [table.ingest_new(str(input_dir)), table.ingest_new(str(input_dir))] == [
        2,
        0,
    ]
    assert to_sorted_rows(table.file_totals()) == [
        ("0.csv", 2, 1, 5),
        ("1.csv", 1, 2, 20_000),
        ("2.csv", 2, 0, 0),
    ]


def test_live_mart_matches_rebuild_when_imputation_changes_and_loans_drop_out(
    spark, tmp_path
):
    initial_loans = [make_loan(id=str(i), dti=float(i)) for i in range(40)]
    initial_loans += [
        make_loan(id="gap", dti=None, issue_d="May-2010"),
        *[make_loan(id=" mover", issue_d="Jun-2011")] * 2,
    ]
    first_batch = [
        *[make_message(i, "2019-03-01", id=str(i), dti=90.0) for i in range(15)],
        make_message(
            20,
            "2019-03-01",
            id="mover",
            issue_d="Jul-2012",
            loan_status="Default",
            funded_amnt=3e38,
        ),
        make_message(21, "2019-03-01", id="20", loan_status="Current"),
        make_message(22, "2019-03-01", id="21", loan_amnt=None),
    ]
    second_batch = [
        make_message(30, "2019-01-01", id="21"),
        make_message(
            31,
            "2019-03-01",
            id="mover",
            issue_d="Jul-2012",
            loan_status="Default",
            funded_amnt=0.25,
        ),
        *[
            make_message(i + 10, "2019-04-01", id=str(i), loan_status="Current")
            for i in (22, 23, 24)
        ],
    ]
    bronze_df = make_bronze_df(spark, initial_loans)
    book = LoanBook(bronze_df, BatchStore(spark, str(tmp_path / "book")))

    for batch in (first_batch, second_batch + first_batch):
        live_summary = LiveCreditSummary(spark, str(tmp_path / "live"))
        live_summary.open(bronze_df)
        live_summary.apply(make_feed_df(spark, batch))
        book.merge(make_feed_df(spark, batch))
        rebuilt_df = clean_loans(book.read())
        assert_tables_equal(live_summary.silver(), rebuilt_df)
        assert_tables_equal(live_summary.mart(), credit_summary(rebuilt_df))
    assert to_sorted_rows(live_summary.mart(), "issue_year", "total_funded") == [
        (2010, 10_000),
        (2012, 0.25),
        (2015, 350_000),
    ]


def test_late_messages_split_status_periods_and_corrections_merge_them(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))

    def merge_and_get_periods(*messages) -> list[tuple]:
        history.merge(make_feed_df(spark, messages))
        periods = to_sorted_rows(history.read().filter("id = '1'"))
        return [
            (status, start.month, end and end.month, report_count)
            for _, _, status, start, end, report_count in periods
        ]

    on_time_messages = [
        make_message(1, "2019-01-01", loan_status="Current"),
        make_message(3, "2019-03-01", loan_status="Current "),
    ]
    assert merge_and_get_periods(
        *on_time_messages, make_message(4, "2019-01-01", id="other")
    ) == [("Current", 1, None, 2)]
    late_message = make_message(2, "2019-02-01", "2019-09-01", loan_status="Default")
    assert merge_and_get_periods(late_message) == [
        ("Current", 1, 2, 1),
        ("Default", 2, 3, 1),
        ("Current", 3, None, 1),
    ]
    assert merge_and_get_periods(
        make_message(9, "2019-02-01", loan_status="Current"), late_message
    ) == [("Current", 1, None, 3)]
    assert history.read().filter("id = 'other'").count() == 1


def test_single_update_reads_and_writes_small_fraction_of_loan_book(spark, tmp_path):
    num_loans = 400_000
    column_overrides = {
        "id": F.col("number").cast("string"),
        "dti": F.expr("float(nullif(number, 0) / 1000)"),
    }
    bronze_df = (
        spark.range(0, num_loans, 1, 4)
        .toDF("number")
        .crossJoin(F.broadcast(make_bronze_df(spark, [make_loan()])))
    )
    live_summary = LiveCreditSummary(spark, str(tmp_path))
    live_summary.open(bronze_df.withColumns(column_overrides).drop("number"))

    io_counts_before = get_io_record_counts(spark)
    live_summary.apply(
        make_feed_df(
            spark, [make_message(1, "2019-03-01", id="77", loan_status="Default")]
        )
    )
    rows_read, rows_written = (
        after - before
        for after, before in zip(
            get_io_record_counts(spark), io_counts_before, strict=True
        )
    )
    assert 0 < rows_read < num_loans / 4 and 0 < rows_written < num_loans / 100
    assert to_sorted_rows(live_summary.mart(), "total_loans", "total_defaults") == [
        (num_loans, 1)
    ]


@pytest.mark.parametrize(
    ("settings", "scans"),
    [({}, 1), (LARGE_TABLE_CONF, 2)],
    ids=["broadcast", "shuffled"],
)
def test_batch_aggregates_share_one_loan_book_join(spark, tmp_path, settings, scans):
    """The initial load scans bronze once and the loan book twice (sums, counts). A shuffle join adds a hot-key scan."""
    num_loans = 100_000
    bronze_df = (
        spark.range(0, num_loans, 1, 4)
        .toDF("number")
        .crossJoin(F.broadcast(make_bronze_df(spark, [make_loan()])))
    )
    default_message_df = make_feed_df(
        spark, [make_message(1, "2019-03-01", loan_status="Default")]
    )
    batch_df = default_message_df.withColumn(
        "id", F.expr("explode(transform(sequence(1, 2000), number -> string(number)))")
    )
    live_summary = LiveCreditSummary(spark, str(tmp_path))

    reads_at_start, _ = get_io_record_counts(spark)
    live_summary.open(
        bronze_df.withColumn("id", F.col("number").cast("string")).drop("number")
    )
    reads_after_open, _ = get_io_record_counts(spark)
    with with_defaults(spark, settings):
        live_summary.apply(batch_df)
    reads_after_apply, _ = get_io_record_counts(spark)
    assert (
        (reads_after_open - reads_at_start) // num_loans,
        (reads_after_apply - reads_after_open) // num_loans,
    ) == (3, scans)
    assert to_sorted_rows(live_summary.mart(), "total_loans", "total_defaults") == [
        (num_loans, 2000)
    ]


def test_live_mart_keeps_missing_and_duplicate_ids_across_empty_and_replayed_batches(
    spark, tmp_path
):
    initial_loans = [
        make_loan(id=None),
        make_loan(id=" ", dti=None),
        *[make_loan(id="kept", dti=1.0)] * 20,
        *[make_loan(id="replaced")] * 30,
    ]
    batch = [
        make_message(1, "2019-03-01", id=None),
        *[make_message(2, "2019-03-01", id="replaced", dti=10.0)] * 2,
    ]
    live_summary = LiveCreditSummary(spark, str(tmp_path))
    live_summary.open(make_bronze_df(spark, initial_loans))
    assert_rows(
        live_summary.mart().select("total_loans", "total_funded", "avg_dti"),
        [(51, 520_000, 500 / 52)],
    )
    for messages in (batch, [], batch):
        live_summary.apply(make_feed_df(spark, messages))
        assert_rows(
            live_summary.mart().select("total_loans", "total_funded", "avg_dti"),
            [(22, 230_000, 2)],
        )


def test_hot_key_is_distributed_across_partitions(spark, tmp_path):
    feed_df = spark.range(0, 6000, 1, 16).selectExpr(
        "id AS update_id",
        "timestamp_seconds(1550000000 + id) AS reported_at",
        "if(id < 5990, 'In Grace Period', 'Default') AS loan_status",
        "if(id % 3 = 0, 'hot', string(id)) AS id",
    )
    store = BatchStore(spark, str(tmp_path / "reports"))
    for batch_df in (feed_df.filter("update_id < 90"), feed_df):
        store.upsert("reports", ["id"], batch_df)
        store.commit()
    with with_defaults(spark, LARGE_TABLE_CONF):
        for result_df in (
            store.upserted("reports", ["id"]),
            ArrearsToDefault(spark, str(tmp_path)).transform(feed_df),
        ):
            partition_sizes = Counter(
                to_sorted_rows(result_df.select(F.spark_partition_id()))
            )
            assert (
                partition_sizes.total() in (6000, 1997 * 3)
                and max(partition_sizes.values()) < partition_sizes.total() / 3
            )


def test_snapshot_diff_compares_cleaned_rows_and_duplicate_counts(spark, tmp_path):
    old_loans = [
        make_loan(id="same"),
        make_loan(id="gone"),
        make_loan(id="twice"),
        make_loan(id="edit", title=None),
        make_loan(id=" "),
    ]
    new_loans = [
        make_loan(id=" same "),
        make_loan(id="gone", loan_amnt=None),
        *[make_loan(id="twice")] * 2,
        make_loan(id="new"),
        make_loan(id=None),
    ]
    new_loans.append(make_loan(id="edit", title="", loan_status="Default"))
    assert to_sorted_rows(
        capture_changes(
            make_bronze_df(spark, old_loans),
            make_bronze_df(spark, new_loans),
            str(tmp_path),
        )
    ) == [
        ("edit", "updated", 1, 1, ["loan_status", "title", "is_default"]),
        ("gone", "deleted", 1, 0, []),
        ("new", "inserted", 0, 1, []),
        ("twice", "updated", 1, 2, []),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/new_rows"), "id") == [
        ("edit",),
        ("new",),
        ("twice",),
        ("twice",),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_snapshot_diff_bounds_partition_size_for_clustered_updates(
    spark, tmp_path, settings
):
    numbered_df = (
        spark.range(0, 1500, 1, 1)
        .toDF("number")
        .crossJoin(F.broadcast(make_bronze_df(spark, [make_loan()])))
    )
    column_overrides = {
        "id": F.expr("if(number < 500, 'hot', string(number))"),
        "dti": F.col("number").cast("float"),
    }
    old_df = write_dataset(
        numbered_df.withColumns(column_overrides).drop("number"), str(tmp_path / "old")
    )
    updated_df = old_df.withColumn("title", F.expr("if(dti >= 499, 'A boat', title)"))
    new_df = write_dataset(updated_df, str(tmp_path / "new"))
    partition_sizes = Counter()
    original_compare = snapshots._differing_places

    def compare_spy(df):
        partition_sizes.update(to_sorted_rows(df.select(F.spark_partition_id())))
        return original_compare(df)

    module_overrides = {
        "_VALUES_PER_TASK": 100 * len(SILVER_COLUMNS),
        "_differing_places": compare_spy,
    }
    with with_defaults(spark, settings), patch.dict(vars(snapshots), module_overrides):
        changes_df = capture_changes(old_df, new_df, str(tmp_path))
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 150
    unique_key_changes = [
        (str(i), "updated", 1, 1, ["title"]) for i in range(500, 1500)
    ]
    assert_rows(
        changes_df, [*unique_key_changes, ("hot", "updated", 500, 500, ["title"])]
    )
