"""Tests for the shared working directory, temporary Spark config and batch storage."""

from unittest.mock import Mock

import pytest

from loanstrata.session import with_defaults
from loanstrata.sources import storage
from loanstrata.sources.batches import BatchStore
from loanstrata.sources.tables import create_small_table
from tests.support import to_sorted_rows


def test_work_folder_uses_configured_checkpoint_dir():
    mock_spark = Mock()
    # Placeholder URI.
    mock_spark.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert storage.new_work_folder(mock_spark, "ranks").startswith(
        "hdfs://shared/checkpoints/loanstrata/ranks-"
    )
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_work_folder(mock_spark, "ranks")


def test_with_defaults_keeps_existing_settings_and_restores_conf(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with with_defaults(spark, {unset_key: "3", configured_key: "3"}):
        with with_defaults(spark, {unset_key: "4"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "3"
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    store, expected = BatchStore(spark, str(tmp_path), rewrite_every=3), {}
    for batch in [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"a": [5, 5], "c": [6]},
        {"b": [7]},
        {},
        {"c": [8]},
    ]:
        rows = [(key, value) for key, values in batch.items() for value in values]
        assert (
            to_sorted_rows(
                store.upsert(
                    "table",
                    ["key"],
                    create_small_table(spark, rows, "key string, value int"),
                )
            )
            == rows
        )
        store.commit()
        expected |= batch
        assert to_sorted_rows(store.upserted("table", ["key"])) == [
            (k, v) for k in sorted(expected) for v in expected[k]
        ]


def test_uncommitted_batch_is_not_visible_and_is_overwritten(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    store.write("numbers", spark.range(2))
    with pytest.raises(storage.MissingDatasetError):
        store.latest("numbers")
    store.commit()
    store.write("numbers", spark.range(50, 60))
    assert to_sorted_rows(store.latest("numbers")) == [(0,), (1,)]

    resumed_store = BatchStore(spark, str(tmp_path))
    resumed_store.write("numbers", spark.range(2, 3))
    resumed_store.commit()
    assert to_sorted_rows(resumed_store.appended("numbers")) == [(0, 0), (1, 0), (2, 1)]


def test_interrupted_swap_is_rolled_back_on_next_run(spark, tmp_path):
    path = str(tmp_path / "table")
    storage.publish(spark.range(1), path)
    (tmp_path / "table").rename(tmp_path / "table.outgoing")
    with pytest.raises(InterruptedError), storage.replacing(spark, [path]):
        raise InterruptedError
    assert to_sorted_rows(storage.read_dataset(spark, path, "table")) == [(0,)]
    assert [
        storage.publish(spark.range(num_rows), path).count() for num_rows in (2, 3)
    ] == [2, 3]
