"""Tests for the CLI, run against a lake built from synthetic exports."""

import inspect
from pathlib import Path

import pytest

from loanstrata.catalog import ANALYSES
from loanstrata.cli import main
from loanstrata.plans import lineage, silver
from loanstrata.plans.lake import Lake
from tests import odd_tables
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("cli")
    export_path = tmp_dir / "export.csv"
    export_path.write_text(
        "\n".join(
            odd_tables.build_export_lines(odd_tables.generate_tables()["loans_raw"])
        ),
        "utf-8",
    )
    lake_args = ["--lake", str(tmp_dir / "lake")]
    assert (
        main(
            [
                "refresh",
                *lake_args,
                "--source",
                str(export_path),
                "--sample",
                "--leave-unfilled",
                "dti",
            ]
        )
        == 0
    )
    return lake_args[1]


def test_refresh_forwards_options(spark, root):
    assert lineage.load_lineage(spark, Lake(root)).first().sample_size == 200_000
    fill_values = silver.load_fill_values(spark, Lake(root))
    assert "annual_inc" in fill_values and "dti" not in fill_values
    assert main(["refresh", "--lake", root, "--layer", "gold"]) == 0


def test_reports_and_models_publish_to_gold(spark, root, odd_folder):
    region_args = ["--state-regions", f"{odd_folder}/state_regions.parquet"]
    assert main(["report", "regional_rollup", "--lake", root, *region_args]) == 0
    assert main(["report", "mart_reconciliation", "--lake", root]) == 0
    assert main(["model", "train-default", "--lake", root]) == 0
    assert main(["model", "score-open-loans", "--lake", root]) == 0
    assert [
        row.balanced
        for row in spark.read.parquet(Lake(root).gold("mart_reconciliation")).collect()
    ] == [True] * 4
    assert all(
        spark.read.parquet(Lake(root).gold(name)).count()
        for name in ("regional_rollup", "default_scores")
    )


@pytest.mark.parametrize(
    "command", [["merge-book"], ["merge-history"], ["stream", "clean"]]
)
def test_feed_jobs_write_result_to_output_path(
    spark, root, odd_folder, tmp_path, command
):
    feed_path = f"{odd_folder}/loan_updates.parquet"
    output_path = str(tmp_path / "result")
    assert (
        main([*command, "--lake", root, "--feed", feed_path, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() > 100


def test_incremental_ingest_and_publish_matches_full_refresh(spark, root, tmp_path):
    lake_args = ["--lake", str(tmp_path)]
    assert (
        main(
            [
                "ingest-new",
                *lake_args,
                "--source",
                str(Path(root).with_name("export.csv")),
            ]
        )
        == 0
    )
    assert main(["publish", "arrivals", *lake_args, "--leave-unfilled", "dti"]) == 0
    marts = [
        spark.read.parquet(Lake(lake_root).gold("credit_summary"))
        for lake_root in (str(tmp_path), root)
    ]
    assert_tables_equal(*marts)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["refresh"], "needs --source"),
        (["refresh", "--source", "/no/such/export.csv"], "does not exist"),
        (["refresh", "--layer", "gold"], "No complete silver layer"),
        (["report", "status_roll_rates"], "needs --feed"),
    ],
)
def test_missing_inputs_fail_with_clear_error(
    spark, tmp_path, caplog, arguments, complaint
):
    assert main([*arguments, "--lake", str(tmp_path)]) == 1
    assert complaint in caplog.text and not list(tmp_path.iterdir())


def test_catalog_supplies_all_required_arguments():
    for function, *inputs in ANALYSES.values():
        inspect.signature(function).bind(*inputs)
