"""End-to-end tests for the bronze, silver and gold jobs, from synthetic CSV exports to stored marts."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanstrata.operators.profiling import NullCountObserver
from loanstrata.plans import bronze, gold, lineage, silver, star
from loanstrata.plans.marts import MARTS
from loanstrata.plans.refresh import column_inventory, dataset_totals, refresh
from loanstrata.quality.export_checks import control_totals
from loanstrata.schema import BRONZE_COLUMNS, MissingColumnsError
from loanstrata.session import with_defaults
from loanstrata.sources.storage import MissingDatasetError, write_dataset
from loanstrata.sources.tables import create_small_table
from tests.odd_tables import build_export_lines
from tests.support import (
    assert_tables_equal,
    make_bronze_df,
    make_loan,
    get_io_record_counts,
    to_sorted_rows,
)

LOANS = [
    make_loan(id="87654321", title='a "q", b\nc'),
    make_loan(id="2", loan_status="Charged Off", title=" NA"),
    make_loan(id="3", loan_status="Current", title="n/a"),
    make_loan(id="4", issue_d="soon"),
]


@pytest.fixture
def source(tmp_path) -> str:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    legacy_columns = [
        "note",
        *reversed([name for name in BRONZE_COLUMNS if name != "recoveries"]),
    ]
    (export_dir / "a.csv").write_text("\n".join(build_export_lines(LOANS[:3])))
    (export_dir / "b.csv").write_text(
        "\n".join(build_export_lines(LOANS[3:], legacy_columns))
    )
    return str(export_dir)


def files_under(path: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*")}


def test_full_refresh_can_resume_from_any_layer(spark, lake, source, caplog):
    report = refresh(spark, lake, source)

    expected_loans = [
        *LOANS[:2],
        {**LOANS[2], "title": None},
        {**LOANS[3], "recoveries": None},
    ]
    assert_tables_equal(
        bronze.load_bronze(spark, lake), make_bronze_df(spark, expected_loans)
    )
    assert "recoveries is missing from 1 export(s), such as b.csv" in caplog.text
    assert (report.bronze.rows, report.bronze.nulls) == (
        4,
        {"recoveries": 1, "title": 1},
    )
    assert (
        report.silver.rows_in,
        report.silver.rows_out,
        report.silver.rows_dropped,
    ) == (4, 3, 1)
    assert report.silver.outcomes == {"defaulted": 1, "paid": 2, "active": 1}
    assert report.silver.nulls == {"title": 1, "is_default": 1}
    assert all(list(Path(lake.gold(name)).glob("*.snappy.parquet")) for name in MARTS)

    [record] = [
        json.loads(file.read_text()) for file in Path(lake.lineage).glob("*.json")
    ]
    assert (
        timedelta(0)
        < datetime.now(UTC) - datetime.fromisoformat(record.pop("ingested_at"))
        < timedelta(hours=1)
    )
    expected_lineage = {
        "source_file": source,
        "rows": 4,
        "sample_size": None,
        "bronze_parquet": lake.bronze,
    }
    assert record == {**expected_lineage, "columns": list(BRONZE_COLUMNS)}
    files_df = lineage.load_file_lineage(spark, lake).select(
        "file_name", "rows", "missing_columns", "ignored_columns"
    )
    assert to_sorted_rows(files_df) == [
        ("a.csv", 3, [], 0),
        ("b.csv", 1, ["recoveries"], 1),
    ]

    totals = to_sorted_rows(dataset_totals(spark, lake))
    bronze_mtimes = files_under(f"{lake.root}/bronze")
    assert ("silver", 3, 30_000, 1) in totals and (
        "geo_distribution",
        1,
        20_000,
        1,
    ) in totals
    Path(lake.silver, "part-left-by-a-stopped-write.parquet").write_text(
        "made-up debris"
    )
    refresh(spark, lake, layers=["silver"])
    refresh(spark, lake, layers=["gold"])
    assert to_sorted_rows(dataset_totals(spark, lake)) == totals
    assert files_under(f"{lake.root}/bronze") == bronze_mtimes


@pytest.mark.parametrize(
    ("layer", "missing"), [("silver", "bronze layer"), ("gold", "silver layer")]
)
def test_layer_fails_when_upstream_layer_is_incomplete(spark, lake, layer, missing):
    for path in (lake.bronze, lake.silver):
        Path(path, "_temporary").mkdir(parents=True)
    with pytest.raises(MissingDatasetError, match=missing):
        refresh(spark, lake, layers=[layer])


def test_layer_failure_stops_downstream_layers(spark, lake):
    bronze.load_extract(
        make_bronze_df(spark, LOANS).drop("loan_status"), "extract", lake
    )
    with pytest.raises(MissingColumnsError, match="loan_status"):
        refresh(spark, lake, layers=["silver", "gold"])
    assert not Path(lake.root, "gold").exists()


def test_sample_takes_first_records_including_summary_lines(spark, lake, source):
    report = bronze.run_bronze(spark, source, lake, sample_size=6)
    ids = [
        "87654321",
        "2",
        "3",
        "Loans in this export: 3",
        "Funded in this export: 30000",
        "4",
    ]
    assert report.numbered.orderBy("record_no").select(
        "record_no", "id"
    ).collect() == list(enumerate(ids, start=1))
    assert report.loans.columns == list(BRONZE_COLUMNS)
    assert to_sorted_rows(lineage.load_lineage(spark, lake), "rows", "sample_size") == [
        (6, 6)
    ]


def test_sample_skips_unneeded_exports(spark, lake, tmp_path):
    export_dir = tmp_path / "bulky"
    export_dir.mkdir()
    for i in range(9):
        (export_dir / f"{i}.csv").write_text(f"id,title\n{i},{'x' * 10_000}\n")
    assert to_sorted_rows(
        bronze.run_bronze(spark, str(export_dir), lake, sample_size=2).loans, "id"
    ) == [("0",), ("1",)]
    assert 2 <= lineage.load_file_lineage(spark, lake).count() < 9


def test_sample_of_large_export_does_not_truncate_records(spark, lake, tmp_path):
    title = "line\n" * 250
    (tmp_path / "large.csv").write_text(
        "id,title\n" + "".join(f'{i},"{title}"\n' for i in range(40))
    )
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        report = bronze.run_bronze(
            spark, str(tmp_path / "large.csv"), lake, sample_size=2
        )
    assert to_sorted_rows(report.numbered, "record_no", "id", "title") == [
        (1, "0", title),
        (2, "1", title),
    ]


def test_extract_with_fewer_columns_overwrites_marts_with_reduced_schema(spark, lake):
    full_df = make_bronze_df(spark, LOANS)
    silver.write_silver(full_df, lake)
    gold.run_gold(spark, lake)

    extract_df = full_df.drop("addr_state", "recoveries", "term").withColumns(
        {"dti": F.lit(0.1), "note": F.lit("x")}
    )
    bronze_df = bronze.load_extract(extract_df, "extract", lake).loans
    assert "note" not in bronze_df.columns and dict(bronze_df.dtypes)["dti"] == "float"
    refresh(spark, lake, layers=["silver", "gold"])

    counts = {
        (dataset, column): count
        for dataset, column, count, _ in to_sorted_rows(column_inventory(spark, lake))
    }
    assert not {
        ("silver", "term_months"),
        ("credit_summary", "avg_recovery_rate"),
    } & set(counts)
    assert (
        counts["geo_distribution", "addr_state"],
        counts["credit_summary", "default_rate"],
    ) == (0, 1)


def test_unclosed_quote_is_reported_without_dropping_loans(
    spark, lake, tmp_path, caplog
):
    lines = build_export_lines(
        [make_loan(id=str(i), title="plain") for i in range(1000)]
    )
    lines[10] = lines[10].replace("plain", '"open')
    (tmp_path / "a.csv").write_text("\n".join(lines))
    report = bronze.run_bronze(spark, str(tmp_path / "a.csv"), lake)

    numbered_lines = [(1, *line) for line in enumerate(lines)]
    archive_df = create_small_table(
        spark, numbered_lines, "file_id long, line_no long, line_text string"
    )
    assert report.rows == control_totals(archive_df).first().loans_read == 1000
    assert "Broken quoting in a.csv, line 11" in caplog.text
    assert to_sorted_rows(bronze.load_malformed_records(spark, lake)) == [("a.csv", 11)]
    assert to_sorted_rows(report.quoting()) == [("a.csv", 1, 11, 11, 999, 9_990_000)]


def test_published_layers_are_unchanged_after_schema_drift_or_failed_write(
    spark, lake, tmp_path, caplog
):
    export_path = tmp_path / "a.csv"
    content = "\n".join(
        build_export_lines([make_loan(dti=None), *[make_loan(dti=7.0)] * 30])
    )
    export_path.write_text(content.replace("recoveries", "recovered"))
    refresh(spark, lake, str(export_path))
    assert "no input for avg_recovery_rate of credit_summary" in caplog.text
    published_paths = [lake.silver, lake.fills, *map(lake.gold, MARTS)]
    mtimes_before = list(map(files_under, published_paths))

    export_path.write_text(content.replace("loan_status", "status"))
    for layers in (["bronze", "silver", "gold"], ["silver"]):
        with pytest.raises(MissingColumnsError, match="loan_status"):
            refresh(spark, lake, str(export_path), layers)

    updated_df = make_bronze_df(
        spark, [make_loan(dti=None), *[make_loan(dti=9.0)] * 30]
    )
    with patch.object(
        NullCountObserver,
        "attach",
        lambda _, df: df.withColumn("stop", F.expr("int(raise_error('stop'))")),
    ):
        for step in (
            lambda: silver.write_silver(updated_df, lake),
            lambda: gold.run_gold(spark, lake),
        ):
            with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
                step()
    assert list(map(files_under, published_paths)) == mtimes_before
    assert silver.load_fill_values(spark, lake) == {"dti": 7.0}


def test_dataset_totals_skip_bronze_scan_when_excluded(spark, lake):
    bronze.load_extract(
        make_bronze_df(
            spark,
            [
                make_loan(),
                make_loan(),
                make_loan(id=None),
                *[make_loan(issue_d=None)] * 100,
            ],
        ),
        "extract",
        lake,
    )
    assert_tables_equal(
        dataset_totals(spark, lake, with_bronze=False),
        dataset_totals(spark, lake).limit(0),
    )
    refresh(spark, lake, layers=["silver"])

    records_read_before, _ = get_io_record_counts(spark)
    assert to_sorted_rows(dataset_totals(spark, lake, with_bronze=False)) == [
        ("silver", 3, 30_000, 0)
    ]
    assert get_io_record_counts(spark)[0] - records_read_before == 3


def test_marts_share_single_silver_scan(spark, lake, silver_with):
    row_count = 10_000
    write_dataset(silver_with("id", [(str(i),) for i in range(row_count)]), lake.silver)
    records_read_before, _ = get_io_record_counts(spark)
    marts = gold.run_gold(spark, lake)
    assert (get_io_record_counts(spark)[0] - records_read_before) // row_count == 1
    assert to_sorted_rows(gold.combine_marts(marts), "loans") == [(row_count,)] * len(
        MARTS
    )


def test_null_key_excludes_loan_only_from_marts_requiring_that_key(
    spark, lake, silver_with
):
    rows = [
        *[("1", 0, "B", "B2", "CA", None)] * 2,
        (None, 1, "B", "B2", "CA", "car"),
        ("2", 0, None, "B2", None, None),
        ("3", 1, None, None, None, "house"),
        ("4", None, "C", "C1", "NY", "car"),
    ]
    silver_df = write_dataset(
        silver_with("id is_default grade sub_grade addr_state purpose", rows),
        lake.silver,
    )
    marts = gold.run_gold(spark, lake)
    assert to_sorted_rows(
        gold.combine_marts(marts),
        "mart",
        "key_1",
        "loans",
        "total_defaults",
        "funded",
        "dominant",
    ) == [
        ("credit_summary", "2015", 4, 2, 50_000, None),
        ("geo_distribution", "CA", 2, 1, 30_000, "car"),
        ("grade_performance", "B", 2, 1, 30_000, "Good (690–719)"),
        ("vintage_analysis", "2015-Q1", 2, 1, 30_000, None),
    ]
    for name, build_mart in MARTS.items():
        assert_tables_equal(marts[name], build_mart(silver_df))

    write_dataset(silver_with("id", []), lake.silver)
    assert to_sorted_rows(gold.combine_marts(gold.run_gold(spark, lake))) == []


def test_star_schema_has_contiguous_months_and_stable_keys(spark, lake):
    loans = [
        make_loan(),
        make_loan(),
        make_loan(
            id=None, issue_d="Apr-2015", grade=None, sub_grade="B", addr_state=None
        ),
    ]
    loans += [make_loan(grade="B", sub_grade=None), make_loan(grade="", sub_grade="B")]
    silver.write_silver(make_bronze_df(spark, loans), lake)
    regions_df = create_small_table(
        spark,
        [(make_loan()["addr_state"], "West")],
        "addr_state string, region_name string",
    )
    fact_rows = to_sorted_rows(star.publish_star(spark, lake, regions_df)[star.FACTS])

    tables = star.publish_star(spark, lake, regions_df)
    assert to_sorted_rows(tables[star.FACTS]) == fact_rows
    assert [tables[name].count() for name in star.DIMENSIONS] == [4, 4, 2, 1]
    joined_df = star.join_star(tables)
    assert (
        to_sorted_rows(joined_df, "region_name") == [("Unassigned",)] + [("West",)] * 4
    )
    value_columns = [
        name for name in joined_df.columns if not name.endswith(("_key", "region_name"))
    ]
    assert_tables_equal(
        joined_df.select(value_columns),
        silver.load_silver(spark, lake).select(value_columns),
    )
