"""Tests for the parallel CSV reader, with Python's `csv` module as the reference. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from loanstrata.functions.csv_fields import split_fields, unquote_all
from loanstrata.session import with_defaults
from loanstrata.sources import csv_files
from loanstrata.sources.storage import MissingDatasetError
from tests.odd_tables import csv_line, parse_csv_records


def read(spark, source, block_bytes: int = 2**20):
    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        scan = csv_files.scan_exports(spark, csv_files.list_exports(spark, str(source)))
    return scan.records.drop("is_broken").orderBy("file_id", "line_no")


def parse_fields(records_df) -> list[list[str]]:
    fields_df = records_df.select(split_fields(F.col("line_text")).alias("fields"))
    return [row[0] for row in fields_df.select(unquote_all("fields")).collect()]


@pytest.mark.parametrize(("block_bytes", "line_end"), [(61, "\n"), (500, "\r\n")])
def test_parses_records_across_block_boundaries(spark, tmp_path, block_bytes, line_end):
    rng = random.Random(block_bytes)
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    fragments = [
        "a",
        "é",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        '",\n"',
        "x,y\n" * 9,
    ]
    lines = [
        csv_line(
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)],
            rng.choice(quoting_modes),
        )
        for _ in range(90)
    ]
    # Quotes inside an unquoted field are literal characters and must not start a multiline record.
    lines[10:10] = [
        '1,5" nail,x',
        '2,"long' + "\nplain line" * 30 + '",y',
        '3,a"b"c",z',
        "4," + "w" * 200 + ",",
    ]
    content = "".join(line + line_end for line in lines)
    (tmp_path / "export.csv").write_bytes(content.encode())

    expected = list(csv.reader(io.StringIO(content, newline="")))
    assert len(expected) == len(lines)
    assert parse_fields(read(spark, tmp_path / "export.csv", block_bytes)) == expected


def test_long_fields_are_not_truncated(spark, tmp_path):
    rows = [["1", 'say "x", ' * 40_000, "end"], ["2", "line\n" * 20_000, ""]]
    (tmp_path / "export.csv").write_text("\n".join(map(csv_line, rows)))
    assert parse_fields(read(spark, tmp_path, 30_000)) == rows


def test_orders_exports_by_name_and_preserves_line_numbers(spark, tmp_path):
    (tmp_path / "part 10 [x+%20].csv").write_text("last\n", "utf-8-sig")
    (tmp_path / "part 9").mkdir()
    (tmp_path / "part 9" / "a").write_text('\nfirst\n"two\nlines"\n \t\n')
    (tmp_path / "part 9" / "b").write_text("continued")
    (tmp_path / "_ignored").write_text("hidden")
    expected = [
        (1, 2, "first"),
        (1, 3, '"two\nlines"'),
        (1, 6, "continued"),
        (2, 1, "last"),
    ]
    assert read(spark, tmp_path).collect() == expected


@pytest.mark.parametrize("block_bytes", [40, 700, 2**20])
def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    lines = ["1,plain", "", '2,"open', 'shut",3', '"', '",x,"', 'a","b', '4,"q"']
    lines += ['5,"q"junk', '6,""', '"a,",b,"', 'c"\r']
    contents = [
        'id,title\n1,"never closed\n' + "2,plain\n" * 40,
        'id,title\n1,"never closed\n' + '2,plain\n3,"quoted"\n4,"two\nlines"\n' * 9,
        *("\n".join(rng.choices(lines, k=count)) for count in (1, 2, 3, 5, 300)),
    ]
    expected, expected_ends = [], []
    for file_id, content in enumerate(contents, start=1):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
        records = [(file_id, *record) for record in parse_csv_records(content)]
        expected += records
        expected_ends += [
            (*record, len(records) - 1) for record in records[:1] + records[1:][-2:]
        ]
    assert [sum(record[0] == file_id for record in expected) for file_id in (1, 2)] == [
        42,
        29,
    ]

    with with_defaults(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        scan = csv_files.scan_exports(
            spark, csv_files.list_exports(spark, str(tmp_path))
        )
    assert sorted(scan.records.collect()) == expected
    assert sorted(scan.ends.collect()) == expected_ends
    assert sorted(scan.broken.collect()) == [
        record[:2] for record in expected if record[3]
    ]
    assert (
        "Exchange hash"
        not in scan.records._jdf.queryExecution().executedPlan().toString()
    )


def test_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(b'id,title\n1,"two\nlines"\n')
    )
    assert parse_fields(read(spark, tmp_path, 10)) == [
        ["id", "title"],
        ["1", "two\nlines"],
    ]


def test_missing_source_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingDatasetError, match="nowhere.csv"):
        csv_files.list_exports(spark, str(tmp_path / "nowhere.csv"))
