"""Test tables that are far dirtier than real data. All values, including malformed ones, are synthetic."""

import csv
import io
import math
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanstrata.schema import (
    BRONZE_COLUMNS,
    BRONZE_TYPES,
    EMPLOYMENT_YEARS,
    STATUS_OUTCOMES,
)
from tests.support import make_loan, parse_utc

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
OPEN_STATUSES = (
    "Current",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "fully paid",
)

_LOAN_FIELDS = [
    (name, pa.float32() if dtype == "float" else pa.string())
    for name, dtype in BRONZE_TYPES.items()
]
_MOMENT = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())
SCHEMAS = {
    "loans_raw": _LOAN_FIELDS,
    "loan_updates": [
        ("update_id", pa.int64()),
        ("reported_at", _MOMENT),
        ("published_at", _MOMENT),
        *_LOAN_FIELDS,
    ],
    "loan_csv_lines": [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ],
    "state_regions": [("addr_state", pa.string()), ("region_name", pa.string())],
    "report_filters": [
        ("filter_id", pa.int64()),
        *[(name, _TEXTS) for name in ("grades", "states", "purposes")],
        *[(name, pa.date32()) for name in ("issued_from", "issued_to")],
        *[(name, pa.float64()) for name in ("min_amount", "max_amount")],
    ],
}

_MALFORMED_VALUES = (
    "",
    " ",
    "nan",
    "10d",
    "1e50",
    "Jan-15",
    "Jan-0000",
    "Mar-1492",
    "99999 months",
    "\U0001d538",
    "Ａ",
    "é",
)
_PADDING = ("", " ", "\t", "\n", "\xa0", "\N{IDEOGRAPHIC SPACE}", "\x1f ")


def _random_loan(rng: random.Random, open_share: float) -> dict:
    year = rng.choice([2011, 2012, 2014, 2017, 2018])
    grade = rng.choice("ABC")
    fico_score = rng.randrange(617, 730, 10)
    amount = rng.randrange(1, 18) * 2500.0
    row = make_loan(
        id=str(rng.randrange(150)),
        loan_status=rng.choice(
            OPEN_STATUSES if rng.random() < open_share else list(STATUS_OUTCOMES)
        ),
        grade=grade,
        sub_grade=f"{rng.choice([grade, grade, 'A'])}{rng.randint(1, 2)}",
        loan_amnt=amount,
        funded_amnt=amount - rng.choice([0, 0, 25]),
        int_rate=f"{rng.randrange(20, 100) / 4}%",
        installment=amount / 32,
        total_pymnt=amount * rng.choice([0, 0.25, 0.5, 1, 1.25]),
        recoveries=rng.uniform(0, 900),
        annual_inc=rng.choice([40_000.0, 65_000.0, rng.uniform(65_000, 65_010), 9e9]),
        emp_length=rng.choice(list(EMPLOYMENT_YEARS)),
        purpose=rng.choice(["car", "house", "Car"]),
        title=rng.choice(
            [
                'A "big", old\ncar',
                "PAY  off",
                "pay\xa0off",
                "back\\slash",
                "two\n\nbreaks",
            ]
        ),
        dti=rng.randrange(-1, 120) / 2,
        addr_state=rng.choice(["CA", "CA", "NY", "TX", "ZZ", "ca"]),
        zip_code=f"{rng.randrange(100, 125)}xx",
        fico_range_low=float(fico_score),
        fico_range_high=fico_score + 4.0,
        revol_bal=float(rng.randrange(30)),
        revol_util=f"{rng.randrange(9)}e1 %",
        earliest_cr_line=f"{rng.choice(MONTHS).lower()}-{rng.choice([1999, 2005, 2013, 9999])}",
        issue_d=f"{rng.choice(MONTHS[::2]).upper()}-{year}",
        last_pymnt_d=f"{rng.choice(MONTHS)}-{year + rng.choice([0, 0, 1, 1, 2, 50])}",
        term=rng.choice([" 36 months", " 36 months", " 60 months", "360 months"]),
    )
    for name, dtype in BRONZE_TYPES.items():
        random_value = rng.random()
        if random_value < 0.015:
            row[name] = None
        elif random_value < 0.04:
            row[name] = rng.choice(
                [math.nan, 0.0, -500.0] if dtype == "float" else _MALFORMED_VALUES
            )
        elif random_value < 0.15 and dtype == "string":
            row[name] = rng.choice(_PADDING) + row[name] + rng.choice(_PADDING)
    return row


def _random_messages(rng: random.Random, count: int) -> list[dict]:
    """Generate updates, about a third for one loan, with many tied timestamps on month and week boundaries."""
    messages = []
    for update_id in rng.sample(range(-20, 10 * count), count):
        month_start = parse_utc(
            f"{rng.choice([2018, 2019, 2019, 2019, 2020])}-{rng.randint(1, 12):02}-01"
        )
        reported_at = month_start + rng.choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(days=180)]
        )
        timestamps = {
            "reported_at": reported_at,
            "published_at": reported_at + timedelta(days=rng.choice([0, 0, 45, 400])),
        }
        row = _random_loan(rng, open_share=0.7)
        messages.append(
            {
                "update_id": update_id,
                **timestamps,
                **row,
                **({"id": "7"} if rng.random() < 1 / 3 else {}),
            }
        )
    return messages + rng.choices(messages, k=count // 5)


def csv_line(fields: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def parse_csv_records(content: str) -> list[tuple[int, str, bool]]:
    """Parse CSV text sequentially into (starting line number, record text, has malformed quoting) tuples."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*+)'
    record_pattern = re.compile(rf"{field_pattern}(?:,{field_pattern})*+\r?(?=\n|\Z)")
    line_pattern = re.compile(".*")
    records, position, line_no = [], 0, 1
    while position < len(content):
        match = record_pattern.match(content, position)
        text = (match or line_pattern.match(content, position))[0]
        if text.strip(" \t\r"):
            records.append((line_no, text.removesuffix("\r"), not match))
        position = position + len(text) + 1
        line_no = line_no + text.count("\n") + 1
    return records


def build_export_lines(
    loans: Sequence[Mapping], columns: Sequence[str] = BRONZE_COLUMNS, **dialect
) -> list[str]:
    """Build a complete CSV export: header, loan records, blank lines and footer."""
    records = [
        csv_line([row.get(name, "other") for name in columns], **dialect)
        for row in loans
    ]
    total_funded = sum(
        amount
        for row in loans
        if (amount := row["funded_amnt"]) and not math.isnan(amount)
    )
    footer = [
        "",
        "",
        f"Loans in this export: {len(loans)}",
        f"Funded in this export: {total_funded:.0f}",
    ]
    return [csv_line(columns, **dialect), *records, *footer]


def _random_exports(rng: random.Random) -> list[dict]:
    def generate_loans() -> list[dict]:
        return [_random_loan(rng, open_share=0.3) for _ in range(25)]

    malformed_export = build_export_lines(generate_loans())
    malformed_export[4:4] = [
        malformed_export[0],
        "",
        "1,Current",
        malformed_export[1] + ",surplus,",
        "Subtotal: 5",
    ]
    files = {
        -3: build_export_lines(
            generate_loans(),
            ["extra", "ID", *reversed(BRONZE_COLUMNS), "grade"],
            quoting=csv.QUOTE_ALL,
        ),
        2: ["", *build_export_lines(generate_loans(), BRONZE_COLUMNS[:-1])],
        9: malformed_export,
        10: build_export_lines(generate_loans())[:-4],
        11: build_export_lines([]),
        12: build_export_lines(generate_loans())[:2],
        2**40: ["", ""],
    }
    rows = [
        {"file_id": file_id, "line_no": 40_000 * position - 7, "line_text": text}
        for file_id, lines in files.items()
        for position, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def generate_tables(seed: int = 1, open_share: float = 0.3) -> dict[str, list[dict]]:
    """Generate all input tables as lists of dicts. A third of the loans are duplicates of one defaulted loan."""
    rng = random.Random(seed)
    loans = [_random_loan(rng, open_share) for _ in range(400)]
    loans += [
        make_loan(
            id="8", loan_status="Default", total_pymnt=500.0, last_pymnt_d="Mar-2015"
        )
    ] * 200
    filters = [
        {},
        {"grades": [], "min_amount": math.nan, "max_amount": math.nan},
        {"grades": [None]},
        {"grades": ["A", "A", None, ""], "states": ["CA", "ca"], "purposes": ["car"]},
        {"min_amount": 10_000.0, "max_amount": 10_000.0},
        {"min_amount": 20_000.0, "max_amount": 5_000.0},
        {
            "issued_from": date(2012, 1, 2),
            "issued_to": date(2015, 1, 1),
            "max_amount": 12_499.99,
        },
    ]
    return {
        "loans_raw": rng.sample(loans, len(loans)),
        "loan_updates": _random_messages(rng, 300),
        "loan_csv_lines": _random_exports(rng),
        "state_regions": [
            {"addr_state": state, "region_name": region}
            for state, region in {
                "CA": "West",
                "TX": "West",
                "NY": "East",
                "VT": "East",
            }.items()
        ],
        "report_filters": [
            {"filter_id": filter_id, **settings}
            for filter_id, settings in enumerate(filters)
        ],
    }


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
