"""Date and time expressions, independent of the session's time zone and date parser settings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.sql import identifier, literal
from loanstrata.functions.text import WHITE_SPACE, padded_pattern

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_YEAR_PATTERN = padded_pattern(
    f"(?i:{'|'.join(_MONTH_NAMES)})-(?!0000)[0-9]{{4}}"
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_month_year(column: str) -> Column:
    """Check whether a string has the format `Jan-2015`, ignoring case and surrounding whitespace."""
    return F.expr(f"{identifier(column)} RLIKE {literal(_MONTH_YEAR_PATTERN)}")


def parse_month_year(column: str) -> Column:
    """Parse a string matching `is_month_year` as the first day of that month; anything else is null."""
    text = identifier(column)
    stripped = (
        f"if(octet_length({text}) = 8, {text}, btrim({text}, {literal(WHITE_SPACE)}))"
    )
    month = f"find_in_set(lower(substring({stripped}, 1, 3)), {literal(','.join(_MONTH_NAMES))})"
    return F.when(
        is_month_year(column),
        F.expr(f"make_date(int(substring({stripped}, 5)), {month}, 1)"),
    )


def month_index(day: Column | date) -> Column:
    """Return a sequential month index; subtracting two indices gives the difference in calendar months."""
    day = F.lit(day)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def quarter_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label like `2015-Q1`."""
    return F.concat(year.cast("string"), F.lit("-Q"), quarter.cast("string"))


def time_bucket(timestamp: Column, bucket_micros: int) -> Column:
    """Return a timestamp's bucket index: microseconds since the Unix epoch, floor-divided by `bucket_micros`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(bucket_micros)),
        F.lit(bucket_micros),
    )


def utc_date(timestamp: Column) -> Column:
    """Return the date of a timestamp in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
