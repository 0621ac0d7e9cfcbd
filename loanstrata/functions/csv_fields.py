"""Column expressions for parsing lines and records in the exports' CSV dialect.

Fields are separated by commas. A field that starts with a double quote may contain commas, newlines
and quotes escaped by doubling. Other quotes and all backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.sql import identifier, literal, literals

# Values treated as null when they match an entire field, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD_AND_COMMA = f'((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_WELL_FORMED_TEXT = rf'^(?:[^"]++|(?<=[^,])"|"{_QUOTED_TEXT}"(?=,|\r?\z))*+'


def line_end_quote_state(line: Column, starts_in_quotes: bool) -> Column:
    """Return a physical line's final quote state: `closed`, `open`, or `broken` (text after a closing quote)."""
    text = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return (
        F.when(~line.contains('"'), "open" if starts_in_quotes else "closed")
        .when(text.rlike(rf"{_WELL_FORMED_TEXT}\z"), "closed")
        .when(text.rlike(rf'{_WELL_FORMED_TEXT}"{_QUOTED_TEXT}\z'), "open")
        .otherwise("broken")
    )


def is_blank(record: Column) -> Column:
    """Check whether a record contains only spaces, tabs and carriage returns."""
    return F.ltrim(record, F.lit(" \t\r")) == ""


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes and empty fields, including trailing ones."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(column: str) -> Column:
    """Remove a quoted field's enclosing quotes and unescape its doubled quotes."""
    return F.expr(_unquote_sql(identifier(column)))


def unquote_all(column: str) -> Column:
    """Apply `unquote` to each field in an array."""
    return F.expr(f"transform({identifier(column)}, field -> {_unquote_sql('field')})")


def _unquote_sql(field: str) -> str:
    quote, escaped_quote = literal('"'), literal('""')
    unquoted = (
        f"replace(substring({field}, 2, length({field}) - 2), {escaped_quote}, {quote})"
    )
    return f"if(startswith({field}, {quote}) AND endswith({field}, {quote}), {unquoted}, {field})"


def null_word_to_null(column: str) -> Column:
    """Replace values in `NULL_TOKENS` with null, leaving other values unchanged."""
    text = identifier(column)
    return F.expr(f"if({text} IN ({literals(NULL_TOKENS)}), NULL, {text})")
