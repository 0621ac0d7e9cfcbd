"""String cleaning and numeric parsing. The functions take a column name."""

from collections.abc import Mapping
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanstrata.functions.sql import identifier, literal, literals

# Every character that `str.isspace` accepts; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The same characters as a regex character class.
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def padded_pattern(pattern: str) -> str:
    """Build a full-match regex for `pattern` (group 1) with optional surrounding whitespace."""
    return rf"^{SPACE_PATTERN}*+({pattern}){SPACE_PATTERN}*+\z"


def strip(column: str) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Nearly all values start and end with a printable ASCII byte. A fast path skips the whitespace
    lookup for them, which makes a scan of string columns almost three times as fast.
    """
    text = identifier(column)
    last_byte = f"string(substring(binary({text}), -1))"
    can_skip_trim = (
        f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= '!' AND {last_byte} <= '~'"
    )
    return F.expr(f"if({can_skip_trim}, {text}, btrim({text}, {literal(WHITE_SPACE)}))")


def strip_to_null(column: str) -> Column:
    """Like `strip`, but a blank value becomes null."""
    return F.nullif(strip(column), F.lit(""))


def normalize_title(column: str) -> Column:
    """Lowercase ASCII letters and collapse consecutive whitespace into a single space."""
    return F.regexp_replace(
        F.translate(column, ascii_uppercase, ascii_lowercase), f"{SPACE_PATTERN}+", " "
    )


def parse_decimal(column: str) -> Column:
    """Parse an optionally space-padded decimal string as a float; null on invalid input or overflow.

    A plain cast would also accept Java-specific formats, such as `10d`, `0x1p3` and `Infinity`.
    """
    text = identifier(column)
    pattern = literal(rf"^ *+{_DECIMAL_PATTERN} *+\z")
    return F.expr(f"if({text} RLIKE {pattern}, {_finite_float(text)}, NULL)")


def parse_percentage(column: str) -> Column:
    """Parse `10.5%`, `10.5` or the number 10.5 as the float 10.5; null on invalid input."""
    text = f"replace(string({identifier(column)}), '%')"
    return F.expr(
        _finite_float(
            f"regexp_extract({text}, {literal(padded_pattern(_DECIMAL_PATTERN))}, 1)"
        )
    )


def _finite_float(text: str) -> str:
    """Build a SQL cast to a finite float or null. Modulo infinity preserves finite values and maps infinity to NaN."""
    return f"nanvl(try_cast({text} AS float) % float('inf'), NULL)"


def first_integer(column: str) -> Column:
    """Extract the first sequence of digits as a smallint; null if there is none or it overflows."""
    return F.expr(
        f"try_cast(regexp_extract({identifier(column)}, '[0-9]+', 0) AS smallint)"
    )


def map_values(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small static mapping; null if it is not found."""
    return F.try_element_at(
        F.expr(f"map({literals(chain.from_iterable(mapping.items()))})"), key
    )
