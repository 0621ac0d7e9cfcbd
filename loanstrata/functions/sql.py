"""Identifier and literal quoting for rules written as SQL expressions.

Rules applied to dozens of columns take a column name and are written in SQL. Each then needs a single
JVM call, whereas the same rule built from `Column` operators needs a few hundred.
"""

from collections.abc import Iterable

# Spark applies variable substitution to `${name}` even inside string literals, so escape `$` too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a string, integer or double as a SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"double('{value}')" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
