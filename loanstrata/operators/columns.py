"""Operators that transform multiple columns at once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from loanstrata.functions.nulls import nan_to_null
from loanstrata.functions.sql import identifier
from loanstrata.functions.text import strip


def columns_of_type(table: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in table.schema if isinstance(field.dataType, types)]


def apply_to(
    table: DataFrame, columns: Sequence[str], rule: Callable[[str], Column]
) -> DataFrame:
    """Replace each listed column with `rule(name)`, skipping missing columns."""
    return table.withColumns(
        {name: rule(name) for name in columns if name in table.columns}
    )


def select_existing(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns in the given order, skipping missing columns."""
    return table.select([name for name in columns if name in table.columns])


def strip_text(table: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from all string columns."""
    return apply_to(table, columns_of_type(table, StringType), strip)


def nans_to_nulls(table: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return apply_to(table, columns_of_type(table, FloatType, DoubleType), nan_to_null)


def cast_doubles_to_float(table: DataFrame) -> DataFrame:
    """Cast all double columns to float. Integer columns are unchanged."""
    return apply_to(
        table,
        columns_of_type(table, DoubleType),
        lambda name: F.col(name).cast("float"),
    )


def stack(
    table: DataFrame,
    id_cols: Sequence[str],
    name_col: str,
    row_exprs: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot into multiple value columns, producing one row per input row and entry in `row_exprs`.

    The entry's key is stored in `name_col`, followed by its named expressions.
    """
    structs = [
        F.struct(
            F.lit(name).alias(name_col),
            *[expr.alias(field) for field, expr in fields.items()],
        )
        for name, fields in row_exprs.items()
    ]
    return table.select(*id_cols, F.inline(F.array(*structs)))


def unpivot_as(
    table: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    dtype: str,
) -> DataFrame:
    """Unpivot `columns` into rows with the column name in `name_col` and its `value` cast to `dtype`."""
    value_exprs = [
        F.expr(f"CAST({name} AS {dtype}) AS {name}")
        for name in map(identifier, columns)
    ]
    return table.unpivot(list(id_cols), value_exprs, name_col, "value")


def unpivot_numbers(
    table: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into rows of `slot` (the index in `columns`) and `value` (a double).

    Unlike `unpivot_as`, the generated code is the same short loop regardless of the number of columns.
    """
    values_sql = ", ".join(f"double({identifier(name)})" for name in columns)
    return table.selectExpr(
        *map(identifier, id_cols), f"posexplode(array({values_sql})) AS (slot, value)"
    )
