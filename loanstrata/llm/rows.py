"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Hash a row's id and content into a non-null key for joining results back to the row.

    Unlike the id alone, this also works when ids are null or shared by different texts.
    """
    hashes = [F.xxhash64(name) for name in content_columns]
    return F.unhex(F.md5(F.concat_ws(":", F.col(id_column), *hashes)))


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join on the side that grows with the corpus, so the join strategy is the same at any scale."""
    return df.hint("merge")


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_row(df: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """Expand the `row` struct created by `pack_row`, adding or replacing the columns in `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once."""
    packed = pack_row(df, result=struct_column)
    return unpack_row(
        packed,
        {
            name: packed["result"][name]
            for name in packed.schema["result"].dataType.names
        },
    )
