"""Column expressions shared by the operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def to_utf8_bytes(column: str | Column) -> Column:
    """Cast a text column to binary so that even invalid UTF-8 reaches Python workers intact."""
    return (
        (col(column) if isinstance(column, str) else column)
        .cast("string")
        .cast("binary")
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]
