"""Parsing of reported text into numbers and dates, and null-safe arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.datasets import DATE_MEASURE
from tallyhouse.schemas import NUMBER, TOTAL, Table

# Stricter than a cast, which would accept "1e3" or "2024-5" and silently lose a fifth decimal.
_NUMBER_PATTERN = r"\A *-?[0-9]{1,14}(\.[0-9]{1,4})? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal that fits ``NUMBER`` exactly, ignoring outer spaces; otherwise null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(NUMBER))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring outer spaces; otherwise null."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_typed_values(
    cells: DataFrame, date_categories: Sequence[str] = (DATE_MEASURE,)
) -> DataFrame:
    """Parse ``value`` into ``date_value`` for ``date_categories`` and ``num_value`` for others."""
    value = col("value")
    is_date = col("category").isin(*date_categories)
    return cells.withColumns(
        {
            "num_value": when(~is_date, parse_number(value)),
            "date_value": when(is_date, parse_date(value)),
        }
    )


def or_zero(figure: Column | str) -> Column:
    """Replace null (unreported) values with zero."""
    return coalesce(figure, lit(0))


def sum_decimal(figure: Column | str) -> Column:
    """Sum a decimal column and cast to ``TOTAL``, so re-aggregation doesn't widen the precision."""
    return F.sum(figure).cast(TOTAL)


def row_total(table: Table) -> Column:
    """Sum the table's decimal columns within each row; null if all of them are null."""
    decimal_columns = [
        name for name, dtype in table.columns.items() if dtype in (NUMBER, TOTAL)
    ]
    return when(
        coalesce(*decimal_columns).isNotNull(), sum(map(or_zero, decimal_columns))
    ).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
