"""Text normalisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_replace


def lowercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Lowercase the values in ``columns`` using Unicode rules."""
    return df.withColumns({name: lower(name) for name in columns})


def plain_name(name: Column) -> Column:
    """Lowercase a name and keep only letters and decimal digits. Accented letters are preserved."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]", "")
