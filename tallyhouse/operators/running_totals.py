"""Maintain sums incrementally as rows are inserted and retracted.

After a retraction, a sum alone cannot distinguish a true zero from an all-null or empty group.
Each ``total`` therefore carries an ``item_count`` of its rows and a ``figure_count`` of its
non-null values (Gupta, Mumick and Subrahmanian, "Maintaining views incrementally", 1993). A delta
has signed values in the same three columns, and delta addition is commutative and associative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, struct, to_json, when

from tallyhouse.functions.values import or_zero, sum_decimal
from tallyhouse.schemas import TOTAL

RUNNING_TOTAL_COLUMNS = {
    "total": TOTAL,
    "item_count": "bigint",
    "figure_count": "bigint",
}


def to_signed_deltas(
    df: DataFrame, keys: Sequence[str], value_col: str, sign: int
) -> DataFrame:
    """Convert rows to insertion (``sign`` 1) or retraction (``sign`` -1) deltas."""
    return df.select(
        *keys,
        (col(value_col) * sign).cast(TOTAL).alias("total"),
        lit(sign).cast("bigint").alias("item_count"),
        (col(value_col).isNotNull().cast("bigint") * sign).alias("figure_count"),
    )


def _sum_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deltas.groupBy(*keys).agg(
        sum_decimal(or_zero("total")).alias("total"),
        F.sum("item_count").alias("item_count"),
        F.sum("figure_count").alias("figure_count"),
    )


def net_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one net delta per key, dropping keys whose deltas cancel out."""
    return _sum_deltas(deltas, keys).filter(
        "total <> 0 OR item_count <> 0 OR figure_count <> 0"
    )


def totals_from_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals from ``deltas`` alone. The total of an all-null group is null.

    The job fails if retractions exceed insertions, since that means a change was missed.
    """
    item_count = col("item_count")
    figure_count = col("figure_count")
    is_valid = figure_count.between(0, item_count) & (
        (figure_count > 0) | (col("total") == 0)
    )
    error_msg = concat(lit("more was withdrawn than added to "), to_json(struct(*keys)))
    return (
        _sum_deltas(deltas, keys)
        .filter(when(is_valid, item_count > 0).otherwise(raise_error(error_msg)))
        .withColumn("total", when(figure_count > 0, col("total")))
    )


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``deltas`` to ``totals``, range-partitioning both by ``keys`` in a single shuffle.

    Totals with a null ``item_count`` were not built from deltas and pass through unchanged.
    """
    totals, deltas = (
        df.select(*keys, *RUNNING_TOTAL_COLUMNS) for df in (totals, deltas)
    )
    combined = (
        totals.filter("item_count IS NOT NULL")
        .unionByName(deltas)
        .repartitionByRange(*keys)
    )
    return totals_from_deltas(combined, keys).unionByName(
        totals.filter("item_count IS NULL")
    )
