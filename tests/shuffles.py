"""Helpers for inspecting the shuffles in a job's executed plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.session import session_setting


class Shuffle(NamedTuple):
    rows: int
    columns: set[str]
    partitions: int


def _find_shuffles(plan) -> list[Shuffle]:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _find_shuffles(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _find_shuffles(plan.plan())
    children = map(plan.children().apply, range(plan.children().size()))
    shuffles = [shuffle for child in children for shuffle in _find_shuffles(child)]
    if plan.nodeName() == "Exchange":
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
        shuffles.append(
            Shuffle(row_count, set(plan.schema().fieldNames()), plan.numPartitions())
        )
    return shuffles


def get_shuffles(df: DataFrame) -> list[Shuffle]:
    df.toArrow()
    return _find_shuffles(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_shuffles(
    spark: SparkSession, broadcast: str = "-1"
) -> Iterator[list[Shuffle]]:
    """Record the shuffles of each Parquet write in the block. Auto-broadcast is off by default."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_write(writer, *args, **kwargs)
        shuffles.extend(get_shuffles(writer._df))

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        with patch.object(DataFrameWriter, "parquet", write_and_record):
            yield shuffles


def count_shuffled_rows(shuffles: list[Shuffle], *columns: str) -> int:
    """Return the total row count of the shuffles that include all the given columns."""
    return sum(
        shuffle.rows for shuffle in shuffles if shuffle.columns.issuperset(columns)
    )
