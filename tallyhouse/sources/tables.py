"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import validate_names
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.sources.bucketed import read_bucketed

_TABLES_BY_NAME = {table.name: table for table in INPUT_TABLES}


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a plain or bucketed folder."""
    validate_names("table", [name], _TABLES_BY_NAME)
    table = _TABLES_BY_NAME[name]
    path = f"{data_dir}/{name}.parquet"
    bucketed_df = read_bucketed(spark, table, path)
    return (
        spark.read.schema(table.ddl).parquet(path)
        if bucketed_df is None
        else bucketed_df
    )
