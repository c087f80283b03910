"""Operations on business keys: last-write-wins deduplication, upserts and uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, lit, row_number, xxhash64


def keep_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order``.

    Spark applies this rank filter in every map task as well as after the shuffle, so each task
    shuffles at most one row per key, however many duplicates there are.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def replace_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert whole rows, replacing the ``target`` rows whose keys appear in ``batch``.

    Columns missing from the batch become null. Pass ``replaced`` to specify the keys to delete when
    some of them have no replacement row, such as the items of a report that is now empty.
    """
    keys_to_delete = (batch if replaced is None else replaced).select(*keys)
    unchanged = target.join(keys_to_delete, list(keys), "left_anti")
    return unchanged.unionByName(batch, allowMissingColumns=True).select(
        *target.columns
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def fingerprints(**dfs: DataFrame) -> dict[str, str]:
    """Return an order-independent checksum of the rows of each non-empty DataFrame."""
    row_hashes = [df.select(lit(name), xxhash64("*")) for name, df in dfs.items()]
    return fingerprints_by(
        union_all([df.toDF("frame", "hash") for df in row_hashes]), "frame"
    )


def fingerprints_by(df: DataFrame, group_col: str) -> dict[str, str]:
    """Return an order-independent checksum per value of ``group_col``, which must be low-cardinality."""
    hash_sum = F.sum(xxhash64("*").cast("decimal(28, 0)"))
    return dict(
        df.groupBy(group_col).agg(concat_ws(":", count("*"), hash_sum)).collect()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *rest = dfs
    for df in rest:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
