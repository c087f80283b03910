"""Salting and tiling helpers for joins and pairwise comparisons on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.workspace import materialize

# Number of salt buckets that a hot key's rows are spread across.
NUM_SALTS = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, salting the join key to spread out hot keys.

    ``salt_col`` is any column that varies within a key. Each lookup row is replicated only to the
    salts that occur for its key, so a key with one row needs one copy. Unlike AQE skew join
    handling, this requires no session configuration. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_col), lit(NUM_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def replicate_into_tiles(
    df: DataFrame, keys: Sequence[str], salt_col: str | Column, rows_per_part: int
) -> DataFrame:
    """Replicate rows so that any two rows with equal ``keys`` share a tile of bounded size.

    Each key group is hashed into parts of about ``rows_per_part`` rows. Each pair of parts forms a
    tile, identified by ``tile_low`` and ``tile_high``, and ``part`` is the row's own part. To visit
    every pair once, compare all rows in single-part tiles, and only rows from different parts in
    the other tiles. ``keys`` must not be null. ``df`` is read twice.
    """
    part_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_part).cast("int").alias("_parts")
    )
    hot_keys = materialize(part_counts.filter("_parts > 1"))
    num_parts = coalesce("_parts", lit(1))
    replicated = df.join(hot_keys, list(keys), "left").select(
        *df.columns,
        pmod(F.hash(salt_col), num_parts).alias("part"),
        explode(sequence(lit(0), num_parts - 1)).alias("_other"),
    )
    tile_cols = {
        "tile_low": least("part", "_other"),
        "tile_high": greatest("part", "_other"),
    }
    return replicated.withColumns(tile_cols).drop("_other")
