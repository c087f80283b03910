"""Bloom filter pre-filtering, so rows that cannot match a small key set skip the join shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, which keeps it broadcastable for any key set.
_WORDS = 1 << 20


def sift(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the ``keys`` in ``lookup``.

    Uses a broadcast single-hash Bloom filter, so ``rows`` is not shuffled. Hash collisions cause
    false positives, so the first result still needs an exact match. Key comparison is null-safe.
    Each result reads both ``rows`` and ``lookup``.
    """
    schema = rows.schema
    key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )
