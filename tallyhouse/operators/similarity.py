"""Similarity join that finds all text pairs within edit distance two without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    explode,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.skew import replicate_into_tiles
from tallyhouse.workspace import materialize

MAX_EDITS = 2

_SEGMENTS = MAX_EDITS + 1
# Maximum number of texts sharing a segment that are compared directly.
_CROWDED = 32
# Target number of rows per tile when splitting a hot key.
_TILE_ROWS = 100


def _repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all shuffle partitions before they fan out, even if the input is small."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _segment_hash(number: int, longer_by: int = 0, shift: int = 0) -> Column:
    """Hash segment ``number`` as if the text were ``longer_by`` shorter, offset by ``shift``."""
    length = F.length("text") - longer_by
    start, end = (
        (length * bound / _SEGMENTS).cast("int") for bound in (number, number + 1)
    )
    segment = col("text").substr(start + shift + 1, end - start)
    return xxhash64("scope", length, lit(number), segment)


def _probe_hashes() -> Column:
    # At least one segment is unedited and has no more edits than segments on each side of it,
    # which bounds the shifts that need probing.
    return array_distinct(
        array(
            *(
                _segment_hash(number, longer_by, shift)
                for number in range(_SEGMENTS)
                for longer_by in range(MAX_EDITS + 1)
                for shift in range(-number, number + 1)
                if abs(longer_by - shift) <= MAX_EDITS - number
            )
        )
    )


def build_deletion_tiles(texts: DataFrame) -> DataFrame:
    """Group texts that match after up to two deletions into ``low`` and ``high`` arrays.

    Texts that share a deletion variant are split into tiles of bounded size.
    """
    variants = _repartition_for_explode(texts, "text").selectExpr(
        "*", "text AS variant", "1 AS at"
    )
    for _ in range(MAX_EDITS):
        # The position just past the end of the string represents no deletion.
        positions = sequence("at", F.length("variant") + 1)
        variants = variants.withColumn("at", explode(positions)).withColumn(
            "variant", overlay("variant", lit(""), "at", 1)
        )
    blocks = variants.select(
        "scope", "text", xxhash64("scope", "variant").alias("block")
    )
    tile_keys = ["block", "tile_low", "tile_high"]
    side_aggs = (
        collect_set(when(col("part") == col(f"tile_{side}"), col("text"))).alias(side)
        for side in ("low", "high")
    )
    return (
        _repartition_for_explode(
            replicate_into_tiles(blocks, ["block"], "text", _TILE_ROWS), *tile_keys
        )
        .groupBy(*tile_keys, "scope")
        .agg(*side_aggs)
        .filter("tile_low < tile_high OR size(low) > 1")
    )


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Find pairs ``text_a`` < ``text_b`` per ``scope`` with an edit ``distance`` of at most two.

    ``texts`` holds distinct rows of ``scope`` and ``text``. Two edits leave at least one of three
    segments intact, so segments serve as blocking keys (Li, Deng, Wang and Feng, "Pass-Join",
    2011). Texts with a very common segment, such as "dispensary", are blocked on their deletion
    variants instead, which costs more per text but yields only near matches. Neither strategy
    produces false negatives.
    """
    segments = array(*map(_segment_hash, range(_SEGMENTS)))
    indexed = texts.withColumn("block", explode(segments))
    probes = texts.withColumn("block", explode(_probe_hashes()))
    hot_blocks = materialize(
        indexed.groupBy("block").count().filter(col("count") > _CROWDED)
    )
    hot_texts = (
        probes.join(hot_blocks, "block", "left_semi").select("scope", "text").distinct()
    )
    deletion_pairs = (
        build_deletion_tiles(materialize(hot_texts))
        .withColumn("text", explode("low"))
        .select("scope", "text", explode("high").alias("other"))
    )
    segment_pairs = indexed.join(hot_blocks, "block", "left_anti").join(
        probes.withColumnRenamed("text", "other"), ["block", "scope"]
    )
    candidates = (
        deletion_pairs.unionByName(segment_pairs.drop("block"))
        .filter("text <> other")
        .selectExpr(
            "scope", "least(text, other) AS text_a", "greatest(text, other) AS text_b"
        )
    )
    scored = candidates.withColumn(
        "distance", levenshtein("text_a", "text_b", MAX_EDITS)
    )
    return scored.filter(col("distance") >= 0).distinct()


def pair_members(members: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Return all ``member`` pairs ``a`` < ``b`` whose ``key`` values are equal or linked.

    ``links`` lists each pair of distinct keys once, as ``key_a`` and ``key_b``. The output pairs
    are final matches, not candidates. Hot keys are split into tiles so that their pairs are
    generated across many tasks.
    """
    key_counts = members.groupBy(col("key").alias("key_b")).count()
    key_pairs = key_counts.filter(col("count") > 1).withColumn("key_a", col("key_b"))
    if links is not None:
        key_pairs = key_pairs.unionByName(links.join(key_counts, "key_b"))
    tiled = materialize(key_pairs.withColumn("tiles", ceil(col("count") / _TILE_ROWS)))
    left = tiled.join(
        members.selectExpr("key AS key_a", "member AS one"), "key_a"
    ).withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    right = tiled.join(
        members.selectExpr("key AS key_b", "member AS other"), "key_b"
    ).withColumn("tile", pmod(xxhash64("other"), col("tiles")))
    join_keys = ["key_a", "key_b", "tile"]
    return (
        _repartition_for_explode(left, *join_keys)
        .join(_repartition_for_explode(right, *join_keys), join_keys)
        .filter("key_a <> key_b OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )
