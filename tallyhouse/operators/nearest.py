"""Exact great-circle nearest-neighbour search using equi-joins over a bounding-box tree."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    conv,
    explode,
    expr,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
)

from tallyhouse.functions.coordinates import great_circle_km, unit_vector
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.workspace import materialize

_AXES = ("x", "y", "z")
_BRANCH_BITS = 4
_BRANCHES = 2**_BRANCH_BITS
# Avoids pruning a box whose distance exceeds the best only by floating-point error (about 6 mm).
_DISTANCE_TOLERANCE = 1e-9
# Distances in kilometres that agree to this many decimal places are treated as a tie.
_TIE_DECIMALS = 9


def _z_order() -> Column:
    """Return a Z-order (Morton) key, which interleaves grid bits to keep nearby points together."""

    def spread_bits(degrees: Column) -> Column:
        grid_index = floor((degrees + 180) / 360 * 2**29)
        return conv(F.bin(grid_index), 4, 10).cast("bigint")

    return spread_bits(col("longitude")) * 2 + spread_bits(col("latitude"))


def _euclidean_norm(offsets: list[Column]) -> Column:
    return sqrt(reduce(add, (offset * offset for offset in offsets)))


def _build_bounding_boxes(leaves: DataFrame, height: int) -> DataFrame:
    """Compute the bounds and a representative point per ``level`` and ``box`` of consecutive leaves."""
    levels = leaves.withColumn("level", explode(sequence(lit(0), lit(height - 1))))
    box = expr(f"shiftright(leaf, {_BRANCH_BITS} * level)").alias("box")
    return levels.groupBy("level", box).agg(
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
        *(
            min_by(name, "id").alias(f"inside_{name}")
            for name in ("id", "longitude", "latitude", *_AXES)
        ),
    )


def find_nearest_neighbours(query_points: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the closest target's ``nearest_id`` and ``distance_km`` for each query point ``id``.

    Both inputs have ``id``, ``longitude`` and ``latitude``. Ties go to the lowest id; the result is
    empty if there are no targets. The search prunes boxes that cannot contain anything closer than
    the best target found so far. That leaves a few boxes on each of logarithmically many levels,
    whether the targets are near or far, spread out or clustered.
    """
    position = unit_vector(col("longitude"), col("latitude"))
    unique_targets = targets.groupBy("longitude", "latitude").agg(
        F.min("id").alias("id")
    )
    leaves = add_row_numbers(
        unique_targets.withColumn("z_order", _z_order()), ["z_order", "id"], "leaf"
    )
    leaf_count, height = leaves.count(), 1
    while _BRANCHES**height < leaf_count:
        height += 1
    boxes = materialize(
        _build_bounding_boxes(leaves.withColumns(position), height), ["level"]
    )

    box_distance = _euclidean_norm(
        [
            greatest(col(f"min_{a}") - col(a), col(a) - col(f"max_{a}"), lit(0.0))
            for a in _AXES
        ]
    )
    target_distance = _euclidean_norm(
        [col(f"inside_{axis}") - col(axis) for axis in _AXES]
    )
    first_child = col("box") * _BRANCHES
    children = explode(sequence(first_child, first_child + _BRANCHES - 1))

    query_cols = ["id", "longitude", "latitude", *_AXES]
    target_cols = ["inside_id", "inside_longitude", "inside_latitude"]
    frontier = query_points.withColumns({**position, "box": lit(0).cast("bigint")})
    for level in reversed(range(height)):
        frontier = (
            frontier.select(*query_cols, children.alias("box"))
            .join(boxes.filter(col("level") == level), "box")
            .select(
                *query_cols,
                *target_cols,
                "box",
                box_distance.alias("gap"),
                target_distance.alias("seen"),
            )
            .withColumn("best", F.min("seen").over(Window.partitionBy("id")))
            .filter(col("gap") <= col("best") + _DISTANCE_TOLERANCE)
        )

    distance = great_circle_km(
        *map(col, ("longitude", "latitude", "inside_longitude", "inside_latitude"))
    )
    candidate = struct(
        bround(distance, _TIE_DECIMALS).alias("rank"),
        col("inside_id").alias("nearest_id"),
        distance.alias("distance_km"),
    )
    nearest = frontier.groupBy("id").agg(F.min(candidate).alias("choice"))
    return nearest.select("id", "choice.nearest_id", "choice.distance_km")
