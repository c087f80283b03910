"""Distributed one-to-one matching of ranked pairs, equivalent to a sequential greedy match.

A pair that is the best remaining one for both of its endpoints is always accepted by the sequential
greedy match (Preis, "Linear time 1/2-approximation algorithm for maximum weighted matching", 1999).
Each round therefore accepts all such pairs in parallel.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from tallyhouse.operators.keys import union_all
from tallyhouse.session import register_pickle_by_value
from tallyhouse.workspace import IterationCheckpointer, materialize

register_pickle_by_value(__name__)

# The first rounds resolve nearly all pairs, but a chain of successively worse pairs yields only one
# match per round.
_PRODUCTIVE_ROUNDS = 3


def match_greedily(pairs: DataFrame, tail_pairs: int = 1_000_000) -> DataFrame:
    """Accept pairs in ascending ``rank`` order, skipping any whose ``left`` or ``right`` is matched.

    ``rank`` may be a struct and must differ between any two pairs that share an endpoint. Other
    columns are preserved. A high-degree endpoint's pairs are only grouped in an aggregate with
    map-side combine, which limits skew. Once at most ``tail_pairs`` remain after the initial rounds,
    a single task processes them sequentially, with the same result.
    """
    matches = [pairs.limit(0)]
    with IterationCheckpointer() as checkpointer:
        for iteration in count():
            pairs = checkpointer.materialize(pairs)
            if not (remaining := pairs.count()):
                break
            if iteration >= _PRODUCTIVE_ROUNDS and remaining <= tail_pairs:
                sorted_pairs = pairs.repartition(1).sortWithinPartitions("rank")
                matches.append(
                    materialize(
                        sorted_pairs.mapInArrow(_filter_unmatched_pairs, pairs.schema)
                    )
                )
                break
            matches.append(best_pairs := materialize(_mutual_best_pairs(pairs)))
            pairs = pairs.join(best_pairs, "left", "left_anti").join(
                best_pairs, "right", "left_anti"
            )
    return union_all(matches)


def _mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_by_left, best_by_right = (
        pairs.groupBy(side)
        .agg(min_by(struct("*"), "rank").alias("best"))
        .select("best.*")
        for side in ("left", "right")
    )
    return best_by_left.join(best_by_right, ["left", "right"], "left_semi")


def _filter_unmatched_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matched_left, matched_right = set(), set()

    def try_match(left, right) -> bool:
        if is_available := left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
        return is_available

    for batch in batches:
        yield batch.filter(
            list(map(try_match, batch["left"].to_pylist(), batch["right"].to_pylist()))
        )
