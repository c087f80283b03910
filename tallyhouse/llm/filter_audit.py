"""Measure the overlap between document filters for every possible filter order.

Whether a document fails a filter is independent of the order, so a single pass reduces the corpus
to document counts per part and failure bitmask. Each count is then evaluated against the array of
all orders, and the results are summed element-wise per part. Everything runs in Spark SQL, and the
document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tallyhouse.workspace import materialize

# The permutations are sent to every task as one literal array; this caps it at 5,040 entries.
MAX_FILTERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def heuristic_filter_failures(text: Column) -> dict[str, Column]:
    """Return cheap failure conditions: too short, repetitive, too much uppercase, markup symbols."""
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    uppercase_count = length(regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": size(words) < 50,
        "B": size(array_distinct(words)).cast("long") * 100
        < size(words).cast("long") * 65,
        "C": uppercase_count.cast("long") * 100 > length(text).cast("long") * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def count_by_failure_mask(
    docs: DataFrame,
    failures: Sequence[Column],
    flags_df: DataFrame,
    text: Column,
    part: Column,
    key: str = "doc_id",
) -> DataFrame:
    """Count all ``documents``, and those with each flag, per ``part`` and failure ``mask``.

    Bit ``i`` of the mask is set when ``failures[i]`` is true; null counts as a pass. The next bit
    marks duplicates: documents whose ``text`` also appears under a smaller ``key`` in any part.
    Null texts compare equal. Repeated rows are all counted and are not duplicates of each other.
    Rows with a null key are excluded from duplicate detection.

    Every column of ``flags_df`` except ``key`` is a boolean flag, which applies to a document if it
    is true in any row with that key. Other columns of ``docs`` are ignored, whatever their names.
    """
    flag_cols = [name for name in flags_df.columns if name != key]
    bits = (
        failure.eqNullSafe(True).cast("int") * (1 << i)
        for i, failure in enumerate(failures)
    )
    masks_df = materialize(
        docs.select(
            col(key).alias("key"),
            part.alias("part"),
            sum(bits, lit(0)).alias("mask"),
            coalesce(unhex(sha2(text, 256)), lit(b"")).alias("digest"),
        )
    )
    # Only this aggregation groups duplicates together, and it combines on the map side. The join
    # keys include the document key, so a heavily duplicated text does not cause skew.
    originals_df = masks_df.groupBy("digest").agg(
        F.min("key").alias("key"), lit(0).alias("copy_bit")
    )
    doc_flags_df = flags_df.groupBy(col(key).alias("key")).agg(
        count("*"),
        *(bool_or(name).alias(f"mark_{i}") for i, name in enumerate(flag_cols)),
    )
    keyed_df = (
        masks_df.filter("key IS NOT NULL")
        .join(originals_df, ["key", "digest"], "left")
        .withColumn("mask", col("mask") + coalesce("copy_bit", lit(1 << len(failures))))
        .join(doc_flags_df, "key", "left")
    )
    return (
        keyed_df.unionByName(masks_df.filter("key IS NULL"), allowMissingColumns=True)
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            *(count_if(f"mark_{i}").alias(name) for i, name in enumerate(flag_cols)),
        )
    )


def audit_filter_orders(
    mask_counts_df: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``mask_counts_df`` is the output of ``count_by_failure_mask``, and ``filter_names`` lists the
    filters in bit order. Each row counts the documents that

    - are ``kept`` after the step, or ``removed`` by it;
    - fail its filter but were removed earlier (``redundant``), or fail only it (``unique_fails``);
    - have a flag and are removed by the step (``<flag>_lost``).

    ``shapley`` is the number of documents the step's filter removes, summed over all orders. Divide
    it by the number of orders to get the filter's Shapley value. Empty input produces no rows.
    """
    if not 0 < len(filter_names) <= MAX_FILTERS or len(set(filter_names)) < len(
        filter_names
    ):
        raise ValueError(f"name from 1 to {MAX_FILTERS} different filters")
    flag_cols = [
        name
        for name in mask_counts_df.columns
        if name not in ("part", "mask", "documents")
    ]
    orders = list(permutations(range(len(filter_names))))
    order_bits = expr(_array_sql(_array_sql(1 << i for i in order) for order in orders))
    order_names = lit(["".join(filter_names[i] for i in order) for order in orders])
    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{name}_lost" for name in flag_cols),
    ]
    zero = _named_struct(dict.fromkeys(metrics, lit(0).cast("long")))

    def add_mask_counts(acc: Column, mask_counts: Column) -> Column:
        steps = flatten(
            transform(
                order_bits, lambda bits: _walk(mask_counts, bits, flag_cols, zero)
            )
        )
        return zip_with(
            acc, steps, lambda a, b: _named_struct({n: a[n] + b[n] for n in metrics})
        )

    def count_removed_by(bit: Column) -> Column:
        removed = zip_with(
            flatten(order_bits),
            "sums.removed",
            lambda step_bit, n: when(step_bit == bit, n).otherwise(0),
        )
        return aggregate(removed, lit(0).cast("long"), lambda acc, n: acc + n)

    # The collected list is bounded: at most one entry per mask, regardless of the document count.
    parts_df = mask_counts_df.groupBy("part").agg(
        collect_list(struct("mask", "documents", *flag_cols)).alias("cells")
    )
    sums = aggregate(
        "cells", array_repeat(zero, len(orders) * len(filter_names)), add_mask_counts
    )
    shapley_by_bit = map_from_arrays(
        order_bits[0], transform(order_bits[0], count_removed_by)
    )
    position = col("place")
    return (
        # A generator evaluates the sums once; a projection would recompute them for each reference.
        parts_df.select("part", explode(array(sums)).alias("sums"))
        .withColumn("shares", shapley_by_bit)
        .select("part", "shares", posexplode("sums").alias("place", "counts"))
        .select(
            "part",
            order_names[floor(position / len(filter_names)).cast("int")].alias(
                "filter_order"
            ),
            (position % len(filter_names) + 1).alias("step"),
            "counts.*",
            col("shares")[flatten(order_bits)[position]].alias("shapley"),
        )
    )


def _walk(
    mask_counts: Column, bits: Column, flag_cols: Sequence[str], zero: Column
) -> Column:
    """Return one mask's contribution to each step of the filter order given by ``bits``."""
    mask = mask_counts["mask"]

    def count_when(condition: Column, name: str = "documents") -> Column:
        return when(condition, mask_counts[name]).otherwise(0)

    def apply_filter(state: Column, bit: Column) -> Column:
        fails = mask.bitwiseAND(bit) != 0
        already_removed = state["gone"]
        counts = {
            "kept": count_when(~fails & ~already_removed),
            "removed": count_when(fails & ~already_removed),
            "redundant": count_when(fails & already_removed),
            "unique_fails": count_when(mask == bit),
            **{
                f"{name}_lost": count_when(fails & ~already_removed, name)
                for name in flag_cols
            },
        }
        steps = concat(state["steps"], array(_named_struct(counts)))
        return _named_struct({"gone": already_removed | fails, "steps": steps})

    initial_state = _named_struct({"gone": lit(False), "steps": array_repeat(zero, 0)})
    return aggregate(bits, initial_state, apply_filter, lambda state: state["steps"])


def _named_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _array_sql(items) -> str:
    return f"array({', '.join(map(str, items))})"
