"""Parse responses that are too large for one task, such as an unpaginated list of all facilities.

Each run of entries is wrapped as a small JSON document and parsed by ``sources.payloads``, so rows
and positions match that module's output. As there, a malformed body produces no entries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.operators.keys import union_all
from tallyhouse.sources.json_ranges import (
    RANGE_BYTES,
    split_bodies_into_ranges,
    read_ranges,
    split_bodies,
)
from tallyhouse.sources.payloads import array_field_ddl, parse_bodies
from tallyhouse.workspace import materialize


def wrap_runs_as_json(runs: DataFrame, array: str) -> DataFrame:
    """Wrap each run in a JSON ``body`` that is well formed if and only if the run is.

    Runs from an array are placed under the field named by ``array``.
    """
    # A placeholder represents the adjacent run, so the separating comma is validated too.
    is_array = col("bracket") == "["
    placeholder = when(is_array, "null").otherwise('"":null')
    body = concat_ws(
        "",
        when(is_array, f'{{"{array}":[').otherwise('{"":{'),
        when(~col("opens"), concat(placeholder, lit(","))),
        "text",
        when(~col("closes"), concat(lit(","), placeholder)),
        when(is_array, "]}").otherwise("}}"),
    )
    return runs.withColumn("body", body)


def scan_ranges(
    ranges: DataFrame, array: str, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse byte ranges and return the entries of ``array`` and each response's parse status.

    Entries have ``response``, ``position`` and ``fields``; the status is a ``readable`` flag.
    """
    outlines, runs = split_bodies(ranges)
    padded = col("document")[array]
    num_placeholders = expr("int(NOT opens) + int(NOT closes)")
    entries = F.slice(
        padded, expr("IF(opens, 1, 2)"), array_size(padded) - num_placeholders
    )
    readable = col("document").isNotNull().alias("readable")
    parsed_runs = parse_bodies(
        wrap_runs_as_json(runs, array), array_field_ddl(array, fields)
    )
    parsed_runs = materialize(
        parsed_runs.select(
            "response", "container", "position", readable, entries.alias("entries")
        )
    )

    parsed_outlines = parse_bodies(
        outlines.withColumnRenamed("outline", "body"), f"{array}: array<long>"
    )
    array_offset = get(col("document")[array], 0).alias("container")
    parse_status = materialize(
        union_all(
            [
                parsed_outlines.select("response", readable, array_offset),
                parsed_runs["response", "readable"],
            ]
        )
        .groupBy("response")
        .agg(
            bool_and("readable").alias("readable"),
            F.max("container").alias("container"),
        )
    )
    valid_entries = (
        parsed_runs.join(
            parse_status.filter("readable"), ["response", "container"], "left_semi"
        )
        .select("response", "position", posexplode("entries").alias("step", "entry"))
        .selectExpr("response", "position + step AS position", "entry.*")
    )
    return valid_entries, parse_status.drop("container")


def scan_files(
    spark: SparkSession,
    pattern: str,
    array: str,
    fields: Sequence[str],
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Run ``scan_ranges`` on saved response files, which may be too large to store in a table."""
    return scan_ranges(read_ranges(spark, pattern, range_bytes), array, fields)


def scan_entries_with_status(
    payloads: DataFrame,
    array: str,
    fields: Sequence[str],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse ``payloads`` by byte range into the format of ``payloads.marked_entries``.

    The columns other than ``body`` must uniquely identify each response. A readable body with no
    entries produces no row.
    """
    key_columns = [name for name in payloads.columns if name != "body"]
    bodies = payloads.select(struct(*key_columns).alias("response"), "body")
    entries, parse_status = scan_ranges(
        split_bodies_into_ranges(bodies, range_bytes), array, fields
    )
    unreadable = bodies.join(parse_status.filter("NOT readable"), "response")
    return (
        union_all([entries.withColumn("readable", lit(True)), unreadable])
        .select("response.*", "*")
        .select(*payloads.columns, "readable", col("position").cast("int"), *fields)
    )
