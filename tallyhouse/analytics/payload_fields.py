"""Schemaless field profiling and schema drift detection for source payloads.

Regular scans read their declared fields and silently ignore the rest. This module instead parses
bodies into Spark's VARIANT type and flattens them level by level, so that added, removed or
retyped fields are detected before they cause data loss.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    named_struct,
    octet_length,
    row_number,
    schema_of_variant,
    struct,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.operators.keys import union_all
from tallyhouse.operators.tally import ObservedMetrics
from tallyhouse.session import session_setting
from tallyhouse.sources import payloads
from tallyhouse.sources.json_ranges import (
    RANGE_BYTES,
    split_bodies_into_ranges,
    split_bodies,
)
from tallyhouse.sources.large_payloads import wrap_runs_as_json
from tallyhouse.workspace import IterationCheckpointer, materialize

UNREADABLE = "unreadable"

# Nesting levels flattened per pass. Only deeper nodes are checkpointed for the next pass.
_LEVELS_PER_PASS = 6
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_WRITE_SHREDDING_CONF = "spark.sql.variant.writeShredding.enabled"
_RESPONSE_KEYS = ("endpoint", "payload_seq")


def profile_fields(
    responses: DataFrame,
    large_bytes: int = 4 * RANGE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Count values and the responses containing them per ``endpoint``, ``path`` and ``json_type``.

    Paths start with ``$``; object members append ``.name`` and array elements append ``[]``. If an
    object has duplicate keys, the last one is used. A body that the scans cannot parse yields one
    value of type ``unreadable``. Values are counted in the task that parses their body. Bodies
    over ``large_bytes`` are split across tasks in ranges of ``range_bytes`` with the same result;
    only each individual entry then has to fit in a task and a VARIANT.
    """
    spark = responses.sparkSession
    is_large = coalesce(octet_length("body"), lit(0)) > large_bytes
    observed = ObservedMetrics(
        responses.select(*_RESPONSE_KEYS, "body"), large=count_if(is_large)
    )
    root_columns = (
        *_RESPONSE_KEYS,
        lit("$").alias("path"),
        lit(UNREADABLE).alias("json_type"),
        _parse_json_node("body"),
    )
    with (
        session_setting(spark, _ALLOW_DUPLICATE_KEYS_CONF, "true"),
        session_setting(spark, _WRITE_SHREDDING_CONF, "false"),
    ):
        partial_counts = _count_values(
            payloads.parse_bodies(observed.rows.filter(~is_large)).select(*root_columns)
        )
        if observed.totals()["large"]:
            partial_counts += _count_values(
                _parse_values_by_range(responses.filter(is_large), range_bytes)
            )
    return (
        union_all(partial_counts)
        .dropna(subset="json_type")
        .groupBy("endpoint", "path", "json_type")
        .agg(
            F.sum("count").alias("value_count"),
            count_distinct("payload_seq").alias("payload_count"),
            F.min("payload_seq").alias("first_seq"),
            F.max("payload_seq").alias("last_seq"),
        )
    )


def _parse_json_node(text: Column | str) -> Column:
    return when(col("document").isNotNull(), try_parse_json(text)).alias("node")


def _count_values(values: DataFrame) -> list[DataFrame]:
    """Return partial counts of ``values`` and their nested values, one DataFrame per pass.

    Rows with a null ``json_type`` count nodes deferred to a later pass and should be dropped.
    """
    partial_counts = []
    with IterationCheckpointer() as checkpointer:
        while True:
            for _ in range(_LEVELS_PER_PASS):
                values = _flatten_one_level(values)
            resolved_type = when(col("node").isNull(), col("json_type")).alias(
                "json_type"
            )
            partial_counts.append(
                materialize(
                    values.groupBy(*_RESPONSE_KEYS, "path", resolved_type).count()
                )
            )
            if partial_counts[-1].filter("json_type IS NULL").isEmpty():
                return partial_counts
            values = checkpointer.materialize(values.filter("node IS NOT NULL"))


def _parse_values_by_range(responses: DataFrame, range_bytes: int) -> DataFrame:
    """Parse large bodies in byte ranges.

    Return each body and its top-level members with their ``json_type``, and the members' entries
    as VARIANT nodes.
    """
    bodies = responses.select(struct(*_RESPONSE_KEYS).alias("response"), "body")
    outlines, runs = split_bodies(split_bodies_into_ranges(bodies, range_bytes))
    outlines = payloads.parse_bodies(outlines.withColumnRenamed("outline", "body"))
    outlines = materialize(outlines.select("response", _parse_json_node("body")))
    run_json = concat("bracket", "text", translate("bracket", "[{", "]}"))
    runs = payloads.parse_bodies(wrap_runs_as_json(runs, "run"))
    runs = materialize(
        runs.select(
            "response", "container", "bracket", "position", _parse_json_node(run_json)
        )
    )
    root_types = materialize(
        union_all(
            [
                df.selectExpr("response", "node IS NULL AS bad")
                for df in (outlines, runs)
            ]
        )
        .groupBy("response")
        .agg(when(bool_or("bad"), UNREADABLE).otherwise("object").alias("json_type"))
    )

    readable = root_types.filter(col("json_type") != UNREADABLE)
    offsets = (try_variant_get("value", path, "long") for path in ("$[0]", "$.at"))
    members = materialize(
        _explode_children(outlines.join(readable, "response", "left_semi")).select(
            "response",
            concat(lit("$."), "key").alias("path"),
            _leaf_json_type(col("value")).alias("json_type"),
            coalesce(*offsets).alias("container"),
        )
    )
    # The inner join drops the runs of any member overridden by a later duplicate key.
    member_runs = runs.join(members.drop("json_type"), ["response", "container"])
    dedup_window = Window.partitionBy("response", "container", "key").orderBy(
        desc("position")
    )
    object_entries = _explode_children(member_runs.filter("bracket = '{'"))
    object_entries = object_entries.withColumn(
        "age", row_number().over(dedup_window)
    ).filter("age = 1")
    entries = union_all(
        [_explode_children(member_runs.filter("bracket = '['")), object_entries]
    ).select("response", _child_path().alias("path"), col("value").alias("node"))
    values = union_all([root_types.withColumn("path", lit("$")), members, entries])
    return values.select("response.*", "path", "json_type", "node")


def _explode_children(values: DataFrame) -> DataFrame:
    return values.lateralJoin(
        values.sparkSession.tvf.variant_explode(col("node").outer())
    )


def _child_path() -> Column:
    return concat("path", coalesce(concat(lit("."), "key"), lit("[]")))


def _flatten_one_level(values: DataFrame) -> DataFrame:
    """Resolve each remaining ``node`` to its ``json_type`` and add a row for each child."""
    children = values.sparkSession.tvf.variant_explode_outer(col("node").outer())
    child_pos, child_key = col("pos"), col("key")
    # Only infer the schema of leaf nodes, since doing so for a container traverses all of it.
    json_type = (
        when(col("node").isNull(), col("json_type"))
        .when(child_key.isNotNull(), "object")
        .when(child_pos.isNotNull(), "array")
        .otherwise(_leaf_json_type(col("node")))
    )
    # Emit the parent row once: alongside its first child, or alone if it has no children.
    is_child_flags = expr(
        "IF(pos > 0, array(true), IF(pos = 0, array(false, true), array(false)))"
    )
    is_child = col("is_child")
    return (
        values.lateralJoin(children)
        .select("*", json_type.alias("kind"), explode(is_child_flags).alias("is_child"))
        .select(
            *_RESPONSE_KEYS,
            when(is_child, _child_path()).otherwise(col("path")).alias("path"),
            col("kind").alias("json_type"),
            when(is_child, col("value")).alias("node"),
        )
    )


def _leaf_json_type(node: Column) -> Column:
    type_by_prefix = {
        "OB": "object",
        "AR": "array",
        "ST": "string",
        "BO": "boolean",
        "VO": "null",
    }
    type_map = create_map(
        *(lit(text) for pair in type_by_prefix.items() for text in pair)
    )
    return coalesce(type_map[schema_of_variant(node).substr(1, 2)], lit("number"))


def declared_fields() -> dict[tuple[str, str], str]:
    """Return the JSON type that the scans expect for each endpoint and path."""
    site_fields = ["id", "code", "name", "coordinates"]
    array_specs = [
        *(
            (endpoint, array, ["id", "name"])
            for endpoint, array in payloads.CATALOGS.items()
        ),
        *(
            (endpoint, payloads.UNITS_ARRAY, site_fields)
            for endpoint in payloads.SITE_ENDPOINTS
        ),
        (payloads.DATA_VALUES_ENDPOINT, payloads.VALUES_ARRAY, payloads.VALUE_FIELDS),
        *(
            (payloads.METADATA_ENDPOINT, *spec)
            for spec in payloads.METADATA_FIELDS.items()
        ),
    ]
    declared = {(payloads.ELEMENT_ENDPOINT, "$.valueType"): "string"}
    for endpoint, array, fields in array_specs:
        declared |= {
            (endpoint, f"$.{array}"): "array",
            (endpoint, f"$.{array}[]"): "object",
        }
        declared |= {(endpoint, f"$.{array}[].{field}"): "string" for field in fields}
    return declared


def detect_schema_drift(profile: DataFrame) -> DataFrame:
    """Compare ``profile_fields`` output with ``declared_fields``, giving a ``finding`` per path.

    A path is ``ignored`` if no scan reads it, ``retyped`` if it has a non-null type other than the
    ``expected`` one, and ``missing`` if its endpoint has responded but never included it.
    """
    declared = [
        named_struct(
            *map(lit, ("endpoint", endpoint, "path", path, "expected", expected_type))
        )
        for (endpoint, path), expected_type in declared_fields().items()
    ]
    endpoint_fields = F.filter(
        F.array(*declared), lambda field: field["endpoint"] == col("endpoint")
    )
    expected = profile.filter("path = '$' AND json_type = 'object'").select(
        inline(endpoint_fields)
    )
    actual_type = col("json_type")
    finding = (
        when(col("expected").isNull(), "ignored")
        .when(actual_type.isNull(), "missing")
        .when((actual_type != col("expected")) & (actual_type != "null"), "retyped")
    )
    return (
        profile.filter("path <> '$'")
        .join(expected, ["endpoint", "path"], "full")
        .select(
            "endpoint",
            "path",
            finding.alias("finding"),
            "expected",
            *profile.columns[2:],
        )
        .dropna(subset="finding")
    )
