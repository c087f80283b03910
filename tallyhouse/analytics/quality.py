"""Data quality checks: pre-load validation of the input and integrity audits of the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tallyhouse.analytics.figures import SERIES_KEYS, aggregate_stock_measures
from tallyhouse.functions.text import lowercase_columns, plain_name
from tallyhouse.operators.keys import duplicate_keys, union_all
from tallyhouse.operators.similarity import pair_members, find_similar_texts
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.payloads import (
    DATA_VALUES_ENDPOINT,
    array_field_ddl,
    filter_by_endpoints,
    parse_bodies,
)
from tallyhouse.workspace import materialize


def key_violations(
    data_values: DataFrame,
    facility: DataFrame,
    reports: DataFrame,
    stock_items: DataFrame,
    patient_items: DataFrame,
) -> DataFrame:
    """Return duplicate business keys as ``table_name``, ``key_values`` and ``row_count``."""
    data_value_keys = ["dataset", "org_unit", "period", "element", "combo"]
    checks = {
        "data_values": (lowercase_columns(data_values, "combo"), data_value_keys),
        "facility": (facility.dropna(subset="org_unit"), ["org_unit"]),
        "reports": (reports, ["dataset", "facility_id", "period_begin"]),
        "stock_items": (stock_items, ["report_id", "drug_id"]),
        "patient_items": (patient_items, ["report_id", "regimen_id"]),
    }
    return union_all(
        [
            duplicate_keys(df, key_columns).select(
                lit(table_name).alias("table_name"),
                array(*(col(column).cast("string") for column in key_columns)).alias(
                    "key_values"
                ),
                "row_count",
            )
            for table_name, (df, key_columns) in checks.items()
        ]
    )


def unmapped_codes(
    values: DataFrame,
    category_map: DataFrame,
    facility: DataFrame,
    element_map: DataFrame,
) -> DataFrame:
    """Return org unit, element and combo ids missing from the lookup tables, with row counts."""
    normalized_values = lowercase_columns(values, "combo")

    def find_unmapped(id_column: str, lookup: DataFrame) -> DataFrame:
        per_period = normalized_values.groupBy(id_column, "period").agg(
            count("*").alias("rows"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        return (
            per_period.join(lookup.select(id_column), id_column, "left_anti")
            .groupBy(lit(id_column).alias("kind"), col(id_column).alias("source_id"))
            .agg(
                F.sum("rows").alias("row_count"),
                count("*").alias("period_count"),
                F.min("first").alias("first_seq"),
                F.max("last").alias("last_seq"),
            )
        )

    return union_all(
        [
            find_unmapped("org_unit", facility),
            find_unmapped("element", element_map.dropna(subset="target_id")),
            find_unmapped("combo", lowercase_columns(category_map, "combo")),
        ]
    )


def payload_audit(payloads: DataFrame) -> DataFrame:
    """Return each data-value response's ``state`` and its entry and blank counts.

    For a duplicate response, ``repeat_of`` identifies the first occurrence. Duplicates are
    detected by SHA-256 digest, so bodies are read once and never shuffled.
    """
    responses = parse_bodies(
        filter_by_endpoints(payloads, DATA_VALUES_ENDPOINT),
        array_field_ddl("dataValues", ["value"]),
    )
    values = col("document.dataValues.value")
    entry_count = coalesce(array_size(values), lit(0)).cast("bigint")
    non_null_count = coalesce(array_size(array_compact(values)), lit(0))
    state = when(col("document").isNull(), "unreadable").when(
        values.isNull(), "no_values"
    )
    content_key = struct("request_key", unhex(sha2("body", 256)).alias("digest"))
    audited = materialize(
        responses.select(
            "payload_seq",
            col("request_key").alias("dataset"),
            state.otherwise("ok").alias("state"),
            entry_count.alias("entry_count"),
            (entry_count - non_null_count).alias("blank_count"),
            when(values.isNotNull(), content_key).alias("content"),
        )
    )
    duplicate_groups = materialize(
        audited.groupBy("content")
        .agg(F.min("payload_seq").alias("original"), count("content").alias("copies"))
        .filter(col("copies") > 1)
    )
    repeat_of = when(col("original") < col("payload_seq"), col("original"))
    return (
        audited.join(duplicate_groups, "content", "left")
        .withColumn("repeat_of", repeat_of)
        .drop("content", "original", "copies")
    )


def store_integrity_audit(
    reports: DataFrame,
    stock_items: DataFrame,
    patient_items: DataFrame,
    facility: DataFrame,
    procurement: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Find orphaned items, empty reports and dangling foreign keys, by ``problem`` and subject."""

    def find_dangling_keys(
        problem: str,
        df: DataFrame,
        subject_column: str,
        foreign_key: str,
        valid_ids: DataFrame,
    ) -> DataFrame:
        references = df.select(
            col(subject_column).alias("subject_id"), col(foreign_key).alias("link")
        )
        reference_counts = references.groupBy("subject_id", "link").agg(
            count("*").alias("row_count")
        )
        unmatched = reference_counts.join(valid_ids.toDF("link"), "link", "left_anti")
        return unmatched.select(
            lit(problem).alias("problem"), "subject_id", "row_count"
        )

    # A single aggregation by report id covers all three header and item checks.
    tables = {"headers": reports, "stock": stock_items, "patients": patient_items}
    tagged = [
        df.select("report_id", lit(name).alias("part")) for name, df in tables.items()
    ]
    counts_by_report = (
        union_all(tagged)
        .groupBy(col("report_id").alias("subject_id"))
        .agg(*(count_if(col("part") == name).alias(name) for name in tables))
    )
    header_count, stock_count, patient_count = map(col, tables)
    violations = [
        when(header_count == 0, stock_count).alias("orphan_stock_items"),
        when(header_count == 0, patient_count).alias("orphan_patient_items"),
        when(stock_count + patient_count == 0, header_count).alias("empty_report"),
    ]
    facility_ids = facility.select("id")
    return union_all(
        [
            find_dangling_keys(
                "unknown_facility", reports, "facility_id", "facility_id", facility_ids
            ),
            find_dangling_keys(
                "missing_parent", facility, "id", "parent_id", facility_ids
            ),
            find_dangling_keys(
                "orphan_order", orders, "id", "procurement_id", procurement.select("id")
            ),
            counts_by_report.unpivot(
                "subject_id", violations, "problem", "row_count"
            ).filter("row_count > 0"),
        ]
    )


def reload_diff(
    new_headers: DataFrame, new_items: DataFrame, stock_lines: DataFrame
) -> DataFrame:
    """Return the consumption and stock values that loading facility stock reports would change."""
    join_keys = [*SERIES_KEYS, "period_begin"]

    def nest_measures(df: DataFrame, side: str) -> DataFrame:
        return df.select(*join_keys, struct("dispensed_packs", "count").alias(side))

    def extract_measure(side: str, measure: str, suffix: str) -> Column:
        return col(side)[measure].alias(f"{side}_{suffix}")

    stored = aggregate_stock_measures(stock_lines, "dispensed_packs", "count")
    old_values = nest_measures(
        stored.join(new_headers, ["facility_id", "period_begin"], "left_semi"), "old"
    )
    change_type = when(col("old").isNull(), "added").when(
        col("new").isNull(), "removed"
    )
    diff = old_values.join(nest_measures(new_items, "new"), join_keys, "full").select(
        "facility_id",
        "period_begin",
        "drug_id",
        change_type.otherwise("changed").alias("change"),
        extract_measure("old", "dispensed_packs", "dispensed"),
        extract_measure("new", "dispensed_packs", "dispensed"),
        extract_measure("old", "count", "count"),
        extract_measure("new", "count", "count"),
    )
    return diff.filter(
        "change <> 'changed' OR NOT (old_dispensed <=> new_dispensed AND old_count <=> new_count)"
    )


def repeated_supplier_orders(order_lines: DataFrame) -> DataFrame:
    """Find orders with the same procurement plan row and quantity, and total the excess packs."""
    group_keys = ["procurement_id", "drug_id", "period_begin", "quantity"]
    return (
        order_lines.filter(col("quantity") > 0)
        .groupBy(*group_keys)
        .agg(count("*").alias("orders"), F.min("id").alias("first_id"))
        .filter(col("orders") > 1)
        .withColumn("excess_packs", (col("quantity") * (col("orders") - 1)).cast(TOTAL))
    )


def facility_duplicates(facility: DataFrame) -> DataFrame:
    """Find facility pairs with the same org unit, or the same parent and a fuzzy name match."""
    normalized_name = plain_name(col("name")).alias("text")
    sites = facility.select(
        struct("id", "org_unit", normalized_name).alias("member"),
        col("parent_id").alias("scope"),
        normalized_name,
    )
    same_unit_pairs = pair_members(
        sites.selectExpr("member", "member.org_unit AS key").dropna()
    )

    def build_name_key(name_column: str) -> Column:
        return concat_ws(":", "scope", name_column)

    candidates = sites.filter(col("scope").isNotNull() & (col("text") != ""))
    name_matches = find_similar_texts(
        materialize(candidates.select("scope", "text").distinct())
    ).select(
        build_name_key("text_a").alias("key_a"), build_name_key("text_b").alias("key_b")
    )
    similar_name_pairs = pair_members(
        candidates.withColumn("key", build_name_key("text")), name_matches
    ).filter("(a.org_unit = b.org_unit) IS NOT TRUE")
    pairs = union_all(
        [
            same_unit_pairs.withColumn("reason", lit("same_unit")),
            similar_name_pairs.withColumn("reason", lit("similar_name")),
        ]
    )
    return pairs.selectExpr(
        "a.id AS id_a",
        "b.id AS id_b",
        "reason",
        "levenshtein(a.text, b.text) AS distance",
    )
