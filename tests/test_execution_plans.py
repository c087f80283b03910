"""Tests for the physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from tallyhouse import schemas
from tallyhouse.operators import graphs
from tallyhouse.operators.forms import form_rows
from tallyhouse.operators.rejects import rejected_cells
from tallyhouse.operators.reports import filter_reports, report_lines
from tallyhouse.operators.routing import Lookups, resolve_facility
from tallyhouse.plans.importing import import_tables
from tallyhouse.queries import dashboards, load_steps, loads, responses
from tallyhouse.queries.inputs import LAST_MONTH, Tables
from tallyhouse.workspace import materialize


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def nothing_is_small(configure):
    """Disable auto-broadcast and lower the AQE thresholds so Spark treats test data as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            # Use Spark's default, as a caller-provided session would.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def test_dataset_and_period_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(loads.last_month_consumption(spark, sample_dir))
    (scan,) = re.findall(r"FileScan .*data_values.*", plan)
    assert "EqualTo(dataset,F-CDRR)" in scan and "EqualTo(period,202406)" in scan
    assert "entered_at" not in scan


def test_dashboard_scan_prunes_unused_measure_columns(spark, sample_dir):
    plan = get_executed_plan(dashboards.monthly_consumption(spark, sample_dir))
    assert (
        "struct<report_id:bigint,drug_id:bigint,dispensed_packs:decimal(18,4)>" in plan
    )


def test_form_rows_uses_one_shuffle_and_no_sort(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = get_executed_plan(form_rows(tables["data_values"], tables.lookups()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan and "Sort" not in plan


def test_duplicate_cells_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(load_steps.dedupe_cells(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_entry_filters_do_not_reparse_response_body(spark, sample_dir):
    plan = get_executed_plan(responses.scan_org_units(spark, sample_dir))
    assert (
        plan.count("from_json") == 2
    ), "one parse, and one second look at faulty bodies"


def test_month_filter_prunes_store_partitions(spark, store, sample_dir):
    import_tables(store, {"reports": Tables(spark, sample_dir)["reports"]})
    month_reports = filter_reports(
        store.read(schemas.STORED_REPORTS), LAST_MONTH, LAST_MONTH
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*period_begin#\d+ >= 2024-06-01",
        get_executed_plan(month_reports),
    )


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each exchange in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    child_counts = [
        count for child in children for count in get_shuffle_row_counts(child)
    ]
    if plan.nodeName() == "Exchange":
        return [plan.metrics().apply("shuffleRecordsWritten").value(), *child_counts]
    return child_counts


def test_raw_text_lookup_shuffles_only_rejected_values(
    spark, sample_dir, nothing_is_small
):
    tables = Tables(spark, sample_dir)
    values = tables["data_values"]
    rejects = rejected_cells(materialize(form_rows(values, tables.lookups())))
    reject_count = rejects.toArrow().num_rows
    assert (
        reject_count
        <= max(get_shuffle_row_counts(rejects._jdf.queryExecution().executedPlan()))
        < 1.01 * reject_count
    )
    assert reject_count < values.count() / 5


def create_skewed_df(spark, key_column: str) -> DataFrame:
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(60_000).select(
        key.alias(key_column), xxhash64("id").alias("payload")
    )


def test_report_lines_uses_skew_join_when_headers_cannot_be_broadcast(
    spark, nothing_is_small
):
    columns = dict.fromkeys(
        ["facility_id", "period_begin", "dataset", "status"], col("id")
    )
    headers = (
        spark.range(1000).withColumns(columns).withColumnRenamed("id", "report_id")
    )
    lines = report_lines(create_skewed_df(spark, "report_id"), headers)
    assert lines.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(lines)


def test_resolve_facility_uses_skew_join_when_sites_cannot_be_broadcast(
    spark, nothing_is_small
):
    facility = spark.range(1000).selectExpr("id", "id AS org_unit", "0L AS parent_id")
    sites = Lookups.prepare(None, facility, None).sites
    resolved = resolve_facility(create_skewed_df(spark, "org_unit"), sites)
    assert resolved.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(
        resolved
    ) and "Broadcast" not in get_executed_plan(resolved)


def test_pointer_jumping_splits_skewed_root_in_every_join(spark, nothing_is_small):
    columns = [
        "id AS node",
        "IF(id % 3 = 0, 0, id) AS top",
        "1L AS hops",
        "xxhash64(id) AS lowest",
    ]
    result = graphs._follow_shortcuts(
        materialize(spark.range(0, 60_000, 1, 8).selectExpr(*columns)), 1
    )
    assert result.toArrow().num_rows == 60_000
    assert (
        get_executed_plan(result).partition("Initial Plan")[0].count("skew=true") == 3
    )
