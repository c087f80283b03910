"""Tests that load reconciliation detects lost and duplicated records, using injected faults."""

import logging

import pytest
from pyspark.sql.functions import col, count, lit

from tallyhouse import schemas
from tallyhouse.operators import reports
from tallyhouse.operators.accounts import (
    LOAD_RECONCILIATION,
    UniqueKeyCheck,
    LoadMismatch,
    DuplicateKeyError,
)
from tallyhouse.operators.routing import Lookups
from tallyhouse.operators.tally import ObservedMetrics
from tallyhouse.plans.reconcile import reconcile_load
from tallyhouse.plans.report_load import load_reports
from tallyhouse.programme import STOCK
from tallyhouse.sources.store import Snapshot
from tests.building import create_df, collect_sorted
from tests.small_network import CELLS, ELEMENTS, build_lookup_tables, values


def corrupt_step_output(monkeypatch, step_name: str, corrupt) -> None:
    original_step = getattr(reports, step_name)
    monkeypatch.setattr(reports, step_name, lambda *args: corrupt(original_step(*args)))


def test_load_reconciles_cell_counts_without_extra_pass(
    spark, store, lookups, monkeypatch, caplog
):
    monkeypatch.setattr(ObservedMetrics, "recount", None)
    with caplog.at_level(logging.INFO, "tallyhouse"):
        load_reports(store, values(spark, CELLS), lookups)
    assert "{'current': 19, 'loaded': 8, 'summed': 6, 'rejected': 5}" in caplog.text


def test_recounts_cells_when_stage_retry_inflates_metrics(
    spark, store, lookups, monkeypatch
):
    monkeypatch.setattr(ObservedMetrics, "totals", lambda self: {"rejected": 1})
    load_reports(store, values(spark, CELLS), lookups, ["D-MAPS"])
    assert Snapshot(store).version == 1


def test_observed_metrics_are_correct_when_spark_skips_rows(spark):
    metrics = ObservedMetrics(spark.range(5), rows_seen=count("*"))
    metrics.rows.filter("false").write.format("noop").mode("append").save()
    assert metrics.totals() == {"rows_seen": 5}


@pytest.mark.parametrize(
    "damage",
    [
        lambda items: items.filter("facility_id <> 3"),
        lambda items: items.union(items.limit(1)),
    ],
    ids=["lost", "doubled"],
)
def test_missing_or_duplicate_item_fails_load(
    spark, store, lookups, monkeypatch, damage
):
    corrupt_step_output(monkeypatch, "pivot_items", damage)
    with pytest.raises(LoadMismatch, match="of 6 current cells"):
        load_reports(store, values(spark, CELLS), lookups, ["D-CDRR"])
    assert Snapshot(store).version == 0


def test_duplicate_key_fails_load_even_when_cell_counts_match(
    spark, store, lookups, monkeypatch
):
    corrupt_step_output(
        monkeypatch,
        "pivot_items",
        lambda items: items.withColumn("facility_id", lit(1)),
    )
    corrupt_step_output(
        monkeypatch,
        "report_headers",
        lambda headers: headers.union(headers).union(headers),
    )
    with pytest.raises(DuplicateKeyError) as exc_info:
        load_reports(store, values(spark, CELLS), lookups, ["D-CDRR"])
    assert exc_info.value.faults == [
        "a header occurs twice in 2 cases, such as D-CDRR:1:2020-02-01",
        "a key of stock_items occurs twice in 1 cases, such as D-CDRR:1:2020-02-01:7",
    ]
    assert Snapshot(store).version == 0


def test_unique_key_check_adds_no_scan_and_shuffles_only_headers(spark, lookups):
    def count_exchanges_and_scans(df) -> list[int]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [plan.count("Exchange"), plan.count("FileScan")]

    built_reports = reports.build_reports(values(spark, CELLS), lookups)
    key_check = UniqueKeyCheck()
    assert count_exchanges_and_scans(key_check.headers(built_reports.headers)) == [1, 1]
    assert count_exchanges_and_scans(
        key_check.items(built_reports.stock_items, STOCK)
    ) == count_exchanges_and_scans(built_reports.stock_items)


def test_reconciliation_assigns_each_record_its_first_matching_outcome(
    spark, store, lookups
):
    extra_cells = [
        ("F-CDRR", "u2", "drug", "no such combo", None),
        ("F-CDRR", "u2", "drug", "no such combo", "1"),
        ("D-CDRR", "u2", "drug_sum", "losses", "3"),
    ]
    reconcile_load(store, values(spark, CELLS + extra_cells), lookups)
    assert collect_sorted(store.read(LOAD_RECONCILIATION).drop("period")) == [
        ("D-CDRR", 8, 0, 0, 1, 1, 1, 3, 2, 164, 2, 2, 164),
        ("D-MAPS", 4, 0, 0, 0, 0, 1, 3, 0, 50, 1, 1, 50),
        ("F-CDRR", 11, 2, 1, 1, 0, 3, 0, 4, 57, 3, 2, 57),
        ("F-MAPS", 2, 0, 0, 0, 0, 0, 0, 2, 32, 2, 2, 32),
    ]


def test_failed_reconciliation_commits_nothing_and_reports_all_errors(
    spark, store, monkeypatch
):
    category_map, facility, _ = build_lookup_tables(spark)
    ambiguous_element_map = create_df(
        spark, schemas.ELEMENT_MAP, [*ELEMENTS, ("drug", "cdrr", 8)]
    )
    lookups = Lookups.prepare(category_map, facility, ambiguous_element_map)
    corrupt_columns = {"count": col("count") + 1, "drug_id": lit(7)}
    corrupt_step_output(
        monkeypatch, "pivot_items", lambda items: items.withColumns(corrupt_columns)
    )
    corrupt_step_output(
        monkeypatch, "report_headers", lambda headers: headers.union(headers)
    )
    with pytest.raises(LoadMismatch, match='"dataset":"F-CDRR"') as exc_info:
        reconcile_load(store, values(spark, CELLS[:7]), lookups, ["F-CDRR"])
    assert [fault.partition(" cases")[0] for fault in exc_info.value.faults] == [
        "a header occurs twice in 2",
        "a key of stock_items occurs twice in 2",
        "the fates do not add up in 1",
        "the sums disagree in 1",
    ]
    assert Snapshot(store).version == 0
