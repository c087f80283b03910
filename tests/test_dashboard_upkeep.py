"""Tests that incrementally updated dashboards match a full rebuild."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, when

from tallyhouse import schemas
from tallyhouse.operators.dashboards import dashboard_rows
from tallyhouse.operators.running_totals import (
    apply_deltas,
    net_deltas,
    to_signed_deltas,
    totals_from_deltas,
)
from tallyhouse.plans import dashboard_upkeep, reassign, report_load
from tallyhouse.plans.dashboard_refresh import refresh_dashboards
from tallyhouse.plans.dashboard_upkeep import (
    PENDING_DELTAS,
    enable_incremental_updates,
    update_dashboards,
)
from tallyhouse.plans.importing import import_tables
from tallyhouse.sources.store import Snapshot, Store
from tests.building import FlakyStore, Outage, create_df, collect_sorted
from tests.small_network import (
    AS_OF,
    CELLS,
    FACILITIES,
    FEBRUARY,
    build_value_rows,
    values,
)

JANUARY = date(2020, 1, 1)
LONG_AGO = date(2018, 5, 1)
TOTAL_COLUMNS = ("dashboard", "period_month", "facility_id", "target_id", "total")


@pytest.fixture
def stocked(spark, store):
    """Seed the store with facility 2's reports: two in February, one in January, one in 2018."""
    report_periods = {1: FEBRUARY, 2: FEBRUARY, 3: JANUARY, 4: LONG_AGO}
    header = {"dataset": "F-CDRR", "facility_id": 2}
    item = {"drug_id": 7, "dispensed_packs": 5, "count": 1}
    rows_by_table = {
        schemas.FACILITY: FACILITIES,
        schemas.REPORTS: [
            {**header, "report_id": n, "period_begin": period}
            for n, period in report_periods.items()
        ],
        schemas.STOCK_ITEMS: [
            *({**item, "report_id": report_id} for report_id in (1, 1, 2, 3, 4, 99)),
            {**item, "report_id": 1, "drug_id": 8},
        ],
        schemas.PROCUREMENT: [
            {
                "id": n,
                "drug_id": 7,
                "transaction_year": period.year,
                "transaction_month": f"{period:%b}",
            }
            | {"monthly_consumption": 999}
            for n, period in report_periods.items()
        ],
        schemas.PROCUREMENT_ITEMS: [(1, 1, 10, 3)],
    }
    import_tables(
        store,
        {
            table.name: create_df(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    return store


def assert_matches_full_rebuild(store: Store) -> None:
    tables = schemas.STORED_STOCK_ITEMS, schemas.STORED_PATIENT_ITEMS
    rebuilt = dashboard_rows(
        *(store.read(table).dropna(subset="dataset") for table in tables)
    )
    assert collect_sorted(
        store.read(schemas.STORED_DASHBOARDS), *TOTAL_COLUMNS
    ) == collect_sorted(rebuilt, *TOTAL_COLUMNS)


def test_totals_reflect_random_deletes_and_inserts(spark):
    rng = Random(1)

    def generate_rows(count: int) -> list[tuple]:
        amounts = [None, None, Decimal(0), Decimal(1), Decimal(-1), Decimal("2.5")]
        return [(rng.randrange(150), rng.choice(amounts)) for _ in range(count)]

    def build_deltas(rows: list[tuple], sign: int):
        rows = spark.createDataFrame(rows, "key int, figure decimal(18, 4)")
        return to_signed_deltas(rows, ["key"], "figure", sign)

    unchanged = generate_rows(100)
    deleted = generate_rows(200)
    inserted = generate_rows(100)
    changes = net_deltas(
        build_deltas(deleted, -1).union(build_deltas(inserted, 1)), ["key"]
    )
    updated = apply_deltas(
        totals_from_deltas(build_deltas(unchanged + deleted, 1), ["key"]),
        changes,
        ["key"],
    )
    expected = []
    for key in sorted(dict(unchanged + inserted)):
        amounts = [amount for row_key, amount in unchanged + inserted if row_key == key]
        non_null = [amount for amount in amounts if amount is not None]
        expected.append(
            (key, sum(non_null) if non_null else None, len(amounts), len(non_null))
        )
    assert collect_sorted(updated) == expected

    with pytest.raises(SparkRuntimeException, match="more was withdrawn"):
        apply_deltas(updated, changes, ["key"]).collect()


def test_backfill_updates_dashboards_and_procurement_plan_but_not_orders(
    spark, stocked, lookups
):
    enable_incremental_updates(stocked)
    before = Snapshot(stocked)
    # Reloading January leaves drug 7 with a null total on both dashboards.
    january_rows = build_value_rows(
        [("F-CDRR", "u2", "drug", "losses", "1")], "202001", 100
    )
    landed = create_df(
        spark, schemas.DATA_VALUES, build_value_rows(CELLS) + january_rows
    )
    backfill_args = stocked, landed, lookups
    assert report_load.backfill_dashboards(*backfill_args, as_of=AS_OF) == [
        JANUARY,
        FEBRUARY,
    ]

    assert_matches_full_rebuild(stocked)
    consumption = stocked.read(schemas.STORED_DASHBOARDS).filter(
        "dashboard = 'consumption'"
    )
    assert collect_sorted(
        consumption.filter("facility_id = 2"), "period_month", "target_id", "total"
    ) == [
        ("February", 7, 12),
        ("January", 7, None),
        ("May", 7, 5),
    ]
    procurement = stocked.read(schemas.STORED_PROCUREMENT)
    assert collect_sorted(procurement, "id", "monthly_consumption") == [
        (1, 12),
        (2, 12),
        (3, None),
        (4, 999),
    ]
    after = Snapshot(stocked)
    old_partition = schemas.STORED_DASHBOARDS, {("2018", "May")}
    for unchanged in (old_partition, [schemas.PROCUREMENT_ITEMS]):
        assert after.folders_of(*unchanged) == before.folders_of(*unchanged) != []

    assert report_load.backfill_dashboards(*backfill_args, as_of=AS_OF) == []
    assert (
        Snapshot(stocked).folders["dashboard_totals"]
        == after.folders["dashboard_totals"]
    )


def test_update_is_idempotent_and_reads_no_report_tables(
    spark, stocked, lookups, monkeypatch
):
    enable_incremental_updates(stocked)
    for count in ("30", "31"):
        cell = "F-CDRR", "u1", "drug", "count", count
        report_load.load_reports(stocked, values(spark, [cell]), lookups, ["F-CDRR"])
    assert collect_sorted(
        stocked.read(PENDING_DELTAS), "dashboard", "total", "item_count"
    ) == [
        ("consumption", 0, 1),
        ("stock", 1, 0),
        ("stock", 30, 1),
    ]

    tables_read, original_read = set(), Snapshot.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "read",
            lambda *args: tables_read.add(args[1].name) or original_read(*args),
        )
        with pytest.raises(Outage):
            update_dashboards(FlakyStore(stocked, schemas.STORED_PROCUREMENT))
        assert [update_dashboards(stocked), update_dashboards(stocked)] == [
            [FEBRUARY],
            [],
        ]
    assert tables_read.isdisjoint(["reports", "stock_items", "patient_items"])
    assert_matches_full_rebuild(stocked)


def test_dashboards_stay_consistent_after_concurrent_load_reassignment_and_refresh(
    spark, stocked, lookups
):
    with pytest.raises(ValueError, match="do not follow"):
        update_dashboards(stocked)
    reports = report_load.build_reports(values(spark, CELLS), lookups, ["F-CDRR"])

    def load_while_enabling_incremental_updates(transaction) -> None:
        report_load.replace_reports(transaction, reports)
        if not dashboard_upkeep.is_incremental_enabled(Snapshot(stocked)):
            enable_incremental_updates(stocked)

    stocked.apply(load_while_enabling_incremental_updates)
    remapped_org_unit = when(col("id") == 1, "u9").otherwise(col("org_unit"))
    facility = stocked.read(schemas.FACILITY).withColumn("org_unit", remapped_org_unit)
    stocked.replace_tables({schemas.FACILITY: facility})
    stocked.apply(reassign.reassign_reports)
    refresh_dashboards(stocked, JANUARY)
    assert_matches_full_rebuild(stocked)
    totals = collect_sorted(stocked.read(schemas.STORED_DASHBOARDS), *TOTAL_COLUMNS)
    assert ("stock", "February", 1, 7, 99) in totals
