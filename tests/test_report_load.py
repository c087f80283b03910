from datetime import date, datetime

import pytest
from pyspark import TaskContext

from tallyhouse import schemas
from tallyhouse.datasets import CATEGORIES
from tallyhouse.plans import report_load
from tallyhouse.plans.importing import import_tables
from tallyhouse.sources.store import Snapshot, Store
from tests.building import FlakyStore, Outage, create_df, responses, collect_sorted
from tests.small_network import (
    AS_OF,
    CELLS,
    FEBRUARY,
    RUN_TS,
    contents,
    read_stored_items,
    build_value_responses,
    build_value_rows,
    values,
)

ITEMS = {
    "F-CDRR:1:202002": {"count": 5},
    "F-CDRR:2:202002": {
        "count": 40,
        "dispensed_packs": 12,
        "expiry_date": date(2020, 5, 31),
    },
    "D-CDRR:1:202002": {"aggr_consumed": 20, "aggr_on_hand": 40, "count": 100},
    "D-CDRR:3:202002": {"received": 4},
    "F-MAPS:2:202002": {"total": 30},
    "F-MAPS:4:202002": {"total": 2},
    "D-MAPS:1:202002": {"total": 50},
}


@pytest.fixture
def loaded(spark, store, lookups):
    report_load.load_reports(store, values(spark, CELLS), lookups, run_ts=RUN_TS)
    return store


def test_load_writes_headers_logs_items_and_rejects(loaded):
    report_ids = sorted([*ITEMS, "F-CDRR:3:202002"])
    headers_df = loaded.read(schemas.STORED_REPORTS)
    logs_df = loaded.read(schemas.STORED_LOGS)
    assert read_stored_items(loaded) == ITEMS
    assert collect_sorted(
        headers_df, "report_id", "status", "updated", "period_end", "non_arv"
    ) == [
        (
            report_id,
            "pending",
            RUN_TS,
            date(2020, 2, 29),
            0 if "CDRR" in report_id else None,
        )
        for report_id in report_ids
    ]
    assert collect_sorted(
        logs_df, "report_id", "description", "created", "user_id"
    ) == [(report_id, "pending", RUN_TS, 1) for report_id in report_ids]
    assert collect_sorted(
        loaded.read(schemas.REJECTED_CELLS), "seq", "value", "reason"
    ) == [
        (7, "99", "unknown_facility"),
        (8, "n/a", "bad_value"),
        (9, "3", "unknown_element"),
        (14, "6", "no_parent"),
        (22, "2", "no_parent"),
    ]


def test_load_is_idempotent_regardless_of_row_order(spark, loaded, lookups):
    before = contents(loaded)
    reordered_df = create_df(
        spark, schemas.DATA_VALUES, build_value_rows(CELLS)[::-1]
    ).repartition(3)
    report_load.load_reports(loaded, reordered_df, lookups, run_ts=RUN_TS)
    assert contents(loaded) == before

    version = Snapshot(loaded).version
    report_load.load_reports(loaded, values(spark, []), lookups)
    assert Snapshot(loaded).version == version


def test_load_succeeds_after_task_retries(spark, store, lookups):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    values_df = values(spark, CELLS)
    flaky_df = values_df.mapInArrow(fail_on_first_attempt, values_df.schema)
    report_load.load_reports(store, flaky_df, lookups)
    assert read_stored_items(store) == ITEMS


def test_reload_replaces_entire_report_and_clears_its_rejects(spark, loaded, lookups):
    reload_ts = datetime(2020, 4, 1)
    correction_df = values(spark, [("F-CDRR", "u2", "drug", "received", "9")])
    report_load.load_reports(loaded, correction_df, lookups, run_ts=reload_ts)

    assert read_stored_items(loaded) == {**ITEMS, "F-CDRR:2:202002": {"received": 9}}
    timestamps = dict(
        collect_sorted(loaded.read(schemas.STORED_REPORTS), "report_id", "updated")
    )
    assert timestamps.pop("F-CDRR:2:202002") == reload_ts
    assert set(timestamps.values()) == {RUN_TS}
    assert collect_sorted(loaded.read(schemas.REJECTED_CELLS), "seq") == [
        (7,),
        (9,),
        (14,),
        (22,),
    ]


def test_rejects_preserve_raw_values_when_period_is_null(spark, lookups):
    raw_values = ["7", "007", "-0", " 7", "7.50", "", "2020-02-29"]
    cells = [
        ("F-CDRR", "u1", value, category, value)
        for value in raw_values
        for category in CATEGORIES[-4:]
    ]
    values_df = create_df(
        spark, schemas.DATA_VALUES, build_value_rows(cells, period=None)
    )
    rejects_df = report_load.build_reports(values_df, lookups, ["F-CDRR"]).rejects
    assert collect_sorted(rejects_df, "seq", "value") == collect_sorted(
        values_df, "seq", "value"
    )


def test_keeps_latest_valid_value_when_elements_map_to_same_product(
    spark, store, lookups
):
    cells = [
        ("F-CDRR", "u2", "drug", "count", "1"),
        ("F-CDRR", "u2", "drug", "losses", "2"),
        ("F-CDRR", "u2", "same_drug", "count", "3"),
        ("F-CDRR", "u2", "same_drug", "losses", "?"),
        ("F-CDRR", "u2", "drug", "total", "5"),
        ("D-MAPS", "u1", "regimen", "total", "10"),
        ("D-MAPS", "u2", "same_regimen", "total", "200"),
        ("D-MAPS", "u3", "regimen", "total", "30"),
    ]
    report_load.load_reports(store, values(spark, cells), lookups)
    assert read_stored_items(store) == {
        "F-CDRR:2:202002": {"count": 3, "losses": 2},
        "D-MAPS:1:202002": {"total": 40},
    }
    assert collect_sorted(store.read(schemas.REJECTED_CELLS), "seq", "reason") == [
        (1, "duplicate_target"),
        (4, "bad_value"),
        (5, "bad_category"),
        (7, "duplicate_target"),
    ]


def test_monthly_load_replaces_imported_reports_and_quarantines_once(
    spark, store, lookups
):
    def build_header(report_id, dataset, facility_id, month=FEBRUARY):
        keys = {"dataset": dataset, "facility_id": facility_id, "period_begin": month}
        return {"report_id": report_id, "status": "approved", **keys}

    headers = [
        build_header(1, "F-CDRR", 3),
        build_header(2, "F-CDRR", 3),
        build_header(3, "F-CDRR", 4),
        build_header(4, "D-CDRR", 3),
        build_header(5, "F-CDRR", 3, date(2020, 1, 1)),
    ]
    items = [{"report_id": i, "drug_id": 7, "count": i} for i in range(1, 7)]
    existing = {schemas.REPORTS: headers, schemas.STOCK_ITEMS: items}
    import_tables(
        store,
        {table.name: create_df(spark, table, rows) for table, rows in existing.items()},
    )
    # The truncated response body is synthetic.
    malformed = [
        ("datavalues", dataset, '{"dataV') for dataset in ("F-CDRR", None, "F-MAPS")
    ]
    responses_df = responses(spark, *malformed, *build_value_responses(CELLS))
    for _ in range(2):
        report_load.run_monthly_load(
            store, responses_df, lookups, "F-CDRR", as_of=AS_OF
        )

    # Facility 3 submitted no valid values, but its reports 1 and 2 are still replaced.
    assert read_stored_items(store) == {
        **{
            report_id: item
            for report_id, item in ITEMS.items()
            if report_id.startswith("F-CDRR")
        },
        **{str(i): {"count": i} for i in (3, 4, 5, 6)},
    }
    assert collect_sorted(store.read(schemas.UNREADABLE_RESPONSES), "payload_seq") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("arguments", [{"dataset": "X-CDRR"}, {"window": "LAST_WEEK"}])
def test_rejects_unknown_datasets_and_windows(spark, store, lookups, arguments):
    with pytest.raises(ValueError, match="unknown"):
        report_load.run_monthly_load(store, responses(spark), lookups, **arguments)
    assert Snapshot(store).version == 0


def test_resumed_backfill_matches_uninterrupted_backfill(
    spark, store, lookups, tmp_path
):
    start_seqs = {"202002": 1, "201912": 101, "201911": 201, "201908": 301}
    rows = [
        row
        for period, seq in start_seqs.items()
        for row in build_value_rows(CELLS, period, seq)
    ]
    job_kwargs = {
        "values": create_df(spark, schemas.DATA_VALUES, rows),
        "lookups": lookups,
        "window": "LAST_6_MONTHS",
        "as_of": AS_OF,
        "run_ts": RUN_TS,
    }
    for table, months_loaded in [
        (schemas.STORED_REPORTS, 1),
        (schemas.STORED_STOCK_ITEMS, 2),
    ]:
        with pytest.raises(Outage):
            report_load.resume_backfill(
                FlakyStore(store, table, good_writes=1), **job_kwargs
            )
        assert len(read_stored_items(store)) == months_loaded * len(ITEMS)

    remaining_months = [date(2019, month, 1) for month in (11, 10, 9)]
    assert report_load.resume_backfill(store, **job_kwargs) == remaining_months
    assert report_load.resume_backfill(store, **job_kwargs) == []

    reference_store = Store(spark, str(tmp_path / "unbroken"))
    report_load.backfill_reports(reference_store, **job_kwargs)
    assert contents(store) == contents(reference_store)
