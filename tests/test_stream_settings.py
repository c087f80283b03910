"""Tests that report streams pick up measures added at runtime and validate their output."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.plans.provenance import adopt_programme, read_items
from tallyhouse.programme import STOCK
from tallyhouse.sources.store import Snapshot
from tallyhouse.streaming import reports
from tests.building import collect_sorted
from tests.small_network import CELLS, build_lookup_tables, build_value_rows
from tests.test_accounts import corrupt_step_output
from tests.test_programme import PROGRAMME
from tests.test_streaming import LandingDirectory


@pytest.fixture
def feed(spark, store, tmp_path):
    """Land rows and run a streaming job to completion, using lookups from the current snapshot."""
    category_map, facility, element_map = build_lookup_tables(spark)
    store.replace_tables({schemas.FACILITY: facility})
    landing = LandingDirectory(spark, tmp_path)
    lookups = reports.make_snapshot_lookups(category_map, element_map)

    def run_stream(job, rows: list[tuple]) -> None:
        if rows:
            landing.add(rows)
        job(landing.stream, store, lookups).awaitTermination()

    return run_stream


def test_stock_reports_include_new_measures_before_and_after_merging_revisions(
    store, feed
):
    feed(
        reports.keep_stock_reports,
        build_value_rows([("F-CDRR", "u1", "drug", "losses", "1")]),
    )
    store.apply(adopt_programme, PROGRAMME)
    cells = [
        ("F-CDRR", "u2", "drug", "back", "5"),
        ("F-CDRR", "u2", "drug", "when", "2020-02-29"),
        ("F-TB", "u2", "drug", "losses", "6"),
    ]
    feed(reports.keep_stock_reports, build_value_rows(cells, first_seq=2))

    columns = "report_id", "losses", "returned", "order", "counted_on"
    expected = [
        ("F-CDRR:1:202002", 1, None, None, None),
        ("F-CDRR:2:202002", None, 5, None, date(2020, 2, 29)),
        ("F-TB:2:202002", None, None, 6, None),
    ]
    assert (
        collect_sorted(
            reports.with_revisions(store, schemas.STORED_STOCK_ITEMS), *columns
        )
        == expected
    )
    store.apply(reports.file_revisions)
    assert collect_sorted(read_items(Snapshot(store), STOCK), *columns) == expected


def test_patient_totals_backfill_values_received_before_measure_was_added(
    store, feed, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store.COMPACT_AFTER", 1)
    february_cells = [
        ("D-MAPS", "u2", "regimen", "total", "30"),
        ("D-MAPS", "u2", "regimen", "kids", "2"),
        ("D-MAPS", "u3", "regimen", "kids", "4"),
    ]
    feed(reports.keep_central_patients, build_value_rows(february_cells))
    store.apply(adopt_programme, PROGRAMME)
    for seq in (8, 9):
        march_rows = build_value_rows(
            [("D-MAPS", "u3", "regimen", "kids", str(seq))], "202003", seq
        )
        feed(reports.keep_central_patients, march_rows)
    totals_df = reports.central_patient_totals(store)
    assert collect_sorted(totals_df, "period_begin", "total", "children", "sites") == [
        (date(2020, 2, 1), 30, 6, 1),
        (date(2020, 3, 1), None, 9, None),
    ]


def test_batch_that_drops_an_item_rolls_back_and_can_be_retried(
    store, feed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cells"
    ):
        corrupt_step_output(
            patch, "pivot_items", lambda items_df: items_df.filter("facility_id <> 1")
        )
        feed(reports.keep_stock_reports, build_value_rows(CELLS))
    assert Snapshot(store).version == 1

    feed(reports.keep_stock_reports, [])
    items_df = reports.with_revisions(store, schemas.STORED_STOCK_ITEMS)
    assert collect_sorted(items_df, "facility_id", "count") == [(1, 5), (2, 40)]
