"""Boundary tests for queries, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import schemas
from tallyhouse.functions.periods import shift_month
from tallyhouse.queries.catalog import all_queries
from tests.building import (
    build_response_rows,
    collect_sorted,
    build_site_list,
    write_tables,
)
from tests.small_network import COMBOS, ELEMENTS, FACILITIES

JAN, FEB, MAR, APR, MAY, JUN, JUL, AUG = (date(2024, month, 1) for month in range(1, 9))
TOLERANCE = Decimal("0.0001")
NOON = datetime(2024, 3, 9, 12)
TICK = timedelta(microseconds=1)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query by name against the given tables and the `small_network` lookup tables."""

    def run_query(query_name: str, tables: dict, *columns: str) -> list[tuple]:
        lookups = {
            schemas.FACILITY: FACILITIES,
            schemas.ELEMENT_MAP: ELEMENTS,
            schemas.CATEGORY_MAP: COMBOS,
        }
        return collect_sorted(
            all_queries()[query_name](spark, write_tables(tmp_path, lookups | tables)),
            *columns,
        )

    return run_query


def build_report_line(
    facility_id=1, period_begin=MAY, drug_id=7, dataset="F-CDRR", **measures
) -> dict:
    keys = {
        "facility_id": facility_id,
        "period_begin": period_begin,
        "dataset": dataset,
    }
    return {**keys, "drug_id": drug_id, "regimen_id": drug_id, **measures}


def build_report_tables(*lines: dict) -> dict:
    """Build the report and item tables, with one report per line."""
    rows = [{**line, "report_id": report_id} for report_id, line in enumerate(lines)]
    return {
        schemas.REPORTS: rows,
        schemas.STOCK_ITEMS: [row for row in rows if "CDRR" in row["dataset"]],
        schemas.PATIENT_ITEMS: [row for row in rows if "MAPS" in row["dataset"]],
    }


def build_raw_values(*row_overrides: dict) -> dict:
    """Build sequentially numbered data values by applying each override to a default row."""
    defaults = {
        "dataset": "F-CDRR",
        "org_unit": "u1",
        "period": "202405",
        "element": "drug",
    }
    defaults |= {"combo": "count", "value": "1"}
    return {
        schemas.DATA_VALUES: [
            defaults | {"seq": seq} | override
            for seq, override in enumerate(row_overrides)
        ]
    }


def test_session_allows_gap_of_exactly_30_minutes(ask):
    session_gap = timedelta(minutes=30)
    timestamps = [
        NOON + 2 * session_gap,
        NOON,
        NOON + 3 * session_gap + TICK,
        NOON + session_gap,
        None,
    ]
    assert ask(
        "stream_entry_sessions",
        build_raw_values(*({"entered_at": ts} for ts in timestamps)),
    ) == [
        ("u1", NOON, timestamps[0], 3),
        ("u1", timestamps[2], timestamps[2], 1),
    ]


def test_reports_pair_within_72_hours_inclusive_in_either_order(ask):
    max_gap = timedelta(hours=72)
    stock_entries = [{"org_unit": org_unit, "entered_at": NOON} for org_unit in "abcd"]
    gaps = {"a": max_gap, "b": -max_gap, "c": max_gap + TICK, "e": max_gap}
    patient_entries = [
        {"org_unit": org_unit, "dataset": "F-MAPS", "entered_at": NOON + gap}
        for org_unit, gap in gaps.items()
    ]
    states = ask(
        "stream_report_pairing",
        build_raw_values(*stock_entries, *patient_entries),
        "org_unit",
        "state",
    )
    assert [state for _, state in states] == [
        "paired",
        "paired",
        "apart",
        "stock_only",
        "patients_only",
    ]


def test_weekly_sliding_window_includes_start_and_excludes_end(ask):
    midnight = datetime(2024, 3, 10)
    entries = build_raw_values(
        {"entered_at": midnight - TICK}, {"entered_at": midnight, "value": None}, {}
    )
    actual = ask("stream_entry_counts", entries, "window_start", "cells", "blank_cells")
    assert [(window_start.day, *counts) for window_start, *counts in actual] == [
        (3, 1, 0),
        *((day, 2, 1) for day in range(4, 10)),
        (10, 1, 1),
    ]


def test_abc_classes_end_at_exactly_80_and_95_percent(ask):
    at_threshold = [
        build_report_line(facility_id, dispensed_packs=packs)
        for facility_id, packs in enumerate([40, 40, 15, 5, 0])
    ]
    below_threshold = [
        build_report_line(facility_id, drug_id=8, dispensed_packs=packs)
        for facility_id, packs in enumerate([80 - TOLERANCE, 15, 5 + TOLERANCE])
    ]
    actual = ask(
        "facility_abc_classes",
        build_report_tables(*at_threshold, *below_threshold),
        "drug_id",
        "facility_id",
        "rank",
        "abc_class",
    )
    assert [row[2:] for row in actual] == [
        *enumerate("AABC", start=1),
        *enumerate("AAB", start=1),
    ]


@pytest.mark.parametrize(("baskets", "expected"), [(50, [([7, 8], 1, 0.02)]), (51, [])])
def test_drug_bundles_require_minimum_support_of_two_percent(ask, baskets, expected):
    lines = [
        build_report_line(facility_id, dispensed_packs=1)
        for facility_id in range(baskets)
    ]
    lines += [
        build_report_line(0, drug_id=8, dispensed_packs=1),
        build_report_line(0, drug_id=9, dispensed_packs=0),
    ]
    assert (
        ask(
            "drug_bundles",
            build_report_tables(*lines, build_report_line(99, dispensed_packs=0)),
        )
        == expected
    )


def test_top_five_drugs_break_ties_by_id_and_compute_share_over_all_drugs(ask):
    lines = [
        build_report_line(2, APR, drug_id, dispensed_packs=10)
        for drug_id in range(1, 7)
    ]
    lines += [
        build_report_line(3, JUN, 6, dispensed_packs=40),
        build_report_line(4, dispensed_packs=9),
        build_report_line(2, JUL, dispensed_packs=0),
    ]
    actual = ask(
        "top_drugs_per_parent",
        build_report_tables(*lines),
        "quarter_begin",
        "rank",
        "drug_id",
        "share",
    )
    assert actual == [
        (APR, 1, 6, 0.5),
        *((APR, rank, rank - 1, 0.1) for rank in range(2, 6)),
    ]


def test_reconciliation_distinguishes_null_from_zero(ask):
    tables = build_report_tables(
        build_report_line(1, dataset="D-CDRR", aggr_consumed=10, aggr_on_hand=0),
        build_report_line(1, dispensed_packs=3),
        build_report_line(2, dispensed_packs=7),
        build_report_line(4, dispensed_packs=50),
        build_report_line(2, APR, dispensed_packs=60),
        build_report_line(1, dataset="D-MAPS"),
        build_report_line(3, dataset="F-MAPS", total=4),
    )
    assert ask(
        "central_reconciliation",
        tables,
        "measure",
        "central_total",
        "sites_total",
        "difference",
    ) == [
        ("consumed", 10, 10, 0),
        ("on_hand", 0, None, 0),
        ("patients", None, 4, -4),
    ]


def test_reload_diff_covers_only_reloaded_reports_and_detects_null_to_zero(ask):
    stored_tables = build_report_tables(
        build_report_line(1),
        build_report_line(1, drug_id=8, count=2),
        build_report_line(2, count=1),
        build_report_line(2, count=1),
        build_report_line(4, count=5),
    )
    raw_values = build_raw_values(
        {"value": "0"}, {"org_unit": "u2", "value": "2"}, {"org_unit": "u3"}
    )
    assert ask(
        "reload_diff",
        stored_tables | raw_values,
        "facility_id",
        "drug_id",
        "change",
        "old_count",
        "new_count",
    ) == [
        (1, 7, "changed", None, 0),
        (1, 8, "removed", 2, None),
        (3, 7, "added", None, 1),
    ]


def test_cell_history_skips_consecutive_duplicates_but_versions_reverted_values(ask):
    raw_values = build_raw_values(
        *({"value": value} for value in ["1", "1", None, "1.0", "1"]),
        {"org_unit": "u2"},
    )
    assert ask(
        "cell_history",
        raw_values,
        "seq",
        "version",
        "value",
        "previous_value",
        "superseded_seq",
    ) == [
        (0, 1, "1", None, 3),
        (3, 2, "1.0", "1", 4),
        (4, 3, "1", "1.0", None),
    ]


def test_sync_changes_list_names_only_for_inserts_and_detect_null_to_empty_string(ask):
    tables = {
        schemas.API_PAYLOADS: build_response_rows(
            ("central", None, build_site_list(2, 9))
        )
    }
    actual = ask("facility_sync_changes", tables)
    assert actual[:4] == [
        ("2", "category", "update", None, "central"),
        ("2", "latitude", "update", None, ""),
        ("2", "longitude", "update", None, ""),
        ("2", "parent_mfl", "update", "1", "2"),
    ]
    assert ("9", "name", "insert", None, "site 9") in actual and len(actual) == 4 + 6


def test_scope_selects_three_months_for_facilities_and_listed_group_members(ask):
    groups = {"organisationUnitGroups": [{"id": "g"}, {"id": "h"}]}
    site_lists = [
        ("satellite", "g", build_site_list(2, 2)),
        ("satellite", "h", build_site_list(2)),
        ("satellite", "x", build_site_list(1)),
    ]
    tables = build_raw_values(
        *({"period": period} for period in ("202403", "202404", "202406", "202407")),
        {"org_unit": "u2"},
        {"dataset": "D-MAPS", "org_unit": "u2", "value": None},
        {"dataset": "D-MAPS"},
    )
    tables[schemas.ORG_UNITS] = [("u1", "", 5), ("u2", "", 4)]
    tables[schemas.API_PAYLOADS] = build_response_rows(
        ("central_grp", None, groups), *site_lists
    )
    assert ask("select_scope", tables, "seq") == [(1,), (2,), (5,)]


def test_duplicate_key_check_is_case_insensitive_only_for_combos(ask):
    tables = build_raw_values(
        {}, {"combo": "COUNT"}, {"org_unit": "U1"}
    ) | build_report_tables(
        build_report_line(), build_report_line(), build_report_line(2)
    )
    tables[schemas.FACILITY] = [{"id": 1, "mflcode": "1"}, {"id": 2, "mflcode": "2"}]
    assert ask("duplicate_keys", tables) == [
        ("data_values", ["F-CDRR", "u1", "202405", "drug", "count"], 2),
        ("reports", ["F-CDRR", "1", "2024-05-01"], 2),
    ]


def test_row_is_counted_for_each_unmapped_code(ask):
    tables = build_raw_values(
        {"org_unit": "U1", "combo": "Odd"},
        {"combo": "ODD", "period": "", "value": None},
        {},
    )
    tables[schemas.ELEMENT_MAP] = [("drug", "cdrr", None)]
    assert ask("unmapped_codes", tables) == [
        ("combo", "odd", 2, 2, 0, 1),
        ("element", "drug", 3, 2, 0, 2),
        ("org_unit", "U1", 1, 1, 0, 0),
    ]


def test_audit_reports_each_type_of_referential_integrity_violation(ask):
    tables = build_report_tables(
        build_report_line(1),
        build_report_line(9),
        build_report_line(9, dataset="F-MAPS"),
    )
    tables[schemas.STOCK_ITEMS] = [(0, 7), (50, 7), (50, 7)]
    tables[schemas.PATIENT_ITEMS] = [(1, 7), (51, 7)]
    tables |= {
        schemas.PROCUREMENT: [(1,)],
        schemas.PROCUREMENT_ITEMS: [(1, 1), (2, None), (3, 8)],
    }
    assert ask("store_integrity_audit", tables) == [
        ("empty_report", 2, 1),
        ("missing_parent", 4, 1),
        ("orphan_order", 2, 1),
        ("orphan_order", 3, 1),
        ("orphan_patient_items", 51, 1),
        ("orphan_stock_items", 50, 2),
        ("unknown_facility", 9, 2),
    ]


def test_completeness_counts_distinct_sites_and_includes_months_without_reports(ask):
    actual = ask(
        "reporting_completeness",
        build_report_tables(
            build_report_line(2),
            build_report_line(2),
            build_report_line(4),
            build_report_line(9),
            build_report_line(1, JUL),
        ),
    )
    assert len(actual) == 2 * 12 and actual[0] == (
        1,
        "F-CDRR",
        date(2023, 7, 1),
        3,
        0,
        0,
    )
    assert [row for row in actual if row[4]] == [(1, "F-CDRR", MAY, 3, 1, 1 / 3)]


def test_timeliness_treats_tenth_day_as_on_time_and_uses_discrete_percentiles(ask):
    timestamps = [
        datetime(2024, 5, 30),
        datetime(2024, 6, 11) - TICK,
        datetime(2024, 6, 11),
        datetime(2024, 6, 30),
    ]
    entries = [
        {"org_unit": org_unit, "entered_at": ts}
        for org_unit, ts in zip("abcd", timestamps)
    ]
    resubmission = {"org_unit": "a", "entered_at": datetime(2024, 9, 1)}
    assert ask("reporting_timeliness", build_raw_values(*entries, resubmission)) == [
        ("F-CDRR", MAY, 4, 2, 10, 30, 30)
    ]


def test_reporting_gaps_start_after_first_report_and_end_at_last_closed_month(ask):
    months = [date(2023, 11, 1), FEB, FEB, MAR, JUN]
    assert ask(
        "reporting_gaps",
        build_report_tables(
            *(build_report_line(1, month) for month in months),
            build_report_line(2, MAY),
        ),
    ) == [
        (1, "F-CDRR", date(2023, 12, 1), JAN, 2, False),
        (1, "F-CDRR", APR, MAY, 2, True),
    ]


def test_months_of_stock_skips_missing_months_but_includes_zeros(ask):
    packs_by_month = {JAN: 90, FEB: 0, APR: 10, JUL: 0}
    lines = [
        build_report_line(1, month, count=20, dispensed_packs=packs)
        for month, packs in packs_by_month.items()
    ]
    actual = ask(
        "months_of_stock", build_report_tables(*lines, build_report_line(2, count=20))
    )
    assert [row[4:] for row in actual] == [
        (1, 90, 2 / 9),
        (2, 45, 4 / 9),
        (2, 5, 4),
        (1, 0, None),
        (0, None, None),
    ]


def test_stockout_rates_count_zero_stock_or_days_out_of_stock_and_ignore_nulls(ask):
    stock_measures = [(0, None), (TOLERANCE, 0), (None, 3), (5, -2), (None, None)]
    lines = [
        build_report_line(facility_id, count=count, out_of_stock=days)
        for facility_id, (count, days) in enumerate(stock_measures)
    ]
    assert ask("stockout_rates", build_report_tables(*lines)) == [
        (7, MAY, 4, 2, 0.5, 3)
    ]


def test_expiry_risk_uses_only_latest_month_per_series(ask):
    tables = build_report_tables(
        build_report_line(1, APR, expiry_quant=99, expiry_date=JUL),
        build_report_line(1, MAY),
        build_report_line(2, JAN, expiry_quant=2, expiry_date=date(2024, 7, 31)),
        build_report_line(2, JAN, expiry_quant=2, expiry_date=JUL),
        build_report_line(3, expiry_quant=5, expiry_date=AUG),
        build_report_line(4, expiry_quant=0, expiry_date=AUG),
    )
    assert ask("expiry_risk", tables) == [(7, JUL, 4, 1, 4), (7, AUG, 5, 1, 9)]


def test_projected_shortfall_is_not_carried_forward(ask):
    tables = build_report_tables(build_report_line(dispensed_packs=10))
    tables[schemas.PROCUREMENT] = [
        (1, 7, 2024, "MAY", 0, 0, 10),
        (2, 7, 2024, "aug"),
        (3, 7, 2024, "June"),
    ]
    tables[schemas.PROCUREMENT_ITEMS] = [(1, 2, 25, 3), (2, 3, 500, 1)]
    actual = ask(
        "national_stock_projection", tables, "period_begin", "stock", "shortfall"
    )
    assert [row[1:] for row in actual] == [
        (0, 0),
        (0, 10),
        (15, 0),
        (5, 0),
        (0, 5),
        *[(0, 10)] * 7,
    ]


def test_stock_balance_check_is_exact_and_skips_rows_missing_required_measures(ask):
    measures = {
        "balance": 100,
        "received": 20,
        "adjustments": 4,
        "dispensed_packs": 50,
        "losses": 1,
        "adjustments_neg": -2,
    }
    tables = build_report_tables(
        build_report_line(count=75, **measures),
        build_report_line(count=75 + TOLERANCE, **measures),
        build_report_line(count=5, balance=9),
    )
    assert ask(
        "stock_balance_check", tables, "report_id", "expected", "difference"
    ) == [(1, 75, TOLERANCE)]


def test_opening_balance_is_compared_only_with_previous_calendar_month(ask):
    balances_by_month = {
        JAN: (None, 5),
        FEB: (0, 7),
        APR: (1, None),
        MAY: (2, 3),
        JUN: (3, 3),
    }
    lines = [
        build_report_line(1, month, balance=balance, count=count)
        for month, (balance, count) in balances_by_month.items()
    ]
    assert ask("opening_balance_breaks", build_report_tables(*lines)) == [
        (1, 7, FEB, 5, 0, -5)
    ]


def test_issues_versus_receipts_preserves_nulls_on_either_side(ask):
    tables = build_report_tables(
        build_report_line(1, APR, received=4),
        build_report_line(1, MAY, received=3),
        build_report_line(1, JUN),
        build_report_line(dataset="D-CDRR", received=9),
    )
    tables[schemas.PROCUREMENT] = [
        (1, 7, 2024, "mar", 10),
        (2, 7, 2024, "APR", 0),
        (3, 7, 2024, "May ", 8),
    ]
    assert ask("issues_versus_receipts", tables) == [
        (7, MAR, 10, None, 10, 10),
        (7, APR, 0, 4, -4, 6),
        (7, MAY, None, 3, -3, 3),
        (7, JUN, None, None, 0, 3),
    ]


def test_area_rollup_handles_skipped_hierarchy_levels_and_cycles(ask):
    tables = build_report_tables(
        *(
            build_report_line(facility_id, dispensed_packs=packs)
            for facility_id, packs in [(1, 1), (2, 20), (3, 300), (4, 9), (9, 9)]
        )
    )
    org_units = [
        ("u1", 5, "ward"),
        ("ward", 4, "county"),
        ("u2", 3, "county"),
        ("county", 2, "nation"),
    ]
    org_units += [("nation", 1, "county"), ("u3", 5, "nation"), ("u4", 5, "lost")]
    tables[schemas.ORG_UNITS] = [
        (org_unit, org_unit, level, parent) for org_unit, level, parent in org_units
    ]
    assert ask(
        "consumption_by_area", tables, "area", "dispensed_packs", "facilities"
    ) == [
        ("county", 321, 3),
        ("nation", 321, 3),
        ("u2", 20, 1),
    ]


def test_regimen_previous_share_uses_previous_calendar_month(ask):
    totals = [
        (JAN, 1, 1),
        (JAN, 2, 3),
        (FEB, 1, 0),
        (FEB, 2, None),
        (MAR, 1, 5),
        (MAR, 2, 5),
    ]
    tables = build_report_tables(
        *(
            build_report_line(1, month, regimen_id, "F-MAPS", total=total)
            for month, regimen_id, total in totals
        )
    )
    assert ask(
        "regimen_mix", tables, "period_begin", "regimen_id", "share", "previous_share"
    ) == [
        (JAN, 1, 0.25, None),
        (JAN, 2, 0.75, None),
        (FEB, 1, None, 0.25),
        (MAR, 1, 0.5, None),
        (MAR, 2, 0.5, None),
    ]


def test_patient_growth_uses_exact_one_and_twelve_month_lags(ask):
    totals_by_offset = {-13: 0, -12: 10, -1: 20, 0: 25, 2: 30}
    lines = [
        build_report_line(
            1, shift_month(MAY, month_offset), dataset="F-MAPS", total=total
        )
        for month_offset, total in totals_by_offset.items()
    ]
    assert [row[3:] for row in ask("patient_growth", build_report_tables(*lines))] == [
        (None, None, None),
        (10, None, None),
        (None, 20, None),
        (5, 15, 2.5),
        (None, None, None),
    ]


def test_duplicate_orders_require_same_procurement_id_and_positive_quantity(ask):
    orders = [(1, 5), (1, 5), (1, 5), (2, 5), (1, 6), (1, 0), (1, 0)]
    tables = {
        schemas.PROCUREMENT: [(1, 7, 2024, "May"), (2, 7, 2024, "May")],
        schemas.PROCUREMENT_ITEMS: [
            (order_id, *order) for order_id, order in enumerate(orders)
        ],
    }
    assert ask("repeated_supplier_orders", tables) == [(1, 7, MAY, 5, 3, 0, 10)]
