"""Tests for listing and staging queries, using synthetic tables and hand-computed results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tallyhouse import schemas
from tallyhouse.queries import dashboards, loads, responses
from tests.building import (
    build_response_rows,
    collect_sorted,
    build_site_list,
    write_tables,
)
from tests.small_network import COMBOS, FEBRUARY, build_value_rows


def test_filter_org_level_labels_three_levels_regardless_of_parent(spark, tmp_path):
    org_units = [(f"u{level}", "same", level, "unknown") for level in range(1, 7)]
    data_dir = write_tables(
        tmp_path, {schemas.ORG_UNITS: [*org_units, ("u7", None, 5, None)]}
    )
    assert collect_sorted(
        responses.filter_org_level(spark, data_dir), "org_unit", "kind", "name"
    ) == [
        ("u2", "county", "same"),
        ("u3", "subcounty", "same"),
        ("u5", "facility", "same"),
        ("u7", "facility", None),
    ]


def test_plan_data_requests_deduplicates_and_batches_ids(spark, tmp_path):
    response_rows = build_response_rows(
        ("facility", None, build_site_list(*range(150))),
        ("facility", None, build_site_list(*range(100, 201))),
        ("facility", None, '{"organisationUnits": [{"id": "cut off"}'),
        (
            "central_grp",
            None,
            {"organisationUnitGroups": [{"id": "g"}, {"id": "G"}, {"id": None}]},
        ),
    )
    data_dir = write_tables(tmp_path, {schemas.API_PAYLOADS: response_rows})
    planned_rows = responses.plan_data_requests(
        spark, data_dir, as_of=date(2024, 2, 29)
    ).collect()
    expected_batches = {"F": ("orgUnit", [100, 100, 1]), "D": ("orgUnitGroup", [2])}
    assert Counter(
        (row.dataset, row.period, row.parameter, row.request_no) for row in planned_rows
    ) == {
        (f"{level}-{form}", period, parameter, request_no): batch_size
        for level, (parameter, batch_sizes) in expected_batches.items()
        for form in ("CDRR", "MAPS")
        for period in ("202311", "202312", "202401")
        for request_no, batch_size in enumerate(batch_sizes)
    }
    assert len(
        {(row.dataset, row.period, row.source_id) for row in planned_rows}
    ) == len(planned_rows)


def test_stage_cells_keeps_latest_non_null_value_even_if_invalid(spark, tmp_path):
    combo_values = [
        ("count", "1"),
        ("COUNT", " -2.5 "),
        ("count", None),
        ("losses", "3"),
        ("losses", "1,200"),
        ("expiry_date", "2020-02-29"),
        ("unlisted", "4"),
    ]
    cells = [("F-CDRR", "u1", "drug", *combo_value) for combo_value in combo_values]
    raw_rows = build_value_rows(cells) + build_value_rows(
        cells[:1], "202013", first_seq=8
    )
    data_dir = write_tables(
        tmp_path, {schemas.DATA_VALUES: raw_rows, schemas.CATEGORY_MAP: COMBOS}
    )
    columns = "seq", "category", "period_begin", "period_end", "num_value", "date_value"
    leap_day = date(2020, 2, 29)
    assert collect_sorted(loads.stage_cells(spark, data_dir), *columns) == [
        (2, "count", FEBRUARY, leap_day, Decimal("-2.5"), None),
        (5, "losses", FEBRUARY, leap_day, None, None),
        (6, "expiry_date", FEBRUARY, leap_day, None, leap_day),
        (8, "count", None, None, 1, None),
    ]


def test_future_supplier_orders_aggregates_orders_due_after_given_month(
    spark, tmp_path
):
    procurement_rows = [
        (1, 7, 2024, "Apr"),
        (2, 7, 2024, "MAY"),
        (3, 7, 2025, "jan"),
        (4, 7, 2024, "June"),
        (5, 8, 2024, "Jun"),
        (6, None, 2024, "Jun"),
    ]
    order_quantities = [
        (1, 1),
        (2, 10),
        (2, 10),
        (3, 100),
        (3, None),
        (4, 1),
        (5, None),
        (6, 1),
        (9, 1),
    ]
    orders = [
        {"id": order_id, "procurement_id": procurement_id, "quantity": quantity}
        for order_id, (procurement_id, quantity) in enumerate(order_quantities)
    ]
    tables = {schemas.PROCUREMENT: procurement_rows, schemas.PROCUREMENT_ITEMS: orders}
    future_orders_df = dashboards.future_supplier_orders(
        spark, write_tables(tmp_path, tables), date(2024, 4, 1)
    )
    assert collect_sorted(
        future_orders_df,
        "drug_id",
        "order_count",
        "quantity",
        "first_month",
        "last_month",
    ) == [
        (7, 4, 120, date(2024, 5, 1), date(2025, 1, 1)),
        (8, 1, None, date(2024, 6, 1), date(2024, 6, 1)),
    ]
