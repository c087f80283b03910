import pytest

from tallyhouse import schemas
from tallyhouse.plans.dashboard_refresh import refresh_dashboards
from tallyhouse.plans.importing import import_tables
from tallyhouse.plans.month_end import month_end_close
from tallyhouse.plans.report_load import load_reports, resume_backfill
from tests.building import (
    FlakyStore,
    Outage,
    create_df,
    responses,
    collect_sorted,
    build_site_list,
)
from tests.small_network import (
    AS_OF,
    CELLS,
    FEBRUARY,
    build_lookup_tables,
    read_stored_items,
    build_value_responses,
    values,
)

STALE_DASHBOARD_ROWS = [
    ("consumption", 2020, "February", 1, 7, 99),
    ("stock", 2020, "February", 8, 7, 77),
    ("stock", 2020, "January", 1, 7, 66),
]
PLAN = [
    (1, 7, 2020, "Feb", 50, 70, 300, 1),
    (2, 7, 2020, "mar", 0, 0, 0, 2),
    (3, 8, 2020, "Feb", 5, 6, 7, 3),
]
ORDERS = [(1, 1, 70, 3), (2, 2, 200, 3), (3, 2, 25, 1)]


@pytest.fixture
def planned(spark, store):
    seed_tables = {
        "dashboard_totals": create_df(
            spark, schemas.DASHBOARD_TOTALS, STALE_DASHBOARD_ROWS
        ),
        "procurement": create_df(spark, schemas.PROCUREMENT, PLAN),
        "procurement_items": create_df(spark, schemas.PROCUREMENT_ITEMS, ORDERS),
    }
    import_tables(store, seed_tables)
    return store


def test_dashboard_refresh_writes_all_six_tables_and_is_idempotent(
    spark, planned, lookups
):
    load_reports(planned, values(spark, CELLS), lookups)
    for _ in range(2):
        refresh_dashboards(planned, FEBRUARY)
        totals_df = planned.read(schemas.STORED_DASHBOARDS)
        assert collect_sorted(
            totals_df, "dashboard", "period_month", "facility_id", "total"
        ) == [
            ("consumption", "February", 1, None),
            ("consumption", "February", 2, 12),
            ("patients", "February", 2, 30),
            ("patients", "February", 4, 2),
            ("stock", "February", 1, 105),
            ("stock", "February", 2, 40),
            ("stock", "February", 3, None),
            ("stock", "February", 8, 77),
            ("stock", "January", 1, 66),
        ]
        assert collect_sorted(planned.read(schemas.NATIONAL_STOCK)) == [
            (7, 2020, "Feb", 50, 70, 300, 225)
        ]
        plan_df = planned.read(schemas.STORED_PROCUREMENT)
        assert collect_sorted(plan_df) == [(*PLAN[0][:-1], 12), *PLAN[1:]]
        orders_df = planned.read(schemas.PROCUREMENT_ITEMS)
        assert collect_sorted(orders_df, "id", "procurement_status_id") == [
            (1, 3),
            (2, 2),
            (3, 1),
        ]


def test_interrupted_close_resumes_and_loads_against_synced_sites(spark, planned):
    category_map_df, facility_df, element_map_df = build_lookup_tables(spark)
    planned.replace_tables({schemas.FACILITY: facility_df})
    cells = [
        ("F-CDRR", "u5", "drug", "count", "6"),
        ("D-MAPS", "u4", "regimen", "total", "2"),
    ]
    responses_df = responses(
        spark,
        ("central", None, build_site_list(5)),
        ("central_grp", None, {"organisationUnitGroups": [{"id": "g"}]}),
        ("satellite", "g", build_site_list(4, 5)),
        *build_value_responses(cells),
    )
    job_args = (responses_df, category_map_df, element_map_df, AS_OF)

    with pytest.raises(Outage):
        month_end_close(FlakyStore(planned, schemas.STORED_LOGS), *job_args)
    assert read_stored_items(planned) == {}
    assert month_end_close(planned, *job_args) == ["reports", "dashboards"]
    assert month_end_close(planned, *job_args) == []

    # The dashboards still reference facility 8, so the new site is assigned ID 9.
    assert read_stored_items(planned) == {
        "F-CDRR:9:202002": {"count": 6},
        "D-MAPS:9:202002": {"total": 2},
    }
    assert ("stock", 2020, "February", 9, 7, 6) in collect_sorted(
        planned.read(schemas.STORED_DASHBOARDS)
    )


def test_repaired_responses_are_loaded_under_the_same_run_name(spark, planned):
    category_map_df, facility_df, element_map_df = build_lookup_tables(spark)
    planned.replace_tables({schemas.FACILITY: facility_df})

    def run_close(*response_specs: tuple) -> list[str]:
        responses_df = responses(spark, *response_specs)
        return month_end_close(
            planned,
            responses_df,
            category_map_df,
            element_map_df,
            AS_OF,
            run_name="march",
        )

    assert len(run_close(("datavalues", "F-CDRR", None))) == 4
    assert run_close(*build_value_responses(CELLS[:1])) == ["reports", "dashboards"]
    assert read_stored_items(planned) == {"F-CDRR:2:202002": {"dispensed_packs": 10}}


def test_backfill_reprocesses_only_months_with_corrections(spark, store, lookups):
    def run_backfill(cells: list[tuple]) -> list:
        return resume_backfill(
            store, values(spark, cells), lookups, ["F-CDRR"], "LAST_3_MONTHS", AS_OF
        )

    assert len(run_backfill(CELLS[:1])) == 3
    assert run_backfill(CELLS[:1]) == []
    assert run_backfill(CELLS[:2]) == [FEBRUARY]
    assert read_stored_items(store) == {"F-CDRR:2:202002": {"dispensed_packs": 12}}
