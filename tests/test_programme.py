"""Tests for measures and datasets added through configuration only."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tallyhouse import schemas
from tallyhouse.operators.routing import Lookups
from tallyhouse.plans import reassign
from tallyhouse.plans.provenance import adopt_programme, read_items, read_programme
from tallyhouse.plans.report_load import load_reports
from tallyhouse.programme import PATIENTS, STOCK, Measure, Programme
from tallyhouse.sources.store import Snapshot
from tests.building import create_df, collect_sorted
from tests.small_network import COMBOS, build_lookup_tables, build_value_rows, values

SETTINGS = {
    "measures": [
        {"combo": "Back", "name": "returned"},
        {"combo": "losses", "name": "order"},
        {"combo": "when", "name": "counted_on", "kind": "date"},
        {"combo": "onhand", "name": "count"},
        {"combo": "kids", "name": "children", "family": "maps"},
    ],
    "families": {"F-TB": "cdrr", "D-PREP": "maps"},
}
PROGRAMME = Programme.from_settings(SETTINGS)


@pytest.fixture(scope="module")
def extended(spark):
    return Lookups.prepare(*build_lookup_tables(spark), PROGRAMME)


def test_custom_measures_persist_as_typed_columns_across_jobs(
    spark, store, lookups, extended
):
    january_rows = build_value_rows([("F-CDRR", "u1", "drug", "losses", "1")], "202001")
    load_reports(
        store, create_df(spark, schemas.DATA_VALUES, january_rows), lookups, ["F-CDRR"]
    )
    (january_folder,) = Snapshot(store).folders["stock_items"]
    cells = [
        ("F-CDRR", "u2", "drug", "BACK", "4"),
        ("F-CDRR", "u2", "drug", "back", "5"),
        ("F-CDRR", "u2", "drug", "losses", "6"),
        ("F-CDRR", "u2", "drug", "when", "2020-02-29"),
        ("F-CDRR", "u2", "drug", "count", "7"),
        ("F-CDRR", "u2", "drug", "onhand", "8"),
        ("F-CDRR", "u3", "drug", "when", "12"),
        ("F-CDRR", "u3", "drug", "kids", "2"),
        ("D-CDRR", "u2", "drug_sum", "back", "9"),
    ]
    load_reports(store, values(spark, cells), extended)
    # Rewrite the month without the custom settings, then reassign u2 to facility 4.
    load_reports(
        store, values(spark, [("F-CDRR", "u1", "drug", "count", "3")]), lookups
    )
    org_unit = expr("CASE id WHEN 2 THEN NULL WHEN 4 THEN 'u2' ELSE org_unit END")
    store.replace_tables(
        {
            schemas.FACILITY: build_lookup_tables(spark)[1].withColumn(
                "org_unit", org_unit
            )
        }
    )
    store.apply(reassign.reassign_reports)

    snapshot = Snapshot(store)
    columns = ("losses", "count", "returned", "order", "counted_on")
    items_df = read_items(snapshot, STOCK).select("report_id", *columns)
    assert collect_sorted(items_df) == [
        ("F-CDRR:1:202001", 1, None, None, None, None),
        ("F-CDRR:1:202002", None, 3, None, None, None),
        ("F-CDRR:4:202002", None, 8, 5, 6, date(2020, 2, 29)),
    ]
    assert collect_sorted(
        store.read(schemas.REJECTED_CELLS), "category", "value", "reason"
    ) == [
        ("children", "2", "bad_category"),
        ("counted_on", "12", "bad_value"),
    ]

    paths = [
        f"{store.root}/stock_items/{folder}"
        for folder in snapshot.folders["stock_items"]
    ]
    assert paths[0].endswith(january_folder)
    assert "returned" not in spark.read.parquet(paths[0]).columns
    merged_df = (
        spark.read.option("mergeSchema", True).parquet(*paths).select(*items_df.columns)
    )
    assert (merged_df.dtypes, collect_sorted(merged_df)) == (
        items_df.dtypes,
        collect_sorted(items_df),
    )


def test_datasets_load_into_configured_report_family(spark, store, extended):
    cells = [
        ("F-TB", "u2", "drug", "count", "1"),
        ("D-PREP", "u2", "regimen", "total", "10"),
        ("D-PREP", "u3", "regimen", "total", "20"),
        ("D-PREP", "u2", "regimen", "kids", "3"),
        ("D-PREP", "u3", "regimen", "kids", "4"),
        ("F-MAPS", "u3", "regimen", "kids", "4"),
    ]
    load_reports(store, values(spark, cells), extended, PROGRAMME.datasets())
    snapshot = Snapshot(store)
    assert collect_sorted(read_items(snapshot, STOCK), "report_id", "count") == [
        ("F-TB:2:202002", 1)
    ]
    assert collect_sorted(
        read_items(snapshot, PATIENTS), "report_id", "total", "children"
    ) == [
        ("D-PREP:1:202002", 30, 7),
        ("F-MAPS:3:202002", None, 4),
    ]
    headers_df = store.read(schemas.STORED_REPORTS)
    assert collect_sorted(headers_df.filter("non_arv = 0"), "dataset") == [("F-TB",)]

    with pytest.raises(ValueError, match="another report family"):
        store.apply(adopt_programme, Programme(families={"F-TB": "maps"}))
    with pytest.raises(ValueError, match="returned is a number"):
        store.apply(adopt_programme, Programme((Measure("x", "returned", "date"),)))
    store.apply(
        adopt_programme, Programme((Measure("BACK", "recalled"),), {"D-MAPS": "cdrr"})
    )
    stored_programme = read_programme(Snapshot(store))
    assert {"returned", "recalled"} <= set(stored_programme.measures(STOCK))
    assert stored_programme.datasets(STOCK, central=True) == ["D-CDRR", "D-MAPS"]


def test_category_map_defines_additional_measures(spark):
    combos = [*COMBOS, ("a", "wasted"), ("b", "counted_on")]
    added = PROGRAMME.with_categories(
        create_df(spark, schemas.CATEGORY_MAP, combos)
    ).added
    assert added == (*PROGRAMME.added, Measure(None, "wasted"))


@pytest.mark.parametrize(
    "settings",
    [
        {"measure": []},
        {"families": {"TB": "cdrr"}},
        {"families": {"F-TB": "stock"}},
        {"measures": [{"name": "a b"}]},
        {"measures": [{"name": "drug_id"}]},
        {"measures": [{"name": "aggr_consumed"}]},
        {"measures": [{"name": "total"}]},
        {"measures": [{"name": "note", "kind": "text"}]},
        {"measures": [{"combo": "x", "name": "one"}, {"combo": "X", "name": "other"}]},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Programme.from_settings(settings)
