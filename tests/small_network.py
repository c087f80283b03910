"""Test data for one supply group and one month of reports, small enough to verify by hand."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.datasets import CATEGORIES
from tallyhouse.sources.store import Store
from tests.building import create_df, collect_sorted

AS_OF = date(2020, 3, 15)
RUN_TS = datetime(2020, 3, 15, 8, 30)
FEBRUARY = date(2020, 2, 1)

# A central site with two satellites, and a site without a parent.
FACILITIES = [
    {
        "id": facility_id,
        "mflcode": str(facility_id),
        "org_unit": f"u{facility_id}",
        "parent_id": parent_id,
    }
    for facility_id, parent_id in [(1, 1), (2, 1), (3, 1), (4, None)]
]
ELEMENTS = [
    ("drug", "cdrr", 7),
    ("same_drug", "cdrr", 7),
    ("drug_sum", "unknown", 7),
    ("regimen", "maps", 9),
    ("same_regimen", "maps", 9),
]
COMBOS = [(category.upper(), category) for category in CATEGORIES]

# (dataset, org unit, element, category, value) in arrival order; sequence numbers start at 1.
CELLS = [
    ("F-CDRR", "u2", "drug", "dispensed_packs", "10"),
    ("F-CDRR", "u2", "drug", "dispensed_packs", "12"),
    ("F-CDRR", "u2", "drug", "count", "40"),
    ("F-CDRR", "u2", "drug", "count", None),
    ("F-CDRR", "u2", "drug", "expiry_date", "2020-05-31"),
    ("F-CDRR", "u1", "drug", "count", "5"),
    ("F-CDRR", "u9", "drug", "count", "99"),
    ("F-CDRR", "u2", "drug", "losses", "n/a"),
    ("F-CDRR", "u3", "unmapped", "count", "3"),
    ("D-CDRR", "u2", "drug_sum", "dispensed_packs", "12"),
    ("D-CDRR", "u3", "drug_sum", "dispensed_packs", "8"),
    ("D-CDRR", "u2", "drug_sum", "count", "40"),
    ("D-CDRR", "u2", "drug_sum", "losses", "2"),
    ("D-CDRR", "u4", "drug_sum", "count", "6"),
    ("D-CDRR", "u1", "drug", "count", "100"),
    ("D-CDRR", "u3", "drug", "received", "4"),
    ("F-MAPS", "u2", "regimen", "total", "30"),
    ("F-MAPS", "u4", "regimen", "total", "2"),
    ("D-MAPS", "u2", "regimen", "total", "30"),
    ("D-MAPS", "u3", "regimen", "total", "15"),
    ("D-MAPS", "u1", "regimen", "total", "5"),
    ("D-MAPS", "u4", "regimen", "total", "2"),
]

REPORT_TABLES = (
    schemas.STORED_REPORTS,
    schemas.STORED_LOGS,
    schemas.STORED_STOCK_ITEMS,
    schemas.STORED_PATIENT_ITEMS,
    schemas.REJECTED_CELLS,
)


def build_lookup_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        create_df(spark, schemas.CATEGORY_MAP, COMBOS),
        create_df(spark, schemas.FACILITY, FACILITIES),
        create_df(spark, schemas.ELEMENT_MAP, ELEMENTS),
    )


def build_value_rows(
    cells: list[tuple], period: str = "202002", first_seq: int = 1
) -> list[tuple]:
    return [
        (seq, dataset, org_unit, period, *rest)
        for seq, (dataset, org_unit, *rest) in enumerate(cells, start=first_seq)
    ]


def values(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    return create_df(spark, schemas.DATA_VALUES, build_value_rows(cells))


def build_value_responses(cells: list[tuple]) -> list[tuple]:
    """Build one data-value API response per cell."""
    fields = ("orgUnit", "dataElement", "categoryOptionCombo", "value")
    return [
        (
            "datavalues",
            dataset,
            {"dataValues": [dict(zip(fields, cell), period="202002")]},
        )
        for dataset, *cell in cells
    ]


def read_stored_items(store: Store) -> dict[str, dict]:
    """Map each report ID to its item's non-null measures. Expects one item per report."""
    key_columns = {
        "report_id",
        "dataset",
        "period_begin",
        "facility_id",
        "drug_id",
        "regimen_id",
    }
    tables = (schemas.STORED_STOCK_ITEMS, schemas.STORED_PATIENT_ITEMS)
    rows = [row.asDict() for table in tables for row in store.read(table).collect()]
    items = {
        row["report_id"]: {
            k: v for k, v in row.items() if k not in key_columns and v is not None
        }
        for row in rows
    }
    assert len(items) == len(rows)
    return items


def contents(store: Store) -> list[list[tuple]]:
    return [collect_sorted(store.read(table)) for table in REPORT_TABLES]
