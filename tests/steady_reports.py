"""Synthetic tables in which every facility reports every drug in every month."""

from datetime import date
from itertools import product
from pathlib import Path

from tallyhouse import schemas
from tests.building import write_tables

SITES = range(1, 21)
MONTHS = range(1, 7)
DRUGS = range(1, 6)
ITEM_COUNT = len(SITES) * len(MONTHS) * len(DRUGS)


def write_steady_tables(folder: Path) -> str:
    """Write tables with ``ITEM_COUNT`` stock items and one landed cell each; return the path."""
    reports, items, values = [], [], []
    for report_id, (site, month) in enumerate(product(SITES, MONTHS)):
        report_key = {
            "dataset": "F-CDRR",
            "facility_id": site,
            "period_begin": date(2024, month, 1),
        }
        reports.append({"report_id": report_id, **report_key})
        for drug in DRUGS:
            measures = {
                "dispensed_packs": site + month,
                "count": (site + month + drug) % 4,
            }
            items.append({"report_id": report_id, "drug_id": drug, **measures})
            cell_key = "F-CDRR", f"u{site}", f"20240{month}", f"e{drug}", "c"
            values.append((len(values), *cell_key, str(site)))
    facilities = [
        {"id": site, "mflcode": str(site), "org_unit": f"u{site}"} for site in SITES
    ]
    rows_by_table = {
        schemas.REPORTS: reports,
        schemas.STOCK_ITEMS: items,
        schemas.DATA_VALUES: values,
        schemas.FACILITY: facilities,
        schemas.CATEGORY_MAP: [{"combo": "c", "category": "count"}],
        schemas.ELEMENT_MAP: [(f"e{drug}", "cdrr", drug) for drug in DRUGS],
    }
    return write_tables(folder, rows_by_table)
