"""Bootstrap a store from existing tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.datasets import validate_names
from tallyhouse.operators.routing import REPORT_KEY
from tallyhouse.sources.store import Store

_REPORT_CHILD_TABLES = (
    schemas.STORED_LOGS,
    schemas.STORED_STOCK_ITEMS,
    schemas.STORED_PATIENT_ITEMS,
)
IMPORTABLE_TABLES = {
    table.name: table
    for table in (
        schemas.FACILITY,
        schemas.STORED_REPORTS,
        *_REPORT_CHILD_TABLES,
        schemas.STORED_DASHBOARDS,
        schemas.STORED_PROCUREMENT,
        schemas.PROCUREMENT_ITEMS,
    )
}


def import_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Copy input tables, keyed by name, into a store in one atomic change.

    Importing items or log rows also requires the ``reports`` table. Report ids are preserved, and
    orphaned rows with no matching report are kept.
    """
    validate_names("table", tables, IMPORTABLE_TABLES)
    dfs_by_table = {IMPORTABLE_TABLES[name]: df for name, df in tables.items()}
    for table in dfs_by_table.keys() & _REPORT_CHILD_TABLES:
        report_keys = tables["reports"].select("report_id", *REPORT_KEY)
        dfs_by_table[table] = dfs_by_table[table].join(report_keys, "report_id", "left")
    store.replace_tables(dfs_by_table)
