"""Schemas for the input tables and the tables maintained by the batch jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import DATE_MEASURE, ROLLUP_MEASURES, STOCK_MEASURES

NUMBER = "decimal(18,4)"
TOTAL = "decimal(28,4)"
# Wide enough for a response's sequence number followed by a ten-digit position within it.
ARRIVAL_SEQ = "decimal(29,0)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered column types and partition columns.

    Tables that are updated by appending define ``settle``, which merges the appended rows into
    the current state.
    """

    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    settle: Callable[[DataFrame], DataFrame] | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(1).filter("false").selectExpr(*null_exprs)


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_STOCK_COLUMNS = {
    name: "date" if name == DATE_MEASURE else NUMBER for name in STOCK_MEASURES
}

# Input tables.

DATA_VALUES = Table(
    "data_values",
    {
        "seq": "bigint",
        **text_columns("dataset", "org_unit", "period", "element", "combo", "value"),
        "entered_at": "timestamp_ntz",
    },
)
API_PAYLOADS = Table(
    "api_payloads",
    {"payload_seq": "bigint", **text_columns("endpoint", "request_key", "body")},
)
SOURCE_RESPONSES = Table(
    "source_responses",
    {
        "response_id": "bigint",
        "server_id": "bigint",
        **text_columns("endpoint", "request_key", "period", "ids"),
        "page": "int",
        "status": "int",
        "body": "string",
    },
)
ORG_UNITS = Table(
    "org_units",
    {"org_unit": "string", "name": "string", "level": "int", "parent_unit": "string"},
)
FACILITY = Table(
    "facility",
    {
        "id": "bigint",
        **text_columns(
            "name", "mflcode", "category", "org_unit", "longitude", "latitude"
        ),
        "parent_id": "bigint",
    },
)
ELEMENT_MAP = Table(
    "element_map",
    {"element": "string", "target_report": "string", "target_id": "bigint"},
)
CATEGORY_MAP = Table("category_map", text_columns("combo", "category"))
REPORTS = Table(
    "reports",
    {
        "report_id": "bigint",
        "status": "string",
        "created": "timestamp_ntz",
        "updated": "timestamp_ntz",
        "dataset": "string",
        "period_begin": "date",
        "period_end": "date",
        "non_arv": "int",
        "facility_id": "bigint",
    },
)
REPORT_LOGS = Table(
    "report_logs",
    {
        "report_id": "bigint",
        "description": "string",
        "created": "timestamp_ntz",
        "user_id": "bigint",
    },
)
STOCK_ITEMS = Table(
    "stock_items",
    {
        "report_id": "bigint",
        "drug_id": "bigint",
        **_STOCK_COLUMNS,
        **dict.fromkeys(ROLLUP_MEASURES.values(), NUMBER),
    },
)
PATIENT_ITEMS = Table(
    "patient_items", {"report_id": "bigint", "regimen_id": "bigint", "total": NUMBER}
)
DASHBOARD_TOTALS = Table(
    "dashboard_totals",
    {
        "dashboard": "string",
        "period_year": "int",
        "period_month": "string",
        "facility_id": "bigint",
        "target_id": "bigint",
        "total": NUMBER,
    },
)
PROCUREMENT = Table(
    "procurement",
    {
        "id": "bigint",
        "drug_id": "bigint",
        "transaction_year": "int",
        "transaction_month": "string",
        **dict.fromkeys(
            ("issues", "receipts", "closing", "monthly_consumption"), NUMBER
        ),
    },
)
PROCUREMENT_ITEMS = Table(
    "procurement_items",
    {
        "id": "bigint",
        "procurement_id": "bigint",
        "quantity": NUMBER,
        "procurement_status_id": "int",
    },
)

INPUT_TABLES = (
    DATA_VALUES,
    API_PAYLOADS,
    SOURCE_RESPONSES,
    ORG_UNITS,
    FACILITY,
    ELEMENT_MAP,
    CATEGORY_MAP,
    REPORTS,
    REPORT_LOGS,
    STOCK_ITEMS,
    PATIENT_ITEMS,
    DASHBOARD_TOTALS,
    PROCUREMENT,
    PROCUREMENT_ITEMS,
)

# Store tables. FACILITY and PROCUREMENT_ITEMS are stored with their input schemas. Logs and items
# are denormalized with their report's dataset, month and facility, so reloads and dashboards do
# not need to join them to the headers.

_REPORT_PARTITION_COLUMNS = ("dataset", "period_begin")
_REPORT_COLUMNS = {
    "report_id": "string",
    "dataset": "string",
    "period_begin": "date",
    "facility_id": "bigint",
}

STORED_REPORTS = Table(
    "reports", {**REPORTS.columns, **_REPORT_COLUMNS}, _REPORT_PARTITION_COLUMNS
)
STORED_LOGS = Table(
    "report_logs", {**REPORT_LOGS.columns, **_REPORT_COLUMNS}, _REPORT_PARTITION_COLUMNS
)
STORED_STOCK_ITEMS = Table(
    "stock_items",
    {
        **STOCK_ITEMS.columns,
        **dict.fromkeys(ROLLUP_MEASURES.values(), TOTAL),
        **_REPORT_COLUMNS,
    },
    _REPORT_PARTITION_COLUMNS,
)
STORED_PATIENT_ITEMS = Table(
    "patient_items",
    {**PATIENT_ITEMS.columns, "total": TOTAL, **_REPORT_COLUMNS},
    _REPORT_PARTITION_COLUMNS,
)
STAGED_CELLS = Table(
    "staged_cells",
    {
        **text_columns("dataset", "org_unit", "period", "element", "category"),
        "seq": "bigint",
        "period_begin": "date",
        "period_end": "date",
        "num_value": NUMBER,
        "date_value": "date",
    },
)
REJECTED_CELLS = Table(
    "rejected_cells",
    {
        "seq": ARRIVAL_SEQ,
        **text_columns(
            "dataset", "org_unit", "period", "element", "category", "value", "reason"
        ),
        "period_begin": "date",
    },
    _REPORT_PARTITION_COLUMNS,
)
UNREADABLE_RESPONSES = Table(
    "unreadable_responses", API_PAYLOADS.columns, ("endpoint",)
)
STORED_DASHBOARDS = Table(
    "dashboard_totals",
    {**DASHBOARD_TOTALS.columns, "total": TOTAL},
    ("period_year", "period_month"),
)
STORED_PROCUREMENT = Table(
    "procurement", {**PROCUREMENT.columns, "monthly_consumption": TOTAL}
)
NATIONAL_STOCK = Table(
    "national_stock",
    {
        "drug_id": "bigint",
        "period_year": "int",
        "period_month": "string",
        **dict.fromkeys(
            ("issue_total", "received_total", "soh_total", "supplier_total"), TOTAL
        ),
    },
)
