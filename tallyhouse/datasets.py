"""Constants for the reporting programme: datasets, measures and status codes."""

from collections.abc import Iterable

# A CDRR is a monthly stock report and a MAPS a monthly patient report. "F-" is a facility's own
# report; "D-" is the report of a central site, which covers the sites that it supplies.
FACILITY_STOCK = "F-CDRR"
FACILITY_PATIENTS = "F-MAPS"
CENTRAL_STOCK = "D-CDRR"
CENTRAL_PATIENTS = "D-MAPS"

DATASETS = (FACILITY_STOCK, FACILITY_PATIENTS, CENTRAL_STOCK, CENTRAL_PATIENTS)
STOCK_DATASETS = (FACILITY_STOCK, CENTRAL_STOCK)
PATIENT_DATASETS = (FACILITY_PATIENTS, CENTRAL_PATIENTS)
FACILITY_DATASETS = (FACILITY_STOCK, FACILITY_PATIENTS)
CENTRAL_DATASETS = (CENTRAL_STOCK, CENTRAL_PATIENTS)

# Stock report columns, in the order they appear on the form.
STOCK_MEASURES = (
    "balance",
    "received",
    "dispensed_packs",
    "losses",
    "adjustments",
    "adjustments_neg",
    "count",
    "expiry_quant",
    "expiry_date",
    "out_of_stock",
    "resupply",
)
DATE_MEASURE = "expiry_date"
PATIENT_MEASURE = "total"
CATEGORIES = (*STOCK_MEASURES, PATIENT_MEASURE)

# Measures that a central stock report sums over its sites, mapped to their aggregate columns.
ROLLUP_MEASURES = {"dispensed_packs": "aggr_consumed", "count": "aggr_on_hand"}

# The target_report value for elements that are only rolled up to the parent site.
ROLLUP_MARKER = "unknown"

# Levels of the source system's org unit hierarchy.
ORG_LEVELS = {"county": 2, "subcounty": 3, "facility": 5}

# Roles of a site in the supply chain.
CENTRAL = "central"
SATELLITE = "satellite"
STANDALONE = "standalone"

# The status of a newly loaded report, and the user id recorded in its log row.
PENDING = "pending"
SYSTEM_USER_ID = 1

# Statuses of a supplier order.
ORDER_OUTSTANDING = 2
ORDER_RECEIVED = 3


def is_central(dataset: str) -> bool:
    """Return whether a dataset holds central site reports, based on its name prefix."""
    if not dataset.startswith(("F-", "D-")):
        raise ValueError(
            f"unknown dataset {dataset!r}; a dataset's name begins with F- or D-"
        )
    return dataset.startswith("D-")


def validate_names(kind: str, names: Iterable[str], allowed: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is not in ``allowed``."""
    allowed = list(allowed)
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed)}"
            )
