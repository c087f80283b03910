"""Parse raw API responses.

``payloads`` has the columns ``payload_seq``, ``endpoint``, ``request_key`` and ``body``. A body is
readable only if it is exactly one well-formed JSON object, so a truncated response produces no
rows. Arrival order sorts entries by ``payload_seq``, then ``position``.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    posexplode_outer,
    size,
    when,
)

from tallyhouse.datasets import CENTRAL, SATELLITE, STANDALONE, validate_names
from tallyhouse.operators.keys import keep_latest_by_key, union_all
from tallyhouse.schemas import ARRIVAL_SEQ

DATA_VALUES_ENDPOINT = "datavalues"
GROUPS_ENDPOINT = "central_grp"
METADATA_ENDPOINT = "metadata"
ELEMENT_ENDPOINT = "element"
SITE_ENDPOINTS = (CENTRAL, STANDALONE, SATELLITE)

UNITS_ARRAY = "organisationUnits"
VALUES_ARRAY = "dataValues"
# Maps each catalog endpoint to the JSON array that holds its entries.
CATALOGS = {
    "county": UNITS_ARRAY,
    "subcounty": UNITS_ARRAY,
    "facility": UNITS_ARRAY,
    "datasets": "dataSets",
    GROUPS_ENDPOINT: "organisationUnitGroups",
}
# Maps the JSON fields of a reported value to output column names.
VALUE_FIELDS = {
    "orgUnit": "org_unit",
    "period": "period",
    "dataElement": "element",
    "categoryOptionCombo": "combo",
    "value": "value",
}
# Maps each dataset metadata array to the fields read from it.
METADATA_FIELDS = {
    "dataSets": ["name"],
    "dataElements": ["id"],
    "categoryOptions": ["id"],
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Randomized so that a body cannot forge the sentinel and close its own envelope.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

# Signature of ``scan_entries`` and its drop-in replacements.
EntryScan = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def array_field_ddl(array: str, fields: Sequence[str]) -> str:
    """Return the DDL for a JSON field holding an array of objects with string fields."""
    return (
        f"{array}: array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    )


def _parse_with_envelope(fields: str) -> Column:
    # from_json ignores anything after the first value. Inside an envelope, trailing content is
    # detectable as a syntax error, an extra document or a missing sentinel.
    prefix = f'{{"{_SENTINEL_FIELD}":['
    suffix = f',{{"{_SENTINEL_FIELD}":true}}]}}'
    struct_fields = ", ".join(filter(None, [f"{_SENTINEL_FIELD}: boolean", fields]))
    schema = f"{_SENTINEL_FIELD} array<struct<{struct_fields}>>, fault string"
    return from_json(
        concat(lit(prefix), "body", lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def parse_bodies(payloads: DataFrame, fields: str = "") -> DataFrame:
    """Add ``document``, a struct of the declared ``fields``; null if the body is unreadable."""
    # A generator blocks predicate pushdown, which would otherwise reparse the body for each filter.
    parsed = payloads.select("*", inline(F.array(_parse_with_envelope(fields))))
    well_formed = col("fault").isNull()
    if fields:
        # Type mismatches also set ``fault``. Only the few flagged bodies are reparsed for syntax.
        well_formed |= _parse_with_envelope("")["fault"].isNull()
    envelope_intact = (size(_SENTINEL_FIELD) == 2) & get(_SENTINEL_FIELD, 1)[
        _SENTINEL_FIELD
    ]
    document = when(envelope_intact & well_formed, get(_SENTINEL_FIELD, 0))
    return parsed.select(*payloads.columns, document.alias("document"))


def filter_by_endpoints(payloads: DataFrame, *endpoints: str) -> DataFrame:
    return payloads.filter(col("endpoint").isin(*endpoints))


def filter_unreadable_responses(payloads: DataFrame) -> DataFrame:
    """Return responses whose body is missing or is not a single well-formed JSON object."""
    return parse_bodies(payloads).filter(col("document").isNull()).drop("document")


def scan_entries(payloads: DataFrame, array: str, fields: Sequence[str]) -> DataFrame:
    """Explode each body's ``array`` into one row per entry, with ``position`` and ``fields``."""
    return extract_entries(marked_entries(payloads, array, fields))


def marked_entries(payloads: DataFrame, array: str, fields: Sequence[str]) -> DataFrame:
    """Return the ``scan_entries`` rows, plus a null-position row for each body with no entries.

    Each row has a ``readable`` flag and retains the raw ``body`` only if parsing failed.
    """
    readable = col("document").isNotNull()
    parsed = parse_bodies(payloads, array_field_ddl(array, fields)).withColumns(
        {"readable": readable, "body": when(~readable, col("body"))}
    )
    entries = posexplode_outer(col("document")[array]).alias("position", "entry")
    exploded = parsed.select(*payloads.columns, "readable", entries)
    return exploded.select("*", "entry.*").drop("entry")


def extract_entries(entries_with_status: DataFrame) -> DataFrame:
    """Convert ``marked_entries`` output to ``scan_entries`` rows by dropping the parse status."""
    return entries_with_status.filter(col("position").isNotNull()).drop(
        "readable", "body"
    )


def arrival_order(num_responses: int | None = None) -> Column:
    """Build a numeric sort key that orders by ``payload_seq``, then ``position``.

    Pass ``num_responses`` if ``payload_seq`` is a zero-based index over that many responses. The
    key is then a ``bigint`` if it fits, which is much faster to compare and write than a wide
    decimal.
    """
    if num_responses is not None and num_responses * 10**10 < 2**63:
        return col("payload_seq").cast("bigint") * 10**10 + col("position")
    return (col("payload_seq").cast("decimal(19,0)") * 10**10 + col("position")).cast(
        ARRIVAL_SEQ
    )


def scan_data_values(payloads: DataFrame, scan: EntryScan = scan_entries) -> DataFrame:
    """Extract the raw reported values from data-value responses, including duplicates."""
    responses = filter_by_endpoints(payloads, DATA_VALUES_ENDPOINT)
    entries = scan(responses, VALUES_ARRAY, list(VALUE_FIELDS))
    return entries.withColumnsRenamed({"request_key": "dataset", **VALUE_FIELDS}).drop(
        "endpoint"
    )


def scan_loadable_values(
    payloads: DataFrame, scan: EntryScan = scan_entries
) -> DataFrame:
    """Return values with a non-null org unit, element and combo, with arrival order as ``seq``."""
    records = scan_data_values(payloads, scan).dropna(
        subset=["org_unit", "element", "combo"]
    )
    return records.select(
        arrival_order().alias("seq"), "dataset", *VALUE_FIELDS.values()
    )


def scan_catalog(payloads: DataFrame, catalog: str) -> DataFrame:
    """Return one catalog as ``source_id`` and ``name``, keeping the latest name for each id."""
    return list_catalogs(payloads, [catalog]).drop("catalog")


def list_catalogs(
    payloads: DataFrame,
    catalogs: Sequence[str] = tuple(CATALOGS),
    scan: EntryScan = scan_entries,
) -> DataFrame:
    """Return the latest ``name`` for each ``catalog`` and ``source_id`` in the given catalogs."""
    validate_names("catalog", catalogs, CATALOGS)
    if not catalogs:
        raise ValueError("name at least one catalog")
    endpoints_by_array: dict[str, list[str]] = {}
    for catalog in catalogs:
        endpoints_by_array.setdefault(CATALOGS[catalog], []).append(catalog)
    entries = union_all(
        [
            scan(filter_by_endpoints(payloads, *endpoints), array, ["id", "name"])
            for array, endpoints in endpoints_by_array.items()
        ]
    )
    latest = keep_latest_by_key(
        entries.dropna(subset="id"), ["id", "endpoint"], ["payload_seq", "position"]
    )
    return latest.select(
        col("endpoint").alias("catalog"), col("id").alias("source_id"), "name"
    )


def scan_org_units(
    payloads: DataFrame,
    categories: Sequence[str] = SITE_ENDPOINTS,
    scan: EntryScan = scan_entries,
) -> DataFrame:
    """Extract org units from site lists, with a ``category`` and, for satellites, ``group_id``."""
    validate_names("site category", categories, SITE_ENDPOINTS)
    entries = scan(
        filter_by_endpoints(payloads, *categories),
        UNITS_ARRAY,
        ["id", "code", "name", "coordinates"],
    )
    return entries.dropna(subset="id").select(
        "payload_seq",
        "position",
        col("endpoint").alias("category"),
        when(col("endpoint") == SATELLITE, col("request_key")).alias("group_id"),
        col("id").alias("org_unit"),
        col("code").alias("mflcode"),
        "name",
        "coordinates",
    )


def scan_groups(payloads: DataFrame, scan: EntryScan = scan_entries) -> DataFrame:
    """Return one row per supply group, with the arrival order of its first and last occurrence."""
    entries = scan(
        filter_by_endpoints(payloads, GROUPS_ENDPOINT),
        CATALOGS[GROUPS_ENDPOINT],
        ["id"],
    )
    return (
        entries.dropna(subset="id")
        .groupBy(col("id").alias("group_id"))
        .agg(
            F.min(arrival_order()).alias("first_listed"),
            F.max(arrival_order()).alias("last_listed"),
        )
    )


def scan_group_members(groups: DataFrame, org_units: DataFrame) -> DataFrame:
    """Inner join ``scan_org_units`` rows to ``groups`` on ``group_id``."""
    return org_units.join(groups, "group_id")


def scan_dataset_metadata(payloads: DataFrame) -> DataFrame:
    """Return each dataset's name, element ids and option ids from its latest valid response."""
    fields = (array_field_ddl(*array_spec) for array_spec in METADATA_FIELDS.items())
    responses = parse_bodies(
        filter_by_endpoints(payloads, METADATA_ENDPOINT), ", ".join(fields)
    )
    option_ids = coalesce("document.categoryOptions.id", F.array())
    metadata = responses.select(
        "payload_seq",
        col("request_key").alias("dataset_id"),
        get("document.dataSets", 0)["name"].alias("name"),
        array_compact("document.dataElements.id").alias("element_ids"),
        array_compact(option_ids).alias("option_ids"),
    ).dropna(subset=["dataset_id", "element_ids"])
    return keep_latest_by_key(metadata, ["dataset_id"], ["payload_seq"]).drop(
        "payload_seq"
    )


def scan_element_types(payloads: DataFrame) -> DataFrame:
    """Return the latest non-null ``value_type`` for each element."""
    responses = parse_bodies(
        filter_by_endpoints(payloads, ELEMENT_ENDPOINT), "valueType: string"
    )
    element_types = responses.select(
        "payload_seq",
        col("request_key").alias("element"),
        col("document.valueType").alias("value_type"),
    ).dropna()
    return keep_latest_by_key(element_types, ["element"], ["payload_seq"]).drop(
        "payload_seq"
    )
