"""Define the scope of an extract: the org units, groups, elements and months to request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from tallyhouse.datasets import (
    CENTRAL_DATASETS,
    DATASETS,
    ORG_LEVELS,
    is_central,
    validate_names,
)
from tallyhouse.operators.ordered import BLOCK_COLUMN, BlockedWindow

IDS_PER_REQUEST = 100


def request_parameter(dataset: str) -> str:
    """Return the query parameter: supply group for central datasets, org unit for facility ones."""
    return "orgUnitGroup" if is_central(dataset) else "orgUnit"


def filter_org_level(
    org_units: DataFrame, levels: Sequence[str] = tuple(ORG_LEVELS)
) -> DataFrame:
    """Return ``org_unit``, ``kind`` and ``name`` for org units at the named hierarchy levels."""
    validate_names("level", levels, ORG_LEVELS)
    level = col("level")
    level_name = coalesce(*(when(level == ORG_LEVELS[name], name) for name in levels))
    selected = org_units.filter(level.isin([ORG_LEVELS[name] for name in levels]))
    return selected.select("org_unit", level_name.alias("kind"), "name")


def select_values(
    values: DataFrame, datasets: Sequence[str], periods: Sequence[str] | None = None
) -> DataFrame:
    """Filter raw values by dataset and, optionally, by period."""
    selected = values.filter(col("dataset").isin(*datasets))
    return (
        selected if periods is None else selected.filter(col("period").isin(*periods))
    )


def select_scope(
    values: DataFrame, periods: Sequence[str], org_units: DataFrame, members: DataFrame
) -> DataFrame:
    """Filter raw values to those that an extract of ``periods`` would request.

    Facility datasets cover facility-level org units. Central datasets cover the group ``members``.
    """
    facilities = filter_org_level(org_units, ["facility"])
    in_scope = facilities.select("org_unit", lit(False).alias("central")).unionByName(
        members.select("org_unit", lit(True).alias("central"))
    )
    return (
        values.filter(col("period").isin(*periods))
        .withColumn("central", col("dataset").isin(*CENTRAL_DATASETS))
        .join(in_scope, ["org_unit", "central"], "left_semi")
        .select(*values.columns)
    )


def aggregatable_elements(metadata: DataFrame, element_types: DataFrame) -> DataFrame:
    """Return each dataset's elements, excluding known date elements, which cannot be summed."""
    elements = metadata.select(
        "dataset_id", explode(array_distinct("element_ids")).alias("element")
    )
    return (
        elements.join(element_types, "element", "left")
        .filter(~col("value_type").eqNullSafe("DATE"))
        .select("dataset_id", "element", "value_type")
    )


def assign_request_numbers(
    source_ids: DataFrame, keys: Sequence[str], ids_per_request: int = IDS_PER_REQUEST
) -> DataFrame:
    """Batch each key's ``source_id`` rows into requests, adding a zero-based ``request_no``."""
    if ids_per_request < 1:
        raise ValueError("a request must hold at least one id")
    window = BlockedWindow(keys, ["source_id"])
    numbered = window.running_sums(window.split(source_ids), place=lit(1))
    request_no = expr(f"(place - 1) DIV {ids_per_request:d}")
    return numbered.withColumn("request_no", request_no).drop("place", BLOCK_COLUMN)


def plan_data_requests(
    source_ids: DataFrame,
    periods: Sequence[str],
    datasets: Sequence[str] = DATASETS,
    ids_per_request: int = IDS_PER_REQUEST,
) -> DataFrame:
    """Return one row per dataset, period and source id, with its request number.

    ``source_ids`` holds distinct pairs of ``parameter`` and ``source_id``. They are batched once,
    and the batches are reused for every dataset and month.
    """
    parameters = lit([request_parameter(dataset) for dataset in datasets])
    matching = F.filter(
        lit(list(datasets)), lambda _, i: parameters[i] == col("parameter")
    )
    return (
        assign_request_numbers(source_ids, ["parameter"], ids_per_request)
        .withColumn("dataset", explode(matching))
        .withColumn("period", explode(lit(list(periods))))
        .select("dataset", "period", "source_id", "parameter", "request_no")
    )
