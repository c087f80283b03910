"""Map each cell to its report and product."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tallyhouse.datasets import ROLLUP_MARKER, ROLLUP_MEASURES
from tallyhouse.functions.periods import period_begin
from tallyhouse.operators.cells import cell_versions
from tallyhouse.operators.keys import fingerprints
from tallyhouse.programme import PATIENTS, STANDARD_PROGRAMME, STOCK, Programme
from tallyhouse.workspace import materialize

# Keys of an org unit's submission (in source system ids) and of the stored report it maps to.
SUBMISSION_KEY = ("org_unit", "period", "dataset")
REPORT_KEY = ("facility_id", "period_begin", "dataset")


@dataclass(frozen=True)
class Lookups:
    """The three lookup tables that map source system ids, each with one row per id.

    ``programme`` defines the target measures and datasets.
    """

    category_map: DataFrame
    sites: DataFrame
    element_map: DataFrame
    programme: Programme = STANDARD_PROGRAMME

    @classmethod
    def prepare(
        cls,
        category_map: DataFrame,
        facility: DataFrame,
        element_map: DataFrame,
        programme: Programme = STANDARD_PROGRAMME,
    ) -> "Lookups":
        """Build the lookups, materializing sites so Spark broadcasts them only if small enough."""
        sites = materialize(reporting_sites(facility))
        return cls(programme.category_map(category_map), sites, element_map, programme)

    def fingerprints(self) -> dict[str, str]:
        tables = {name: df for name, df in vars(self).items() if name != "programme"}
        return fingerprints(**tables) | self.programme.fingerprints()


def reporting_sites(facility: DataFrame) -> DataFrame:
    """Map each ``org_unit`` to its facility (``site_id``) and ``parent_id``, if the parent exists.

    When facilities share an org unit, the lowest id is kept so that joins do not duplicate cells.
    """
    parents = facility.select(col("id").alias("parent_id"))
    return (
        facility.dropna(subset="org_unit")
        .groupBy("org_unit")
        .agg(
            F.min("id").alias("site_id"),
            min_by("parent_id", "id").alias("named_parent"),
        )
        .join(parents, col("named_parent") == col("parent_id"), "left")
        .drop("named_parent")
    )


def resolve_element(cells: DataFrame, element_map: DataFrame) -> DataFrame:
    """Add the element's ``target_id`` (drug or regimen) and ``target_report``; null if unmapped."""
    return cells.join(element_map, "element", "left")


def resolve_facility(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the org unit's ``site_id`` and ``parent_id``; null if unmapped."""
    return cells.join(sites, "org_unit", "left")


def _is_rollup_element(programme: Programme) -> Column:
    is_central_stock = col("dataset").isin(programme.datasets(STOCK, central=True))
    return is_central_stock & col("target_report").eqNullSafe(ROLLUP_MARKER)


def is_discarded(programme: Programme) -> Column:
    """Flag cells of rollup elements whose measure is neither consumption nor stock on hand."""
    return _is_rollup_element(programme) & ~col("category").isin(*ROLLUP_MEASURES)


def route_rollup_cells(
    cells: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Drop discarded cells and add ``summed``, which flags cells that roll up to the parent site.

    The flag is true for all central patient cells and for the central stock cells of rollup
    elements.
    """
    is_central_patient = col("dataset").isin(programme.datasets(PATIENTS, central=True))
    return (
        cells.filter(~is_discarded(programme))
        .withColumn("summed", _is_rollup_element(programme) | is_central_patient)
        .drop("target_report")
    )


def route_values(values: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the cell versions in the raw values, with ``target_id`` and ``summed`` added."""
    versions = cell_versions(values, lookups.category_map)
    return route_rollup_cells(
        resolve_element(versions, lookups.element_map), lookups.programme
    )


def resolve_parent(cells: DataFrame) -> DataFrame:
    """Add the report's ``facility_id``: the direct parent for ``summed`` cells, else the site."""
    facility_id = when(col("summed"), col("parent_id")).otherwise(col("site_id"))
    return cells.withColumn("facility_id", facility_id).drop("parent_id")


def assign_report_keys(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the report's ``facility_id`` and ``period_begin`` to routed cells; null if unresolved.

    Only submission-level columns are needed, so this is cheapest after cells have been grouped.
    """
    with_facility = resolve_parent(resolve_facility(cells, sites))
    return with_facility.withColumn("period_begin", period_begin(col("period")))
