"""Input table access and default dates for the queries."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.periods import shift_month
from tallyhouse.operators.cells import cell_versions
from tallyhouse.operators.reports import filter_reports, report_lines
from tallyhouse.operators.routing import Lookups
from tallyhouse.plans.importing import import_tables
from tallyhouse.programme import STANDARD_PROGRAMME, Programme
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import scan_table
from tallyhouse.workspace import new_checkpoint_path

# Queries default to a fixed date so that results are reproducible for the same input. The jobs in
# tallyhouse.plans default to today.
AS_OF = date(2024, 7, 15)
# Reports for last month are still arriving; the month before it is complete.
LAST_MONTH = shift_month(AS_OF, -1)
CLOSED_MONTH = shift_month(AS_OF, -2)
DASHBOARD_MONTH = shift_month(AS_OF, -3)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def new_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(spark, new_checkpoint_path(spark, label))


@dataclass(frozen=True)
class Tables:
    """Provides access by name to the tables in an input directory."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.data_dir, name)

    def each(self, *table_names: str) -> list[DataFrame]:
        return [self[name] for name in table_names]

    def lookups(self, programme: Programme = STANDARD_PROGRAMME) -> Lookups:
        return Lookups.prepare(
            *self.each("category_map", "facility", "element_map"), programme
        )

    def cell_versions(self) -> DataFrame:
        return cell_versions(*self.each("data_values", "category_map"))

    def stock_lines(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        return report_lines(
            self["stock_items"], filter_reports(self["reports"], first, last)
        )

    def patient_lines(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        return report_lines(
            self["patient_items"], filter_reports(self["reports"], first, last)
        )

    def copied(self, *table_names: str) -> Store:
        """Create a new store containing copies of the given tables."""
        store = new_store(self.spark, "store")
        import_tables(store, {name: self[name] for name in table_names})
        return store
