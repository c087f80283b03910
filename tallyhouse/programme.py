"""Programme configuration: the measures to collect and the report family of each dataset.

The standard forms need no configuration. A programme extends them, typically from a JSON file::

    {"measures": [{"combo": "Ab12", "name": "returned"},
                  {"combo": "Cd34", "name": "last_visit", "kind": "date", "family": "maps"}],
     "families": {"F-TB": "cdrr"}}
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, lower

from tallyhouse import datasets, schemas
from tallyhouse.datasets import is_central, validate_names
from tallyhouse.schemas import Table

# Report family identifiers, as used in the element map.
STOCK, PATIENTS = "cdrr", "maps"

ITEM_TABLES = {
    STOCK: schemas.STORED_STOCK_ITEMS,
    PATIENTS: schemas.STORED_PATIENT_ITEMS,
}
PRODUCT_COLUMNS = {STOCK: "drug_id", PATIENTS: "regimen_id"}

_MEASURE_TYPES = {"number": schemas.NUMBER, "date": "date"}
_STANDARD_FAMILIES = {
    name: STOCK if name in datasets.STOCK_DATASETS else PATIENTS
    for name in datasets.DATASETS
}
# Column names used internally during a load, which measure names must not collide with.
_RESERVED_NAME_PATTERN = re.compile(
    r".*_(id|seq|winner|cells)|dataset|period|period_begin|org_unit|element|category|seq|value|"
    r"summed|misfiled|text|text_of|arrivals|sites|mark|contested|reason|write"
)


@dataclass(frozen=True)
class Measure:
    """A column ``name`` in the item table of ``family``, populated from the cells of ``combo``.

    If ``combo`` is None, the category map determines the source cells.
    """

    combo: str | None
    name: str
    kind: str = "number"
    family: str = STOCK

    def __post_init__(self):
        validate_names("kind of measure", [self.kind], _MEASURE_TYPES)
        validate_names("report family", [self.family], ITEM_TABLES)
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"{self.name!r} must consist of small letters, digits and underscores"
            )
        if (
            _RESERVED_NAME_PATTERN.fullmatch(self.name)
            or self.name in datasets.ROLLUP_MEASURES.values()
        ):
            raise ValueError(f"the name {self.name!r} is taken")

    @property
    def type(self) -> str:
        return _MEASURE_TYPES[self.kind]


_STANDARD_MEASURES = tuple(
    Measure(
        None,
        name,
        "date" if name == datasets.DATE_MEASURE else "number",
        PATIENTS if name == datasets.PATIENT_MEASURE else STOCK,
    )
    for name in datasets.CATEGORIES
)


@dataclass(frozen=True)
class Programme:
    """The standard forms plus ``added`` measures and ``families`` for new or reassigned datasets.

    Dataset names start with ``F-``, or with ``D-`` if their values roll up to parent sites.
    """

    added: tuple[Measure, ...] = ()
    families: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        validate_names("report family", self.families.values(), ITEM_TABLES)
        for dataset in self.families:
            is_central(dataset)
        definitions = {}
        for measure in (*_STANDARD_MEASURES, *self.added):
            definition = measure.kind, measure.family
            if definitions.setdefault(measure.name, definition) != definition:
                raise ValueError(
                    "{} is a {} of {}".format(measure.name, *definitions[measure.name])
                )
        if len(self._combos) < sum(measure.combo is not None for measure in self.added):
            raise ValueError("a combo can stand for only one measure")

    @classmethod
    def from_settings(cls, settings: Mapping) -> "Programme":
        validate_names("setting", settings, ["measures", "families"])
        added = (
            Measure(**{"combo": None, **spec}) for spec in settings.get("measures", ())
        )
        return cls(tuple(added), dict(settings.get("families", {})))

    def settings(self) -> dict:
        return {
            "measures": list(map(asdict, self.added)),
            "families": dict(self.families),
        }

    def fingerprints(self) -> dict[str, str]:
        """Return the entries that these settings add to a job's input fingerprints."""
        return (
            {}
            if self == STANDARD_PROGRAMME
            else {"programme": json.dumps(self.settings())}
        )

    @property
    def _combos(self) -> dict[str, str]:
        return {m.combo.lower(): m.name for m in self.added if m.combo is not None}

    def family_of(self, dataset: str) -> str:
        families = _STANDARD_FAMILIES | dict(self.families)
        validate_names("dataset", [dataset], families)
        return families[dataset]

    def datasets(
        self, family: str | None = None, central: bool | None = None
    ) -> list[str]:
        """Return dataset names, optionally filtered by family and by central or facility level."""
        return [
            name
            for name in _STANDARD_FAMILIES | dict(self.families)
            if family in (None, self.family_of(name))
            and central in (None, is_central(name))
        ]

    def measures(self, *families: str) -> dict[str, Measure]:
        """Return the measures of ``families`` (default: all) by name, in definition order."""
        return {
            measure.name: measure
            for measure in (*_STANDARD_MEASURES, *self.added)
            if measure.family in (families or ITEM_TABLES)
        }

    def item_table(self, family: str) -> Table:
        """Return a family's item table, with its schema extended by a column per added measure."""
        table = ITEM_TABLES[family]
        # Any numeric measure in a patient report may hold a total rolled up to a parent site.
        types = _MEASURE_TYPES | (
            {"number": schemas.TOTAL} if family == PATIENTS else {}
        )
        measures = self.measures(family).values()
        extra_cols = {
            m.name: types[m.kind] for m in measures if m.name not in table.columns
        }
        return (
            replace(table, columns=table.columns | extra_cols) if extra_cols else table
        )

    def category_map(self, base_map: DataFrame) -> DataFrame:
        """Return ``base_map`` with the added measures' combo mappings added or overridden."""
        if not self._combos:
            return base_map
        combo_map = create_map(
            *(lit(text) for pair in self._combos.items() for text in pair)
        )
        overrides = base_map.sparkSession.range(1).select(
            explode(combo_map).alias("combo", "category")
        )
        return base_map.filter(~lower("combo").isin(*self._combos)).unionByName(
            overrides
        )

    def with_categories(self, category_map: DataFrame) -> "Programme":
        """Return a copy with a numeric stock measure for each unknown category in the map."""
        unknown_df = category_map.filter(~col("category").isin(*self.measures()))
        names = sorted(
            row.category for row in unknown_df.select("category").distinct().collect()
        )
        return replace(
            self, added=(*self.added, *(Measure(None, name) for name in names))
        )

    def extended_by(self, other: "Programme") -> "Programme":
        """Merge ``other`` over these settings. A measure whose combo is reassigned keeps its column."""
        retained = (
            (
                replace(measure, combo=None)
                if (measure.combo or "").lower() in other._combos
                else measure
            )
            for measure in self.added
            if measure not in other.added
        )
        added = tuple(dict.fromkeys([*retained, *other.added]))
        return Programme(added, {**self.families, **other.families})

    def differing_families(
        self, other: "Programme", dataset_names: Iterable[str]
    ) -> list[str]:
        """Return the given datasets that both programmes define but assign to different families."""
        shared = set(dataset_names).intersection(self.datasets(), other.datasets())
        return sorted(
            name for name in shared if self.family_of(name) != other.family_of(name)
        )


STANDARD_PROGRAMME = Programme()
