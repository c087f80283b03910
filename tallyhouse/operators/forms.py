"""Pivot cells into form rows: one wide row of current cells per element in a unit's report.

A form row has two columns per measure: ``<measure>`` holds the parsed value, null if its text was
invalid, and ``<measure>_seq`` its arrival sequence number, null if no cell arrived. The cells of a
row arrive together and none of these columns is a string, so a single hash aggregate both applies
corrections and shrinks the data several times over. ``arrivals`` counts the landed values
aggregated into a row.

A cell whose category is not on its dataset's form gets a separate row, with that category as
``misfiled`` and its sequence number as ``misfiled_seq``.

Nearly every raw text equals the ``canonical_text`` of its parsed value. Each exception gets an
extra row with the raw ``text``, its category as ``text_of`` and its latest sequence number as
``text_seq``. Form rows therefore hold everything needed to build a report and its rejects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from tallyhouse.datasets import DATASETS
from tallyhouse.functions.periods import period_begin
from tallyhouse.functions.values import parse_typed_values
from tallyhouse.operators.dealing import TASK_COLUMN, repartition_by_month
from tallyhouse.operators.routing import (
    SUBMISSION_KEY,
    Lookups,
    resolve_facility,
    resolve_parent,
    route_values,
)
from tallyhouse.operators.scope import select_values
from tallyhouse.programme import PATIENTS, STOCK, Programme
from tallyhouse.task_sizes import broadcast_if_small

_FORM_ROW_KEY = (
    *SUBMISSION_KEY,
    "element",
    "target_id",
    "summed",
    "site_id",
    "facility_id",
)


def canonical_text(num_value: Column, date_value: Column) -> Column:
    """Format the integer part of a number, or else a date, as its canonical string."""
    return coalesce(num_value.cast("bigint").cast("string"), date_value.cast("string"))


def pivot_to_form_rows(
    cells: DataFrame, programme: Programme, families: Sequence[str]
) -> DataFrame:
    """Pivot routed, typed cells into form rows. A cell's latest value wins, even if it is invalid.

    Cells already partitioned by ``TASK_COLUMN`` are aggregated within those partitions.
    """
    category = col("category")
    is_text = col("is_text")
    measures = programme.measures(*families)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(measures)
    )
    is_on_form = when(
        col("dataset").isin(programme.datasets(PATIENTS)),
        category.isin(*programme.measures(PATIENTS)),
    ).otherwise(category.isin(*programme.measures(STOCK)))
    is_canonical = is_on_form & (
        canonical_text(col("num_value"), col("date_value")) == col("value")
    )
    text_flags = explode(when(is_canonical, lit([False])).otherwise(lit([False, True])))
    derived_cols = {
        "misfiled": when(~is_on_form & ~is_text, category),
        "text_of": when(is_text, category),
        "text": when(is_text, col("value")),
        "measure_no": when(
            is_on_form & ~is_text, expr(f"CASE category {when_clauses} END")
        ),
    }

    agg_exprs = [
        "count_if(NOT is_text) AS arrivals",
        "max(seq) FILTER (WHERE is_text) AS text_seq",
        "max(seq) FILTER (WHERE misfiled IS NOT NULL) AS misfiled_seq",
    ]
    for index, (name, measure) in enumerate(measures.items()):
        value_col = "date_value" if measure.kind == "date" else "num_value"
        # FILTER stops each cell from reading and rewriting every other measure's aggregation buffer.
        filter_clause = f"FILTER (WHERE measure_no = {index})"
        agg_exprs += [
            f"max_by({value_col}, seq) {filter_clause} AS `{name}`",
            f"max(seq) {filter_clause} AS {name}_seq",
        ]
    return (
        cells.withColumn("is_text", text_flags)
        .withColumns(derived_cols)
        .groupBy(
            *_FORM_ROW_KEY,
            "misfiled",
            "text_of",
            "text",
            *{TASK_COLUMN}.intersection(cells.columns),
        )
        .agg(*map(expr, agg_exprs))
        .drop(TASK_COLUMN)
    )


def form_rows(
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    by_month: bool = False,
) -> DataFrame:
    """Build form rows for ``datasets`` from landed values, resolving their report and product.

    With ``by_month``, the aggregation's shuffle leaves each partition with few datasets and months,
    so the output can be written partitioned by month without a second shuffle.
    """
    programme = lookups.programme
    families = list(map(programme.family_of, datasets))
    date_measures = [
        name for name, measure in programme.measures().items() if measure.kind == "date"
    ]
    selected = select_values(values, datasets)
    routed = route_values(selected, lookups)
    cells = resolve_parent(resolve_facility(routed, broadcast_if_small(lookups.sites)))
    if by_month:
        cells = repartition_by_month(cells, selected)
    rows = pivot_to_form_rows(
        parse_typed_values(cells, date_measures), programme, families
    )
    return rows.withColumn("period_begin", period_begin(col("period")))


def filter_usable_rows(rows: DataFrame) -> DataFrame:
    """Keep rows with a known month, facility and product, excluding misfiled and raw-text rows."""
    resolved = rows.dropna(subset=["period_begin", "facility_id", "target_id"])
    return resolved.filter("misfiled IS NULL AND text_of IS NULL")


def valid_seq(measure: str) -> Column:
    """Return a measure's arrival sequence number, or null if it has no valid value."""
    return expr(f"IF(`{measure}` IS NULL, NULL, {measure}_seq)")


def current_cell_count(rows: DataFrame) -> Column:
    """Return an expression that counts the current cells in a form row."""
    seq_cols = (
        name for name in rows.columns if name.endswith("_seq") and name != "text_seq"
    )
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in seq_cols))
