"""Find the current cells not loaded into any item, each with the first applicable reject reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct, xxhash64

from tallyhouse.operators.cells import CELL_COLUMNS, CELL_KEY
from tallyhouse.operators.forms import canonical_text, filter_usable_rows, valid_seq
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.routing import REPORT_KEY, SUBMISSION_KEY
from tallyhouse.operators.sifting import sift
from tallyhouse.programme import STANDARD_PROGRAMME, Programme
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

_ITEM_KEY = [*REPORT_KEY, "target_id", "summed"]
_FORM_ROW_KEY = [*SUBMISSION_KEY, "element"]

_REJECT_REASON_SQL = """
    CASE WHEN period_begin IS NULL THEN 'bad_period'
         WHEN site_id IS NULL THEN 'unknown_facility'
         WHEN facility_id IS NULL THEN 'no_parent'
         WHEN target_id IS NULL THEN 'unknown_element'
         WHEN misfiled IS NOT NULL THEN 'bad_category'
         WHEN num_value IS NULL AND date_value IS NULL THEN 'bad_value'
         WHEN winner <> mark THEN 'duplicate_target' END
"""


def _find_conflicting_items(rows: DataFrame) -> DataFrame:
    """Return the keys of the few items that are populated by more than one element."""
    items = (
        filter_usable_rows(rows)
        .groupBy(*_ITEM_KEY)
        .agg((F.min("mark") != F.max("mark")).alias("several"))
    )
    with small_tasks(rows):
        return materialize(items.filter("several").drop("several"))


def _has_invalid_cell(measures: list[str]) -> Column:
    """Return a predicate for form rows with a cell that is rejected even without a conflict."""
    null_key_checks = (
        f"{key} IS NULL"
        for key in ("period_begin", "site_id", "facility_id", "target_id")
    )
    bad_value_checks = (
        f"({name}_seq IS NOT NULL AND `{name}` IS NULL)" for name in measures
    )
    return expr(
        " OR ".join([*null_key_checks, "misfiled IS NOT NULL", *bad_value_checks])
    )


def _add_conflict_winners(
    rows: DataFrame, measures: list[str], doubtful: bool
) -> DataFrame:
    """Add the winning ``mark`` for each measure of a conflicting item. Other rows are not shuffled."""
    conflicting, non_conflicting = sift(rows, _find_conflicting_items(rows), _ITEM_KEY)
    if doubtful:
        non_conflicting = non_conflicting.filter(_has_invalid_cell(measures))
    winners = (
        filter_usable_rows(conflicting)
        .groupBy(*_ITEM_KEY)
        .agg(
            *(
                max_by("mark", valid_seq(name)).alias(f"{name}_winner")
                for name in measures
            )
        )
    )
    return union_all(
        [conflicting.join(materialize(winners), _ITEM_KEY, "left"), non_conflicting]
    )


def classify_cells(
    rows: DataFrame, programme: Programme = STANDARD_PROGRAMME, doubtful: bool = False
) -> DataFrame:
    """Unpivot materialized form rows into typed current cells, each with its reject ``reason``.

    The reason is null for a cell that is loaded into an item, directly or ``summed``. With
    ``doubtful``, rows that cannot contain a rejected cell are filtered out before unpivoting.
    """
    measure_kinds = {
        name: measure.kind
        for name, measure in programme.measures().items()
        if name in rows.columns
    }
    value_templates = {"number": "`{}`, NULL", "date": "NULL, `{}`"}
    cell_exprs = [
        f"'{name}', {name}_seq, {value_templates[kind].format(name)}, {name}_winner"
        for name, kind in measure_kinds.items()
    ]
    cell_exprs.append("misfiled, misfiled_seq, NULL, CAST(NULL AS date), NULL")
    stack_expr = f"stack({len(cell_exprs)}, {', '.join(cell_exprs)})"
    # Hash the few hundred mapped elements to a fixed-width value to avoid a sort-based aggregate.
    hashed_rows = rows.withColumn("mark", xxhash64("element"))
    return (
        _add_conflict_winners(hashed_rows, list(measure_kinds), doubtful)
        .selectExpr(
            *dict.fromkeys([*_FORM_ROW_KEY, *_ITEM_KEY, "site_id", "misfiled", "mark"]),
            f"{stack_expr} AS (category, seq, num_value, date_value, winner)",
        )
        .filter("seq IS NOT NULL")
        .withColumn("reason", expr(_REJECT_REASON_SQL))
    )


def rejected_cells(
    rows: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Return the rejected cells of materialized form rows, each with its raw landed text."""
    canonical_value = canonical_text(col("num_value"), col("date_value")).alias(
        "spelled"
    )
    with small_tasks(rows):
        rejects = materialize(
            classify_cells(rows, programme, doubtful=True)
            .filter("reason IS NOT NULL")
            .select("seq", *CELL_KEY, canonical_value, "reason", "period_begin")
        )
    # A struct join key is null-safe, so it also matches when a response has no period.
    row_key = struct(*_FORM_ROW_KEY).alias("row")
    raw_texts = rows.filter("text_of IS NOT NULL").select(
        row_key, col("text_seq").alias("seq"), "text"
    )
    return (
        rejects.select("*", row_key)
        .join(raw_texts, ["seq", "row"], "left")
        .withColumn("value", coalesce("text", "spelled"))
        .select(*CELL_COLUMNS, "reason", "period_begin")
    )
