"""Build reports from raw values: a header, a log row and one pivoted item per product."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    last_day,
    lit,
    max_by,
    when,
    year,
)

from tallyhouse.datasets import DATASETS, PENDING, SYSTEM_USER_ID, is_central
from tallyhouse.functions.periods import add_audit_timestamps
from tallyhouse.functions.values import row_total, sum_decimal
from tallyhouse.operators import rollups
from tallyhouse.operators.forms import form_rows, filter_usable_rows, valid_seq
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.rejects import rejected_cells
from tallyhouse.operators.routing import (
    REPORT_KEY,
    SUBMISSION_KEY,
    Lookups,
    assign_report_keys,
    route_values,
)
from tallyhouse.programme import (
    PATIENTS,
    PRODUCT_COLUMNS,
    STANDARD_PROGRAMME,
    STOCK,
    Programme,
)
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize, materialize_concurrently


@dataclass(frozen=True)
class Reports:
    """The output of one load. Every DataFrame has ``dataset`` and ``period_begin`` columns.

    ``submissions`` lists every org unit and period in the load, whether accepted or rejected.
    Computing rejects triggers Spark jobs, so it is deferred to run alongside the other writes.
    ``rows`` holds the source form rows, if available.
    """

    headers: DataFrame
    logs: DataFrame
    stock_items: DataFrame
    patient_items: DataFrame
    submissions: DataFrame
    find_rejects: Callable[[], DataFrame]
    rows: DataFrame | None = None
    programme: Programme = STANDARD_PROGRAMME

    @property
    def rejects(self) -> DataFrame:
        return self.find_rejects()

    @property
    def items(self) -> dict[str, DataFrame]:
        """Item DataFrames keyed by report family."""
        return {STOCK: self.stock_items, PATIENTS: self.patient_items}

    def computed(self) -> "Reports":
        """Return a materialized copy, for callers that read the reports more than once."""
        *frames, rejects = materialize_concurrently(*self._frames(), self.rejects)
        return Reports(*frames, lambda: rejects, self.rows, self.programme)

    def of_month(self, month: date) -> "Reports":
        in_month = partial(filter_reports, first=month, last=month)
        rows = None if self.rows is None else in_month(self.rows)
        return Reports(
            *map(in_month, self._frames()),
            lambda: in_month(self.rejects),
            rows,
            self.programme,
        )

    def _frames(self) -> list[DataFrame]:
        return [
            self.headers,
            self.logs,
            self.stock_items,
            self.patient_items,
            self.submissions,
        ]


def attach_report_id(rows: DataFrame) -> DataFrame:
    """Add ``report_id``, such as ``F-CDRR:17:202406``.

    The id is derived from the report key, so it is stable across reloads and items can compute
    it without joining to their header.
    """
    year_month = year("period_begin") * 100 + F.month("period_begin")
    return rows.withColumn(
        "report_id", concat_ws(":", "dataset", "facility_id", year_month)
    )


def imported_id() -> Column:
    """Return the numeric id of an imported report, or null for a report written by a load."""
    report_id = col("report_id")
    return when(~report_id.contains(":"), report_id.cast("bigint"))


def report_headers(
    cells: DataFrame,
    run_ts: datetime | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Build one pending header per non-null report key, even if none of its cells are usable."""
    report_keys = cells.select(*REPORT_KEY).dropna().distinct()
    headers = report_keys.withColumns(
        {
            "period_end": last_day("period_begin"),
            "status": lit(PENDING),
            "non_arv": when(col("dataset").isin(programme.datasets(STOCK)), 0),
        }
    )
    return attach_report_id(add_audit_timestamps(headers, run_ts))


def build_headers(
    values: DataFrame, lookups: Lookups, run_ts: datetime | None = None
) -> DataFrame:
    """Build the headers that loading ``values`` would write.

    Headers do not depend on which version of a cell is kept, so cells need not be shuffled.
    """
    submissions = (
        route_values(values, lookups).select(*SUBMISSION_KEY, "summed").distinct()
    )
    return report_headers(
        assign_report_keys(submissions, lookups.sites), run_ts, lookups.programme
    )


def report_logs(headers: DataFrame, user_id: int = SYSTEM_USER_ID) -> DataFrame:
    """Add log columns to each header, recording its status and the user who set it."""
    return headers.withColumns(
        {"description": col("status"), "user_id": lit(user_id).cast("bigint")}
    )


def pivot_items(
    rows: DataFrame,
    family: str,
    programme: Programme = STANDARD_PROGRAMME,
    by_month: bool = False,
) -> DataFrame:
    """Pivot to one item per report and product, with a column per measure of the report family.

    If several elements map to the same product, the latest value is used rather than their sum.
    ``summed_cells`` counts the cells in an item's rollups. ``by_month`` range-partitions the rows
    so that each task handles only a few datasets and months.
    """
    usable_rows = filter_reports(
        filter_usable_rows(rows), datasets=programme.datasets(family)
    )
    central_rows = filter_reports(
        usable_rows, datasets=programme.datasets(family, central=True)
    )
    rollup_rows = rollups.sum_per_element(central_rows, family, programme)
    rollup_cols = rollups.summed_measures(family, programme).values()
    measures = list(dict.fromkeys([*programme.measures(family), *rollup_cols]))
    cell_counts = (
        coalesce(max_by(f"{name}_cells", valid_seq(name)), lit(0))
        for name in rollup_cols
    )
    item_rows = rollups.append_rollups(
        rollups.drop_rollup_inputs(usable_rows), rollup_rows
    )
    item_rows = item_rows.dropna(how="all", subset=measures)
    if by_month:
        item_rows = item_rows.repartitionByRange(
            "dataset", "period_begin", "facility_id", "target_id"
        )
    return item_rows.groupBy(
        *REPORT_KEY, col("target_id").alias(PRODUCT_COLUMNS[family])
    ).agg(
        *(max_by(measure, valid_seq(measure)).alias(measure) for measure in measures),
        sum(cell_counts).alias("summed_cells"),
    )


def pivot_stock_items(
    rows: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Pivot to one item per stock report and drug."""
    return pivot_items(rows, STOCK, programme).drop("summed_cells")


def pivot_patient_items(
    rows: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Pivot to one item per patient report and regimen."""
    return pivot_items(rows, PATIENTS, programme).drop("summed_cells")


def build_reports(
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    run_ts: datetime | None = None,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> Reports:
    """Build all report outputs from raw values, computing their shared form rows only once.

    ``materialize_fn`` writes the form rows and reads them back.
    """
    with small_tasks(values):
        rows = materialize_fn(form_rows(values, lookups, datasets, by_month=True))
        return build_reports_from_rows(rows, lookups.programme, datasets, run_ts)


def build_reports_from_rows(
    rows: DataFrame,
    programme: Programme,
    datasets: Sequence[str],
    run_ts: datetime | None = None,
) -> Reports:
    """Build all report outputs from form rows that are already materialized."""
    spark = rows.sparkSession
    if not any(map(is_central, datasets)):
        # A literal False lets the optimizer prune the rollups from the query plan.
        rows = rows.withColumn("summed", lit(False))

    def build_items(family: str) -> DataFrame:
        if family not in map(programme.family_of, datasets):
            return programme.item_table(family).empty(spark)
        return attach_report_id(pivot_items(rows, family, programme, True))

    headers, *item_dfs = run_concurrently(
        spark,
        [
            lambda: materialize(report_headers(rows, run_ts, programme)),
            *(partial(build_items, family) for family in (STOCK, PATIENTS)),
        ],
    )
    submissions = rows.select(*SUBMISSION_KEY, "period_begin").distinct()
    logs = report_logs(headers)
    find_rejects = partial(rejected_cells, rows, programme)
    return Reports(headers, logs, *item_dfs, submissions, find_rejects, rows, programme)


def filter_reports(
    rows: DataFrame,
    first: date | None = None,
    last: date | None = None,
    datasets: Sequence[str] | None = None,
) -> DataFrame:
    """Filter headers or lines by an optional inclusive month range and optional ``datasets``."""
    if first is not None:
        rows = rows.filter(col("period_begin") >= first)
    if last is not None:
        rows = rows.filter(col("period_begin") <= last)
    if datasets is not None:
        rows = rows.filter(col("dataset").isin(*datasets))
    return rows


def report_lines(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Join items to their header's dataset, month, facility and status, dropping orphaned items."""
    return items.join(headers.select("report_id", *REPORT_KEY, "status"), "report_id")


def with_content_summary(
    headers: DataFrame, logs: DataFrame, items: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add each header's ``item_count``, ``log_count``, ``measure_sum`` and ``first_expiry``."""
    item_dfs = [
        df.withColumns({"is_item": lit(True), "amount": row_total(table)})
        for table, df in items.items()
    ]
    summary = (
        union_all([logs.select("report_id"), *item_dfs])
        .groupBy("report_id")
        .agg(
            count("is_item").alias("item_count"),
            count_if(col("is_item").isNull()).alias("log_count"),
            sum_decimal("amount").alias("measure_sum"),
            F.min("expiry_date").alias("first_expiry"),
        )
    )
    return headers.join(summary, "report_id", "left").fillna(
        0, ["item_count", "log_count"]
    )
