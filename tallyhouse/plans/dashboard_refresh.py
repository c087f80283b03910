"""Refresh the dashboards and the national stock and procurement tables for one month."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.operators import procurement
from tallyhouse.operators.dashboards import DASHBOARD_KEY, dashboard_rows
from tallyhouse.operators.reports import filter_reports
from tallyhouse.plans.dashboard_upkeep import (
    apply_pending_deltas,
    is_incremental_enabled,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Store
from tallyhouse.workspace import materialize


def upsert_national_stock(
    change: Change, plan: DataFrame, orders: DataFrame, month: date
) -> None:
    """Upsert a month's national stock, keyed by year, month and drug."""
    national_stock = materialize(procurement.national_stock(plan, orders, month))
    change.upsert(
        schemas.NATIONAL_STOCK,
        national_stock,
        ["period_year", "period_month", "drug_id"],
    )


def apply_refresh(
    change: Change,
    month: date,
    stock_lines: DataFrame | None = None,
    patient_lines: DataFrame | None = None,
) -> None:
    """Run ``refresh_dashboards`` within an existing transaction."""
    month = month.replace(day=1)
    if is_incremental := is_incremental_enabled(change):
        if stock_lines is not None or patient_lines is not None:
            raise ValueError(
                "dashboards that follow the store's reports take no other lines"
            )
        apply_pending_deltas(change)
    if stock_lines is None:
        stock_lines = change.read(schemas.STORED_STOCK_ITEMS)
    if patient_lines is None:
        patient_lines = change.read(schemas.STORED_PATIENT_ITEMS)
    stock_lines = filter_reports(stock_lines, month, month)
    patient_lines = filter_reports(patient_lines, month, month)

    plan = change.read(schemas.STORED_PROCUREMENT)
    orders = change.read(schemas.PROCUREMENT_ITEMS)
    consumption = procurement.national_consumption(stock_lines)
    updated_plan = procurement.update_monthly_consumption(plan, consumption)
    updated_orders = procurement.reset_future_receipts(orders, plan, month)

    def upsert_dashboards() -> None:
        totals = materialize(dashboard_rows(stock_lines, patient_lines))
        change.upsert(schemas.STORED_DASHBOARDS, totals, DASHBOARD_KEY)

    run_concurrently(
        change.spark,
        [
            *([] if is_incremental else [upsert_dashboards]),
            partial(upsert_national_stock, change, plan, orders, month),
            partial(change.replace, schemas.STORED_PROCUREMENT, updated_plan),
            partial(change.replace, schemas.PROCUREMENT_ITEMS, updated_orders),
        ],
    )


def refresh_dashboards(
    store: Store,
    month: date,
    stock_lines: DataFrame | None = None,
    patient_lines: DataFrame | None = None,
) -> None:
    """Upsert a month's dashboards and national stock, and update both procurement tables.

    Values come from the stored reports unless external report lines are provided. If incremental
    updates are enabled, pending dashboard deltas are applied for all months.
    """
    store.apply(apply_refresh, month, stock_lines, patient_lines)
