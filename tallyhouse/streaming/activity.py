"""Streaming jobs that track data entry activity. Timestamps are used as stored, with no time zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    hour,
    lit,
    minute,
    sequence,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.datasets import FACILITY_DATASETS, FACILITY_PATIENTS, FACILITY_STOCK
from tallyhouse.functions.periods import add_period_bounds
from tallyhouse.operators.cells import filter_reported_values
from tallyhouse.operators.scope import select_values
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Change, Store
from tallyhouse.streaming.merging import upsert_aggregates, aggregate_table
from tallyhouse.streaming.runner import write_batches

WINDOW_DAYS = 7
SESSION_GAP_MINUTES = 30
PAIRING_HOURS = 72

ENTRY_COUNTS = Table(
    "entry_counts",
    {
        "dataset": "string",
        "window_start": "date",
        "cells": "bigint",
        "blank_cells": "bigint",
    },
)


def _filter_timestamped(values: DataFrame) -> DataFrame:
    return values.filter(col("entered_at").isNotNull())


def keep_entry_counts(
    values: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ENTRY_COUNTS``: cells entered per dataset in seven-day windows that slide daily.

    The streaming state is one row per dataset and day, small enough to retain indefinitely, so late
    data is never dropped. Rows are aggregated by day before being exploded into their seven windows.
    """
    daily_df = (
        _filter_timestamped(values)
        .groupBy("dataset", col("entered_at").cast("date").alias("day"))
        .agg(
            count("*").alias("cells"),
            count_if(col("value").isNull()).alias("blank_cells"),
        )
    )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        weekly_df = (
            batch_df.withColumn("back", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
            .groupBy("dataset", date_sub("day", "back").alias("window_start"))
            .agg(
                F.sum("cells").alias("cells"), F.sum("blank_cells").alias("blank_cells")
            )
        )
        change.replace(ENTRY_COUNTS, weekly_df)

    return write_batches(
        daily_df, store, ENTRY_COUNTS.name, process_batch, every, output_mode="complete"
    )


def aggregate_entry_windows(values: DataFrame) -> DataFrame:
    """Pre-aggregate each unit's entries into partial sessions, one per half-hour tumbling window.

    A window is too short to contain a session break. The resulting row count per unit is bounded
    by the time range, regardless of how many cells the unit enters.
    """
    entered_at = col("entered_at")
    window_index = floor(
        (hour(entered_at) * 60 + minute(entered_at)) / SESSION_GAP_MINUTES
    )
    return (
        _filter_timestamped(values)
        .groupBy(
            "org_unit", entered_at.cast("date").alias("day"), window_index.alias("span")
        )
        .agg(
            F.min(entered_at).alias("session_start"),
            F.max(entered_at).alias("session_end"),
            count("*").alias("cells"),
        )
        .drop("day", "span")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each unit's sessions that overlap or are at most ``SESSION_GAP_MINUTES`` apart."""
    window = Window.partitionBy("org_unit").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        sessions.withColumn("opens", col("session_start") > max_previous_end + gap)
        .withColumn("session", count_if("opens").over(window))
        .groupBy("org_unit", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("cells").alias("cells"),
        )
        .withColumn("end_month", trunc(col("session_end").cast("date"), "month"))
        .drop("session")
    )


ENTRY_SESSIONS = Table(
    "entry_sessions",
    {
        "org_unit": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "cells": "bigint",
        "end_month": "date",
    },
    ("end_month",),
    merge_sessions,
)


def keep_entry_sessions(
    values: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ENTRY_SESSIONS``. Late entries extend or merge adjacent sessions."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        upsert_aggregates(change, ENTRY_SESSIONS, aggregate_entry_windows(batch_df))

    entries_df = values.select("org_unit", "entered_at")
    return write_batches(entries_df, store, ENTRY_SESSIONS.name, process_batch, every)


def _build_pairing_aggregates() -> dict[str, Column]:
    stock_at = F.min("stock_at")
    patients_at = F.min("patients_at")
    within_threshold = F.abs(stock_at - patients_at) <= expr(
        f"INTERVAL {PAIRING_HOURS} HOURS"
    )
    state = (
        when(patients_at.isNull(), "stock_only")
        .when(stock_at.isNull(), "patients_only")
        .when(within_threshold, "paired")
        .otherwise("apart")
    )
    return {"stock_at": stock_at, "patients_at": patients_at, "state": state}


REPORT_PAIRS = aggregate_table(
    "report_pairs",
    {
        "org_unit": "string",
        "period": "string",
        "stock_at": "timestamp_ntz",
        "patients_at": "timestamp_ntz",
        "state": "string",
    },
    ["org_unit", "period"],
    _build_pairing_aggregates,
)


def keep_report_pairs(
    values: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``REPORT_PAIRS``: the stock and patient report start times per unit and period."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        upsert_aggregates(change, REPORT_PAIRS, add_period_bounds(batch_df))

    def get_entry_time(dataset: str) -> Column:
        return when(col("dataset") == dataset, col("entered_at"))

    entries_df = _filter_timestamped(
        filter_reported_values(select_values(values, FACILITY_DATASETS))
    ).select(
        "org_unit",
        "period",
        get_entry_time(FACILITY_STOCK).alias("stock_at"),
        get_entry_time(FACILITY_PATIENTS).alias("patients_at"),
    )
    return write_batches(entries_df, store, REPORT_PAIRS.name, process_batch, every)
