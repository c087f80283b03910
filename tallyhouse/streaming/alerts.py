"""Stockout and restock alerts per unit and product."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.datasets import FACILITY_STOCK
from tallyhouse.functions.periods import is_valid_period
from tallyhouse.functions.values import parse_number
from tallyhouse.operators.cells import cell_versions
from tallyhouse.operators.keys import keep_latest_by_key, union_all
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.scope import select_values
from tallyhouse.schemas import NUMBER, Table, text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Store
from tallyhouse.streaming.merging import append_to_journal, append_only_table
from tallyhouse.streaming.runner import write_batches
from tallyhouse.workspace import materialize

_SERIES_KEY = ["org_unit", "element"]

# The final counts of each batch. The latest count per unit and element determines its state.
LAST_COUNTS = Table(
    "last_counts",
    {"seq": "bigint", **text_columns(*_SERIES_KEY, "period"), "on_hand": NUMBER},
)
STOCKOUT_ALERTS = append_only_table(
    "stockout_alerts", {**LAST_COUNTS.columns, "alert": "string"}
)


def extract_stock_counts(values: DataFrame, category_map: DataFrame) -> DataFrame:
    """Extract the valid closing stock counts from ``values``, with the ``LAST_COUNTS`` schema."""
    counts = (
        cell_versions(values, category_map.filter(col("category") == "count"))
        .withColumn("on_hand", parse_number(col("value")))
        .filter(is_valid_period(col("period")) & col("on_hand").isNotNull())
    )
    return LAST_COUNTS.conform(counts)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    return keep_latest_by_key(counts, _SERIES_KEY, ["period", "seq"])


def _detect_state_changes(window: BlockedWindow, blocks_df: DataFrame) -> DataFrame:
    # Ignore counts for a month earlier than one already seen; they do not reflect current stock.
    with_max_period_df = window.running_maxima(
        blocks_df, newest=col("period").cast("int")
    )
    current_df = with_max_period_df.filter(col("period").cast("int") == col("newest"))
    states_df = window.previous(
        current_df.withColumn("out", col("on_hand") <= 0), "out", "was_out"
    )
    transitions_df = states_df.filter(col("out") != coalesce("was_out", lit(False)))
    return transitions_df.withColumn(
        "alert", when(col("out"), "out").otherwise("restocked")
    )


def raise_stockout_alerts(
    values: DataFrame, store: Store, category_map: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append to ``STOCKOUT_ALERTS`` on each state change. Values must arrive in ``seq`` order.

    Each series' stored counts are prepended to its new ones to carry state across batches.
    Windows are split into blocks so that a skewed series is still distributed across tasks.
    """
    window = BlockedWindow(_SERIES_KEY, ["seq"])

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.compact(LAST_COUNTS, _get_latest_counts)
        new_counts_df = materialize(extract_stock_counts(batch_df, category_map))
        affected_keys_df = new_counts_df.select(*_SERIES_KEY).distinct()
        stored_counts_df = change.read(LAST_COUNTS).join(
            affected_keys_df, _SERIES_KEY, "left_semi"
        )
        blocks_df = window.split(
            union_all([stored_counts_df, new_counts_df.withColumn("is_new", lit(True))])
        )
        alerts_df = _detect_state_changes(window, blocks_df).filter("is_new")
        writes = [
            partial(append_to_journal, change, STOCKOUT_ALERTS, alerts_df),
            partial(
                change.append,
                LAST_COUNTS,
                _get_latest_counts(blocks_df).filter("is_new"),
            ),
        ]
        run_concurrently(change.spark, writes)

    stock_values_df = select_values(values, [FACILITY_STOCK])
    return write_batches(
        stock_values_df, store, STOCKOUT_ALERTS.name, process_batch, every
    )
