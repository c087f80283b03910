"""Streaming jobs that ingest raw responses and cells."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.datasets import STANDALONE
from tallyhouse.functions.periods import add_period_bounds
from tallyhouse.operators.cells import (
    CELL_KEY,
    cell_versions,
    decode_categories,
    filter_reported_values,
)
from tallyhouse.plans.facility_sync import apply_standalone_sites
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.schemas import text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.payloads import (
    DATA_VALUES_ENDPOINT,
    filter_by_endpoints,
    scan_data_values,
)
from tallyhouse.sources.store import Change, Store
from tallyhouse.streaming.merging import (
    append_to_journal,
    upsert_aggregates,
    append_only_table,
    aggregate_table,
)
from tallyhouse.streaming.runner import write_batches

_CELL_COLUMNS = text_columns("dataset", "org_unit", "period", "element", "category")

INGESTED_CELLS = append_only_table(
    "ingested_cells",
    {"payload_seq": "bigint", "position": "int", **_CELL_COLUMNS, "value": "string"},
)
LATEST_CELLS = aggregate_table(
    "latest_cells",
    {**_CELL_COLUMNS, "seq": "bigint", "value": "string", "arrivals": "bigint"},
    CELL_KEY,
    lambda: {
        "seq": F.max("seq"),
        "value": max_by("value", "seq"),
        "arrivals": F.sum("arrivals"),
    },
)


def ingest_payloads(
    payloads: DataFrame, store: Store, category_map: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the decoded cells of data-value responses to ``INGESTED_CELLS``."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        parser = Sieve()
        reported_df = filter_reported_values(scan_data_values(batch_df, parser.scan))
        cells_df = decode_categories(reported_df, category_map)
        writes = [
            partial(append_to_journal, change, INGESTED_CELLS, cells_df),
            partial(parser.quarantine, change),
        ]
        run_concurrently(change.spark, writes)

    responses_df = filter_by_endpoints(payloads, DATA_VALUES_ENDPOINT)
    return write_batches(responses_df, store, INGESTED_CELLS.name, process_batch, every)


def keep_latest_cells(
    values: DataFrame, store: Store, category_map: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_CELLS``, handling duplicates and corrections that arrive in any order."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        cells_df = add_period_bounds(cell_versions(batch_df, category_map)).withColumn(
            "arrivals", lit(1)
        )
        upsert_aggregates(change, LATEST_CELLS, cells_df)

    return write_batches(values, store, LATEST_CELLS.name, process_batch, every)


def keep_standalone_sites(
    payloads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge standalone-site responses into the facility table. Responses must arrive in order."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        if not batch_df.isEmpty():
            apply_standalone_sites(change, batch_df)

    responses_df = filter_by_endpoints(payloads, STANDALONE)
    return write_batches(responses_df, store, "standalone_sites", process_batch, every)
