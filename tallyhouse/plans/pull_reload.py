"""Fetch a dataset from the source and reload it into the store, month by month, in one run.

A load replaces whole reports, so loading only part of a server's month could undercount a parent's
totals. An incomplete month is skipped for that server until all of its requests succeed.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.datasets import CENTRAL_STOCK
from tallyhouse.functions.periods import relative_periods
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.routing import Lookups
from tallyhouse.plans import extract
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.plans.report_load import load_values
from tallyhouse.schemas import API_PAYLOADS, Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources import payloads
from tallyhouse.sources.servers import REQUESTS, Servers, build_requests
from tallyhouse.sources.store import Change, Store
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize, scratch_scope

# The failed requests and the raw responses from the latest pull of each dataset and month.
UNANSWERED_REQUESTS = Table(
    "unanswered_requests",
    {"dataset": "string", **REQUESTS.columns},
    ("dataset", "period"),
)
PULLED_RESPONSES = Table(
    "pulled_responses",
    {**UNANSWERED_REQUESTS.columns, "body": "string"},
    ("dataset", "period"),
)


def pull_and_reload(
    store: Store,
    servers: Servers,
    lookups: Lookups,
    dataset: str = CENTRAL_STOCK,
    window: str = "LAST_MONTH",
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Fetch, land and load each month of ``window``, latest first, in one atomic change per month.

    Fetches the one catalog that the dataset needs from every server, then the values for its ids.
    Entries outside the requested period are ignored.

    Returns the unanswered requests, each with the ``server_id`` and ``period`` that it blocked from
    loading. A rerun loads those months once their requests succeed, and otherwise leaves reports
    unchanged.
    """
    periods = relative_periods(window, as_of)
    catalog = extract.list_behind(dataset)
    with scratch_scope(store.spark):
        pages = _fetch_pages(
            servers, build_requests(servers.server_ids(store.spark), catalog)
        )
        missing_pages = materialize(
            REQUESTS.conform(payloads.filter_unreadable_responses(pages))
        )
        targets = extract.build_fetch_targets(
            extract.extract_ids_per_server(pages, catalog), dataset, periods
        )
        requests = materialize(
            extract.assign_payload_seq(extract.build_value_requests(targets))
        )
        seq = payloads.arrival_order(requests.count())

        def reload_period(change: Change, period: str) -> None:
            responses = _fetch(servers, requests.filter(col("period") == period))
            period_missing_pages = missing_pages.withColumns(
                {"dataset": lit(dataset), "period": lit(period)}
            )
            values, unanswered = _split_complete_values(
                responses, period_missing_pages, period, seq
            )
            run_concurrently(
                change.spark,
                [
                    partial(
                        change.replace, PULLED_RESPONSES, responses, {(dataset, period)}
                    ),
                    partial(
                        change.replace,
                        UNANSWERED_REQUESTS,
                        unanswered,
                        {(dataset, period)},
                    ),
                    partial(load_values, change, values, lookups, [dataset], run_ts),
                ],
            )

        for period in periods:
            store.apply(reload_period, period)
    return store.read(UNANSWERED_REQUESTS, {(dataset, period) for period in periods})


def _fetch(servers: Servers, requests: DataFrame) -> DataFrame:
    """Fetch and materialize the responses, using small tasks that each hold few bodies."""
    responses = servers.ask(requests)
    with small_tasks(responses):
        return materialize(responses)


def _fetch_pages(servers: Servers, first_page_requests: DataFrame) -> DataFrame:
    """Fetch all pages of the given list requests."""
    pages = [_fetch(servers, first_page_requests)]
    while not (next_requests := extract.build_next_page_requests(pages[-1])).isEmpty():
        pages.append(_fetch(servers, next_requests))
    return union_all(pages)


def _split_complete_values(
    responses: DataFrame, missing_pages: DataFrame, period: str, seq: Column
) -> tuple[DataFrame, DataFrame]:
    """Return a month's values from servers with no failures, and the unanswered requests."""
    parser = Sieve()
    with small_tasks(responses):
        records = payloads.scan_data_values(
            responses.select("server_id", *API_PAYLOADS.columns), parser.scan
        )
    failed = responses.join(parser.unreadable(), "payload_seq", "left_semi")
    unanswered = materialize(
        UNANSWERED_REQUESTS.conform(failed).unionByName(missing_pages)
    )
    values = (
        records.filter(col("period") == period)
        .dropna(subset=["org_unit", "element", "combo"])
        .join(unanswered, "server_id", "left_anti")
        .withColumn("seq", seq)
    )
    return values, unanswered
