"""Extract data from the source system into the store.

Each pull has a name, such as its date. Rerunning a pull with the same name fetches only what is
still missing; a new name fetches everything again, which is how corrections are picked up.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    greatest,
    lit,
    raise_error,
    sequence,
    sort_array,
    to_json,
    try_divide,
    when,
)

from tallyhouse.datasets import (
    CENTRAL,
    DATASETS,
    SATELLITE,
    STANDALONE,
    is_central,
    validate_names,
)
from tallyhouse.functions.periods import relative_periods
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.scope import assign_request_numbers
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.schemas import API_PAYLOADS, ARRIVAL_SEQ, Table, text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources import payloads
from tallyhouse.sources.payloads import (
    DATA_VALUES_ENDPOINT,
    GROUPS_ENDPOINT,
    METADATA_ENDPOINT,
)
from tallyhouse.sources.servers import (
    RESPONSE_COLUMNS,
    REQUESTS,
    Servers,
    build_requests,
    request_join_key,
)
from tallyhouse.sources.store import Change, Snapshot, Store
from tallyhouse.workspace import materialize

RESPONSES = Table(
    "responses",
    {"payload_seq": "bigint", **REQUESTS.columns, **RESPONSE_COLUMNS, "pull": "string"},
    ("pull", "endpoint"),
)
LANDED_VALUES = Table(
    "landed_values",
    {
        "seq": ARRIVAL_SEQ,
        **text_columns("dataset", *payloads.VALUE_FIELDS.values(), "requested_period"),
    },
    ("dataset", "requested_period"),
)
# The org units or groups whose values a pull has landed.
ANSWERED_IDS = Table(
    "answered",
    {"server_id": "bigint", **text_columns("dataset", "period", "source_id", "pull")},
    ("pull",),
)

# The kinds of content that a pull can fetch.
CONTENT_KINDS = (
    *payloads.CATALOGS,
    CENTRAL,
    STANDALONE,
    METADATA_ENDPOINT,
    DATA_VALUES_ENDPOINT,
)

_NEXT_SEQ_KEY = "next payload_seq"
# Page counts up to this limit are trusted even if the pager's total and page size contradict them.
_MAX_UNVERIFIED_PAGES = 10_000


def read_responses(store: Store, pull_name: str) -> DataFrame:
    """Read a pull's responses as input for syncs and loads. Missing ones have a null ``body``."""
    return API_PAYLOADS.conform(_read_landed_responses(store, pull_name))


def _read_landed_responses(store: Store | Snapshot, pull_name: str) -> DataFrame:
    return store.read(RESPONSES).filter(col("pull") == pull_name)


def list_behind(dataset: str) -> str:
    """Return the catalog whose ids are used to request a dataset's values."""
    return GROUPS_ENDPOINT if is_central(dataset) else "facility"


def extract_source_ids(responses: DataFrame) -> DataFrame:
    """Return the facilities and supply groups to request, as ``parameter`` and ``source_id``."""
    catalog_entries = payloads.list_catalogs(responses, ["facility", GROUPS_ENDPOINT])
    parameter = when(col("catalog") == "facility", "orgUnit").otherwise("orgUnitGroup")
    return catalog_entries.select(parameter.alias("parameter"), "source_id")


def extract_ids_per_server(
    responses: DataFrame, endpoint: str, array_field: str | None = None
) -> DataFrame:
    """Return distinct ``server_id`` and ``source_id`` pairs from a catalog or ``array_field``."""
    endpoint_responses = payloads.filter_by_endpoints(responses, endpoint)
    # The full facility list is not paginated, so it may be too large for a single task.
    scan = Sieve().scan if endpoint == "facility" else payloads.scan_entries
    entries = scan(
        endpoint_responses, array_field or payloads.CATALOGS[endpoint], ["id"]
    )
    return entries.select("server_id", col("id").alias("source_id")).dropna().distinct()


def build_next_page_requests(responses: DataFrame) -> DataFrame:
    """Build requests for the subsequent pages of paginated responses.

    If the first page includes a page count, all remaining pages are requested at once. Without a
    count, each full page triggers a request for the next. The job fails on a very large count that
    is inconsistent with the pager's total and page size.
    """
    array_fields = sorted(set(payloads.CATALOGS.values()))
    fields = [
        "pager: struct<page: int, pageSize: int, pageCount: int, total: bigint>",
        *(payloads.array_field_ddl(name, ["id"]) for name in array_fields),
    ]
    paginated = responses.filter(col("body").contains('"pager"'))
    pager = col("document.pager")
    page = col("page")
    entry_count = coalesce(
        *(array_size(col("document")[name]) for name in array_fields)
    )
    is_full = (pager["page"] == page) & (
        entry_count >= greatest(pager["pageSize"], lit(1))
    )
    page_count = pager["pageCount"]
    implied_count = try_divide(pager["total"], pager["pageSize"]) + 1
    error_message = format_string(
        "the pager of %s contradicts itself: %s", "endpoint", to_json(pager)
    )
    is_invalid_count = page_count > greatest(implied_count, lit(_MAX_UNVERIFIED_PAGES))
    validated_count = when(is_invalid_count, raise_error(error_message)).otherwise(
        page_count
    )
    last_page = when(validated_count.isNull() & is_full, page + 1).when(
        page == 1, validated_count
    )
    next_pages = explode(when(last_page > page, sequence(page + 1, last_page)))
    parsed = payloads.parse_bodies(paginated, ", ".join(fields))
    return REQUESTS.conform(parsed.withColumn("page", next_pages))


def build_fetch_targets(
    source_ids: DataFrame, dataset: str, periods: Sequence[str]
) -> DataFrame:
    """Return one row per distinct ``server_id``, ``source_id`` and ``period`` for ``dataset``."""
    return (
        source_ids.select("server_id", "source_id", lit(dataset).alias("dataset"))
        .dropna()
        .distinct()
        .withColumn("period", explode(lit(list(periods))))
    )


def build_value_requests(targets: DataFrame) -> DataFrame:
    """Batch fetch targets into requests of up to 100 ids per server, dataset and month."""
    group_keys = ["server_id", "dataset", "period"]
    constants = {"endpoint": lit(DATA_VALUES_ENDPOINT), "page": lit(1)}
    return (
        assign_request_numbers(targets, group_keys)
        .groupBy(*group_keys, "request_no")
        .agg(sort_array(collect_list("source_id")).alias("ids"))
        .withColumns({"request_key": col("dataset"), **constants})
    )


def assign_payload_seq(requests: DataFrame, first_seq: int = 0) -> DataFrame:
    """Add ``payload_seq`` so that response order does not depend on server latency."""
    with_sort_key = requests.withColumn("spelled", array_join("ids", ","))
    sort_columns = ["server_id", "endpoint", "request_key", "period", "spelled", "page"]
    return add_row_numbers(with_sort_key, sort_columns, "payload_seq", first_seq).drop(
        "spelled"
    )


@dataclass(frozen=True)
class Pull:
    """A named extraction run against the source servers."""

    store: Store
    servers: Servers
    name: str

    def responses(self) -> DataFrame:
        """Return the responses landed by this pull, including all request columns."""
        return _read_landed_responses(self.store, self.name)

    def unanswered(self) -> DataFrame:
        """Return the requests with no readable response yet. Rerunning the pull retries them."""
        return payloads.filter_unreadable_responses(self.responses()).drop("body")

    def land(self, requests: DataFrame) -> int:
        """Fetch and land the ``requests`` that this pull has not sent yet, and return the count."""

        def land_new_requests(change: Change) -> int:
            sent_keys = _read_landed_responses(change, self.name).select(
                request_join_key()
            )
            request_keys = REQUESTS.conform(requests).select(request_join_key())
            new_requests = materialize(
                request_keys.join(sent_keys, "request", "left_anti").select("request.*")
            )
            first_seq = next_payload_seq(change)
            count = new_requests.count()
            if count:
                responses = self.servers.ask(
                    assign_payload_seq(new_requests, first_seq)
                )
                change.append(RESPONSES, responses.withColumn("pull", lit(self.name)))
                change.progress[_NEXT_SEQ_KEY] = first_seq + count
            return count

        return self.store.apply(land_new_requests)

    def land_lists(self, requests: DataFrame) -> None:
        """Call ``land``, then follow pagination to the last page of every response."""
        self.land(requests)
        while self.land(build_next_page_requests(self.responses())):
            pass

    def retry_unreadable(self) -> None:
        """Retry requests with no readable response, keeping their original ``payload_seq``."""

        def retry(change: Change) -> None:
            if not (failed := self.unanswered()).isEmpty():
                retry_requests = failed.withColumnRenamed("attempts", "earlier").drop(
                    *RESPONSE_COLUMNS
                )
                attempts = col("attempts") + coalesce("earlier", lit(0))
                responses = self.servers.ask(retry_requests).withColumn(
                    "attempts", attempts
                )
                change.upsert(RESPONSES, materialize(responses), ["payload_seq"])

        self.store.apply(retry)


def fetch_live_api(
    pull: Pull,
    datasets: Sequence[str] = DATASETS,
    window: str = "LAST_MONTH",
    as_of: date | None = None,
    contents: Collection[str] = CONTENT_KINDS,
) -> DataFrame:
    """Land ``contents`` from every server, and return the requests that remain unanswered.

    The defaults cover everything a month-end close needs. Lists are fetched first, including those
    that the selected contents depend on, then the members and metadata they reference, then the
    data elements and the values of ``datasets``.
    """
    validate_names("content", contents, CONTENT_KINDS)
    periods = relative_periods(window, as_of)
    server_ids = pull.servers.server_ids(pull.store.spark)
    dependencies = {
        CENTRAL: [CENTRAL, GROUPS_ENDPOINT],
        METADATA_ENDPOINT: ["datasets"],
        DATA_VALUES_ENDPOINT: list(map(list_behind, datasets)),
    }
    endpoints = sorted(
        {name for content in contents for name in dependencies.get(content, [content])}
    )

    def cross_with_servers(values: Sequence[str]) -> DataFrame:
        return server_ids.withColumn(
            "source_id", explode(lit(values).cast("array<string>"))
        )

    def build_detail_requests(ids: DataFrame, endpoint: str, content: str) -> DataFrame:
        keys = ids.filter(lit(content in contents)).withColumnRenamed(
            "source_id", "request_key"
        )
        return build_requests(keys, endpoint)

    pull.retry_unreadable()
    pull.land_lists(build_requests(cross_with_servers(endpoints), col("source_id")))

    list_responses = pull.responses()
    configured_ids = [
        dataset_id
        for name, dataset_id in pull.servers.dataset_ids.items()
        if name in datasets
    ]
    dataset_ids = (
        cross_with_servers(configured_ids)
        .union(extract_ids_per_server(list_responses, "datasets"))
        .distinct()
    )
    member_requests = build_detail_requests(
        extract_ids_per_server(list_responses, GROUPS_ENDPOINT), SATELLITE, CENTRAL
    )
    pull.land_lists(
        member_requests.union(
            build_detail_requests(dataset_ids, METADATA_ENDPOINT, METADATA_ENDPOINT)
        )
    )

    element_ids = extract_ids_per_server(
        pull.responses(), METADATA_ENDPOINT, "dataElements"
    )
    requests = [
        build_detail_requests(element_ids, payloads.ELEMENT_ENDPOINT, METADATA_ENDPOINT)
    ]
    if DATA_VALUES_ENDPOINT in contents and datasets:
        ids_by_catalog = {
            name: extract_ids_per_server(list_responses, name)
            for name in set(map(list_behind, datasets))
        }
        targets = [
            build_fetch_targets(ids_by_catalog[list_behind(name)], name, periods)
            for name in datasets
        ]
        requests.append(build_value_requests(union_all(targets)))
    pull.land_lists(union_all(requests))
    return pull.unanswered()


def fetch_data_values(
    servers: Servers, targets: DataFrame, first_seq: int = 0
) -> DataFrame:
    """Fetch the value responses for ``targets``, materialized so that each is fetched once."""
    return materialize(
        servers.ask(assign_payload_seq(build_value_requests(targets), first_seq))
    )


def extract_data_values(
    pull: Pull,
    source_ids: DataFrame,
    dataset: str,
    window: str = "LAST_MONTH",
    as_of: date | None = None,
) -> DataFrame:
    """Land one dataset's values in ``LANDED_VALUES``, for rows of ``server_id`` and ``source_id``.

    Records are committed atomically with the ids they cover. A restart therefore requests only the
    remaining ids and lands no duplicates, even if the id list has changed in the meantime. Returns
    the ids and periods that are still pending.
    """
    targets = build_fetch_targets(source_ids, dataset, relative_periods(window, as_of))

    def land_pending(change: Change) -> None:
        if not (pending := find_pending_targets(change, pull, targets)).isEmpty():
            responses = fetch_data_values(
                pull.servers, pending, next_payload_seq(change)
            )
            land_values(change, pull, responses)

    pull.store.apply(land_pending)
    return find_pending_targets(Snapshot(pull.store), pull, targets)


def find_pending_targets(
    snapshot: Snapshot, pull: Pull, targets: DataFrame
) -> DataFrame:
    """Return the fetch targets for which the pull has not landed a response."""
    return targets.join(
        snapshot.read(ANSWERED_IDS, {(pull.name,)}), targets.columns, "left_anti"
    )


def next_payload_seq(snapshot: Snapshot) -> int:
    """Return a ``payload_seq`` greater than that of every response landed in the store."""
    return snapshot.progress.get(_NEXT_SEQ_KEY, 0)


def land_values(change: Change, pull: Pull, responses: DataFrame) -> DataFrame:
    """Land the records from materialized value responses, and track which ids they cover.

    Unreadable responses are quarantined. Returns all responses with a boolean ``landed`` column.
    """
    if (last_seq := responses.agg(F.max("payload_seq")).first()[0]) is not None:
        change.progress[_NEXT_SEQ_KEY] = last_seq + 1

    parser = Sieve()
    value_payloads = responses.select(
        *API_PAYLOADS.columns, col("period").alias("requested_period")
    )
    records = payloads.scan_data_values(value_payloads, parser.scan)
    values = records.withColumn("seq", payloads.arrival_order())
    failed = parser.unreadable().select("payload_seq", lit(False).alias("landed"))
    flagged_responses = responses.join(failed, "payload_seq", "left").fillna(
        True, "landed"
    )
    answered_ids = flagged_responses.filter("landed").withColumn(
        "source_id", explode("ids")
    )
    writes = [
        partial(change.append, LANDED_VALUES, values),
        partial(
            change.append, ANSWERED_IDS, answered_ids.withColumn("pull", lit(pull.name))
        ),
        partial(parser.quarantine, change),
    ]
    run_concurrently(change.spark, writes)
    return flagged_responses
