"""Complete a pull when the source refuses every request that contains a bad id.

The source does not report which id is bad, so refused requests are bisected down to single ids.
This is adaptive group testing: in a request of 100 ids, one bad id costs at most seven splits of
two requests each. All requests at the same depth are sent in parallel across tasks.
"""

from datetime import date
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, lit, posexplode, size, when

from tallyhouse.functions.periods import relative_periods
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.scope import IDS_PER_REQUEST
from tallyhouse.plans import extract
from tallyhouse.plans.extract import Pull
from tallyhouse.schemas import Table, text_columns
from tallyhouse.sources.payloads import DATA_VALUES_ENDPOINT
from tallyhouse.sources.servers import REQUESTS, Servers, build_requests
from tallyhouse.sources.store import Change, Snapshot
from tallyhouse.workspace import materialize

LANDED = "landed"
REFUSED = "refused"
FAILED = "failed"

# Log of every value request sent by a pull, with one of the outcomes above.
VALUE_REQUESTS = Table(
    "value_requests",
    {
        "server_id": "bigint",
        **text_columns("dataset", "period"),
        "ids": "array<string>",
        "status": "int",
        **text_columns("outcome", "pull"),
    },
    ("pull",),
)

# Only statuses caused by the request's contents: bisecting during an outage would just add load.
_REFUSAL_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.CONFLICT,
    HTTPStatus.REQUEST_URI_TOO_LONG,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)
_SOURCE_ID_KEY = ["server_id", "dataset", "source_id"]


def isolate_refused_ids(
    pull: Pull,
    source_ids: DataFrame,
    dataset: str,
    window: str = "LAST_MONTH",
    as_of: date | None = None,
) -> DataFrame:
    """Like ``extract_data_values``, but isolate refused ids and land all others exactly once.

    The latest month is fetched first. Ids refused in that month are requested individually for the
    other months, which then need no bisection unless more ids are bad.

    Returns the ids and periods that have not landed. Their ``outcome`` is ``refused``, which is
    final for this pull, or ``failed`` (no readable response); a restart retries only the latter.
    """
    periods = relative_periods(window, as_of)
    targets = extract.build_fetch_targets(source_ids, dataset, periods)

    def find_unlanded(snapshot: Snapshot) -> DataFrame:
        missing = extract.find_pending_targets(snapshot, pull, targets)
        return missing.join(
            find_refused_ids(snapshot, pull), targets.columns, "left"
        ).fillna(FAILED, "outcome")

    def land_months(change: Change, months: list[str]) -> None:
        pending = find_unlanded(change).filter(
            (col("outcome") == FAILED) & col("period").isin(months)
        )
        refused_ids = (
            find_refused_ids(change, pull)
            .select(*_SOURCE_ID_KEY, lit(True).alias("suspect"))
            .distinct()
        )
        pending = materialize(pending.join(refused_ids, _SOURCE_ID_KEY, "left"))
        if pending.isEmpty():
            return
        isolated_targets = pending.filter("suspect").withColumns(
            {"request_key": col("dataset"), "ids": array("source_id")}
        )
        batched_requests = REQUESTS.conform(
            extract.build_value_requests(pending.filter("suspect IS NULL"))
        )
        requests = batched_requests.union(
            build_requests(isolated_targets, DATA_VALUES_ENDPOINT)
        )
        responses = fetch_with_bisection(pull.servers, requests)
        _land_exchanges(
            change, pull, responses.withColumn("dataset", col("request_key"))
        )

    for months in filter(None, (periods[:1], periods[1:])):
        pull.store.apply(land_months, months)
    return find_unlanded(Snapshot(pull.store))


def pull_summary(pull: Pull, unlanded: DataFrame) -> DataFrame:
    """Return the ``outcome`` of every id and period in a pull, given those that have not landed.

    ``requests`` counts all requests sent for the dataset and period. ``record_count`` counts the
    records landed in the store for the org unit, and ``value_count`` those with a non-null value.
    """
    snapshot = Snapshot(pull.store)
    group_keys = ["dataset", "period"]
    landed = snapshot.read(extract.ANSWERED_IDS, {(pull.name,)}).withColumn(
        "outcome", lit(LANDED)
    )
    grouped_requests = snapshot.read(VALUE_REQUESTS, {(pull.name,)}).groupBy(group_keys)
    record_counts = (
        snapshot.read(extract.LANDED_VALUES)
        .selectExpr(
            "dataset", "requested_period AS period", "org_unit AS source_id", "value"
        )
        .groupBy(*group_keys, "source_id")
        .agg(count("*").alias("record_count"), count("value").alias("value_count"))
    )
    return (
        unlanded.unionByName(landed.drop("pull"))
        .join(record_counts, [*group_keys, "source_id"], "left")
        .join(grouped_requests.agg(count("*").alias("requests")), group_keys, "left")
        .fillna(0, ["record_count", "value_count", "requests"])
    )


def find_refused_ids(snapshot: Snapshot, pull: Pull) -> DataFrame:
    """Return each ``source_id`` and ``period`` that was refused even in a single-id request."""
    single_id_requests = snapshot.read(VALUE_REQUESTS, {(pull.name,)}).filter(
        size("ids") == 1
    )
    outcomes = single_id_requests.withColumn("source_id", col("ids")[0]).select(
        *_SOURCE_ID_KEY, "period", "outcome"
    )
    return outcomes.filter(col("outcome") == REFUSED)


def fetch_with_bisection(
    servers: Servers, requests: DataFrame, first_seq: int = 0
) -> DataFrame:
    """Send ``requests``, repeatedly bisect the refused ones, and return all responses.

    ``payload_seq`` counts ids rather than requests, so each half gets the offset of its first id.
    """
    id_count = size("ids")
    midpoint = ceil(size("ids") / 2).cast("int")
    halves = array(F.slice("ids", 1, midpoint), F.slice("ids", midpoint + 1, id_count))
    seq, responses_by_depth = col("payload_seq"), []
    requests = extract.assign_payload_seq(requests)
    requests = requests.withColumn("payload_seq", first_seq + seq * IDS_PER_REQUEST)
    while True:
        responses_by_depth.append(materialize(servers.ask(requests)))
        splittable = responses_by_depth[-1].filter(_is_refused() & (id_count > 1))
        if splittable.isEmpty():
            return union_all(responses_by_depth)
        requests = (
            splittable.select("*", posexplode(halves).alias("side", "half"))
            .withColumns(
                {"ids": col("half"), "payload_seq": seq + col("side") * midpoint}
            )
            .select(*requests.columns)
        )


def _is_refused() -> Column:
    return col("status").isin(*map(int, _REFUSAL_STATUSES)).eqNullSafe(True)


def _land_exchanges(change: Change, pull: Pull, responses: DataFrame) -> None:
    flagged_responses = extract.land_values(
        change, pull, responses.filter(~_is_refused())
    )
    outcomes = [
        flagged_responses.withColumn(
            "outcome", when(col("landed"), LANDED).otherwise(FAILED)
        ),
        responses.filter(_is_refused()).withColumn("outcome", lit(REFUSED)),
    ]
    change.append(
        VALUE_REQUESTS, union_all(outcomes).withColumn("pull", lit(pull.name))
    )
