"""Query the source's regional servers, either live or by replaying recorded responses.

Every request has a ``server_id``, ``endpoint`` and ``page``. The optional ``request_key``
identifies the requested group, dataset or element. Data-value requests also have a ``period`` and
``ids``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    raise_error,
    struct,
    transform,
    url_encode,
    when,
)

from tallyhouse.datasets import CENTRAL, ORG_LEVELS, SATELLITE, STANDALONE
from tallyhouse.operators.keys import keep_latest_by_key, union_all
from tallyhouse.operators.scope import request_parameter
from tallyhouse.operators.sifting import sift
from tallyhouse.schemas import Table, text_columns
from tallyhouse.sources import api, payloads

REQUESTS = Table(
    "requests",
    {
        "server_id": "bigint",
        **text_columns("endpoint", "request_key", "period"),
        "ids": "array<string>",
        "page": "int",
    },
)
# With no response, all columns except ``attempts`` are null. Only recordings set ``response_id``.
RESPONSE_COLUMNS = {
    "body": "string",
    "status": "int",
    "attempts": "bigint",
    "response_id": "bigint",
}


def build_requests(df: DataFrame, endpoint: str | Column) -> DataFrame:
    """Build first-page requests to ``endpoint``, filling missing request columns with nulls."""
    requests = df.withColumns({"endpoint": lit(endpoint), "page": lit(1)})
    return REQUESTS.conform(union_all([requests, REQUESTS.empty(df.sparkSession)]))


def request_join_key() -> Column:
    """Pack the request columns into a struct for use as a null-safe join key."""
    return struct(*REQUESTS.columns).alias("request")


class Servers(Protocol):
    """Server interface. ``dataset_ids`` holds the ids known without fetching the dataset list."""

    dataset_ids: Mapping[str, str]

    def server_ids(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``server_id``."""

    def ask(self, requests: DataFrame) -> DataFrame:
        """Add ``RESPONSE_COLUMNS`` to the requests. Every action on the result reissues them."""


@dataclass(frozen=True)
class RecordedServers:
    """Replay responses from a table of recorded exchanges with one row per attempt.

    To simulate a retrying client, the first successful attempt with a readable body is used and
    later attempts are ignored. If no body is readable, the first body from a successful attempt is
    returned so it can be quarantined.
    """

    exchanges: DataFrame
    dataset_ids: Mapping[str, str] = field(default_factory=dict)

    def server_ids(self, spark: SparkSession) -> DataFrame:
        return self.exchanges.select("server_id").distinct()

    def ask(self, requests: DataFrame) -> DataFrame:
        join_key = request_join_key().withField("ids", array_join("ids", ","))
        keyed_requests = requests.withColumn("request", join_key)
        body = when(col("status") == int(HTTPStatus.OK), col("body")).alias("body")
        recorded = self.exchanges.select(
            request_join_key(), "response_id", "status", body
        )
        # Prefilter to avoid shuffling unrelated bodies. The final join drops any false positives.
        candidates, _ = sift(recorded, keyed_requests, ["request"])
        rank_columns = {
            "readable": col("document").isNotNull(),
            "has_body": col("body").isNotNull(),
            "earliness": expr("~response_id"),
        }
        ranked = (
            payloads.parse_bodies(candidates).withColumns(rank_columns).drop("document")
        )
        request_window = Window.partitionBy("request")
        last_id = F.min(expr("IF(readable, response_id, NULL)")).over(request_window)
        attempts = count(expr("IF(last_id IS NULL OR response_id <= last_id, 1, NULL)"))
        with_last_id = ranked.withColumn("last_id", last_id)
        with_attempts = with_last_id.withColumn(
            "attempts", attempts.over(request_window)
        )
        responses = keyed_requests.join(
            keep_latest_by_key(with_attempts, ["request"], list(rank_columns)),
            "request",
            "left",
        )
        return responses.fillna(0, "attempts").select(
            *requests.columns, *RESPONSE_COLUMNS
        )


@dataclass(frozen=True)
class LiveServers:
    """Query one source per server id, with at most ``connections`` concurrent requests each."""

    sources: Mapping[int, api.Source]
    ids: api.SourceIds
    connections: int = api.DEFAULT_CONNECTIONS

    @property
    def dataset_ids(self) -> Mapping[str, str]:
        return self.ids.datasets

    def server_ids(self, spark: SparkSession) -> DataFrame:
        id_array = lit(list(self.sources)).cast("array<bigint>")
        return spark.range(1).select(explode(id_array).alias("server_id"))

    def ask(self, requests: DataFrame) -> DataFrame:
        with_paths = requests.withColumn("path", build_request_path(self.ids))
        responses = [
            api.fetch(
                with_paths.filter(col("server_id") == server_id),
                source,
                self.connections,
            )
            for server_id, source in self.sources.items()
        ]
        return (
            union_all(responses)
            .drop("path")
            .withColumn("response_id", lit(None).cast("bigint"))
        )


def build_request_path(ids: api.SourceIds) -> Column:
    """Build the installation-specific API path for each ``REQUESTS`` row."""
    paths = ids.paths
    request_key = col("request_key")

    def build_values_path(dataset: str) -> Column:
        parameter = lit(request_parameter(dataset))
        query_params = transform(
            "ids", lambda x: concat_ws("=", parameter, url_encode(x))
        )
        base_path = api.request_path(
            paths.data_values, lit(ids.datasets[dataset]), "period"
        )
        return when(request_key == dataset, concat_ws("&", base_path, query_params))

    missing_id_error = raise_error(
        concat(lit("the source has no id for the dataset "), request_key)
    )
    path_by_endpoint = {
        **{name: paths.units_at_level % level for name, level in ORG_LEVELS.items()},
        "datasets": paths.dataset_list,
        payloads.GROUPS_ENDPOINT: paths.groups_in_set % ids.supply_group_set,
        CENTRAL: paths.units_in_group % ids.central_group,
        STANDALONE: paths.units_in_group % ids.standalone_group,
        SATELLITE: api.request_path(paths.units_in_group, request_key),
        payloads.METADATA_ENDPOINT: api.request_path(
            paths.dataset_metadata, request_key
        ),
        payloads.ELEMENT_ENDPOINT: api.request_path(paths.element, request_key),
        payloads.DATA_VALUES_ENDPOINT: coalesce(
            *map(build_values_path, ids.datasets), missing_id_error
        ),
    }
    cases = (
        when(col("endpoint") == name, path) for name, path in path_by_endpoint.items()
    )
    return api.page_path(coalesce(*cases), col("page"))
