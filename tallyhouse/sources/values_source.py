"""A Spark data source for the source system's reported values, with filter pushdown.

Each row is the response to one request for a dataset, a month and a hundred ids. Filters on
``dataset`` and ``period`` are pushed down to skip unnecessary requests. The ids are staged in a
table and each partition is a range of request numbers, so the request list is never materialized.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, datasource
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    format_string,
    posexplode,
    raise_error,
    sort_array,
)

from tallyhouse.operators.scope import assign_request_numbers, request_parameter
from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources import payloads
from tallyhouse.sources.api import (
    DEFAULT_CONNECTIONS,
    FolderSource,
    HttpSource,
    Source,
    SourceIds,
)
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.workspace import temporary_folder

register_pickle_by_value(__name__)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "period": pa.string(),
        "request_no": pa.int64(),
        "ids": pa.list_(pa.string()),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


class ValueResponses(datasource.DataSource):
    """The ``value_responses`` data source, registered and configured by ``read_responses``."""

    @classmethod
    def name(cls) -> str:
        return "value_responses"

    def schema(self) -> str:
        return (
            "dataset string, period string, request_no bigint, ids array<string>, "
            "status int, body string"
        )

    def reader(self, schema) -> "ResponseReader":
        settings = json.loads(self.options["settings"])
        if "folder" in self.options:
            return ResponseReader(FolderSource(self.options["folder"]), **settings)
        http_source = HttpSource(
            **json.loads(self.options["http"]), password=self.options["password"]
        )
        return ResponseReader(http_source, **settings)


@dataclass
class ResponseReader(datasource.DataSourceReader):
    """Reader that fetches one response per dataset, period and batch of ids.

    ``datasets`` maps each name to its ``id``, request ``parameter`` and ``requests`` per month.
    The ``id_lists`` folder holds the ``ids`` for each ``parameter`` and ``request_no``.
    """

    source: Source
    template: str
    datasets: Mapping[str, Mapping]
    periods: Sequence[str]
    id_lists: str
    connections: int

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        """Push down supported dataset and period filters and yield the rest for Spark to apply."""
        for source_filter in filters:
            column, predicate = _filter_to_predicate(source_filter)
            if column == ("dataset",):
                self.datasets = {
                    name: config
                    for name, config in self.datasets.items()
                    if predicate(name)
                }
            elif column == ("period",):
                self.periods = list(filter(predicate, self.periods))
            else:
                yield source_filter

    def partitions(self) -> list[datasource.InputPartition]:
        """Plan up to one partition per connection, splitting each dataset's requests evenly."""
        max_requests = max(
            (config["requests"] for config in self.datasets.values()), default=0
        )
        num_partitions = max(min(self.connections, max_requests), 1)
        return [
            datasource.InputPartition((index, num_partitions))
            for index in range(num_partitions)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        index, num_partitions = partition.value
        for dataset, config in self.datasets.items():
            first, stop = (
                config["requests"] * bound // num_partitions
                for bound in (index, index + 1)
            )
            for request_no, ids in self._id_lists(config["parameter"], first, stop):
                id_params = "".join(
                    f"&{config['parameter']}={_url_encode(source_id)}"
                    for source_id in ids
                )
                for period in self.periods:
                    path = (
                        self.template % (_url_encode(config["id"]), _url_encode(period))
                        + id_params
                    )
                    response = self.source.exchange(path)
                    row = (
                        dataset,
                        period,
                        request_no,
                        ids,
                        response.status,
                        response.body,
                    )
                    yield pa.record_batch([[value] for value in row], _SCHEMA)

    def _id_lists(
        self, parameter: str, first: int, stop: int
    ) -> Iterator[tuple[int, list[str]]]:
        if first < stop:
            request_no = ds.field("request_no")
            predicate = (
                (ds.field("parameter") == parameter)
                & (request_no >= first)
                & (request_no < stop)
            )
            for batch in ds.dataset(self.id_lists).to_batches(
                ["request_no", "ids"], predicate
            ):
                yield from zip(*batch.to_pydict().values(), strict=True)


def _filter_to_predicate(
    source_filter: datasource.Filter,
) -> tuple[tuple | None, Callable[[str], bool] | None]:
    """Return a filter's column and non-null string predicate, or ``(None, None)`` if unsupported."""
    if isinstance(source_filter, datasource.Not):
        column, predicate = _filter_to_predicate(source_filter.child)
        return column, lambda text: not predicate(text)
    if isinstance(source_filter, datasource.IsNotNull):
        return source_filter.attribute, lambda text: True
    if isinstance(source_filter, datasource.In) and None not in source_filter.value:
        return source_filter.attribute, lambda text: text in source_filter.value
    if type(source_filter) in _COMPARISONS and source_filter.value is not None:
        return source_filter.attribute, lambda text: _COMPARISONS[type(source_filter)](
            text, source_filter.value
        )
    return None, None


def _url_encode(text: str) -> str:
    """Encode like Spark's ``url_encode``, so saved responses work with every fetch method."""
    return quote_plus(text, safe="*").replace("~", "%7E")


def read_responses(
    source: HttpSource | FolderSource,
    ids: SourceIds,
    source_ids_df: DataFrame,
    periods: Sequence[str],
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Return lazily fetched responses for all datasets of ``ids`` in ``periods``.

    ``source_ids_df`` holds the ``parameter`` and ``source_id`` of the units and groups to request.
    Enables filter pushdown to Python data sources for the session. Every action fetches again.
    """
    spark = source_ids_df.sparkSession
    folder = f"{temporary_folder(spark)}/ids"
    id_lists_df = (
        assign_request_numbers(source_ids_df.dropna().distinct(), ["parameter"])
        .groupBy("parameter", "request_no")
        .agg(sort_array(collect_list("source_id")).alias("ids"))
    )
    # Sort so that each task can use Parquet statistics to skip data outside its range.
    id_lists_df.orderBy("parameter", "request_no").write.parquet(folder)
    staged_df = spark.read.schema(id_lists_df.schema).parquet(folder)
    request_counts = dict(staged_df.groupBy("parameter").count().collect())

    parameters = {name: request_parameter(name) for name in ids.datasets}
    settings = {
        "template": ids.paths.data_values,
        "datasets": {
            name: {
                "id": ids.datasets[name],
                "parameter": parameter,
                "requests": request_counts.get(parameter, 0),
            }
            for name, parameter in parameters.items()
        },
        "periods": list(periods),
        "id_lists": HadoopFileSystem(spark, folder).qualified(folder),
        "connections": connections,
    }
    if isinstance(source, FolderSource):
        options = {"folder": source.root}
    else:
        # Pass the password separately: Spark redacts an option named "password" in query plans.
        http_config = asdict(source)
        options = {
            "password": http_config.pop("password"),
            "http": json.dumps(http_config),
        }

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ValueResponses)
    reader = spark.read.format(ValueResponses.name())
    # Always add a filter, or Spark would reuse the previous query's pushed filters.
    return reader.load(settings=json.dumps(settings), **options).filter(
        "dataset IS NOT NULL"
    )


def read_values(responses_df: DataFrame) -> DataFrame:
    """Extract the requested month's values and their positions from ``read_responses`` output.

    Filters on the result are still pushed down. An unusable response fails the query, since it
    would otherwise be indistinguishable from a month with no data.
    """
    fields_ddl = payloads.array_field_ddl(payloads.VALUES_ARRAY, payloads.VALUE_FIELDS)
    request_key = "dataset", "period", "request_no"
    error_message = format_string(
        "no usable answer for %s in %s, request %s", *request_key
    )
    document = coalesce("document", raise_error(error_message))
    return (
        payloads.parse_bodies(responses_df, fields_ddl)
        .select(
            *request_key,
            posexplode(document[payloads.VALUES_ARRAY]).alias("position", "entry"),
        )
        .filter("entry.period = period")
        .withColumn("entry", col("entry").dropFields("period"))
        .select(*request_key, "position", "entry.*")
        .withColumnsRenamed(payloads.VALUE_FIELDS)
    )
