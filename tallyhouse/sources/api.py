"""Client for the source system's web API: request path templates and parallel fetching."""

import base64
import hashlib
import os
import time
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, url_encode, when

from tallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_CONNECTIONS = 8

_RESPONSE_TYPES = {"body": pa.string(), "status": pa.int32(), "attempts": pa.int64()}


@dataclass(frozen=True)
class RequestPaths:
    """Request templates, as paths relative to the API's base URL or as absolute URLs."""

    units_at_level: str = "organisationUnits.json?level=%s&fields=id,name"
    dataset_list: str = "dataSets.json?fields=id,name"
    dataset_metadata: str = "dataSets/%s/metadata.json"
    element: str = "dataElements/%s.json"
    groups_in_set: str = (
        "organisationUnitGroupSets/%s/organisationUnitGroups?fields=id,name"
    )
    units_in_group: str = (
        "organisationUnitGroups/%s/organisationUnits?fields=id,code,name,coordinates"
    )
    data_values: str = "dataValueSets.json?dataSet=%s&period=%s"


@dataclass(frozen=True)
class SourceIds:
    """Installation-specific ids and request paths for the programme's groups and datasets."""

    central_group: str
    standalone_group: str
    supply_group_set: str
    datasets: Mapping[str, str]
    paths: RequestPaths = RequestPaths()


@dataclass(frozen=True)
class ApiResponse:
    """A request's final HTTP ``status``, if a response arrived, and its ``body`` on success."""

    status: int | None
    body: str | None = None
    attempts: int = 1


class Source(ABC):
    @abstractmethod
    def exchange(self, path: str) -> ApiResponse:
        """Request ``path`` and return the response."""

    def get(self, path: str) -> str | None:
        """Return the response body for ``path``, or ``None`` if the request failed."""
        return self.exchange(path).body


@dataclass(frozen=True)
class HttpSource(Source):
    """HTTP client for the live API, using basic authentication."""

    base_url: str
    username: str
    password: str = field(repr=False)
    timeout: float = 120.0
    attempts: int = 4
    first_pause: float = 1.0

    def exchange(self, path: str) -> ApiResponse:
        """Request ``path``, retrying transient failures with exponential backoff.

        HTTP 401 raises ``PermissionError`` so that the job fails fast.
        """
        url = urljoin(f"{self.base_url.rstrip('/')}/", path)
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        credentials = base64.b64encode(
            f"{self.username}:{self.password}".encode()
        ).decode()
        request.add_unredirected_header("Authorization", f"Basic {credentials}")
        status = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return ApiResponse(
                        HTTPStatus.OK, response.read().decode("utf-8-sig"), attempt + 1
                    )
            except HTTPError as error:
                if error.code == HTTPStatus.UNAUTHORIZED:
                    raise PermissionError(
                        f"{self.base_url} refused the login"
                    ) from None
                if (
                    status := error.code
                ) < 500 and status != HTTPStatus.TOO_MANY_REQUESTS:
                    return ApiResponse(status, attempts=attempt + 1)
            except (OSError, HTTPException, UnicodeDecodeError):
                status = None
        return ApiResponse(status, attempts=self.attempts)


class FolderSource(Source):
    """Offline source that serves saved responses, one file per request.

    ``root`` is a URI, or a path that is mounted on every executor.
    """

    def __init__(self, root: str):
        self.root = root if urlsplit(root).scheme else os.path.abspath(root)
        self._system, self._folder = FileSystem.from_uri(self.root)

    def exchange(self, path: str) -> ApiResponse:
        try:
            with self._system.open_input_stream(self._file(path)) as stream:
                return ApiResponse(HTTPStatus.OK, stream.readall().decode())
        except FileNotFoundError:
            return ApiResponse(HTTPStatus.NOT_FOUND)

    def create(self, path: str) -> pa.NativeFile:
        """Open an output stream for saving the response to a request path."""
        self._system.create_dir(self._folder)
        return self._system.open_output_stream(self._file(path), buffer_size=2**16)

    def _file(self, path: str) -> str:
        return f"{self._folder}/{hashlib.sha256(path.encode()).hexdigest()}.json"


def request_path(template: str, *columns: Column | str) -> Column:
    """Format a ``RequestPaths`` template with URL-encoded column values."""
    return format_string(template, *map(url_encode, columns))


def page_path(path: Column, page: Column) -> Column:
    """Append the ``page`` query parameter to ``path``, except for the first page."""
    return when(page > 1, format_string("%s&page=%s", path, page)).otherwise(path)


def _fetch_batches(
    source: Source, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Response bodies can be large, so yield one row at a time to limit task memory.
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            row = batch.slice(index, 1)
            response = source.exchange(path)
            for name, arrow_type in _RESPONSE_TYPES.items():
                row = row.append_column(
                    name, pa.array([getattr(response, name)], arrow_type)
                )
            yield row


def fetch(
    requests: DataFrame, source: Source, connections: int = DEFAULT_CONNECTIONS
) -> DataFrame:
    """Fetch each ``path`` and append the ``ApiResponse`` fields as columns.

    At most ``connections`` requests run concurrently. Every action on the result resends the
    requests, so materialize it before reuse.
    """
    schema = f"{requests.schema.toDDL()}, body string, status int, attempts bigint"
    return requests.repartition(connections, "path").mapInArrow(
        partial(_fetch_batches, source), schema
    )
