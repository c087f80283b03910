"""Write web archives (WARC 1.1), make them seekable, and read them in parallel.

An archive gzipped as a single stream is not splittable: one task must read it from the start.
Normalising decompresses it once and writes each record as a separate gzip member, with a sidecar
index of offsets. After that, any task can read any range of records.

Executors stream the files through PyArrow's file systems, so an archive may be larger than memory.
Each task attempt writes to a unique file name, and only the files in the returned DataFrame are
valid output. A failed or retried task can therefore leave an orphaned file, but never a partial or
duplicate record.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_json,
    length,
    lit,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import iter_chunk_slices
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.workspace import materialize

INDEX_SUFFIX = ".index.jsonl"

# Extension fields for a record's page ID, and for the ID of the page whose record holds the payload.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"

# The standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\s*\n")
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20

_INDEX_SCHEMA = (
    "archive string, offset long, length long, type string, id string, uri string"
)
_RECORDS_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, payload_digest string"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 28,
    level: int = 1,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to whole-file gzip archives and return each ``archive`` path.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest key is
    written as a response and the others as revisits of it. A new archive is started after
    ``archive_bytes`` of uncompressed records. A null html gives an empty payload and a null url an
    empty target URI. A null key sorts first and is omitted from its record. Duplicate rows each get
    a record, all of the same type. A very long page is still one record, which a task holds in
    memory in full. Other columns are ignored, and empty input produces no archives.
    """
    payload = coalesce(to_utf8_bytes(html), lit(b""))
    payloads_df = pages_df.select(
        col(key).alias("page"),
        col(url).cast("string").alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", unhex(F.sha1("payload")))

    digests_df = materialize(
        payloads_df.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    digest_counts_df = digests_df.groupBy("digest").agg(
        F.max(struct("page", "url")).alias("original"), count("*").alias("copies")
    )
    originals_df = materialize(digest_counts_df.where("copies > 1").drop("copies"))
    # Join payloads only to the revisits, keyed by page, so duplicate payloads cannot skew the join.
    revisits_df = materialize(
        salted_join(digests_df.drop("url"), originals_df, "digest", "page")
        .where("NOT page <=> original.page")
        .select(struct("page", "digest").alias("copy"), "original")
        .distinct()
    )
    records_df = payloads_df.withColumn("copy", struct("page", "digest")).join(
        revisits_df, "copy", "left"
    )
    write_partition = partial(
        _write_partition,
        folder=HadoopFileSystem(pages_df.sparkSession, folder).qualified(folder),
        date=f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=level,
    )
    return materialize(
        records_df.drop("copy").mapInArrow(write_partition, "archive string")
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
    )
    records = (_format_record(date=date, **page) for page in chain.from_iterable(pages))
    for first_record in records:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        with _open_output(archive) as file, gzip.GzipFile(
            "", "wb", level, file, mtime=0
        ) as stream:
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [archive]})


def _format_record(
    page: object,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    def encode_uri(raw_url: str | None) -> str:
        return quote(raw_url or "", _URI_SAFE_CHARACTERS)

    def make_record_id(page_id: object, page_url: str | None) -> str:
        name = f"{page_id} {encode_uri(page_url)} {date} {digest.hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page, url),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        PAGE_FIELD: page,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["page"], original["url"]),
            "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_FIELD: original["page"],
        }
    return _format_header("WARC/1.1", fields) + block + _RECORD_END


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    sanitised_lines = (" ".join(line.splitlines()) for line in lines)
    return "\r\n".join([first_line, *sanitised_lines]).encode() + _RECORD_END


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``archive`` paths that match ``pattern``, without reading the files."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(col("path").alias("archive"))


def normalise_archives(
    archives_df: DataFrame, folder: str, level: int = 1
) -> DataFrame:
    """Rewrite each ``archive`` into ``folder`` with one gzip member per record, and index it.

    Returns one row per ``source`` with the new ``archive``, its ``index``, the number of ``records``
    and the first ``error``. Records are copied byte for byte, and the source may have any number of
    gzip members. Malformed data is skipped up to the next record and counted in ``skipped_bytes``.
    If the gzip stream itself is truncated or corrupt, the complete records before that point are
    kept. Null paths are ignored, duplicate paths are rewritten once, and empty input gives no rows.
    """
    sources_df = materialize(archives_df.select("archive").dropna().distinct())
    folder = HadoopFileSystem(archives_df.sparkSession, folder).qualified(folder)
    schema = StructType.fromDDL(
        "source string, archive string, index string, "
        "records long, skipped_bytes long, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def rewrite_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                normalise_file(path, folder, level)
                for path in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    # Each row represents a whole file, so size the partition count by files rather than row bytes.
    return materialize(
        sources_df.repartition(max(sources_df.count(), 1)).mapInArrow(
            rewrite_files, schema
        )
    )


def normalise_file(source: str, folder: str, level: int) -> dict:
    """Normalise one archive and return its ``normalise_archives`` row.

    Holds one compressed record in memory at a time.
    """
    name = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    archive = f"{folder}/{quote(name).replace('%', '_').lstrip('._')}-{uuid.uuid4().hex}.warc.gz"
    result = {
        "source": source,
        "archive": archive,
        "index": archive + INDEX_SUFFIX,
        "records": 0,
    }
    result["skipped_bytes"] = 0

    def on_skip(num_bytes: int, reason: str) -> None:
        result["skipped_bytes"] += num_bytes
        result.setdefault("error", reason)

    with _open_input(source) as file, _open_output(archive) as output, _open_output(
        result["index"]
    ) as index:
        decompressed, offset = (
            gzip.GzipFile(fileobj=io.BufferedReader(file, _BUFFER_BYTES)),
            0,
        )
        try:
            for fields, member in _iter_gzip_members(decompressed, level, on_skip):
                entry = {"archive": archive, "offset": offset, "length": len(member)}
                entry["type"], entry["id"] = fields.get("warc-type"), fields.get(
                    "warc-record-id"
                )
                entry["uri"] = fields.get("warc-target-uri")
                output.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                offset, result["records"] = offset + len(member), result["records"] + 1
        except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
            on_skip(0, str(exc))
    return result


def _iter_gzip_members(
    stream: BinaryIO, level: int, on_skip: Callable[[int, str], None]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Only Content-Length delimits a record."""
    while header := _read_next_header(stream, on_skip):
        fields = _parse_fields(header)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            on_skip(len(header), "a record has no Content-Length")
            continue

        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _BUFFER_BYTES))
            if not chunk:
                bytes_read = len(header) + int(fields["content-length"]) - remaining
                on_skip(bytes_read, "the last record is cut off")
                return
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_RECORD_END), compressor.flush()]
        )


def _read_next_header(stream: BinaryIO, on_skip: Callable[[int, str], None]) -> bytes:
    """Read from the next WARC version line through a blank line; return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_BUFFER_BYTES):
        if version := (
            _VERSION_LINE.match(line) if header else _VERSION_LINE.search(line)
        ):
            if header or version.start():
                on_skip(
                    len(header) + version.start(),
                    "a record begins inside something else",
                )
            header[:] = version.group()
        elif header:
            header += line
            if not line.strip():
                break
        elif line.strip():
            on_skip(len(line), "a record does not begin with a WARC version")
    return bytes(header)


def _read_header(first_line: bytes, stream: BinaryIO) -> bytes:
    """Read all lines up to and including the first blank one."""
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    return b"".join(lines)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, keyed by lowercase name. Indented lines continue a value."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_index(normalised_df: DataFrame) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``type``, ``id`` and ``uri``."""

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(
            batch["index"].to_pylist() for batch in batches
        ):
            with io.BufferedReader(_open_input(path), _BUFFER_BYTES) as file:
                while lines := file.readlines(_BUFFER_BYTES):
                    yield pa.record_batch({"line": pa.array(lines, pa.string())})

    paths_df = normalised_df.select("index").repartition(max(normalised_df.count(), 1))
    lines_df = paths_df.mapInArrow(read_lines, "line string")
    return lines_df.select(from_json("line", _INDEX_SCHEMA).alias("entry")).select(
        "entry.*"
    )


def read_records(index_df: DataFrame, split_bytes: int = 1 << 24) -> DataFrame:
    """Read the records listed in ``index_df``, which may be filtered, in splits of ``split_bytes``.

    Each row has ``archive``, ``offset``, ``headers`` and ``http_headers`` (keyed by lowercase name),
    ``payload``, and ``payload_digest``, the base32 SHA-1 of the payload bytes actually read.
    """
    entries_df = materialize(index_df.select("archive", "offset", "length"))
    total_bytes = entries_df.agg(F.sum("length")).first()[0] or 0
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    split_id = expr(f"offset div {split_bytes:d}")
    partitioned_df = entries_df.repartition(
        total_bytes // split_bytes + 1, "archive", split_id
    )
    read_partition = partial(_read_partition, schema=to_arrow_schema(schema))
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, schema
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    records, buffered_bytes = [], 0
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(_open_input(archive), _BUFFER_BYTES) as file:
            for entry in archive_entries:
                file.seek(entry["offset"])
                record = zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                records.append(entry | _parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record.removesuffix(_RECORD_END))

    def read_fields() -> dict[str, str]:
        return _parse_fields(_read_header(stream.readline(), stream))

    headers = read_fields()
    http_headers = (
        read_fields()
        if headers.get("content-type", "").startswith("application/http")
        else {}
    )
    payload = stream.read()
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": b32encode(sha1(payload).digest()).decode(),
    }


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is an unescaped URI, to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), ":/@"))


def _open_input(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


def _open_output(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None, buffer_size=_BUFFER_BYTES)
