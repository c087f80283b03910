import gzip
import json
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest

from tallyhouse.llm import warc
from tests.llm.texts import with_conflicting_columns

NOON = datetime(2020, 3, 15, 12, tzinfo=timezone.utc)
PAGES_SCHEMA = "page_id long, url string, html string"


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def build_warc_record(block: bytes, record_type: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nNote: a\r\n\tb\r\ncontent-length:{len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    build_warc_record(b"", "warcinfo"),
    build_warc_record(build_warc_record(b"inner")),
    build_warc_record(Random(1).randbytes(3 << 20)),
]


def test_each_record_is_written_as_gzip_member_at_indexed_offset(spark, tmp_path):
    (tmp_path / "one stream%20ü.warc.gz").write_bytes(
        gzip.compress(b"".join(RECORDS), 1)
    )
    content = b"\r\n".join(RECORDS)
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(content[:99]) + gzip.compress(content[99:], 1)
    )
    archives_df = warc.list_archives(spark, f"{tmp_path}/*.warc.gz")
    archives_df = archives_df.union(archives_df).union(
        spark.createDataFrame([(None,)], "archive string")
    )
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path / "new folder"))

    assert [(row.records, row.error) for row in normalised_df.collect()] == [
        (3, None)
    ] * 2
    for row in normalised_df.collect():
        data = to_local_path(row.archive).read_bytes()
        entries = list(
            map(json.loads, to_local_path(row["index"]).read_text().splitlines())
        )
        members = [data[entry["offset"] :][: entry["length"]] for entry in entries]
        assert (
            list(map(gzip.decompress, members)) == RECORDS and b"".join(members) == data
        )

    filtered_index_df = warc.read_index(normalised_df).filter(
        "type = 'resource' AND length < 1000"
    )
    records = warc.read_records(filtered_index_df, split_bytes=64).collect()
    assert [(row.payload, row.headers["note"]) for row in records] == [
        (build_warc_record(b"inner"), "a b")
    ] * 2


# Synthetic archives that are deliberately corrupt.
@pytest.mark.parametrize(
    ("content", "whole_records"),
    [
        pytest.param(
            gzip.compress(b"".join(RECORDS), 1)[:-5000], 2, id="stream cut off"
        ),
        pytest.param(
            gzip.compress(RECORDS[0] + RECORDS[1][:-20]), 1, id="record cut off"
        ),
        pytest.param(gzip.compress(RECORDS[0] + b"<html>"), 1, id="no version"),
        pytest.param(
            gzip.compress(b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"), 0, id="no length"
        ),
        pytest.param(b"plain text", 0, id="not gzip"),
    ],
)
def test_reports_corruption_and_keeps_preceding_records(
    tmp_path, content, whole_records
):
    (tmp_path / "in.warc.gz").write_bytes(content)
    result = warc.normalise_file(
        f"file:{tmp_path}/in.warc.gz", f"file:{tmp_path}", level=1
    )
    assert result["error"] and result["records"] == whole_records
    assert gzip.decompress(to_local_path(result["archive"]).read_bytes()) == b"".join(
        RECORDS[:whole_records]
    )


def test_recovers_records_after_corruption_and_counts_skipped_bytes(tmp_path):
    # The corrupt fragments are synthetic test data.
    missing_length = b"WARC/1.1\r\nA: b\r\n\r\nbody\n"
    truncated_header = b"WARC/1.0\r\nA: b\r\n"
    corrupt_fragments = [b"stray line\r\n", missing_length, truncated_header, b"glued"]
    content = b"".join(
        fragment + RECORDS[0] + RECORDS[1] for fragment in corrupt_fragments
    )
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(content))
    result = warc.normalise_file(
        f"file:{tmp_path}/in.warc.gz", f"file:{tmp_path}", level=1
    )
    assert (result["records"], result["skipped_bytes"]) == (
        8,
        sum(map(len, corrupt_fragments)),
    ) and result["error"]
    assert gzip.decompress(to_local_path(result["archive"]).read_bytes()) == b"".join(
        RECORDS[:2] * 4
    )


def test_pages_round_trip_with_duplicates_as_revisits_of_max_page_id(spark, tmp_path):
    warc_like_html = "ü\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>é" * 900_000
    rows = [
        (1, "http://a.test/ü b", warc_like_html, "revisit", "3"),
        (3, "http://a.test/\r\nWARC-Type: x", warc_like_html, "response", None),
        (3, "http://a.test/\r\nWARC-Type: x", warc_like_html, "response", None),
        (None, None, warc_like_html, "revisit", "3"),
        (4, None, None, "response", None),
        (5, "", "", "response", None),
        (6, "http://b.test/", long_html, "response", None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA),
        "digest",
        "payload",
    )
    archives_df = warc.write_archives(
        pages_df, str(tmp_path), NOON, min_revisit_bytes=1, archive_bytes=900
    )
    assert archives_df.count() > 2
    index_df = warc.read_index(
        warc.normalise_archives(archives_df, str(tmp_path / "seekable"))
    )
    records = warc.read_records(index_df).collect()

    def build_expected(page_id, _url, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        return (
            str(page_id),
            record_type,
            refers_to,
            digest,
            len(payload),
            payload * (record_type == "response"),
        )

    def extract_actual(row):
        fields = map(
            row.headers.get, ["warc-type", "refers-to-page-id", "warc-payload-digest"]
        )
        content_length = int(row.http_headers["content-length"])
        return str(row.headers.get("page-id")), *fields, content_length, row.payload

    assert sorted(map(extract_actual, records)) == sorted(
        build_expected(*row) for row in rows
    )
    headers_by_page_id = {row.headers.get("page-id"): row.headers for row in records}
    assert (
        headers_by_page_id["1"]["warc-refers-to"]
        == headers_by_page_id["3"]["warc-record-id"]
    )
    assert headers_by_page_id["1"]["warc-target-uri"] == "http://a.test/%C3%BC%20b"
    assert headers_by_page_id["1"]["warc-date"] == "2020-03-15T12:00:00Z"


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), NOON
    )
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path))
    assert warc.read_records(warc.read_index(normalised_df)).isEmpty()
    assert not list(tmp_path.iterdir())
