"""Tests that parsing a response body in byte ranges matches parsing the whole body."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tallyhouse.plans.quarantine import Sieve
from tallyhouse.sources import json_ranges, large_payloads, payloads
from tests.building import responses, collect_sorted
from tests.test_payloads import VALID_BODY, UNREADABLE_BODIES, value_responses

# Strings that resemble JSON syntax, and odd- and even-length runs of backslashes.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "\\" * 7,
    "],[",
    '"},{"value":"',
    "{",
    "ü\U0001f48a",
    " ",
    "\n",
]


def build_edge_case_bodies() -> list[str]:
    rng = Random(1)

    def generate_text() -> str:
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(4)))

    def generate_entries() -> list[dict]:
        extras = [
            {},
            {"x": [[generate_text()], {"dataValues": [{"value": "inner"}]}]},
            {"period": 5},
        ]
        return [
            {"value": generate_text(), **rng.choice(extras)}
            for _ in range(rng.randrange(5))
        ]

    valid_bodies = []
    for _ in range(30):
        members = {
            "dataValues": generate_entries(),
            generate_text(): generate_entries(),
            "pager": {"a": 1, generate_text(): [2, 3]},
        }
        members = rng.sample([*members.items(), ("note", generate_text())], 3)
        dump_options = {
            "ensure_ascii": rng.random() < 0.5,
            "indent": rng.choice([None, 1]),
        }
        valid_bodies.append(json.dumps(dict(members), **dump_options))
    # Simulate corruption by dropping or replacing one character.
    corrupted_bodies = [
        body[:offset] + rng.choice(["", *'",:[]{}\\x']) + body[offset + 1 :]
        for body in valid_bodies
        for offset in rng.sample(range(len(body)), 5)
    ]
    special_cases = [
        "{}",
        '{"dataValues":[]}',
        '{"dataValues":[ ]}',
        '{"dataValues":[,]}',
        '{"dataValues":[{},,{}]}',
        '{"dataValues":[null,{},null]}',
        '{"dataValues":{"a":1,"b":2}}',
        '{"dataValues":[{"value":"1"}}}',
        '{"pager":{"a":1,},"dataValues":[{"value":"1"}]}',
        '{"data\\u0056alues":[{"value":"escaped name"}]}',
        '{"dataValues":[{"value":"first"}],"dataValues":[{"value":"last"}]}',
        json.dumps({"dataValues": [{"value": "\\" * 700}, {"value": "after"}]}),
    ]
    return [
        VALID_BODY,
        f" {VALID_BODY}\n",
        *UNREADABLE_BODIES,
        *valid_bodies,
        *corrupted_bodies,
        *special_cases,
    ]


@pytest.mark.parametrize("range_bytes", [5, 64])
def test_entries_positions_and_errors_are_independent_of_range_boundaries(
    spark, range_bytes
):
    responses_df = value_responses(spark, build_edge_case_bodies())
    whole_parser = Sieve()
    range_parser = Sieve(-1, range_bytes)
    expected = collect_sorted(
        payloads.scan_data_values(responses_df, whole_parser.scan)
    )
    assert (
        collect_sorted(payloads.scan_data_values(responses_df, range_parser.scan))
        == expected
    )
    assert collect_sorted(range_parser.unreadable()) == collect_sorted(
        whole_parser.unreadable()
    )
    assert len(expected) > 100 and whole_parser.unreadable().count() > 100


def test_only_large_bodies_are_split_and_each_task_parses_a_small_chunk(
    spark, monkeypatch
):
    units = [{"id": f"u{i}", "name": f'St. "{i}", {{A}}'} for i in range(20_000)]
    responses_df = responses(
        spark,
        ("facility", None, {"organisationUnits": units}),
        ("facility", None, {"organisationUnits": [{"id": "u0", "name": "Renamed"}]}),
    )
    captured_dfs = []
    original_split = json_ranges.split_bodies
    monkeypatch.setattr(
        large_payloads,
        "split_bodies",
        lambda df: captured_dfs.extend(original_split(df)) or captured_dfs,
    )
    catalog_df = payloads.list_catalogs(
        responses_df, ["facility"], Sieve(100_000, 10_000).scan
    )
    expected_names = {unit["id"]: unit["name"] for unit in units} | {"u0": "Renamed"}
    assert dict(collect_sorted(catalog_df, "source_id", "name")) == expected_names

    outlines_df, chunks_df = captured_dfs
    assert collect_sorted(outlines_df, "outline") == [('{"organisationUnits": [22]}',)]
    chunk_count, max_length = chunks_df.agg(count("*"), F.max(length("text"))).first()
    assert chunk_count > 80 and max_length < 10_100


def test_scan_files_reads_byte_ranges_and_returns_no_entries_for_truncated_file(
    spark, tmp_path
):
    body = json.dumps({"sites": [{"id": "\\" * (i % 9)} for i in range(300)]})
    (tmp_path / "all sites.json").write_text(body)
    (tmp_path / "cut.json").write_text(body[:-1])
    entries_df, files_df = large_payloads.scan_files(
        spark, f"{tmp_path}/*.json", "sites", ["id"], 100
    )
    assert collect_sorted(entries_df, "position", "id") == [
        (n, "\\" * (n % 9)) for n in range(300)
    ]
    assert [readable for _, readable in collect_sorted(files_df)] == [True, False]
