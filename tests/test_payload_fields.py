import json
from collections import defaultdict
from collections.abc import Iterator

import pytest

from tallyhouse.analytics.payload_fields import detect_schema_drift, profile_fields
from tallyhouse.queries.responses import field_profile_in_ranges, payload_field_profile
from tests.building import build_response_rows, responses, collect_sorted
from tests.comparison import fetch
from tests.test_payloads import UNREADABLE_BODIES

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json(path: str, value) -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPE_NAMES.get(type(value), "number")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json(f"{path}.{name}", member)
    elif isinstance(value, list):
        for entry in value:
            yield from walk_json(f"{path}[]", entry)


def reference_field_profile(rows: list[tuple]) -> list[tuple]:
    occurrences = defaultdict(list)
    for seq, endpoint, _, body in rows:
        try:
            document = json.loads(body or "", parse_constant=int)
        except ValueError:
            document = None
        for path_and_type in (
            walk_json("$", document)
            if isinstance(document, dict)
            else [("$", "unreadable")]
        ):
            occurrences[endpoint, *path_and_type].append(seq)
    return sorted(
        (*key, len(seqs), len(set(seqs)), min(seqs), max(seqs))
        for key, seqs in occurrences.items()
    )


def test_field_profile_matches_reference(spark, data_dir):
    expected = reference_field_profile(fetch(data_dir, "SELECT * FROM api_payloads"))
    assert collect_sorted(payload_field_profile(spark, data_dir)) == expected


def test_byte_range_field_profile_matches_reference(spark, sample_dir):
    response_rows = fetch(sample_dir, "SELECT * FROM api_payloads")
    assert any(len(body or "") > 1 << 12 for *_, body in response_rows)
    assert collect_sorted(
        field_profile_in_ranges(spark, sample_dir, 1 << 12)
    ) == reference_field_profile(response_rows)


@pytest.mark.parametrize("sizes", [(), (0, 7)], ids=["whole", "in ranges"])
def test_field_profile_matches_reference_for_edge_case_keys_numbers_and_nesting(
    spark, sizes
):
    bodies = [
        *UNREADABLE_BODIES,
        '{"a":1,"a":{"b":[]},"A":{},"a.b":[[],[null]],"":{"":true}," \\u00e9\\n\\"":"12"}',
        '{"n":[0,-0.0,1e999,1.5e-400,123456789012345678901234567890123456789012345,0.1]}',
        '{"d":' * 15 + '[{"x":1,"X":"y","x":[1e999]}]' + "}" * 15,
        json.dumps({"d" + ".d" * 9: 1, **json.loads('{"d":' * 10 + "2" + "}" * 10)}),
        '{"o":{"x":[1],"y":"},{","x":{"z":null}},"at":5,"l":[1,2,3,4,5,6],"l":{"at":"\\""}}',
        '{"list":[1,2,3,4,5,6,7,8,]}',
        '{"list":[1,2,3,4,5,6,7,8}}',
        '{"list":[1,2,3,4,x,6,7,8],"list":[]}',
        "{}",
        json.dumps({"wide": [{f"k{i}": i} for i in range(300)]}),
    ]
    response_specs = [
        (endpoint, None, body) for body in bodies for endpoint in ("x", "y", "x")
    ]
    profile_df = profile_fields(responses(spark, *response_specs), *sizes)
    assert collect_sorted(profile_df) == reference_field_profile(
        build_response_rows(*response_specs)
    )


def test_schema_drift_reports_new_retyped_and_missing_fields(spark):
    responses_df = responses(
        spark,
        (
            "county",
            None,
            {"organisationUnits": [{"id": "a", "displayName": "A"}, {"id": None}]},
        ),
        ("county", None, {"organisationUnits": [{"id": 7}]}),
        ("element", "e", {"valueType": "NUMBER"}),
        ("facility", None, None),
    )
    assert collect_sorted(
        detect_schema_drift(profile_fields(responses_df)),
        "path",
        "finding",
        "first_seq",
    ) == [
        ("$.organisationUnits[].displayName", "ignored", 0),
        ("$.organisationUnits[].id", "retyped", 1),
        ("$.organisationUnits[].name", "missing", None),
    ]
