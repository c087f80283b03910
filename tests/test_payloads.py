import pytest

from tallyhouse.analytics.quality import payload_audit
from tallyhouse.operators.scope import aggregatable_elements
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.schemas import UNREADABLE_RESPONSES
from tallyhouse.sources import payloads
from tests.building import responses, collect_sorted

VALID_BODY = '{"dataValues":[{"value":"1"},{"value":"2"}]}'
# Synthetic, deliberately corrupted response bodies.
UNREADABLE_BODIES = [
    None,
    "",
    "null",
    '""',
    "12",
    "<html>Gateway timeout</html>",
    *(VALID_BODY[:length] for length in range(1, len(VALID_BODY))),
    f"{VALID_BODY} x",
    VALID_BODY + VALID_BODY,
    f"{VALID_BODY},{VALID_BODY}",
    f"{VALID_BODY}]}}",
    f"[{VALID_BODY}]",
    VALID_BODY + '],"x":[1',
    VALID_BODY + '],"errors":[{"a":1}',
    VALID_BODY + '],"closed":true} <html>',
    VALID_BODY + ',{"closed":true}]}',
    VALID_BODY.replace('"', "'"),
    VALID_BODY.replace('"2"', "tru"),
    VALID_BODY.replace('"2"', "NaN"),
    VALID_BODY.replace('"2"', '"a\\x"'),
    VALID_BODY.replace('"2"', '"a\nb"'),
    VALID_BODY.replace("}]", "},]"),
    VALID_BODY.replace("}]", "} x]"),
]


def value_responses(spark, bodies):
    return responses(spark, *(("datavalues", "F-CDRR", body) for body in bodies))


def test_body_that_is_not_a_single_json_object_yields_no_partial_rows(spark):
    responses_df = value_responses(spark, [f" {VALID_BODY}\n", *UNREADABLE_BODIES])
    assert collect_sorted(payloads.scan_data_values(responses_df), "payload_seq") == [
        (0,),
        (0,),
    ]
    assert {
        body
        for (body,) in collect_sorted(
            payloads.filter_unreadable_responses(responses_df), "body"
        )
    } == set(UNREADABLE_BODIES)


def test_entries_and_quarantine_share_a_single_parse(spark, store):
    parser = Sieve()
    entries_df = payloads.scan_data_values(
        value_responses(spark, [VALID_BODY, "{}", *UNREADABLE_BODIES]), parser.scan
    )
    for _ in range(2):
        store.apply(parser.quarantine)
    assert collect_sorted(entries_df, "payload_seq", "value") == [(0, "1"), (0, "2")]
    assert collect_sorted(
        store.read(UNREADABLE_RESPONSES), "payload_seq", "body"
    ) == list(enumerate(UNREADABLE_BODIES, 2))
    for df in (entries_df, parser.unreadable()):
        assert "from_json" not in df._jdf.queryExecution().executedPlan().toString()


def test_valid_object_without_values_array_is_readable(spark):
    bodies = ["{}", '{"dataValues":null}', '{"dataValues":"none"}', '{"dataValues":{}}']
    audit_df = payload_audit(value_responses(spark, [*bodies, '{"dataValues":[]}']))
    assert collect_sorted(audit_df, "state") == [("no_values",)] * 4 + [("ok",)]


def test_scan_preserves_entry_positions_and_values(spark):
    long_text = ' "Ünï"\n\\ \U0001f48a' * 2000
    entries = [{"value": long_text, "extra": [1]}, {}, {"value": None}, {"value": ""}]
    scanned_df = payloads.scan_data_values(
        value_responses(spark, [{"dataValues": entries}])
    )
    assert collect_sorted(scanned_df, "position", "value") == [
        (0, long_text),
        (1, None),
        (2, None),
        (3, ""),
    ]


def test_arrival_order_sorts_correctly_across_full_payload_seq_range(spark):
    expected = [(-(2**63), 0), (-1, 2**31 - 1), (0, 0), (0, 1), (2**63 - 1, 2**31 - 1)]
    df = spark.createDataFrame(expected[::-1], "payload_seq bigint, position int")
    assert df.orderBy(payloads.arrival_order()).collect() == expected


def test_catalog_entry_uses_latest_name_even_if_null(spark):
    initial_units = [
        {"id": "a", "name": "Old"},
        {"id": "b", "name": "Kept"},
        {"name": "No id"},
    ]
    responses_df = responses(
        spark,
        ("county", None, {"organisationUnits": initial_units}),
        (
            "county",
            None,
            {"organisationUnits": [{"id": "a", "name": "New"}, {"id": "a"}]},
        ),
    )
    assert collect_sorted(payloads.scan_catalog(responses_df, "county")) == [
        ("a", None),
        ("b", "Kept"),
    ]
    with pytest.raises(ValueError, match="wards"):
        payloads.list_catalogs(responses_df, ["county", "wards"])


def test_aggregatable_elements_exclude_dates_and_ignore_failed_responses(spark):
    responses_df = responses(
        spark,
        (
            "metadata",
            "set",
            {"dataElements": [{"id": element_id} for element_id in "abcdd"]},
        ),
        ("metadata", "set", {"status": "ERROR"}),
        ("element", "a", {"valueType": "DATE"}),
        ("element", "b", {"valueType": "DATE"}),
        ("element", "b", {}),
        ("element", "c", {"valueType": "DATETIME"}),
    )
    aggregatable_df = aggregatable_elements(
        payloads.scan_dataset_metadata(responses_df),
        payloads.scan_element_types(responses_df),
    )
    assert collect_sorted(aggregatable_df) == [
        ("set", "c", "DATETIME"),
        ("set", "d", None),
    ]
