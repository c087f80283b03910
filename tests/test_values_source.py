"""Tests for the API-backed Spark data source, using saved responses instead of a server."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import datasource

from tallyhouse.sources import api
from tallyhouse.sources.values_source import ResponseReader, read_responses, read_values
from tests.building import collect_sorted
from tests.test_execution_plans import get_executed_plan
from tests.test_extract import IDS, HTTP_SOURCE, save

ORG_UNITS = [f"u{i:03d}" for i in range(250)]
PERIODS = ["201912", "202001", "202002"]
SOURCE_IDS_SCHEMA = "parameter string, source_id string"


def test_dataset_and_period_filter_pushdown_reads_only_matching_responses(
    spark, tmp_path
):
    source = api.FolderSource(str(tmp_path))
    facility_requests = {
        "&orgUnit=".join(["own&period=%s", *ORG_UNITS[offset : offset + 100]])
        for offset in (0, 100, 200)
    }
    for request in [
        *facility_requests,
        "summed&period=%s&orgUnitGroup=g+%%C3%%BC%%7E*",
    ]:
        for period in PERIODS:
            path = f"dataValueSets.json?dataSet={request % period}"
            entries = [
                {"period": period, "value": path[-4:]},
                {"period": "199901", "value": "x"},
            ]
            if (request in facility_requests) == (period != "201912"):
                save(source, path, {"dataValues": entries})
            else:
                # Put a directory at this path so the query fails if the response is read.
                source._system.create_dir(source._file(path))

    ids = [("orgUnit", org_unit) for org_unit in [*ORG_UNITS, "u000", None]] + [
        ("orgUnitGroup", "g ü~*")
    ]
    responses_df = read_responses(
        source, IDS, spark.createDataFrame(ids, SOURCE_IDS_SCHEMA), PERIODS, 2
    )
    values_df = read_values(responses_df)
    facility_values_df = values_df.filter(
        "dataset = 'F-CDRR' AND period >= '202001' AND value <> 'u199'"
    )
    assert collect_sorted(facility_values_df, "period", "request_no", "value") == [
        (period, *request_and_value)
        for period in PERIODS[1:]
        for request_and_value in [(0, "u099"), (2, "u249")]
    ]
    central_responses_df = responses_df.filter(
        "dataset LIKE 'D-%' AND period NOT IN ('202001', '202002')"
    )
    assert collect_sorted(central_responses_df, "ids", "status") == [(["g ü~*"], 200)]
    assert values_df.filter("period = '199901'").isEmpty()
    with pytest.raises(PythonException, match="directory"):
        responses_df.collect()


def test_http_source_omits_password_from_plan_and_fails_on_missing_response(
    spark, tmp_path
):
    (tmp_path / "own-202002&orgUnit=u1").write_text(
        '{"dataValues": [{"period": "202002"}]}'
    )
    ids = replace(IDS, paths=api.RequestPaths(data_values="%s-%s"))
    source = replace(HTTP_SOURCE, base_url=tmp_path.as_uri())
    org_units_df = spark.createDataFrame([("orgUnit", "u1")], SOURCE_IDS_SCHEMA)
    values_df = read_values(read_responses(source, ids, org_units_df, PERIODS))
    february_df = values_df.filter("period = '202002'")
    assert len(
        february_df.collect()
    ) == 1 and HTTP_SOURCE.password not in get_executed_plan(february_df)
    with pytest.raises(
        SparkRuntimeException, match="no usable answer for F-CDRR in 202001"
    ):
        values_df.filter("period = '202001' AND value IS NOT NULL").collect()


def test_reader_plans_partitions_without_enumerating_requests():
    datasets = {"F-CDRR": {"id": "own", "parameter": "orgUnit", "requests": 10**9}}
    reader = ResponseReader(HTTP_SOURCE, "", datasets, PERIODS, "", connections=8)
    unsupported_filters = [
        datasource.EqualTo(("status",), 200),
        datasource.In(("period",), ("202001", None)),
    ]
    assert (
        list(
            reader.pushFilters(
                [datasource.LessThan(("period",), "202002"), *unsupported_filters]
            )
        )
        == unsupported_filters
    )
    assert reader.periods == PERIODS[:2] and len(reader.partitions()) == 8
