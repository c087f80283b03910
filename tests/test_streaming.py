"""Tests for streaming jobs with out-of-order data, crashes and replayed micro-batches."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.operators.facilities import with_parent_code
from tallyhouse.queries import streams
from tallyhouse.queries.facilities import SYNC_STANDALONE_SITES_SQL
from tallyhouse.queries.inputs import Tables
from tallyhouse.sources.store import Change, Snapshot
from tallyhouse.streaming import activity, alerts, ingest, reports, value_log
from tallyhouse.streaming.runner import read_landing, write_batches
from tests.awkward_tables import generate_edge_case_rows
from tests.building import (
    FlakyStore,
    Outage,
    arrow_table,
    build_response_rows,
    responses,
    collect_sorted,
    build_site_list,
)
from tests.comparison import assert_matches_sql, connect
from tests.small_network import (
    CELLS,
    RUN_TS,
    build_value_responses,
    build_value_rows,
)


class LandingDirectory:
    """A streaming source directory that receives one Parquet file per call to `add`."""

    def __init__(self, spark, folder: Path, table: schemas.Table = schemas.DATA_VALUES):
        self.folder = folder / "landing"
        self.table = table
        self.folder.mkdir()
        self.stream = read_landing(spark, str(self.folder), table)

    def add(self, rows: list) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(arrow_table(self.table, rows), self.folder / "_incoming")
        (self.folder / "_incoming").rename(self.folder / f"{file_index}.parquet")


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Run a stream that fails after the store commit but before Spark checkpoints the batch."""

    def run_until_crash(start_query):
        original_publish = Change.publish

        def publish_then_fail(txn):
            original_publish(txn)
            raise Outage

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Change, "publish", publish_then_fail)
            start_query().awaitTermination()

    return run_until_crash


# Each case is (job, result reader, lookup factory, reference SQL for the expected result).
ORDER_INDEPENDENT_JOBS = [
    (
        ingest.keep_latest_cells,
        lambda store: store.read(ingest.LATEST_CELLS),
        lambda tables: [tables["category_map"]],
        streams.STREAM_LATEST_CELLS_SQL,
    ),
    (
        reports.keep_stock_reports,
        lambda store: reports.with_revisions(store, schemas.STORED_STOCK_ITEMS),
        lambda tables: [tables.lookups()],
        streams.STREAM_STOCK_REPORTS_SQL,
    ),
    (
        reports.keep_central_patients,
        reports.central_patient_totals,
        lambda tables: [tables.lookups()],
        streams.STREAM_CENTRAL_PATIENTS_SQL,
    ),
    (
        activity.keep_entry_counts,
        lambda store: store.read(activity.ENTRY_COUNTS),
        None,
        streams.STREAM_ENTRY_COUNTS_SQL,
    ),
    (
        activity.keep_entry_sessions,
        lambda store: store.read(activity.ENTRY_SESSIONS),
        None,
        streams.STREAM_ENTRY_SESSIONS_SQL,
    ),
    (
        activity.keep_report_pairs,
        lambda store: store.read(activity.REPORT_PAIRS),
        None,
        streams.STREAM_REPORT_PAIRING_SQL,
    ),
]


@pytest.mark.parametrize(
    "case", ORDER_INDEPENDENT_JOBS, ids=lambda case: case[0].__name__
)
def test_job_is_order_independent_and_idempotent_on_replay(
    spark, store, tmp_path, awkward_dir, crash_after_publishing, monkeypatch, case
):
    monkeypatch.setattr("tallyhouse.sources.store.COMPACT_AFTER", 1)
    job, read_result, get_lookups, reference_sql = case
    lookups = get_lookups(Tables(spark, awkward_dir)) if get_lookups else []
    rows = generate_edge_case_rows(seed=1)[schemas.DATA_VALUES]
    Random(2).shuffle(rows)
    landing = LandingDirectory(spark, tmp_path)

    def start_query():
        return job(landing.stream, store, *lookups)

    landing.add(rows[:1500])
    start_query().awaitTermination()
    landing.add(rows[1500:3900])
    crash_after_publishing(start_query)
    start_query().awaitTermination()
    for batch in ([], rows[3900:]):
        landing.add(batch)
        start_query().awaitTermination()

    with connect(awkward_dir) as connection:
        columns = connection.sql(reference_sql).columns
    assert_matches_sql(read_result(store).select(columns), reference_sql, awkward_dir)


@pytest.mark.parametrize(
    ("job", "dataset", "lookup"),
    [
        (ingest.keep_latest_cells, "F-CDRR", lambda lookups: [lookups.category_map]),
        (reports.keep_stock_reports, "F-CDRR", lambda lookups: [lookups]),
        (reports.keep_central_patients, "D-MAPS", lambda lookups: [lookups]),
        (activity.keep_entry_sessions, "F-CDRR", lambda lookups: []),
        (activity.keep_report_pairs, "F-CDRR", lambda lookups: []),
    ],
)
def test_late_row_does_not_rewrite_month_partition(
    spark, store, tmp_path, lookups, job, dataset, lookup
):
    sites_df = spark.range(200).selectExpr(
        "concat('u', id) AS org_unit", "id AS site_id", "id AS parent_id"
    )
    cell = (
        ("202002", "drug", "count")
        if dataset == "F-CDRR"
        else ("202002", "regimen", "total")
    )
    rows = [(seq, dataset, f"u{seq % 200}", *cell, "1", RUN_TS) for seq in range(201)]
    landing = LandingDirectory(spark, tmp_path)
    cumulative_row_counts = []
    for batch in (rows[:200], rows[200:]):
        landing.add(batch)
        job(
            landing.stream, store, *lookup(replace(lookups, sites=sites_df))
        ).awaitTermination()
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(store.root).rglob("*.parquet")
            )
        )
    assert (
        cumulative_row_counts[0] >= 200
        and 0 < cumulative_row_counts[1] - cumulative_row_counts[0] < 10
    )


def test_responses_are_ingested_exactly_once_despite_crashes(
    spark, store, tmp_path, lookups, crash_after_publishing
):
    response_rows = build_response_rows(
        ("datavalues", "F-CDRR", None), *build_value_responses(CELLS[:5])
    )
    landing = LandingDirectory(spark, tmp_path, schemas.API_PAYLOADS)

    def start_query(target_store=store):
        return ingest.ingest_payloads(
            landing.stream, target_store, lookups.category_map
        )

    landing.add(response_rows[:3])
    with pytest.raises(StreamingQueryException):
        start_query(FlakyStore(store, ingest.INGESTED_CELLS)).awaitTermination()
    assert store.read(ingest.INGESTED_CELLS).isEmpty()
    crash_after_publishing(start_query)
    start_query().awaitTermination()
    landing.add(response_rows[3:])
    start_query().awaitTermination()

    assert collect_sorted(store.read(ingest.INGESTED_CELLS), "payload_seq") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert collect_sorted(store.read(schemas.UNREADABLE_RESPONSES), "payload_seq") == [
        (0,)
    ]


def test_invalid_correction_retracts_total_and_log_is_compacted(
    spark, store, tmp_path, lookups, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store.COMPACT_AFTER", 1)
    landing = LandingDirectory(spark, tmp_path)
    steps = [
        ("u2", "30", [(30, 1)]),
        ("u3", "5", [(35, 2)]),
        ("u2", "?", [(5, 1)]),
        ("u3", "", []),
    ]
    for seq, (org_unit, value, expected_totals) in enumerate(steps):
        landing.add(
            build_value_rows(
                [("D-MAPS", org_unit, "regimen", "total", value)], first_seq=seq
            )
        )
        reports.keep_central_patients(landing.stream, store, lookups).awaitTermination()
        assert (
            collect_sorted(reports.central_patient_totals(store), "total", "sites")
            == expected_totals
        )
    assert len(Snapshot(store).folders_of(reports.CENTRAL_PATIENT_LOG)) == 2


def test_alert_state_persists_across_batches(
    spark, store, tmp_path, lookups, many_blocks, crash_after_publishing
):
    batches = [
        [("202001", "5"), ("202001", "0"), ("202002", "-1")],
        [("202001", "9"), ("202002", "0"), ("202003", "n/a"), ("202002", "4")],
        [("202002", "3"), ("2020Q1", "0"), ("202004", "0")],
    ]
    landing = LandingDirectory(spark, tmp_path)
    seq = iter(range(100))

    def start_query():
        return alerts.raise_stockout_alerts(landing.stream, store, lookups.category_map)

    for batch in batches:
        landing.add(
            [
                (next(seq), "F-CDRR", "u", period, "e", "count", value)
                for period, value in batch
            ]
        )
        crash_after_publishing(start_query)
        start_query().awaitTermination()
    alert_rows = collect_sorted(store.read(alerts.STOCKOUT_ALERTS), "seq", "alert")
    assert alert_rows == [(1, "out"), (6, "restocked"), (9, "out")]


def test_batches_use_aqe_and_stale_checkpoint_is_rejected(spark, store, tmp_path):
    landing = LandingDirectory(spark, tmp_path)
    plan_node_names = []

    def capture_plan_root(txn, batch_df):
        plan_node_names.append(
            batch_df.distinct()._jdf.queryExecution().executedPlan().nodeName()
        )

    landing.add(build_value_rows(CELLS))
    write_batches(landing.stream, store, "fresh", capture_plan_root).awaitTermination()
    assert plan_node_names == ["AdaptiveSparkPlan"]

    with store.change() as txn:
        txn.progress["stream stale"] = 5
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        write_batches(
            landing.stream, store, "stale", capture_plan_root
        ).awaitTermination()


def test_site_id_is_stable_across_batches(spark, store, tmp_path):
    landing = LandingDirectory(spark, tmp_path, schemas.API_PAYLOADS)
    site_lists = [
        ("standalone", None, build_site_list(9)),
        ("standalone", None, build_site_list(1, 9)),
    ]
    for response in build_response_rows(*site_lists):
        landing.add([response])
        ingest.keep_standalone_sites(landing.stream, store).awaitTermination()
    sites_df = with_parent_code(store.read(schemas.FACILITY))
    assert collect_sorted(sites_df, "id", "mflcode", "parent_mfl") == [
        (1, "9", "9"),
        (2, "1", "1"),
    ]


def test_streaming_sync_matches_batch_sync_except_for_generated_ids(spark, data_dir):
    streamed_df = streams.stream_standalone_sync(spark, data_dir)
    assert streamed_df.select("id").distinct().count() == streamed_df.count()
    sql_without_ids = f"SELECT * EXCLUDE (id) FROM ({SYNC_STANDALONE_SITES_SQL})"
    assert_matches_sql(streamed_df.drop("id"), sql_without_ids, data_dir)


def test_late_cell_scans_small_fraction_of_month_partition(spark, store):
    log_table = reports.FACILITY_STOCK_LOG
    rows_per_month = 600_000
    cell_exprs = (
        "id AS seq",
        "concat('u', id % 6000) AS org_unit",
        "'202002' AS period",
        "'1' AS value",
    )
    dimension_exprs = "'F-CDRR' AS dataset", "'drug' AS element", "'count' AS combo"
    store.apply(
        value_log.record,
        log_table,
        spark.range(0, rows_per_month, 1, 1).selectExpr(*cell_exprs, *dimension_exprs),
    )
    with store.change() as txn:
        late_df = spark.range(rows_per_month, rows_per_month + 1).selectExpr(
            *cell_exprs, *dimension_exprs
        )
        affected_keys = value_log.record(txn, log_table, late_df)
        logged_df = value_log.read_logged_values(txn, log_table, affected_keys)
        assert logged_df.toArrow()["org_unit"].to_pylist().count("u0") == 101
        leaf_nodes = logged_df._jdf.queryExecution().executedPlan().collectLeaves()
        assert leaf_nodes.size() == 1
        assert (
            leaf_nodes.head().metrics().apply("numOutputRows").value()
            < rows_per_month / 10
        )
