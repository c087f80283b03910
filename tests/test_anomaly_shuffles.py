from tallyhouse.models.anomalies import compute_report_signals
from tallyhouse.queries.inputs import Tables
from tallyhouse.workspace import materialize
from tests.shuffles import recorded_shuffles
from tests.steady_reports import DRUGS, ITEM_COUNT, write_steady_tables


def test_report_lines_are_shuffled_only_by_report_and_facility(
    spark, tmp_path, many_blocks
):
    tables = Tables(spark, write_steady_tables(tmp_path)).each(
        "reports", "stock_items", "patient_items"
    )
    with recorded_shuffles(spark) as shuffles:
        report_count = materialize(compute_report_signals(*tables)).count()
    assert report_count == ITEM_COUNT / len(DRUGS)
    assert [shuffle.rows for shuffle in shuffles if shuffle.rows > report_count] == [
        ITEM_COUNT,
        ITEM_COUNT,
    ]
