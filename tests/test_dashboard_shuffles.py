from tallyhouse.operators.running_totals import apply_deltas, to_signed_deltas
from tallyhouse.plans.dashboard_upkeep import (
    COUNTED_DASHBOARDS,
    enable_incremental_updates,
)
from tallyhouse.queries.inputs import Tables
from tests.shuffles import recorded_shuffles, count_shuffled_rows, get_shuffles
from tests.steady_reports import ITEM_COUNT, write_steady_tables


def test_dashboards_are_aggregated_and_written_in_one_shuffle(spark, tmp_path):
    store = Tables(spark, write_steady_tables(tmp_path)).copied(
        "reports", "stock_items"
    )
    with recorded_shuffles(spark) as shuffles:
        enable_incremental_updates(store)
    assert (
        count_shuffled_rows(shuffles, "facility_id")
        == store.read(COUNTED_DASHBOARDS).count()
        == 2 * ITEM_COUNT
    )


def test_totals_and_deltas_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    totals, deltas = (
        to_signed_deltas(spark.range(row_count), ["id"], "id", 1)
        for row_count in (100, 60)
    )
    assert (
        count_shuffled_rows(get_shuffles(apply_deltas(totals, deltas, ["id"]))) == 160
    )
