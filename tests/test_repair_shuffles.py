from tallyhouse import schemas
from tallyhouse.plans import repair
from tallyhouse.queries.inputs import Tables
from tests.building import collect_sorted
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, write_steady_tables


def test_valid_items_shuffle_only_for_header_join_and_month_partitioning(
    spark, store, tmp_path
):
    tables = Tables(spark, write_steady_tables(tmp_path))
    input_tables = {name: tables[name] for name in repair.REPAIRABLE_TABLES}
    items_df = input_tables["stock_items"]
    input_tables["stock_items"] = items_df.union(
        items_df.filter("report_id = 3 AND drug_id = 1")
    )
    with recorded_shuffles(spark) as shuffles:
        repair.repair_reports(store, input_tables)
    quarantined_df = store.read(repair.QUARANTINE_TABLES[schemas.STOCK_ITEMS])
    assert collect_sorted(quarantined_df, "report_id", "drug_id", "outcome") == [
        (3, 1, "repeat")
    ]
    assert store.read(schemas.STORED_STOCK_ITEMS).count() == ITEM_COUNT
    assert count_shuffled_rows(shuffles, "dispensed_packs") < 2.1 * ITEM_COUNT
