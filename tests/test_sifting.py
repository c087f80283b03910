from tallyhouse import schemas
from tallyhouse.operators import sifting
from tallyhouse.plans import reassign
from tallyhouse.plans.provenance import form_row_table
from tallyhouse.plans.report_load import load_reports
from tallyhouse.programme import STANDARD_PROGRAMME
from tallyhouse.queries.inputs import Tables
from tests.building import collect_sorted
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, MONTHS, write_steady_tables


def test_undersized_bitmap_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sifting, "_WORDS", 2)
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS key")
    keys_df = spark.range(50).selectExpr("CAST(nullif(id, 0) AS int) AS key")
    candidates_df, unmatched_df = sifting.sift(df, keys_df, ["key"])
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
    assert unmatched_df.count() > 400 and not set(collect_sorted(unmatched_df)) & set(
        collect_sorted(keys_df)
    )


def test_reassignment_shuffles_only_affected_form_rows(spark, store, tmp_path):
    tables = Tables(spark, write_steady_tables(tmp_path))
    load_reports(store, tables["data_values"], tables.lookups())
    store.replace_tables({schemas.FACILITY: tables["facility"].filter("id <> 1")})
    with recorded_shuffles(spark) as shuffles:
        store.apply(reassign.reassign_reports)
    changes_df = store.read(reassign.ALTERED_REPORTS)
    assert collect_sorted(changes_df, "facility_id", "change") == [
        (1, "removed")
    ] * len(MONTHS)
    assert store.read(form_row_table(STANDARD_PROGRAMME)).count() == ITEM_COUNT
    assert count_shuffled_rows(shuffles, "arrivals") < ITEM_COUNT / 4
