from tallyhouse.plans.provenance import form_row_table
from tallyhouse.plans.report_load import load_reports
from tallyhouse.programme import STANDARD_PROGRAMME
from tallyhouse.queries.inputs import Tables
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, MONTHS, write_steady_tables


def test_aggregated_form_rows_are_written_to_few_files_without_shuffle(
    spark, store, tmp_path, many_blocks
):
    tables = Tables(spark, write_steady_tables(tmp_path))
    with recorded_shuffles(spark) as shuffles:
        load_reports(store, tables["data_values"], tables.lookups(), ["F-CDRR"])
    stored_df = store.read(form_row_table(STANDARD_PROGRAMME))
    assert stored_df.count() == ITEM_COUNT and len(stored_df.inputFiles()) < 3 * len(
        MONTHS
    )
    assert count_shuffled_rows(shuffles, "arrivals") == 0
