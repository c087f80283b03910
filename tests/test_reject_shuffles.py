from tallyhouse import schemas
from tallyhouse.operators.forms import form_rows
from tallyhouse.operators.rejects import rejected_cells
from tallyhouse.operators.routing import Lookups
from tallyhouse.queries.inputs import Tables
from tallyhouse.workspace import materialize
from tests.building import create_df, collect_sorted
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, write_steady_tables


def test_rejected_cells_shuffles_measures_only_for_conflicting_items(spark, tmp_path):
    tables = Tables(spark, write_steady_tables(tmp_path))
    elements_df = tables["element_map"].union(
        create_df(spark, schemas.ELEMENT_MAP, [("twin", "cdrr", 1)])
    )
    lookups = Lookups.prepare(*tables.each("category_map", "facility"), elements_df)
    duplicate_df = create_df(
        spark,
        schemas.DATA_VALUES,
        [(ITEM_COUNT, "F-CDRR", "u1", "202401", "twin", "c", "9")],
    )
    form_rows_df = materialize(
        form_rows(tables["data_values"].union(duplicate_df), lookups)
    )
    with recorded_shuffles(spark) as shuffles:
        rejects_df = rejected_cells(form_rows_df)
    assert collect_sorted(rejects_df, "seq", "element", "reason") == [
        (0, "e1", "duplicate_target")
    ]
    assert (
        count_shuffled_rows(shuffles, "count_seq")
        + count_shuffled_rows(shuffles, "count_winner")
        < 10
    )
