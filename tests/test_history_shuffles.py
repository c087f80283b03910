from tallyhouse import schemas
from tallyhouse.operators.cells import cell_history, cell_versions
from tallyhouse.queries.inputs import Tables
from tallyhouse.workspace import materialize
from tests.building import create_df, collect_sorted
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, write_steady_tables


def test_cell_history_does_not_shuffle_values_of_single_version_cells(spark, tmp_path):
    tables = Tables(spark, write_steady_tables(tmp_path))
    update_df = create_df(
        spark,
        schemas.DATA_VALUES,
        [(ITEM_COUNT, "F-CDRR", "u1", "202401", "e1", "c", "9")],
    )
    values_df = tables["data_values"].union(update_df)
    versions_df = materialize(cell_versions(values_df, tables["category_map"]))
    with recorded_shuffles(spark) as shuffles:
        history_df = cell_history(versions_df)
    assert collect_sorted(history_df, "seq", "version", "value") == [
        (0, 1, "1"),
        (ITEM_COUNT, 2, "9"),
    ]
    assert count_shuffled_rows(shuffles, "value") < 20
