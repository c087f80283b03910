from tallyhouse import task_sizes
from tallyhouse.models.imputation import impute_consumption
from tallyhouse.queries.inputs import Tables
from tests.shuffles import recorded_shuffles, count_shuffled_rows
from tests.steady_reports import ITEM_COUNT, write_steady_tables


def test_imputation_shuffles_series_once_and_scales_partitions_with_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "_FILE_BYTES_PER_PARTITION", 300)
    lines = Tables(spark, write_steady_tables(tmp_path)).stock_lines()
    with recorded_shuffles(spark) as shuffles:
        impute_consumption(lines)
    assert count_shuffled_rows(shuffles, "facility_id", "drug_id") == ITEM_COUNT
    assert (
        min(shuffle.partitions for shuffle in shuffles)
        >= task_sizes.estimate_partition_count(lines)
        > 16
    )
