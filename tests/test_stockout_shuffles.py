from datetime import date

from tallyhouse import task_sizes
from tallyhouse.models.stockouts import predict_stockouts
from tallyhouse.queries.inputs import Tables
from tests.shuffles import recorded_shuffles
from tests.steady_reports import write_steady_tables


def test_training_data_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(task_sizes, "_FILE_BYTES_PER_PARTITION", 300)
    lines_df = Tables(spark, write_steady_tables(tmp_path)).stock_lines()
    with recorded_shuffles(spark) as shuffles:
        predict_stockouts(lines_df, date(2024, 5, 1))
    assert (
        min(shuffle.partitions for shuffle in shuffles)
        >= task_sizes.estimate_partition_count(lines_df)
        > 16
    )
