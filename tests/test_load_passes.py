"""Tests for the number of passes a load makes over cells and form rows. All data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    udf,
)

from tallyhouse.operators.forms import form_rows
from tallyhouse.plans.provenance import form_row_table
from tallyhouse.plans.report_load import load_reports
from tallyhouse.programme import STANDARD_PROGRAMME
from tallyhouse.queries.inputs import Tables
from tallyhouse.schemas import ARRIVAL_SEQ
from tests.building import collect_sorted
from tests.steady_reports import ITEM_COUNT, write_steady_tables


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, write_steady_tables(tmp_path))


def test_load_computes_each_cell_once(spark, store, tables):
    call_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(seq):
        call_count.add(1)
        return seq

    values_df = tables["data_values"].withColumn("seq", count_calls("seq"))
    load_reports(store, values_df, tables.lookups(), ["F-CDRR"])
    assert call_count.value == ITEM_COUNT


def test_load_writes_form_rows_once(store, tables):
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as mock_write:
        load_reports(store, tables["data_values"], tables.lookups(), ["F-CDRR"])
    assert (
        sum(
            "arrivals" in call.args[0]._df.columns for call in mock_write.call_args_list
        )
        == 1
    )
    assert store.read(form_row_table(STANDARD_PROGRAMME)).count() == ITEM_COUNT


@pytest.mark.parametrize("vectorized", ["true", "false"])
def test_narrow_and_wide_sequence_numbers_are_read_back_as_same_type(
    store, tables, configure, vectorized
):
    configure({"spark.sql.parquet.enableVectorizedReader": vectorized})
    values_df = tables["data_values"]
    is_early_period = col("period") <= "202403"
    # Repeated sequence numbers are dictionary-encoded, which uses a different Spark decoding path.
    narrow_df = values_df.filter(is_early_period).withColumn(
        "seq", expr("IF(period = '202401', 7L, seq)")
    )
    wide_df = values_df.filter(~is_early_period).withColumn(
        "seq", expr(f"CAST(seq + {10**25} AS {ARRIVAL_SEQ})")
    )
    for batch_df in (narrow_df, wide_df):
        load_reports(store, batch_df, tables.lookups(), ["F-CDRR"])
    stored_df = store.read(form_row_table(STANDARD_PROGRAMME)).filter("count_seq > 0")
    assert collect_sorted(stored_df, "count_seq") == collect_sorted(
        narrow_df, "seq"
    ) + collect_sorted(wide_df, "seq")


def test_skewed_month_is_partitioned_evenly_with_few_months_per_partition(
    spark, tables, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.dealing._FEWEST_CELLS", 100)
    monkeypatch.setattr("tallyhouse.operators.dealing._MOST_CELLS", 1000)
    values_df = spark.range(12_000).selectExpr(
        "id AS seq",
        "'F-CDRR' AS dataset",
        "concat('u', id) AS org_unit",
        "string(202401 + least(id DIV 1000, 5)) AS period",
        "'e1' AS element",
        "'c' AS combo",
        "'1' AS value",
    )
    form_rows_df = form_rows(values_df, tables.lookups(), by_month=True)
    by_partition = form_rows_df.withColumn("task", spark_partition_id()).groupBy("task")
    _, row_counts, month_counts = zip(
        *collect_sorted(by_partition.agg(count("*"), count_distinct("period")))
    )
    assert (
        sum(row_counts) == 12_000 and max(row_counts) < 1200 and max(month_counts) <= 2
    )
