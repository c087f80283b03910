import pytest
from pyspark.sql.functions import expr

from tallyhouse import schemas
from tallyhouse.queries import dashboards
from tallyhouse.queries.inputs import Tables
from tallyhouse.sources.bucketed import write_bucketed
from tests.building import collect_sorted
from tests.comparison import assert_matches_sql
from tests.test_execution_plans import get_executed_plan


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_bucketed_report_and_order_joins_avoid_shuffle(spark, awkward_dir):
    lines = dashboards.bucketed_lines(spark, awkward_dir)
    assert get_executed_plan(lines).count(
        "SortMergeJoin"
    ) == 3 and "Exchange" not in get_executed_plan(lines)
    assert_matches_sql(lines, dashboards.BUCKETED_LINES_SQL, awkward_dir)
    assert (
        get_executed_plan(Tables(spark, awkward_dir).stock_lines()).count("Exchange")
        == 2
    )


def test_bucketing_persists_across_sessions_and_skips_skewed_tables(
    spark, awkward_dir, tmp_path
):
    unbucketed = Tables(spark, awkward_dir)
    bucketed = Tables(spark, str(tmp_path / "it's new"))
    skewed_key = expr("IF(regimen_id < 2, 0, report_id)")
    tables = {
        schemas.REPORTS: unbucketed["reports"],
        schemas.STOCK_ITEMS: unbucketed["stock_items"],
        schemas.PATIENT_ITEMS: unbucketed["patient_items"].withColumn(
            "report_id", skewed_key
        ),
        schemas.FACILITY: unbucketed["facility"],
    }
    bucket_counts = write_bucketed(spark, tables, bucketed.data_dir, bucket_rows=100)
    assert bucket_counts == {
        "reports": 14,
        "stock_items": 14,
        "patient_items": None,
        "facility": None,
    }
    with pytest.raises(FileExistsError):
        write_bucketed(
            spark, {schemas.REPORTS: unbucketed["reports"]}, bucketed.data_dir
        )

    # Simulate a new session. Dropping an external table leaves its files in place.
    for table in spark.sql("SHOW TABLES LIKE 'tallyhouse_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert "Exchange" not in get_executed_plan(bucketed.stock_lines())
    assert collect_sorted(bucketed.stock_lines()) == collect_sorted(
        unbucketed.stock_lines()
    )
    assert collect_sorted(bucketed["patient_items"]) == collect_sorted(
        tables[schemas.PATIENT_ITEMS]
    )
