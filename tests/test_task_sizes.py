from tallyhouse import task_sizes
from tallyhouse.task_sizes import estimate_partition_count, small_tasks
from tallyhouse.workspace import materialize

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_overlapping_contexts_only_lower_partition_sizes_and_restore_config(
    spark, configure
):
    configure({MAX_PARTITION_BYTES_KEY: "1g", ADVISORY_PARTITION_SIZE_KEY: "4k"})
    original_conf = spark.conf.getAll
    first_context = small_tasks(spark.range(1))
    second_context = small_tasks(spark.range(1))
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        ) == (str(8 << 20), "4096")
    assert spark.conf.getAll == original_conf


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "_FILE_BYTES_PER_PARTITION", 4000)
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("xxhash64(id) h")) for n in (5000, 50_000)
    )
    assert (
        estimate_partition_count(large_df)
        >= 8 * estimate_partition_count(small_df)
        >= 80
    )
