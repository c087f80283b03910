from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse import workspace
from tallyhouse.operators.keys import replace_by_key
from tallyhouse.schemas import Table
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.store import Change, WriteConflictError, Snapshot
from tests.building import Outage, create_df, collect_sorted

NOTES_TABLE = Table(
    "notes", {"part": "string", "key": "int", "text": "string"}, ("part",)
)
UNPARTITIONED_TABLE = Table("other", NOTES_TABLE.columns)


def test_missing_directory_reads_as_empty_store(store):
    assert store.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert collect_sorted(store.read(NOTES_TABLE)) == []
    assert store.progress("job", "not begun") == "not begun"


def test_upsert_rewrites_only_affected_partitions(spark, store):
    special_partition = "b/c=%2F *ü[1]"
    initial_rows = [
        ("a", 1, "kept"),
        (special_partition, 2, "old"),
        (special_partition, 3, "kept"),
        (None, 4, "old"),
    ]
    store.replace_tables({NOTES_TABLE: create_df(spark, NOTES_TABLE, initial_rows)})
    unaffected_dirs = Snapshot(store).folders_of(NOTES_TABLE, {("a",)})

    with store.change() as txn:
        txn.upsert(
            NOTES_TABLE,
            create_df(
                spark, NOTES_TABLE, [(special_partition, 2, "new"), (None, 4, "new")]
            ),
            ["key"],
        )

    expected = [
        (None, 4, "new"),
        ("a", 1, "kept"),
        (special_partition, 2, "new"),
        (special_partition, 3, "kept"),
    ]
    assert collect_sorted(store.read(NOTES_TABLE)) == expected
    assert Snapshot(store).folders_of(NOTES_TABLE, {("a",)}) == unaffected_dirs
    assert len(store.unused_folders(NOTES_TABLE)) == 2


def test_deleting_last_row_empties_partition(spark, store):
    df = create_df(spark, NOTES_TABLE, [("a", 1, "gone")])
    store.replace_tables({NOTES_TABLE: df})
    with store.change() as txn:
        txn.upsert(NOTES_TABLE, NOTES_TABLE.empty(spark), ["key"], replaced=df)
    assert collect_sorted(store.read(NOTES_TABLE)) == []


def test_failed_transaction_rolls_back_all_tables(spark, store):
    df = create_df(spark, NOTES_TABLE, [("a", 1, "text")])
    with pytest.raises(Outage), store.change() as txn:
        txn.append(NOTES_TABLE, df)
        txn.replace(UNPARTITIONED_TABLE, df)
        txn.progress["job"] = "done"
        assert collect_sorted(txn.read(NOTES_TABLE)) == collect_sorted(df)
        raise Outage
    assert (
        collect_sorted(store.read(NOTES_TABLE))
        == collect_sorted(store.read(UNPARTITIONED_TABLE))
        == []
    )
    assert store.progress("job") is None


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, store):
    store.replace_tables(
        {UNPARTITIONED_TABLE: create_df(spark, UNPARTITIONED_TABLE, [("a", 1, "old")])}
    )
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    store.replace_tables({UNPARTITIONED_TABLE: snapshot_df.replace("old", "new")})
    assert collect_sorted(
        snapshot_df.union(store.read(UNPARTITIONED_TABLE)), "text"
    ) == [("new",), ("old",)]


def test_conflicting_concurrent_commit_is_rejected(store):
    first_txn = Change(store)
    second_txn = Change(store)
    first_txn.progress["job"], second_txn.progress["job"] = "first", "second"
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()


def test_concurrent_transactions_on_disjoint_partitions_both_commit(spark, store):
    store.replace_tables(
        {NOTES_TABLE: create_df(spark, NOTES_TABLE, [("a", 1, "old"), ("b", 2, "old")])}
    )
    first_txn = Change(store)
    second_txn = Change(store)
    stale_txn = Change(store)
    for txn, row in ((first_txn, ("a", 1, "first")), (second_txn, ("b", 2, "second"))):
        txn.upsert(NOTES_TABLE, create_df(spark, NOTES_TABLE, [row]), ["key"])
        txn.append(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, [row]))
        txn.progress[row[2]] = "done"
    stale_txn.append(UNPARTITIONED_TABLE, stale_txn.read(NOTES_TABLE, {("a",)}))
    first_txn.publish()
    second_txn.publish()
    with pytest.raises(WriteConflictError, match="notes"):
        stale_txn.publish()
    assert (
        collect_sorted(store.read(NOTES_TABLE))
        == collect_sorted(store.read(UNPARTITIONED_TABLE))
        == [
            ("a", 1, "first"),
            ("b", 2, "second"),
        ]
    )
    assert Snapshot(store).progress == {"first": "done", "second": "done"}


def test_conflicting_transaction_retries_on_latest_version(spark, store):
    def copy_with_concurrent_write(txn: Change) -> None:
        txn.replace(UNPARTITIONED_TABLE, txn.read(NOTES_TABLE))
        if not txn.version:
            store.replace_tables(
                {NOTES_TABLE: create_df(spark, NOTES_TABLE, [("a", 1, "meanwhile")])}
            )

    store.apply(copy_with_concurrent_write)
    assert collect_sorted(store.read(UNPARTITIONED_TABLE)) == [("a", 1, "meanwhile")]


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    state_df = spark.range(1)
    with workspace.IterationCheckpointer() as checkpointer:
        for _ in range(3):
            state_df = checkpointer.materialize(state_df.selectExpr("id + 1 AS id"))
        assert (
            collect_sorted(state_df) == [(3,)]
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_replace_by_key_nulls_columns_missing_from_batch(spark):
    target_df = create_df(spark, NOTES_TABLE, [("a", 1, "old"), ("a", 2, "kept")])
    batch_df = create_df(spark, NOTES_TABLE, [("b", 1)]).drop("text")
    assert collect_sorted(replace_by_key(target_df, batch_df, ["key"])) == [
        ("a", 2, "kept"),
        ("b", 1, None),
    ]


def test_temp_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = workspace.materialize(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with workspace.scratch_scope(spark):
        workspace.materialize_concurrently(spark.range(3), spark.range(4))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 2


def test_release_does_not_delete_non_temporary_directory(spark, tmp_path):
    HadoopFileSystem(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
