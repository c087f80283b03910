"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = new_checkpoint_path(spark, "scratch")
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage like a checkpoint, but also allows column pruning and gives downstream
    joins the accurate size statistics that Spark uses to decide whether to broadcast. Spark can
    also split a skewed key in a join with a table, but not with an aggregate on that key.
    """
    return _write_and_read(rows, temporary_folder(rows.sparkSession), partition_by)


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class IterationCheckpointer(ExitStack):
    """Checkpoint loop states, deleting each once the next is written, and the last on exit."""

    def materialize(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        folder = temporary_folder(rows.sparkSession)
        materialized = _write_and_read(rows, folder, partition_by)
        self.close()
        self.callback(HadoopFileSystem(rows.sparkSession, folder).release, folder)
        return materialized


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created inside the block on exit."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            HadoopFileSystem(spark, folder).release(folder)
