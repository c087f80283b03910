"""Exactly-once streaming writes to a store, and replay of archived data as a stream."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.store import Change, Store
from tallyhouse.workspace import scratch_scope, temporary_folder


def read_landing(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` or its subfolders, oldest first."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder)


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since the stream's own session has AQE disabled."""
    return Table("batch", dict(batch.dtypes)).empty(spark).union(batch)


def write_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Change, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to the store as one change.

    The change records its batch ID, so a batch that Spark redelivers after a failure is a no-op.
    The checkpoint is kept inside the store because the two are only valid together. With a trigger
    ``interval``, such as "5 minutes", the query keeps running. Otherwise it stops after processing
    all available data, and the next run resumes from the checkpoint.
    """
    progress_key = f"stream {name}"

    def apply_and_record_progress(
        change: Change, batch: DataFrame, batch_id: int
    ) -> None:
        if change.progress.get(progress_key, -1) < batch_id:
            apply_batch(change, batch)
            change.progress[progress_key] = batch_id

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.progress(progress_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than its tables"
            )
        if batch_id == last_batch_id:
            # Already committed, but the batch must be consumed for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        store.apply(
            apply_and_record_progress, _rebind_to_session(store.spark, batch), batch_id
        )

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def replay(
    archive: DataFrame,
    table: Table,
    start: Callable[[DataFrame], StreamingQuery],
    chunks: int = 3,
) -> None:
    """Backfill a streaming job's tables by landing an archive in ``chunks`` increments.

    The archive is split by range on the table's first column, which gives the arrival order. After
    each chunk lands, the job runs until it has caught up, as it would on a schedule.
    """
    spark = archive.sparkSession
    seq_col = col(next(iter(table.columns)))
    first, last = (
        bound or 0 for bound in archive.agg(F.min(seq_col), F.max(seq_col)).first()
    )
    bounds = [
        first + (last + 1 - first) * chunk // chunks for chunk in range(chunks + 1)
    ]
    with scratch_scope(spark):
        folder = temporary_folder(spark)

        def stage_chunk(chunk: int) -> None:
            chunk_df = archive.filter(
                seq_col.between(bounds[chunk], bounds[chunk + 1] - 1)
            )
            # Small row groups let many tasks read a chunk even if only a few tasks wrote it.
            chunk_df.write.option("parquet.block.size", 2**21).parquet(
                f"{folder}/{chunk}"
            )

        run_concurrently(
            spark, (partial(stage_chunk, chunk) for chunk in range(chunks))
        )
        for chunk in range(chunks):
            HadoopFileSystem(spark, folder).rename(
                f"{folder}/{chunk}", f"{folder}/landed/{chunk}"
            )
            start(read_landing(spark, f"{folder}/landed", table)).awaitTermination()
