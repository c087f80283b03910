"""Task sizing based on the in-memory size of rows rather than their size on disk.

A numeric row takes about ten bytes in Parquet but several hundred in a hash table or a sort.
Spark's defaults of 128 MB of input or 64 MB of shuffle data per task would therefore expand to
gigabytes and spill. With these limits, more input produces more tasks instead of larger ones.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_MOST_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffle data is about four times the size of the same rows in Parquet.
_FILE_BYTES_PER_PARTITION = 2 << 20
_MOST_LOOKUP_BYTES = 32 << 20


@dataclass
class _SessionConfState:
    """A session's original settings and its number of active ``small_tasks`` blocks."""

    earlier: dict[str, str | None]
    blocks: int = 0


_lock = Lock()
_session_states: dict[SparkSession, _SessionConfState] = {}


def _input_size_bytes(rows: DataFrame) -> int:
    """Return the total input file size of ``rows``, ignoring sources of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        src.relation().sizeInBytes()
        for src in sources
        if src.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < default_size)


def estimate_partition_count(*frames: DataFrame) -> int:
    """Estimate the shuffle partition count from input file size, with at least one per core."""
    cores = frames[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, sum(map(_input_size_bytes, frames)) // _FILE_BYTES_PER_PARTITION)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table for a join with a much larger one."""
    can_broadcast = (
        table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    is_small = 0 < _input_size_bytes(table) <= _MOST_LOOKUP_BYTES
    return table.hint("broadcast") if can_broadcast and is_small else table


@contextmanager
def small_tasks(*frames: DataFrame) -> Iterator[None]:
    """Temporarily cap the session's partition sizes for actions on ``frames``.

    Smaller sizes already set on the session are preserved. Blocks may nest or overlap across
    threads; the original settings are restored when the last one exits.
    """
    spark = frames[0].sparkSession
    num_partitions = estimate_partition_count(*frames)
    conf = spark.conf
    with _lock:
        if spark not in _session_states:
            original = {
                name: conf.get(name, None) for name in (*_MOST_BYTES, _FIRST_PARTITIONS)
            }
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            for name, limit in _MOST_BYTES.items():
                conf.set(
                    name,
                    (
                        min(limit, parse_bytes(original[name]))
                        if original[name]
                        else limit
                    ),
                )
            _session_states[spark] = _SessionConfState(original)
        configured = conf.get(_FIRST_PARTITIONS, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if num_partitions > int(configured):
            conf.set(_FIRST_PARTITIONS, num_partitions)
        _session_states[spark].blocks += 1
    try:
        yield
    finally:
        with _lock:
            _session_states[spark].blocks -= 1
            if not _session_states[spark].blocks:
                for name, value in _session_states.pop(spark).earlier.items():
                    if value is None:
                        conf.unset(name)
                    else:
                        conf.set(name, value)
