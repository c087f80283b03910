"""A log of the values ingested by a stream, laid out for fast lookups by org unit.

The log is partitioned by month, and each file is sorted by ``shard``, a hash of the org unit.
When filtering on a few shards, Parquet's page index skips the rest. Handling one late-arriving
value therefore reads only a page or two per file, regardless of the partition's size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from tallyhouse.functions.periods import add_period_bounds
from tallyhouse.operators.keys import keep_latest_by_key, union_all
from tallyhouse.operators.routing import SUBMISSION_KEY
from tallyhouse.schemas import Table, text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Snapshot
from tallyhouse.workspace import materialize

_VALUE_KEY = ("org_unit", "element", "period", "combo", "dataset")
_NUM_SHARDS = 1 << 14
# Above this many requested shards, few pages can be skipped, so the whole month is scanned.
_SMALL_SHARD_COUNT = 64


def value_log_table(name: str) -> Table:
    columns = {"seq": "bigint", **text_columns(*_VALUE_KEY, "value"), "shard": "int"}
    return Table(name, {**columns, "period_begin": "date"}, ("period_begin",))


def _shard_id() -> Column:
    return pmod(F.hash("org_unit"), lit(_NUM_SHARDS))


def _sort_by_shard(values: DataFrame) -> DataFrame:
    return values.withColumn("shard", _shard_id()).sortWithinPartitions(
        "period_begin", "shard"
    )


def record(change: Change, log: Table, batch: DataFrame) -> DataFrame:
    """Compact fragmented log partitions, append a batch, and return the affected submissions."""
    for month in change.fragmented(log):
        latest = keep_latest_by_key(change.read(log, {month}), _VALUE_KEY, ["seq"])
        change.replace(log, _sort_by_shard(latest), {month})
    values = add_period_bounds(batch)
    submissions = values.select(*SUBMISSION_KEY, "period_begin").distinct()
    steps = partial(change.append, log, _sort_by_shard(values)), partial(
        materialize, submissions
    )
    return run_concurrently(change.spark, steps)[1]


def read_logged_values(snapshot: Snapshot, log: Table, keys: DataFrame) -> DataFrame:
    """Read a superset of the values matching the ``org_unit`` and ``period_begin`` in ``keys``."""
    shards = F.slice(collect_set(_shard_id()), 1, _SMALL_SHARD_COUNT + 1)
    month_shards = dict(
        keys.groupBy(col("period_begin").cast("string")).agg(shards).collect()
    )
    prunable = {
        month: ids
        for month, ids in month_shards.items()
        if len(ids) <= _SMALL_SHARD_COUNT
    }
    scans = [
        snapshot.read(
            log, {(month,) for month in month_shards if month not in prunable}
        )
    ]
    if prunable:
        shard_list = ", ".join(map(str, sorted(set().union(*prunable.values()))))
        df = snapshot.read(log, {(month,) for month in prunable})
        scans.append(df.filter(f"shard IN ({shard_list}) OR shard IS NULL"))
    return union_all(scans)
