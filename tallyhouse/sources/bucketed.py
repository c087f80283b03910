"""Read and write input folders in which frequently joined tables are co-bucketed.

Once a header table is too large to broadcast, every query shuffles both it and its item tables.
This module shuffles them once, into the same number of buckets by join key. ``scan_table`` detects
bucketed tables, so Spark can use a bucketed join. The files remain plain Parquet for other readers.
"""

import hashlib
import json
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyhouse import schemas
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem

# Groups of tables that share a bucket count, with each table mapped to its join key.
CO_BUCKETED_TABLES = (
    dict.fromkeys(
        (
            schemas.REPORTS,
            schemas.REPORT_LOGS,
            schemas.STOCK_ITEMS,
            schemas.PATIENT_ITEMS,
        ),
        "report_id",
    ),
    {schemas.PROCUREMENT: "id", schemas.PROCUREMENT_ITEMS: "procurement_id"},
)
BUCKET_ROWS = 2_000_000

_LAYOUT_FILE = "_buckets.json"
# One task reads a whole bucket, so cap bucket size at this multiple of the target row count.
_MAX_SKEW_FACTOR = 4


def read_bucketed(spark: SparkSession, table: Table, folder: str) -> DataFrame | None:
    """Register and read a bucketed table, or return ``None`` if ``folder`` is not bucketed."""
    if not any(table in join_keys for join_keys in CO_BUCKETED_TABLES):
        return None
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(f"{folder}/{_LAYOUT_FILE}"):
        return None
    layout = json.loads(fs.read_text(f"{folder}/{_LAYOUT_FILE}"))
    location = fs.qualified(folder)
    name = _catalog_name(table, location)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet
            CLUSTERED BY (`{layout["key"]}`) SORTED BY (`{layout["key"]}`)
            INTO {layout["buckets"]:d} BUCKETS LOCATION {{location}}""",
        location=location,
    )
    return spark.table(name)


def write_bucketed(
    spark: SparkSession,
    tables: dict[Table, DataFrame],
    data_dir: str,
    bucket_rows: int = BUCKET_ROWS,
) -> dict[str, int | None]:
    """Write ``tables`` to a new input folder and return each bucket count (``None`` if unbucketed).

    The largest table in each ``CO_BUCKETED_TABLES`` group targets ``bucket_rows`` rows per bucket.
    Tables outside these groups are written unbucketed. So are tables where a hot key would create
    an oversized bucket, because only a shuffle join can split a skewed key.
    """
    writers = {
        table.name: partial(_write_unbucketed, df) for table, df in tables.items()
    }
    for join_keys in CO_BUCKETED_TABLES:
        group = [table for table in join_keys if table in tables]
        max_rows = max(
            run_concurrently(spark, (tables[table].count for table in group)), default=0
        )
        num_buckets = max(
            math.ceil(max_rows / bucket_rows), spark.sparkContext.defaultParallelism
        )
        for table in group:
            bucket_spec = join_keys[table], num_buckets, _MAX_SKEW_FACTOR * bucket_rows
            writers[table.name] = partial(
                _write_buckets, table, tables[table], *bucket_spec
            )
    actions = (
        partial(write, f"{data_dir}/{name}.parquet") for name, write in writers.items()
    )
    return dict(zip(writers, run_concurrently(spark, actions), strict=True))


def _write_unbucketed(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder)


def _write_buckets(
    table: Table, rows: DataFrame, key: str, buckets: int, most_rows: int, folder: str
) -> int | None:
    bucket_sizes = rows.groupBy(pmod(F.hash(key), lit(buckets))).count()
    if not bucket_sizes.filter(col("count") > most_rows).isEmpty():
        return _write_unbucketed(rows, folder)
    fs = HadoopFileSystem(rows.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    location = fs.qualified(folder)
    # repartition and bucketBy use the same hash, so each bucket is written as one sorted file.
    writer = (
        table.conform(rows)
        .repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(_catalog_name(table, location), "parquet", path=location)
    fs.write_text(
        f"{folder}/{_LAYOUT_FILE}", json.dumps({"key": key, "buckets": buckets})
    )
    return buckets


def _catalog_name(table: Table, location: str) -> str:
    return (
        f"tallyhouse_{table.name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    )
