"""Repartition cells into evenly sized partitions that each hold only a few datasets and months.

Range partitioning would do the same, but its sampling pass computes every cell a second time.
Here the extra pass reads only two columns, to count the values per month.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, split, xxhash64

TASK_COLUMN = "_task"

# Months are hashed into slots, so the number of counts stays bounded however many malformed periods
# there are. A hash collision only means that two months share their partitions.
_NUM_SLOTS = 1024
_FEWEST_CELLS, _MOST_CELLS = 20_000, 400_000


def repartition_by_month(cells: DataFrame, values: DataFrame) -> DataFrame:
    """Repartition the ``cells`` of landed ``values`` by month, adding ``TASK_COLUMN``.

    All cells of a submission end up in the same partition.
    """
    slot = pmod(F.hash("dataset", "period"), lit(_NUM_SLOTS))
    counts = dict(values.groupBy(slot).count().collect())
    bounds = list(
        accumulate((counts.get(slot_id, 0) for slot_id in range(_NUM_SLOTS)), initial=0)
    )
    total = max(bounds[-1], 1)
    cores = cells.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        ceil(total / _FEWEST_CELLS), ceil(total / _MOST_CELLS / cores) * cores
    )

    # Each slot covers a contiguous offset range; a submission hashes to an offset in its slot.
    slot_starts = split(lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    slot_size = greatest(slot_starts[slot + 1] - slot_starts[slot], lit(1))
    offset = slot_starts[slot] + pmod(xxhash64("org_unit"), slot_size)
    partition_id = (offset / (total / num_partitions)).cast("int")
    return cells.withColumn(TASK_COLUMN, partition_id).repartitionById(
        num_partitions, TASK_COLUMN
    )
