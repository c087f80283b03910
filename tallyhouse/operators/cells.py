"""Transform landed values into cells. A cell is one measure of one element in one unit's report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.functions.periods import add_period_bounds
from tallyhouse.functions.text import lowercase_columns
from tallyhouse.functions.values import parse_typed_values
from tallyhouse.operators.keys import keep_latest_by_key
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.sifting import sift
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

# High-cardinality columns come first, so sorts resolve most comparisons on the leading column.
CELL_KEY = ("org_unit", "element", "period", "category", "dataset")
CELL_COLUMNS = ("seq", "dataset", "org_unit", "period", "element", "category", "value")


def filter_reported_values(values: DataFrame) -> DataFrame:
    """Drop null values so that they never overwrite an earlier value. Empty strings are kept."""
    return values.filter(col("value").isNotNull())


def decode_categories(
    values: DataFrame, category_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``combo`` by its ``category``, ignoring case. An inner join drops unlisted combos."""
    lookup = lowercase_columns(category_map, "combo").withColumnRenamed(
        "combo", "known_combo"
    )
    # With plain equality Spark would add a null check, which lowercases every combo a second time.
    join_condition = col("combo").eqNullSafe(col("known_combo"))
    return (
        lowercase_columns(values, "combo")
        .join(lookup, join_condition, how)
        .drop("combo", "known_combo")
    )


def cell_versions(values: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return every version of each cell, including resends and corrections."""
    return decode_categories(filter_reported_values(values), category_map).select(
        *CELL_COLUMNS
    )


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """Keep the latest version of each cell, even if it is invalid and an earlier one was valid."""
    return keep_latest_by_key(cells, CELL_KEY, ["seq"])


def stage_cells(values: DataFrame, category_map: DataFrame) -> DataFrame:
    """Return the current row for each cell, with period bounds and a typed value where valid."""
    return parse_typed_values(
        add_period_bounds(dedupe_cells(cell_versions(values, category_map)))
    )


def cell_history(versions: DataFrame) -> DataFrame:
    """Return one row per value change for each cell that was ever corrected.

    Most cells have a single version. Counting by key hash filters those out without shuffling their
    string columns; a hash collision only adds a false positive, which the exact steps then remove.
    """
    hashed = versions.withColumn("cell_hash", xxhash64(*CELL_KEY))
    duplicate_hashes = (
        hashed.groupBy("cell_hash").count().filter(col("count") > 1).drop("count")
    )
    window = BlockedWindow(CELL_KEY, ["seq"])
    with small_tasks(versions):
        duplicate_hashes = materialize(duplicate_hashes)
        candidates, _ = sift(hashed, duplicate_hashes, ["cell_hash"])
        # Inner join, because Spark would push a semi join below the prefilter and shuffle every row.
        matched_versions = candidates.join(duplicate_hashes, "cell_hash")
        blocks = window.split(materialize(matched_versions.drop("cell_hash")))
        with_previous = window.previous(blocks, "value", "previous_value")
        changes = materialize(
            with_previous.filter(~col("value").eqNullSafe(col("previous_value")))
        )
    numbered = window.running_sums(changes, version=lit(1))
    return (
        window.following(numbered, "seq", "superseded_seq")
        .dropna(how="all", subset=["previous_value", "superseded_seq"])
        .select(
            "seq",
            "dataset",
            "org_unit",
            "period",
            "element",
            "category",
            col("version").cast("int"),
            "value",
            "previous_value",
            "superseded_seq",
        )
    )
