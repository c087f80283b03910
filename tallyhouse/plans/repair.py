"""Remove the duplicate and orphaned rows that repeated or failed loads left in the report tables.

Each row gets the first ``outcome`` that applies: ``orphan`` if it has no header, ``superseded`` if
a later header has the same dataset, facility and month, ``conflict`` if its report has conflicting
items for its product, ``repeat`` for all but one of a set of exact duplicates, or else ``kept``.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators.keys import duplicate_keys, union_all
from tallyhouse.operators.routing import REPORT_KEY
from tallyhouse.operators.sifting import sift
from tallyhouse.operators.skew import salted_join
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Snapshot, Store
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

# The target store table for each report table, and the product key column for each item table.
_STORED_TABLES = {
    schemas.REPORTS: schemas.STORED_REPORTS,
    schemas.REPORT_LOGS: schemas.STORED_LOGS,
    schemas.STOCK_ITEMS: schemas.STORED_STOCK_ITEMS,
    schemas.PATIENT_ITEMS: schemas.STORED_PATIENT_ITEMS,
}
_PRODUCT_COLUMNS = {schemas.STOCK_ITEMS: "drug_id", schemas.PATIENT_ITEMS: "regimen_id"}

REPAIRABLE_TABLES = tuple(table.name for table in _STORED_TABLES)
QUARANTINE_TABLES = {
    table: Table(f"set_aside_{table.name}", {**table.columns, "outcome": "string"})
    for table in _STORED_TABLES
}


def repair_reports(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Store the valid rows of ``REPAIRABLE_TABLES`` and write the rest to ``QUARANTINE_TABLES``.

    Nothing is committed unless the result passes ``validate_reports``.
    """

    def repair_all(change: Change) -> None:
        headers = materialize(_rank_headers(tables[schemas.REPORTS.name]))

        def repair_table(table: Table) -> None:
            df = table.conform(tables[table.name])
            suspect_df, clean_df = sift(
                df, _find_suspect_report_ids(table, df, headers), ["report_id"]
            )
            if table is not schemas.REPORTS:
                clean_df = clean_df.join(headers, "report_id")
            classified = materialize(_classify_rows(table, suspect_df, headers))
            valid_df = union_all([clean_df, classified.filter("outcome = 'kept'")])
            invalid_df = classified.filter("outcome <> 'kept'")
            change.replace_all(
                {_STORED_TABLES[table]: valid_df, QUARANTINE_TABLES[table]: invalid_df}
            )

        run_concurrently(
            change.spark, (partial(repair_table, table) for table in _STORED_TABLES)
        )
        validate_reports(change)

    with small_tasks(*(tables[name] for name in REPAIRABLE_TABLES)):
        store.apply(repair_all)


def _rank_headers(reports: DataFrame) -> DataFrame:
    """Return each ``report_id`` with its key, flagging the latest per key as ``current``."""
    headers = reports.select("report_id", *REPORT_KEY)
    duplicates, unique = sift(
        headers, materialize(duplicate_keys(headers, REPORT_KEY)), REPORT_KEY
    )
    keyed = duplicates.select("report_id", struct(*REPORT_KEY).alias("report"))
    latest = keyed.groupBy("report").agg(F.max("report_id").alias("latest"))
    ranked = salted_join(keyed, latest, "report", "report_id")
    ranked = ranked.select(
        "report_id", "report.*", expr("report_id = latest").alias("current")
    )
    return ranked.unionByName(unique.withColumn("current", lit(True)))


def _find_suspect_report_ids(
    table: Table, df: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the ``report_id`` of every potentially invalid row. Only keys are shuffled."""
    if table is schemas.REPORTS:
        return headers.filter("NOT current OR report_id IS NULL")
    dedup_key = (
        col(_PRODUCT_COLUMNS[table])
        if table in _PRODUCT_COLUMNS
        else F.hash(*table.columns)
    )
    keys = df.select("report_id", dedup_key.alias("identity"))
    ids_with_duplicates = duplicate_keys(keys, keys.columns).select("report_id")
    report_ids = df.select("report_id").distinct()
    unmatched_ids = report_ids.join(headers.filter("current"), "report_id", "left_anti")
    return materialize(ids_with_duplicates.union(unmatched_ids))


def _classify_rows(table: Table, df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the report key and the ``outcome`` to each row."""
    df = table.conform(df)
    if table is schemas.REPORTS:
        joined = df.join(headers.select("report_id", "current"), "report_id")
        return joined.withColumn("outcome", expr("IF(current, 'kept', 'superseded')"))

    # Exact duplicates are combined map-side; a join on the row id then flags the one to keep.
    numbered = materialize(df.withColumn("row", monotonically_increasing_id()))
    deduped = materialize(
        numbered.groupBy(*table.columns).agg(F.min("row").alias("row"))
    )
    flagged = numbered.join(
        deduped.select("row", lit(True).alias("first")), "row", "left"
    )

    item_key = struct("report_id", *filter(None, [_PRODUCT_COLUMNS.get(table)])).alias(
        "item"
    )
    version_counts = deduped.groupBy(item_key).agg(count("*").alias("versions"))
    join_condition = col("item.report_id") == col("report_id")
    item_status = version_counts.join(headers, join_condition, "left").drop("report_id")
    outcome = (
        when(col("current").isNull(), "orphan")
        .when(~col("current"), "superseded")
        .when((col("versions") > 1) & lit(table in _PRODUCT_COLUMNS), "conflict")
        .when(col("first").isNull(), "repeat")
        .otherwise("kept")
    )
    joined = salted_join(flagged.select("*", item_key), item_status, "item", "row")
    return joined.withColumn("outcome", outcome)


def validate_reports(snapshot: Snapshot) -> None:
    """Raise ``ValueError`` if any report or item is duplicated, or any row has no header."""
    headers = snapshot.read(schemas.STORED_REPORTS)
    violations = {"repeated reports": duplicate_keys(headers, REPORT_KEY)}
    for table, product_col in _PRODUCT_COLUMNS.items():
        items = snapshot.read(_STORED_TABLES[table])
        violations[f"repeated {table.name}"] = duplicate_keys(
            items, ["report_id", product_col]
        )
    for table in (schemas.REPORT_LOGS, *_PRODUCT_COLUMNS):
        report_ids = snapshot.read(_STORED_TABLES[table]).select("report_id").distinct()
        violations[f"{table.name} without a header"] = report_ids.join(
            headers, "report_id", "left_anti"
        )
    labels = union_all(
        [df.select(lit(name).alias("fault")) for name, df in violations.items()]
    )
    if failures := sorted(row.fault for row in labels.distinct().collect()):
        raise ValueError(f"the store has {', '.join(failures)}")


def repair_summary(store: Store) -> DataFrame:
    """Return a repair's row counts and pack or patient totals per table, report and outcome."""
    table_dfs = []
    for table, stored_table in _STORED_TABLES.items():
        valid_df = table.conform(store.read(stored_table)).withColumn(
            "outcome", lit("kept")
        )
        combined_df = valid_df.unionByName(store.read(QUARANTINE_TABLES[table]))
        table_dfs.append(combined_df.withColumn("source_table", lit(table.name)))
    return (
        union_all(table_dfs)
        .groupBy("source_table", "report_id", "outcome")
        .agg(
            count("*").alias("row_count"),
            sum_decimal(coalesce("dispensed_packs", "total")).alias("quantity"),
        )
    )
