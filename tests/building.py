"""Test helpers for building tables and DataFrames from Python rows and injecting store failures."""

import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import API_PAYLOADS, INPUT_TABLES, NUMBER, Table
from tallyhouse.sources.store import Store

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    NUMBER: pa.decimal128(18, 4),
}


def arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in records]
        if dtype == NUMBER:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, rows_by_table: Mapping[Table, list]) -> str:
    """Write every input table to ``folder``. Tables missing from ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        rows = arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(rows, folder / f"{table.name}.parquet")
    return str(folder)


def build_response_rows(*payloads: tuple) -> list[tuple]:
    """Build numbered rows from (endpoint, request key, body), serializing dict bodies as JSON."""
    return [
        (seq, endpoint, key, json.dumps(body) if isinstance(body, dict) else body)
        for seq, (endpoint, key, body) in enumerate(payloads)
    ]


def responses(spark: SparkSession, *payloads: tuple) -> DataFrame:
    return create_df(spark, API_PAYLOADS, build_response_rows(*payloads))


def build_site_list(*codes: int | None) -> dict:
    """Build a site list response body, deriving IDs and names from the site codes."""
    units = [{"id": f"u{n}", "code": n and str(n), "name": f"Site {n}"} for n in codes]
    return {"organisationUnits": units}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    tuples = map(tuple, selected.collect())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


class Outage(Exception):
    pass


class FlakyStore(Store):
    """A store at the same root whose writes to ``table`` raise after ``good_writes`` successes."""

    def __init__(self, store: Store, table: Table, good_writes: int = 0):
        super().__init__(store.spark, store.root)
        self.table, self.good_writes = table, good_writes

    def write_folders(self, table: Table, df: DataFrame) -> list[str]:
        folders = super().write_folders(table, df)
        if table is self.table:
            self.good_writes -= 1
            if self.good_writes < 0:
                raise Outage
        return folders
