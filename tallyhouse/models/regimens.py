"""Regression and clustering models based on facilities' patient counts per regimen."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from tallyhouse.analytics.figures import (
    filter_facility_patient_lines,
    aggregate_reported_measure,
)
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.session import run_concurrently, register_pickle_by_value
from tallyhouse.workspace import materialize

register_pickle_by_value(__name__)

# Per-task limits: observations per matrix multiplication, and cells buffered before a flush.
_ROWS_PER_CHUNK = 1024
_MAX_BUFFERED_CELLS = 1 << 22


def _patients_by_regimen(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate per key to total ``patient_months`` and ``mix``, an array of (regimen, patients)."""
    entry = struct("regimen_id", col("patients").cast("double").alias("patients"))
    return (
        lines.groupBy(*keys, "regimen_id")
        .agg(sum_decimal("total").alias("patients"))
        .groupBy(*keys)
        .agg(
            sum_decimal("patients").alias("patient_months"),
            collect_list(entry).alias("mix"),
        )
    )


class _CrossProductAccumulator:
    """Accumulates the cross products of (1, packs, patients per regimen) for one drug."""

    def __init__(self):
        self.regimens = pd.Index([], dtype="int64")
        self.matrix = np.zeros((2, 2))

    def add(self, observations: pa.RecordBatch) -> None:
        regimens, patients = (
            field.to_numpy() for field in observations["mix"].flatten().flatten()
        )
        self.regimens = self.regimens.append(pd.Index(regimens)).unique()
        design = np.zeros((len(observations), 2 + len(self.regimens)))
        design[:, 0], design[:, 1] = 1.0, observations["packs"]
        rows = observations["mix"].value_parent_indices()
        design[rows, 2 + self.regimens.get_indexer(regimens)] = patients
        self.matrix = np.pad(self.matrix, (0, design.shape[1] - len(self.matrix)))
        self.matrix += design.T @ design

    def cells(self, drug_id: int) -> pa.RecordBatch:
        """Return sparse entries; null ``other`` marks packs, null ``regimen_id`` the row count."""
        rows, columns = np.nonzero(self.matrix[2:, 1:])
        regimen_ids = pa.array([None, *self.regimens], pa.int64())
        return pa.record_batch(
            {
                "drug_id": np.full(len(rows) + 1, drug_id),
                "regimen_id": regimen_ids.take(np.append(rows + 1, 0)),
                "other": regimen_ids.take(np.append(columns, 0)),
                "product": np.append(
                    self.matrix[2:, 1:][rows, columns], self.matrix[0, 0]
                ),
            }
        )


def _compute_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial cross products per drug, keyed by the regimens it contains."""
    accumulators: dict[int, _CrossProductAccumulator] = {}
    for batch in batches:
        drug_ids = batch["drug_id"].to_numpy()
        for drug_id in np.unique(drug_ids):
            row_indices = np.flatnonzero(drug_ids == drug_id)
            for chunk in np.array_split(
                row_indices, -(-len(row_indices) // _ROWS_PER_CHUNK)
            ):
                accumulators.setdefault(drug_id, _CrossProductAccumulator()).add(
                    batch.take(chunk)
                )
            if (
                sum(acc.matrix.size for acc in accumulators.values())
                > _MAX_BUFFERED_CELLS
            ):
                yield from (
                    accumulators.pop(key).cells(key) for key in list(accumulators)
                )
    yield from (acc.cells(drug_id) for drug_id, acc in accumulators.items())


def _solve_ridge(entries: pa.Table, penalty: float) -> pa.Table:
    regimens = entries["regimen_id"].unique().drop_null().sort()
    rows, columns = (
        pc.index_in(entries[name], value_set=regimens).fill_null(-1)
        for name in ("regimen_id", "other")
    )
    matrix = np.zeros((len(regimens) + 1,) * 2)
    matrix[rows, columns] = entries["product"]
    # Solving by eigendecomposition stays numerically stable when regimens are collinear.
    eigvals, eigvecs = np.linalg.eigh(matrix[:-1, :-1])
    return pa.table(
        {
            "drug_id": pa.repeat(entries["drug_id"][0], len(regimens)),
            "regimen_id": regimens,
            "observations": np.full(len(regimens), int(matrix[-1, -1])),
            "coefficient": eigvecs
            @ (eigvecs.T @ matrix[:-1, -1] / (np.maximum(eigvals, 0.0) + penalty)),
        }
    )


def packs_per_patient(
    stock_lines: DataFrame, patient_lines: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per drug of a facility's monthly packs on its patients per regimen.

    Each task reduces its observations to partial cross products, which Spark sums. Solving for a
    drug then needs only one regimen-by-regimen matrix, however many facilities report it.
    """
    join_keys = ["facility_id", "period_begin"]
    return (
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .join(
            _patients_by_regimen(
                filter_facility_patient_lines(patient_lines), *join_keys
            ),
            join_keys,
        )
        .select("drug_id", "mix", col("dispensed_packs").cast("double").alias("packs"))
        .mapInArrow(
            _compute_cross_products,
            "drug_id bigint, regimen_id bigint, other bigint, product double",
        )
        .groupBy("drug_id", "regimen_id", "other")
        .agg(F.sum("product").alias("product"))
        .groupBy("drug_id")
        .applyInArrow(
            lambda entries: _solve_ridge(entries, penalty),
            "drug_id bigint, regimen_id bigint, observations bigint, coefficient double",
        )
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def segment_facilities(
    patient_lines: DataFrame, num_segments: int = 6, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Cluster facilities by patient share per regimen, using the lowest-cost fit over ``seeds``."""
    lines = filter_facility_patient_lines(patient_lines).where(col("total") > 0)
    totals = materialize(
        lines.groupBy("facility_id", "regimen_id").agg(
            sum_decimal("total").alias("total")
        )
    )
    regimen_index = materialize(
        add_row_numbers(totals.select("regimen_id").distinct(), ["regimen_id"], "axis")
    )
    indexed = totals.join(regimen_index, "regimen_id").withColumn(
        "regimen_id", col("axis")
    )
    mixes = _patients_by_regimen(indexed, "facility_id").withColumn(
        "mix", sort_array("mix")
    )
    if not (num_features := regimen_index.count()):
        return mixes.select("facility_id", "patient_months", lit(0).alias("segment"))

    shares = transform(
        "mix.patients", lambda patients: patients / col("patient_months")
    )
    features = _sparse_vector(num_features, col("mix.regimen_id"), shares).alias(
        "features"
    )
    profiles = materialize(mixes.select("facility_id", "patient_months", features))
    # The block solver, which Spark would pick for wide vectors, fails when there are fewer
    # profiles than segments.
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3, solver="row")
        for seed in seeds
    )
    models = run_concurrently(
        profiles.sparkSession, (partial(kmeans.fit, profiles) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select(
        "facility_id", "patient_months", col("prediction").alias("segment")
    )
