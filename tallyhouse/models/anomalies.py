"""Rank reports by anomaly score within their dataset.

Each report is described by signals: for each measure, the largest deviation of any line from the
same facility's other reports for that product, plus a few data quality indicators. The model is the
mean and covariance of those signals per dataset. The score is the Mahalanobis distance, so
correlated deviations, as in a busy month, count for less than an isolated one.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bround,
    col,
    count,
    lit,
    log1p,
    nullifzero,
    try_divide,
)

from tallyhouse.analytics.figures import net_movement
from tallyhouse.datasets import PATIENT_MEASURE, ROLLUP_MEASURES
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.ordered import BLOCK_COLUMN, BlockedWindow
from tallyhouse.operators.reports import report_lines
from tallyhouse.session import register_pickle_by_value
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

register_pickle_by_value(__name__)

_STOCK_MEASURES = (
    "balance",
    "received",
    "dispensed_packs",
    "count",
    *ROLLUP_MEASURES.values(),
)
_MEASURES = (*_STOCK_MEASURES, PATIENT_MEASURE)
SIGNALS = (*_MEASURES, "imbalance", "negative_figure", "blank_line", "no_lines")
# Added to every variance, so the covariance stays invertible when a signal is always zero.
_VARIANCE_FLOOR = 0.02

GaussianParams = tuple[np.ndarray, np.ndarray]


def _log_scale(value: Column) -> Column:
    """Log-transform a value, so a tenfold error is comparable across facilities of any size."""
    return log1p(F.abs(value.cast("double")))


def _add_line_flags(
    lines: DataFrame, product_column: str, measures: Sequence[str]
) -> DataFrame:
    min_value = array_min(array(*measures))
    return lines.withColumns(
        {
            "product": col(product_column),
            "negative_figure": (min_value < 0).cast("double"),
            "blank_line": min_value.isNull().cast("double"),
        }
    )


def compute_report_signals(
    reports: DataFrame, stock_items: DataFrame, patient_items: DataFrame
) -> DataFrame:
    """Return one row per report with its ``SIGNALS``, where zero means no anomaly."""
    expected = col("balance") + net_movement() - col("dispensed_packs")
    stock_lines = report_lines(stock_items.withColumn("expected", expected), reports)
    lines = union_all(
        [
            _add_line_flags(stock_lines, "drug_id", _STOCK_MEASURES),
            _add_line_flags(
                report_lines(patient_items, reports), "regimen_id", [PATIENT_MEASURE]
            ),
        ]
    )
    series_keys = ["facility_id", "product", "dataset"]
    # Treat zero as null: a month without a delivery or without stock is not a data entry error.
    log_values = {measure: _log_scale(nullifzero(measure)) for measure in _MEASURES}
    series_window = Window.partitionBy(*series_keys)
    series_stats = {
        f"sum_{measure}": F.sum(measure).over(series_window) for measure in _MEASURES
    }
    series_stats |= {
        f"lines_{measure}": count(measure).over(series_window) for measure in _MEASURES
    }

    def leave_one_out_deviation(measure: str) -> Column:
        value = col(measure)
        other_count = col(f"lines_{measure}") - 1
        return F.abs(value - try_divide(col(f"sum_{measure}") - value, other_count))

    per_report = (
        lines.dropna(subset=series_keys)
        # No series or report spans partitions, so only one row per report is shuffled again.
        .repartition("facility_id", "dataset")
        .withColumn(
            "imbalance", F.abs(_log_scale(col("expected")) - _log_scale(col("count")))
        )
        .withColumns(log_values)
        .withColumns(series_stats)
        .groupBy("report_id")
        .agg(
            *(
                F.max(leave_one_out_deviation(measure)).alias(measure)
                for measure in _MEASURES
            ),
            *(
                F.max(signal).alias(signal)
                for signal in ("imbalance", "negative_figure", "blank_line")
            ),
            lit(0.0).alias("no_lines"),
        )
    )
    return (
        reports.select("report_id", "dataset", "facility_id", "period_begin", "status")
        .join(per_report, "report_id", "left")
        .fillna({**dict.fromkeys(SIGNALS, 0.0), "no_lines": 1.0})
    )


def _compute_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the flattened Gram matrix of (signals, 1) for each batch and dataset."""
    for batch in batches:
        for dataset, rows in batch.groupby("dataset"):
            design = np.column_stack([rows[list(SIGNALS)], np.ones(len(rows))])
            flat_gram = (design.T @ design).ravel()
            yield pd.DataFrame(
                {"dataset": dataset, "at": range(len(flat_gram)), "product": flat_gram}
            )


def fit_gaussians(signals: DataFrame) -> dict[str, GaussianParams]:
    """Return the mean and precision matrix (inverse covariance) of the signals per dataset."""
    # Safe to collect: Spark reduces the reports to one small matrix for each of the four datasets.
    moments = (
        signals.select("dataset", *SIGNALS)
        .mapInPandas(_compute_moments, "dataset string, at int, product double")
        .groupBy("dataset", "at")
        .agg(F.sum("product").alias("product"))
        .toPandas()
    )
    gaussians = {}
    for dataset, entries in moments.sort_values("at").groupby("dataset"):
        gram = entries["product"].to_numpy().reshape(len(SIGNALS) + 1, -1)
        averages = gram / gram[-1, -1]
        mean = averages[-1, :-1]
        covariance = averages[:-1, :-1] - np.outer(mean, mean)
        gaussians[dataset] = mean, np.linalg.inv(
            covariance + _VARIANCE_FLOOR * np.eye(len(mean))
        )
    return gaussians


def _score_batches(
    normal: Mapping[str, GaussianParams], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for dataset, rows in batch.groupby("dataset"):
            mean, precision = normal[dataset]
            centered = rows[list(SIGNALS)].to_numpy() - mean
            contributions = centered @ precision * centered
            yield rows.drop(columns=list(SIGNALS)).assign(
                score=np.sqrt(np.maximum(contributions.sum(axis=1), 0.0)),
                main_signal=np.take(SIGNALS, contributions.argmax(axis=1)),
            )


def report_anomaly_scores(
    reports: DataFrame, stock_items: DataFrame, patient_items: DataFrame
) -> DataFrame:
    """Return every report with its ``score``, ``main_signal`` and ``rank`` within its dataset."""
    with small_tasks(reports, stock_items, patient_items):
        signals = materialize(
            compute_report_signals(reports, stock_items, patient_items)
        )
    schema = (
        f"{signals.drop(*SIGNALS).schema.toDDL()}, score double, main_signal string"
    )
    scored = signals.mapInPandas(
        partial(_score_batches, fit_gaussians(signals)), schema
    )
    # Round to six decimals so that floating-point summation order does not change the ranks.
    scored = scored.withColumn("score", bround("score", 6)).withColumn(
        "calm", -col("score")
    )
    window = BlockedWindow(["dataset"], ["calm", "report_id"])
    return window.running_sums(window.split(materialize(scored)), rank=lit(1)).drop(
        "calm", BLOCK_COLUMN
    )
