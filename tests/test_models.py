"""Tests that validate the models against held-out months and reference solutions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from tallyhouse.models.anomalies import report_anomaly_scores
from tallyhouse.models.forecast import forecast_consumption
from tallyhouse.models.imputation import impute_consumption
from tallyhouse.models.regimens import segment_facilities
from tallyhouse.models.stockouts import predict_stockouts
from tallyhouse.queries import estimates
from tallyhouse.queries.inputs import Tables
from tallyhouse.queries.shared_sql import MONTHLY_STOCK_METRICS, LINES
from tests.building import collect_sorted
from tests.comparison import assert_same_rows, connect

SERIES_KEY = ["facility_id", "drug_id"]
FEBRUARY, APRIL, MAY = (date(2024, month, 1) for month in (2, 4, 5))


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        pdf = connection.execute(sql).df()
    return pdf.assign(period_begin=pdf["period_begin"].dt.date)


def load_stock_metrics(data_dir: str) -> pd.DataFrame:
    return table(data_dir, f"WITH {MONTHLY_STOCK_METRICS} SELECT * FROM figures")


def load_patient_totals(data_dir: str) -> pd.DataFrame:
    lines = table(
        data_dir, f"WITH {LINES} SELECT * FROM patient_lines WHERE dataset = 'F-MAPS'"
    )
    return lines.dropna(subset="total")


def keys(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(pdf[list(columns)].itertuples(index=False, name=None))


def test_forecasts_cover_all_series_with_enough_history_and_ignore_future_reports(
    spark, data_dir
):
    tables = Tables(spark, data_dir)
    forecasts = collect_sorted(estimates.forecast_consumption(spark, data_dir))
    cutoff_forecasts_df = forecast_consumption(
        tables.stock_lines(last=FEBRUARY).repartition(3), FEBRUARY
    )
    assert_same_rows(collect_sorted(cutoff_forecasts_df), forecasts)

    history = (
        load_stock_metrics(data_dir)
        .dropna(subset="dispensed_packs")
        .query("period_begin <= @FEBRUARY")
    )
    eligible_series = (
        history.groupby(SERIES_KEY)
        .size()
        .loc[lambda month_counts: month_counts >= 6]
        .index
    )
    expected = [
        (*series, date(2024, month, 1))
        for series in eligible_series
        for month in (3, 4, 5)
    ]
    assert [row[:3] for row in forecasts] == expected
    assert all(0 <= row[3] < np.inf for row in forecasts)


def test_forecasts_outperform_mean_and_last_value_baselines(spark, sample_dir):
    actuals = (
        load_stock_metrics(sample_dir)
        .dropna(subset="dispensed_packs")
        .sort_values("period_begin")
    )
    history = actuals.query("period_begin <= @FEBRUARY").groupby(SERIES_KEY)[
        "dispensed_packs"
    ]
    forecasts = estimates.forecast_consumption(spark, sample_dir).toPandas()
    scored = forecasts.merge(actuals).merge(history.agg(["mean", "last"]).reset_index())
    errors = (
        scored[["forecast", "mean", "last"]]
        .sub(scored["dispensed_packs"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast"] < 0.95 * min(errors["mean"], errors["last"])


def test_stockout_risks_cover_all_in_stock_series_and_ignore_future_reports(
    spark, data_dir
):
    risks = (
        estimates.predict_stockouts(spark, data_dir).toPandas().sort_values(SERIES_KEY)
    )
    in_stock = load_stock_metrics(data_dir).query(
        "period_begin == @APRIL and count > 0"
    )
    assert keys(risks, *SERIES_KEY) == keys(in_stock, *SERIES_KEY)
    assert risks["risk"].between(0, 1).all()

    cutoff_risks_df = predict_stockouts(
        Tables(spark, data_dir).stock_lines(last=APRIL).repartition(3), APRIL
    )
    assert [row[-1] for row in collect_sorted(cutoff_risks_df)] == pytest.approx(
        list(risks["risk"]), abs=1e-9
    )


def test_stockout_risks_have_high_auc_on_next_month(spark, sample_dir):
    outcomes = (
        load_stock_metrics(sample_dir)
        .query("period_begin == @MAY")
        .dropna(subset="count")
    )
    scored = estimates.predict_stockouts(spark, sample_dir).toPandas().merge(outcomes)
    is_stockout = scored["count"] <= 0
    num_positive = is_stockout.sum()
    num_negative = (~is_stockout).sum()
    auc = (
        scored["risk"].rank()[is_stockout].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc > 0.9
    assert scored["risk"].mean() == pytest.approx(is_stockout.mean(), abs=0.02)


def test_imputes_every_missing_value(spark, data_dir):
    imputed = estimates.impute_consumption(spark, data_dir).toPandas()
    missing = load_stock_metrics(data_dir).loc[
        lambda metrics: metrics["dispensed_packs"].isna()
    ]
    assert keys(imputed, *SERIES_KEY, "period_begin") == keys(
        missing, *SERIES_KEY, "period_begin"
    )
    assert imputed["estimate"].between(0, np.inf, inclusive="left").all()


def test_imputation_outperforms_mean_baseline_on_masked_month(spark, sample_dir):
    masked_packs = when(col("period_begin") != MAY, col("dispensed_packs"))
    masked_df = (
        Tables(spark, sample_dir)
        .stock_lines()
        .withColumn("dispensed_packs", masked_packs)
    )
    actuals = load_stock_metrics(sample_dir).dropna(subset="dispensed_packs")
    means = (
        actuals.query("period_begin != @MAY")
        .groupby(SERIES_KEY)["dispensed_packs"]
        .agg(["mean"])
    )
    scored = impute_consumption(masked_df).toPandas().merge(actuals)
    predictions = scored.merge(means.reset_index(), how="left")[
        ["estimate", "mean"]
    ].fillna(0)
    errors = predictions.sub(scored["dispensed_packs"], axis=0).abs().sum()
    assert errors["estimate"] < 0.3 * errors["mean"]


def test_packs_per_patient_matches_closed_form_ridge_solution(spark, data_dir):
    join_keys = ["facility_id", "period_begin"]
    regimen_mix = load_patient_totals(data_dir).pivot_table(
        "total", join_keys, "regimen_id", "sum", fill_value=0
    )
    observed = (
        load_stock_metrics(data_dir)
        .dropna(subset="dispensed_packs")
        .join(regimen_mix, join_keys, how="inner")
    )
    expected = {}
    for drug, rows in observed.groupby("drug_id"):
        active_regimens = [
            regimen for regimen in regimen_mix.columns if rows[regimen].any()
        ]
        x = rows[active_regimens].to_numpy()
        y = rows["dispensed_packs"].to_numpy()
        coefficients = np.linalg.solve(x.T @ x + np.eye(len(active_regimens)), x.T @ y)
        expected |= {
            (drug, regimen, len(rows)): value
            for regimen, value in zip(active_regimens, coefficients)
        }

    fitted = {
        row[:3]: row[3]
        for row in collect_sorted(estimates.packs_per_patient(spark, data_dir))
    }
    assert fitted == pytest.approx(expected, rel=1e-4, abs=1e-4)


def test_segmentation_cost_is_comparable_to_best_of_ten_local_kmeans_runs(
    spark, data_dir
):
    start_month = date(2023, 6, 1)
    year_lines = load_patient_totals(data_dir).loc[
        lambda lines: lines["period_begin"].between(start_month, MAY)
    ]
    positive_lines = year_lines.query("total > 0")
    totals = positive_lines.pivot_table(
        "total", "facility_id", "regimen_id", "sum", fill_value=0
    )
    profiles = totals.div(totals.sum(axis=1), axis=0).to_numpy()
    facility_ids, patient_months, segments = zip(
        *collect_sorted(estimates.segment_facilities(spark, data_dir))
    )
    assert list(facility_ids) == list(totals.index)
    assert list(map(float, patient_months)) == pytest.approx(list(totals.sum(axis=1)))
    assert set(segments) <= set(range(6))

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    costs = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(6, size=len(profiles))
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        costs.append(compute_squared_distances(labels).min(axis=1).sum())

    _, model_labels = np.unique(segments, return_inverse=True)
    assigned_distances = compute_squared_distances(model_labels)[
        np.arange(len(model_labels)), model_labels
    ]
    assert (
        assigned_distances
        <= compute_squared_distances(model_labels).min(axis=1) + 1e-12
    ).mean() >= 0.95
    assert assigned_distances.sum() <= 1.4 * min(costs)


def test_segmentation_handles_fewer_profiles_than_clusters(spark):
    lines_df = spark.range(4).selectExpr(
        "id AS facility_id",
        "'F-MAPS' AS dataset",
        "id DIV 3 AS regimen_id",
        "id + 1 AS total",
    )
    first, second, third, fourth = (
        row[2] for row in collect_sorted(segment_facilities(lines_df))
    )
    assert first == second == third != fourth


def test_reports_with_100x_counts_rank_among_top_anomalies(spark, sample_dir):
    reports_df, stock_df, patients_df = Tables(spark, sample_dir).each(
        "reports", "stock_items", "patient_items"
    )
    # Inject synthetic data entry errors.
    is_corrupted = (pmod(xxhash64("report_id"), 200) == 0) & (col("count") > 5)
    corrupted_df = stock_df.withColumn(
        "count", col("count") * when(is_corrupted, 100).otherwise(1)
    )
    scores = report_anomaly_scores(reports_df, corrupted_df, patients_df).toPandas()

    cdrr_scores = scores.query("dataset == 'F-CDRR'")
    corrupted_scores = cdrr_scores[
        cdrr_scores["report_id"].isin(
            [row.report_id for row in stock_df.where(is_corrupted).collect()]
        )
    ]
    assert len(corrupted_scores) > 5
    assert (corrupted_scores["rank"] <= 0.05 * len(cdrr_scores)).mean() > 0.9
    assert corrupted_scores["main_signal"].isin(["count", "imbalance"]).mean() > 0.8


def test_every_report_gets_a_score_and_a_rank(spark, data_dir):
    scores = estimates.report_anomaly_scores(spark, data_dir).toPandas()
    assert keys(scores, "report_id") == collect_sorted(
        Tables(spark, data_dir)["reports"], "report_id"
    )
    for _, ranked in scores.sort_values("rank").groupby("dataset"):
        assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
        assert ranked["score"].is_monotonic_decreasing
