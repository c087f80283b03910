"""Tests for analytics and models on small time series whose results are easy to verify by hand."""

from datetime import date

import pytest

from tallyhouse.analytics import consistency, stock
from tallyhouse.functions.periods import shift_month
from tallyhouse.models.forecast import (
    forecast_consumption,
    summarise_months,
    build_training_examples,
)
from tallyhouse.models.imputation import impute_consumption
from tallyhouse.models.regimens import packs_per_patient, segment_facilities
from tallyhouse.models.stockouts import predict_stockouts
from tallyhouse.models.trends import consumption_trends, smoothed_consumption
from tallyhouse.schemas import STOCK_ITEMS, Table
from tests.building import create_df, collect_sorted

REPORT_LINES_TABLE = Table(
    "lines",
    {
        **STOCK_ITEMS.columns,
        "dataset": "string",
        "facility_id": "bigint",
        "period_begin": "date",
    },
)


def month(month_number: int) -> date:
    return shift_month(date(2023, 1, 1), month_number - 1)


def build_monthly_lines(facility_id: int = 1, **measures: list) -> list[dict]:
    """Build one drug's report lines from monthly values per measure, starting in January 2023."""
    keys = {"dataset": "F-CDRR", "facility_id": facility_id, "drug_id": 7}
    return [
        {**keys, "period_begin": month(month_number), **dict(zip(measures, values))}
        for month_number, values in enumerate(
            zip(*measures.values(), strict=True), start=1
        )
    ]


def test_null_count_ends_stockout_interval_without_recovery(spark):
    lines_df = create_df(
        spark, REPORT_LINES_TABLE, build_monthly_lines(count=[0, -1, None, 0, 5, 0])
    )
    assert collect_sorted(
        stock.stockout_intervals(lines_df), "spell_begin", "months", "recovered"
    ) == [
        (month(1), 2, False),
        (month(4), 1, True),
        (month(6), 1, False),
    ]


def test_stock_is_forward_filled_for_at_most_three_months(spark):
    lines_df = create_df(
        spark,
        REPORT_LINES_TABLE,
        build_monthly_lines(count=[0, None, None, None, None, 9]),
    )
    filled = collect_sorted(
        stock.forward_fill_stock(lines_df, month(7)), "period_begin", "on_hand"
    )
    assert filled == [
        *((month(n), 0) for n in (1, 2, 3, 4)),
        (month(6), 9),
        (month(7), 9),
    ]


def test_resupply_adjusts_for_stockout_days(spark):
    partial_stockout = build_monthly_lines(
        1, dispensed_packs=[10], out_of_stock=[16], count=[5], resupply=[20]
    )
    full_stockout = build_monthly_lines(
        2, dispensed_packs=[0], out_of_stock=[40], count=[0]
    )
    overstocked = build_monthly_lines(3, dispensed_packs=[31], count=[500])
    lines_df = create_df(
        spark, REPORT_LINES_TABLE, partial_stockout + full_stockout + overstocked
    )
    orders_df = stock.resupply_orders(lines_df, month(1))
    assert collect_sorted(
        orders_df, "facility_id", "monthly_need", "requested", "recommended"
    ) == [
        (1, 20, 20, 55),
        (2, None, None, None),
        (3, 30, None, 0),
    ]


def test_monthly_need_excludes_packs_from_full_stockout_months(spark):
    lines_df = create_df(
        spark,
        REPORT_LINES_TABLE,
        build_monthly_lines(
            dispensed_packs=[31, 500], out_of_stock=[0, 28], count=[0, 0]
        ),
    )
    assert collect_sorted(
        stock.resupply_orders(lines_df, month(2)), "monthly_need"
    ) == [(30,)]


def test_value_at_exactly_five_deviations_is_not_an_outlier(spark):
    lines_df = create_df(
        spark,
        REPORT_LINES_TABLE,
        build_monthly_lines(dispensed_packs=[0.6, 0.7, 0.7, 0.7, 0.8, 0.2, 1.2001]),
    )
    assert collect_sorted(
        consistency.consumption_outliers(lines_df), "period_begin"
    ) == [(month(7),)]


def test_missing_month_counts_as_trend_time_step_but_is_skipped_in_smoothing(spark):
    lines_df = create_df(
        spark,
        REPORT_LINES_TABLE,
        build_monthly_lines(dispensed_packs=[10, None, 30, 40, 50, 60, 70]),
    )
    (trend,) = collect_sorted(
        consumption_trends(lines_df, month(9)), "months", "slope", "projected"
    )
    assert trend == pytest.approx((6, 10, 90))
    levels = collect_sorted(smoothed_consumption(lines_df), "period_begin", "smoothed")
    assert [level for _, level in levels[:3]] == pytest.approx([10, 16, 23.2])


@pytest.mark.parametrize("copies", [1, 10], ids=["one series", "ten series"])
def test_forecast_is_robust_to_data_entry_errors_and_stockouts(spark, copies):
    packs = [100, 100, 1000, 100, 0, 100, -5, *[100] * 8, None, 100]
    lines = [
        line
        for site_id in range(copies)
        for line in build_monthly_lines(site_id, dispensed_packs=packs)
    ]
    lines += build_monthly_lines(-1, dispensed_packs=[0] * 17) + build_monthly_lines(
        -2, dispensed_packs=[9] * 5
    )
    forecasts_df = forecast_consumption(
        create_df(spark, REPORT_LINES_TABLE, lines), month(17)
    )
    expected = [0] * 3 + [100] * 3 * copies
    assert [row[-1] for row in collect_sorted(forecasts_df)] == pytest.approx(
        expected, abs=2
    )


def test_risk_is_small_base_rate_when_history_has_no_stockouts(spark):
    lines_df = create_df(spark, REPORT_LINES_TABLE, build_monthly_lines(count=[5] * 9))
    assert collect_sorted(predict_stockouts(lines_df, month(9)), "risk") == [
        (pytest.approx(0.1, abs=1e-5),)
    ]


def test_model_separates_low_and_high_stock_given_single_stockout(spark):
    lines = build_monthly_lines(1, count=[90, 2, 0, 90, 3], dispensed_packs=[10] * 5)
    lines += build_monthly_lines(2, count=[90] * 5, dispensed_packs=[10] * 5)
    low_stock_risk, high_stock_risk = (
        risk
        for *_, risk in collect_sorted(
            predict_stockouts(create_df(spark, REPORT_LINES_TABLE, lines), month(5))
        )
    )
    assert 1 > low_stock_risk > 0.5 > 0.2 > high_stock_risk > 0


def test_every_month_after_the_first_is_a_forecasting_target(spark):
    packs = [*range(100, 120), None, None, None, None, *range(120, 130)]
    consumption_df = create_df(
        spark, REPORT_LINES_TABLE, build_monthly_lines(dispensed_packs=packs)
    ).dropna(subset="dispensed_packs")
    examples_df = build_training_examples(
        summarise_months(consumption_df, month(34), horizon=3)
    )
    assert set(collect_sorted(examples_df, "packs")) == {
        (target,) for target in range(101, 130)
    }


def test_regimen_models_support_high_cardinality(spark):
    keys = ["id % 3 AS facility_id", "DATE '2024-01-01' AS period_begin"]
    patients_df = spark.range(2001).selectExpr(
        *keys, "'F-MAPS' AS dataset", "id * 10 AS regimen_id", "1 AS total"
    )
    drugs_df = spark.range(3).selectExpr(
        *keys, "'F-CDRR' AS dataset", "7L AS drug_id", "668 AS dispensed_packs"
    )
    fitted = collect_sorted(packs_per_patient(drugs_df, patients_df))
    assert fitted == [(7, i * 10, 3, pytest.approx(1)) for i in range(2001)]
    assert (
        len(set(collect_sorted(segment_facilities(patients_df, seeds=[1]), "segment")))
        == 3
    )


def test_imputation_uses_stock_balance_equation_when_feasible(spark):
    lines = build_monthly_lines(
        balance=[50, 50, 50, 50, 50],
        dispensed_packs=[10, 14, None, 12, None],
        count=[40, 36, 37, 38, 400],
    )
    no_history_lines = [
        {**lines[0], "drug_id": 8, "balance": None, "dispensed_packs": None}
    ]
    imputed_df = impute_consumption(
        create_df(spark, REPORT_LINES_TABLE, lines + no_history_lines)
    )
    assert collect_sorted(imputed_df, "period_begin", "estimate") == [
        (month(1), 0),
        (month(3), 13),
        (month(5), 13),
    ]
