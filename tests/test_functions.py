from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import periods
from tallyhouse.functions.text import plain_name
from tallyhouse.functions.values import parse_date, parse_number


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_relative_periods_cross_year_boundary_and_exclude_current_month():
    expected = ["202002", "202001", "201912"]
    assert periods.relative_periods("LAST_3_MONTHS", date(2020, 3, 31)) == expected


@given(
    st.sampled_from(list(periods.RELATIVE_WINDOWS)),
    st.dates(min_value=date(1000, 1, 1)),
)
def test_window_months_are_consecutive_and_end_before_current_month(window, as_of):
    months = [as_of.replace(day=1), *periods.window_months(window, as_of)]
    assert len(months) - 1 == periods.RELATIVE_WINDOWS[window]
    assert all(
        28 <= (later - earlier).days <= 31 for later, earlier in zip(months, months[1:])
    )


def test_relative_periods_rejects_unknown_window():
    with pytest.raises(ValueError, match="LAST_2_MONTHS"):
        periods.relative_periods("LAST_2_MONTHS")


def test_period_begin_requires_six_ascii_digits_and_valid_month(spark):
    invalid = [
        "2018Q1",
        "201813",
        "201800",
        "20180105",
        "20185",
        "",
        "201801\n",
        "２０１８０１",
        None,
    ]
    expected = {"202002": date(2020, 2, 1), **dict.fromkeys(invalid)}
    assert evaluate(spark, periods.period_begin, expected) == expected


def test_parse_number_returns_exact_decimal_or_null(spark):
    valid = ["0", " 12 ", "-2.5", "007", "99999999999999.9999"]
    invalid = [
        "",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1.23456",
        "1,200",
        "1\n",
        "\t1",
        "１２",
        "1" * 15,
        None,
    ]
    expected = {**{text: Decimal(text) for text in valid}, **dict.fromkeys(invalid)}
    assert evaluate(spark, parse_number, expected) == expected


def test_parse_date_requires_valid_complete_date(spark):
    invalid = [
        "2023-02-29",
        "2024-5-1",
        "2024-05",
        "31/05/2024",
        "2024-05-31 10:00",
        "0000-01-01",
    ]
    expected = {" 2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate(spark, parse_date, expected) == expected


def test_plain_name_keeps_letters_accents_and_digits(spark):
    expected = {"St. Ånne's (No. 2) ½": "stånnesno2", " - ": "", None: None}
    assert evaluate(spark, plain_name, expected) == expected


def test_procurement_month_requires_abbreviated_month_name(spark):
    expected = {
        (2018, "jun"): date(2018, 6, 1),
        (2018, "DEC"): date(2018, 12, 1),
        **dict.fromkeys(
            [(2018, "June"), (2018, "Jun."), (2018, None), (None, "Jun"), (0, "Jun")]
        ),
    }
    plan_df = spark.createDataFrame(
        list(expected), "transaction_year int, transaction_month string"
    )
    assert {
        row[:2]: row[2] for row in periods.add_procurement_month(plan_df).collect()
    } == expected
