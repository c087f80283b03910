"""Forecast each facility's consumption of each drug a few months ahead.

Series are short and contain both stock-outs and data entry errors, so no model is fitted per series.
Each is summarised monthly by robust long-term and short-term exponentially weighted levels, scaled
by its median. One pooled regression over all months and series corrects the short-term level.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.analytics.figures import (
    SERIES_KEYS,
    monthly_window,
    doubled_median,
    aggregate_reported_measure,
    cumulative_window,
)
from tallyhouse.functions.periods import month_index
from tallyhouse.models.linear import fit_ridge
from tallyhouse.operators.reports import filter_reports
from tallyhouse.workspace import materialize

# Values this factor below the median count as stock-outs, and this factor above as entry errors.
_OUTLIER_THRESHOLD = 2.5
# Fraction of its weight that an observation retains from one month to the next.
_DECAY_FACTORS = {"long_level": 0.9, "short_level": 0.65}


def summarise_months(
    consumption: DataFrame, last_month: date, horizon: int
) -> DataFrame:
    """Summarise each series as of each month, with the following observations in ``future``."""
    window = monthly_window(*SERIES_KEYS)
    packs = col("packs")
    scale = col("scale")
    cumulative = cumulative_window(window)
    months = consumption.withColumns(
        {
            "age": month_index(lit(last_month)) - month_index("period_begin"),
            "packs": col("dispensed_packs").cast("double"),
        }
    )
    positive_packs = sort_array(collect_list(when(packs > 0, packs)).over(cumulative))
    scaled = months.withColumn("used", positive_packs).withColumn(
        "scale", doubled_median(col("used")) / 2
    )
    is_stockout = coalesce(packs * _OUTLIER_THRESHOLD <= scale, lit(True))

    def smoothed_level(decay: float) -> Column:
        weight = when(
            ~is_stockout & (packs < scale * _OUTLIER_THRESHOLD), F.pow(decay, "age")
        )
        mean = try_divide(
            F.sum(weight * packs).over(cumulative),
            F.sum(weight).over(cumulative) * scale,
        )
        # Cap the level: an early entry error passes the outlier filter while history is short.
        return least(coalesce(mean, lit(1.0)), lit(_OUTLIER_THRESHOLD))

    def future_observation(offset: int) -> Column:
        lead = least(col("age") - F.lead("age", offset).over(window), lit(horizon))
        return struct(
            lead.alias("lead"), F.lead(packs, offset).over(window).alias("packs")
        )

    return scaled.select(
        *SERIES_KEYS,
        "scale",
        count("*").over(cumulative).alias("months"),
        *(smoothed_level(decay).alias(name) for name, decay in _DECAY_FACTORS.items()),
        is_stockout.alias("out_now"),
        avg(is_stockout.cast("int")).over(cumulative).alias("out_share"),
        array(*map(future_observation, range(1, horizon + 1))).alias("future"),
    )


def build_training_examples(summaries: DataFrame) -> DataFrame:
    """Explode ``future`` into one example per forecast origin and target ``packs`` value."""
    return summaries.select("*", inline("future")).dropna(subset=["scale", "packs"])


def _build_features() -> dict[str, Column]:
    trend = col("short_level") - col("long_level")
    lead = col("lead")
    return {
        "level": col("short_level") - 1,
        "trend": trend,
        "trend_ahead": trend * lead,
        "out_now": col("out_now").cast("double") / lead,
        "out_share": col("out_share"),
    }


def _fit_forecast_model(
    summaries: DataFrame, min_months: int, penalty: float
) -> Column:
    """Return the forecast relative to ``scale``: the short-term level plus a ridge correction."""
    level = col("short_level")
    residual = (
        least(greatest(col("packs") / col("scale"), lit(0.0)), lit(_OUTLIER_THRESHOLD))
        - level
    )
    # Weighting by the inverse baseline residual makes least squares approximate an L1 loss.
    weight = sqrt("scale") / greatest(F.abs(residual), lit(0.1))
    history_weight = least(col("months") / max(min_months, 1), lit(1.0)) ** 2
    return level + fit_ridge(
        build_training_examples(summaries),
        _build_features(),
        residual,
        weight * history_weight,
        penalty,
    )


def forecast_consumption(
    stock_lines: DataFrame,
    last_month: date,
    horizon: int = 3,
    min_months: int = 6,
    penalty: float = 100.0,
) -> DataFrame:
    """Return a ``forecast`` for the months after ``last_month``, using only reports up to it.

    ``penalty`` shrinks the forecast towards the series' short-term level.
    """
    consumption = aggregate_reported_measure(
        filter_reports(stock_lines, last=last_month), "dispensed_packs"
    )
    summaries = materialize(summarise_months(consumption, last_month, horizon))
    # A series that never dispensed anything has a null scale, so greatest() returns zero.
    forecast = greatest(
        _fit_forecast_model(summaries, min_months, penalty) * col("scale"), lit(0.0)
    )
    return (
        summaries.filter(
            col("future")[0]["packs"].isNull() & (col("months") >= min_months)
        )
        .withColumn("lead", explode(sequence(lit(1), lit(horizon))))
        .select(
            *SERIES_KEYS,
            add_months(lit(last_month), "lead").alias("period_begin"),
            forecast.alias("forecast"),
        )
    )
