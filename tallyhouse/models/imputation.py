"""Impute consumption that is missing from stock reports.

Two estimates are blended. The stock equation gives the implied consumption, which is exact unless
one of its inputs is wrong. The median of the neighbouring months gives a baseline. The weight of
the implied estimate is learned from months with known consumption, stratified by how far the two
differ, whether the report has its own opening and closing stock, and whether it has neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    sort_array,
    struct,
    when,
)

from tallyhouse.analytics.figures import (
    LEDGER_MEASURES,
    SERIES_KEYS,
    monthly_window,
    doubled_median,
    value_at_month_offset,
    net_movement,
    aggregate_stock_measures,
)
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

# Number of reports on each side of a month used for its baseline consumption.
_NEIGHBOURS = 3
_BLEND_WEIGHT_GRID = [step / 10 for step in range(11)]
_STRATUM_COLUMNS = ("disagreement", "self_contained", "has_history")


def _compute_candidate_estimates(monthly_stock: DataFrame) -> DataFrame:
    """Compute each month's ``implied`` and ``usual`` estimates without using its own consumption."""
    window = monthly_window(*SERIES_KEYS)
    packs = col("dispensed_packs").cast("double")
    opening = coalesce("balance", value_at_month_offset("count", -1, window))
    closing = coalesce("count", value_at_month_offset("balance", 1, window))
    neighbour_packs = concat(
        collect_list(packs).over(window.rowsBetween(-_NEIGHBOURS, -1)),
        collect_list(packs).over(window.rowsBetween(1, _NEIGHBOURS)),
    )
    return monthly_stock.select(
        *SERIES_KEYS,
        "period_begin",
        packs.alias("packs"),
        (opening + net_movement() - closing).cast("double").alias("implied"),
        (col("balance").isNotNull() & col("count").isNotNull()).alias("self_contained"),
        sort_array(neighbour_packs).alias("usual"),
    ).withColumn("usual", doubled_median(col("usual")) / 2)


def _assign_strata(estimates: DataFrame) -> DataFrame:
    """Fill in missing estimates and stratify the months by ``_STRATUM_COLUMNS``."""
    drug_averages = (
        estimates.filter(col("packs") >= 0)
        .groupBy("drug_id")
        .agg(bround(expm1(avg(log1p("packs"))), 4).alias("typical"))
    )
    baseline = greatest(coalesce("usual", "typical"), lit(0.0))
    implied = coalesce("implied", baseline)
    log2_ratio = floor(log2((F.abs(implied) + 1) / (baseline + 1)))
    ratio_bucket = least(greatest(log2_ratio, lit(-3)), lit(3)).cast("string")
    return estimates.join(materialize(drug_averages), "drug_id", "left").withColumns(
        {
            "has_history": col("usual").isNotNull(),
            "disagreement": when(implied < 0, "impossible").otherwise(ratio_bucket),
            "usual": baseline,
            "implied": greatest(implied, lit(0.0)),
        }
    )


def _blend_estimates(weight: Column) -> Column:
    return weight * col("implied") + (1 - weight) * col("usual")


def _fit_blend_weights(labelled: DataFrame) -> DataFrame:
    """Grid-search each stratum's blend weight (``trust``) for least absolute error, in one pass."""
    candidates = (
        struct(
            bround(F.sum(F.abs(_blend_estimates(lit(weight)) - col("packs"))), 3).alias(
                "error"
            ),
            lit(weight).alias("trust"),
        )
        for weight in _BLEND_WEIGHT_GRID
    )
    return labelled.groupBy(*_STRATUM_COLUMNS).agg(
        least(*candidates)["trust"].alias("trust")
    )


def impute_consumption(stock_lines: DataFrame) -> DataFrame:
    """Return an ``estimate`` for every series and month that has a line but no consumption."""
    with small_tasks(stock_lines):
        months = _assign_strata(
            materialize(
                _compute_candidate_estimates(
                    aggregate_stock_measures(stock_lines, *LEDGER_MEASURES)
                )
            )
        )
    blend_weights = _fit_blend_weights(months.filter(col("packs").isNotNull()))
    default_weight = (col("disagreement") != "impossible").cast("double")
    return (
        months.filter(col("packs").isNull())
        # Safe to broadcast: there are at most 32 strata.
        .join(broadcast(blend_weights), list(_STRATUM_COLUMNS), "left").select(
            *SERIES_KEYS,
            "period_begin",
            _blend_estimates(coalesce("trust", default_weight)).alias("estimate"),
        )
    )
