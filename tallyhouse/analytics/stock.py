"""Stock analytics: coverage, resupply, stockouts, expiry, redistribution and projections."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    bround,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    rank,
    sequence,
    struct,
    trunc,
    when,
)

from tallyhouse.analytics.figures import (
    SERIES_KEYS,
    monthly_window,
    value_at_month_offset,
    filter_facility_stock_lines,
    aggregate_reported_measure,
    cumulative_window,
    aggregate_stock_measures,
    facilities_with_parent,
)
from tallyhouse.functions.periods import month_index, add_procurement_month, shift_month
from tallyhouse.functions.values import or_zero, safe_divide, sum_decimal
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.procurement import national_consumption, procurement_lines
from tallyhouse.operators.reports import filter_reports
from tallyhouse.schemas import TOTAL

DAYS_PER_MONTH = 30


def months_of_stock(stock_lines: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Divide stock on hand by mean consumption over the trailing window of calendar months."""
    trailing_window = monthly_window(*SERIES_KEYS).rangeBetween(1 - lookback_months, 0)
    months_used = count("dispensed_packs").over(trailing_window)
    return (
        aggregate_stock_measures(stock_lines, "count", "dispensed_packs")
        .select(
            *SERIES_KEYS,
            "period_begin",
            col("count").alias("on_hand"),
            months_used.cast("int").alias("months_used"),
            safe_divide(
                F.sum("dispensed_packs").over(trailing_window), months_used
            ).alias("average_consumption"),
        )
        .dropna(subset="on_hand")
        .withColumn(
            "months_of_stock", safe_divide(col("on_hand"), col("average_consumption"))
        )
    )


def resupply_orders(
    stock_lines: DataFrame,
    month: date,
    target_months: int = 3,
    lookback_months: int = 3,
) -> DataFrame:
    """Compute the packs needed to reach ``target_months`` of stock, alongside those requested.

    Dispensed quantities understate demand during a stockout, so ``monthly_need`` is based on
    consumption per in-stock day. Months with no in-stock days are excluded. If every month is
    excluded, the need is null.
    """
    days_in_month = dayofmonth(last_day("period_begin"))
    stocked_days = days_in_month - least(
        greatest("out_of_stock", lit(0)), days_in_month
    )
    is_usable = (col("dispensed_packs") >= 0) & (stocked_days > 0)
    is_current_month = col("period_begin") == month
    recent_lines = filter_reports(
        stock_lines, shift_month(month, 1 - lookback_months), month
    )
    daily_consumption = safe_divide(
        *(F.sum(when(is_usable, x)) for x in (col("dispensed_packs"), stocked_days))
    )
    deficit = col("monthly_need") * target_months - greatest("on_hand", lit(0))
    return (
        aggregate_stock_measures(
            recent_lines, "count", "dispensed_packs", "out_of_stock", "resupply"
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(when(is_current_month, col("count"))).alias("on_hand"),
            (daily_consumption * DAYS_PER_MONTH).alias("monthly_need"),
            F.max(when(is_current_month, col("resupply"))).alias("requested"),
        )
        .dropna(subset="on_hand")
        .withColumn(
            "recommended", when(deficit < 0, 0).otherwise(ceil(bround(deficit, 6)))
        )
    )


def stockout_rates(stock_lines: DataFrame) -> DataFrame:
    """Compute the share of reporting facilities with a stockout, per drug and month.

    A facility counts as stocked out if it closed the month without stock or had any stockout days.
    """
    stockout_days = col("out_of_stock")
    return (
        aggregate_stock_measures(stock_lines, "count", "out_of_stock")
        .dropna(how="all", subset=["count", "out_of_stock"])
        .groupBy("drug_id", "period_begin")
        .agg(
            count("*").alias("reporting"),
            count_if((col("count") <= 0) | (stockout_days > 0)).alias("stocked_out"),
            sum_decimal(greatest(stockout_days, lit(0))).alias("days_out"),
        )
        .withColumn("rate", col("stocked_out") / col("reporting"))
        .select(
            "drug_id", "period_begin", "reporting", "stocked_out", "rate", "days_out"
        )
    )


def stockout_intervals(stock_lines: DataFrame) -> DataFrame:
    """Find consecutive months with no closing stock, and flag whether the next month had stock."""
    window = monthly_window(*SERIES_KEYS)
    is_stocked_out = col("count") <= 0
    flagged = aggregate_reported_measure(stock_lines, "count").withColumns(
        {
            # Gaps and islands: month index minus running stockout count is constant within a run.
            "spell": month_index("period_begin")
            - count_if(is_stocked_out).over(cumulative_window(window)),
            "restocked": or_zero(value_at_month_offset("count", 1, window)) > 0,
        }
    )
    return (
        flagged.filter(is_stocked_out)
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("period_begin").alias("spell_begin"),
            F.max("period_begin").alias("spell_end"),
            count("*").cast("int").alias("months"),
            bool_or("restocked").alias("recovered"),
        )
        .drop("spell")
    )


def forward_fill_stock(
    stock_lines: DataFrame, last_month: date, max_age: int = 3
) -> DataFrame:
    """Forward-fill each stock count into up to ``max_age`` unreported months."""
    counts = aggregate_reported_measure(
        filter_reports(stock_lines, last=last_month), "count"
    )
    next_count_month = lead("period_begin").over(monthly_window(*SERIES_KEYS))
    valid_until = coalesce(next_count_month, lit(shift_month(last_month, 1)))
    fill_months = least(
        month_index("until") - month_index("period_begin") - 1, lit(max_age)
    )
    return (
        counts.withColumn("until", valid_until)
        .withColumn("age_months", explode(sequence(lit(0), fill_months)))
        .select(
            *SERIES_KEYS,
            add_months("period_begin", "age_months").alias("period_begin"),
            col("count").alias("on_hand"),
            "age_months",
        )
    )


def expiry_risk(stock_lines: DataFrame) -> DataFrame:
    """Sum expiring packs by drug and expiry month, using the latest report of each series."""
    expiry_month = when(col("expiry_quant") > 0, trunc("expiry_date", "month"))
    # Keep lines without an expiry until after ranking, since they can supersede an older report.
    batches = (
        filter_facility_stock_lines(stock_lines)
        .groupBy(*SERIES_KEYS, "period_begin", expiry_month.alias("expiry_month"))
        .agg(F.sum("expiry_quant").alias("packs"))
    )
    recency_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("period_begin"))
    running_window = cumulative_window(
        Window.partitionBy("drug_id").orderBy("expiry_month")
    )
    return (
        batches.withColumn("recency", rank().over(recency_window))
        .filter((col("recency") == 1) & col("expiry_month").isNotNull())
        .groupBy("drug_id", "expiry_month")
        .agg(sum_decimal("packs").alias("packs"), count("*").alias("facilities"))
        .withColumn("cumulative_packs", F.sum("packs").over(running_window).cast(TOTAL))
    )


def stock_redistribution(
    stock_lines: DataFrame, facility: DataFrame, month: date, target_months: int = 3
) -> DataFrame:
    """Plan transfers from sites above ``target_months`` of stock to siblings below one month.

    Allocation is greedy: the largest surplus fills the largest deficit first. Running sums give
    each donor and receiver an interval of packs. A transfer is the overlap of a donor interval and
    a receiver interval, and every overlap begins at the start of one of the two.
    """
    on_hand = col("count")
    consumed = col("dispensed_packs")
    group_keys = ["parent_id", "drug_id"]
    imbalances = (
        aggregate_stock_measures(
            filter_reports(stock_lines, month, month), "count", "dispensed_packs"
        )
        .filter((on_hand >= 0) & (consumed >= 0))
        .withColumn(
            "packs",
            greatest(on_hand - consumed * target_months, consumed - on_hand).cast(
                TOTAL
            ),
        )
        .filter(col("packs") > 0)
        .join(facilities_with_parent(facility), "facility_id")
        .select(
            *group_keys, "facility_id", "packs", (on_hand > consumed).alias("gives")
        )
    )

    priority_window = BlockedWindow([*group_keys, "gives"], ["priority", "facility_id"])
    blocks = priority_window.split(imbalances.withColumn("priority", -col("packs")))
    intervals = priority_window.running_sums(blocks, end=col("packs")).select(
        *group_keys,
        "gives",
        "facility_id",
        (col("end") - col("packs")).alias("start"),
        "end",
    )

    sweep_window = BlockedWindow(group_keys, ["start", "gives"])
    interval = struct("end", "facility_id")
    is_donor = col("gives")
    candidate_pairs = sweep_window.running_maxima(
        sweep_window.split(intervals),
        donor=when(is_donor, interval),
        receiver=when(~is_donor, interval),
    )
    return (
        candidate_pairs.dropna(subset=["donor", "receiver"])
        .select(
            *group_keys,
            col("donor.facility_id").alias("donor_id"),
            col("receiver.facility_id").alias("receiver_id"),
            (least("donor.end", "receiver.end") - col("start"))
            .cast(TOTAL)
            .alias("packs"),
        )
        .filter(col("packs") > 0)
    )


def national_stock_projection(
    procurement: DataFrame,
    orders: DataFrame,
    stock_lines: DataFrame,
    month: date,
    months: int = 12,
) -> DataFrame:
    """Project national stock per drug after ``month``, from orders and that month's consumption.

    Stock is clamped at zero, so it equals the unclamped balance plus cumulative unmet demand. That
    demand is the largest deficit of the unclamped balance so far, so window functions can compute
    every month without iterating.
    """
    join_keys = ["drug_id", "period_begin"]
    opening_stock = (
        filter_reports(add_procurement_month(procurement), month, month)
        .dropna(subset="drug_id")
        .groupBy("drug_id")
        .agg(sum_decimal("closing").alias("opening"))
    )
    demand = national_consumption(filter_reports(stock_lines, month, month)).drop(
        "period_begin"
    )
    arrivals = (
        procurement_lines(procurement, orders)
        .groupBy(*join_keys)
        .agg(F.sum("quantity").alias("due"))
    )
    future_months = [shift_month(month, offset) for offset in range(1, months + 1)]
    window = monthly_window("drug_id")

    def cast_total(value: Column, name: str) -> Column:
        return value.cast(TOTAL).alias(name)

    net_change = F.sum(or_zero("due") - or_zero("consumed")).over(
        cumulative_window(window)
    )
    return (
        opening_stock.join(demand, "drug_id", "left")
        .withColumn("period_begin", explode(lit(future_months)))
        .join(arrivals, join_keys, "left")
        .withColumn("unchecked", or_zero("opening") + net_change)
        .withColumn(
            "lost",
            greatest(-F.min("unchecked").over(cumulative_window(window)), lit(0)),
        )
        .select(
            *join_keys,
            cast_total(or_zero("due"), "arrivals"),
            cast_total(or_zero("consumed"), "demand"),
            cast_total(col("unchecked") + col("lost"), "stock"),
            cast_total(col("lost") - or_zero(lag("lost").over(window)), "shortfall"),
        )
    )
