"""Drug consumption rankings, ABC classification and frequent itemset mining."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    row_number,
    sort_array,
    trunc,
    when,
)

from tallyhouse.analytics.figures import (
    SERIES_KEYS,
    filter_facility_stock_lines,
    facilities_with_parent,
)
from tallyhouse.functions.values import safe_divide, sum_decimal
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.ordered import BLOCK_COLUMN, BlockedWindow
from tallyhouse.schemas import TOTAL
from tallyhouse.workspace import materialize

# A facility gets the first class whose bound exceeds the cumulative percentage ranked above it.
ABC_BOUNDS = {"A": 80, "B": 95, "C": 100}


def _positive_consumption_totals(lines: DataFrame, *keys: Column | str) -> DataFrame:
    totals = lines.groupBy(*keys).agg(
        sum_decimal("dispensed_packs").alias("dispensed_packs")
    )
    return totals.filter(col("dispensed_packs") > 0)


def top_drugs_per_parent(
    stock_lines: DataFrame, facility: DataFrame, top: int = 5
) -> DataFrame:
    """Return the most dispensed drugs per parent site and quarter, with their share of packs."""
    totals = _positive_consumption_totals(
        filter_facility_stock_lines(stock_lines).join(
            facilities_with_parent(facility), "facility_id"
        ),
        "parent_id",
        trunc("period_begin", "quarter").alias("quarter_begin"),
        "drug_id",
    )
    # Each window partition has one row per drug, regardless of how many sites the parent has.
    quarter_window = Window.partitionBy("parent_id", "quarter_begin")
    packs = col("dispensed_packs")
    ranked = totals.select(
        "parent_id",
        "quarter_begin",
        row_number()
        .over(quarter_window.orderBy(packs.desc(), "drug_id"))
        .alias("rank"),
        "drug_id",
        packs,
        safe_divide(packs, F.sum(packs).over(quarter_window)).alias("share"),
    )
    return ranked.filter(col("rank") <= top)


def facility_abc_classes(stock_lines: DataFrame) -> DataFrame:
    """Rank facilities by consumption of each drug and assign ABC classes by cumulative share."""
    packs = col("dispensed_packs")
    drug_total = col("everything")
    window = BlockedWindow(["drug_id"], ["priority", "facility_id"])
    totals = _positive_consumption_totals(
        filter_facility_stock_lines(stock_lines), *SERIES_KEYS
    )
    blocks = window.split(totals.withColumn("priority", -packs))
    # Replicate each drug's total per block so the join keeps its rows distributed across blocks.
    drug_total_expr = (
        F.sum(sum_decimal(packs)).over(Window.partitionBy("drug_id")).cast(TOTAL)
    )
    drug_totals_by_block = blocks.groupBy("drug_id", BLOCK_COLUMN).agg(
        drug_total_expr.alias("everything")
    )
    preceding_total = (col("so_far") - packs).cast(TOTAL)
    class_exprs = (
        when(preceding_total * 100 < drug_total * bound, name)
        for name, bound in ABC_BOUNDS.items()
    )
    return (
        window.running_sums(blocks, rank=lit(1), so_far=packs)
        .join(drug_totals_by_block, ["drug_id", BLOCK_COLUMN])
        .select(
            "drug_id",
            "facility_id",
            packs,
            "rank",
            safe_divide(col("so_far"), drug_total).alias("cumulative_share"),
            coalesce(*class_exprs).alias("abc_class"),
        )
    )


def drug_bundles(
    stock_lines: DataFrame, min_percent: int = 2, max_drugs: int = 4
) -> DataFrame:
    """Find itemsets of two or more drugs that occur in at least ``min_percent`` of all baskets.

    A basket is the set of drugs one facility dispensed in one month. Each iteration extends only
    the frequent itemsets, by one drug (Agrawal and Srikant's Apriori, 1994).
    """
    if max_drugs < 2:
        raise ValueError("a bundle has at least two drugs")
    basket_keys = ["facility_id", "period_begin"]
    basket_items = materialize(
        _positive_consumption_totals(
            filter_facility_stock_lines(stock_lines), *basket_keys, "drug_id"
        ).drop("dispensed_packs")
    )
    basket_count = basket_items.select(*basket_keys).distinct().count()
    is_frequent = col("baskets") * 100 >= basket_count * min_percent

    frequent_drugs = (
        basket_items.groupBy("drug_id")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    candidates = materialize(
        basket_items.join(materialize(frequent_drugs), "drug_id", "left_semi")
        .groupBy(*basket_keys)
        .agg(sort_array(collect_list("drug_id")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("copies"))
    )

    item_columns: list[str] = []
    bundles = []
    for size in range(1, max_drugs + 1):
        item_columns.append(f"drug_{size}")
        candidates = (
            candidates.select("*", posexplode("rest").alias("at", item_columns[-1]))
            .withColumn("rest", F.slice("rest", col("at") + 2, F.size("rest")))
            .drop("at")
        )
        if size > 1:
            support_counts = candidates.groupBy(*item_columns).agg(
                F.sum("copies").alias("baskets")
            )
            frequent_itemsets = materialize(support_counts.filter(is_frequent))
            bundles.append(
                frequent_itemsets.select(
                    array(*item_columns).alias("drug_ids"), "baskets"
                )
            )
            if size < max_drugs:
                candidates = materialize(
                    candidates.join(frequent_itemsets, item_columns, "left_semi")
                )
    return union_all(bundles).withColumn(
        "support", safe_divide(col("baskets"), lit(basket_count))
    )
