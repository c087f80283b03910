"""Roll up each site's usable form rows to its parent site.

One parent may supply a large share of all sites. To limit skew, its rows are only combined with
aggregates that support map-side partial aggregation. A rollup row is structured like a form row
and carries the highest ``seq`` of its inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.datasets import ROLLUP_MEASURES
from tallyhouse.operators.forms import valid_seq
from tallyhouse.operators.routing import REPORT_KEY
from tallyhouse.programme import PATIENTS, STANDARD_PROGRAMME, STOCK, Programme


def summed_measures(family: str, programme: Programme) -> dict[str, str]:
    """Map each measure summed in a family's central reports to its output column."""
    if family == STOCK:
        return ROLLUP_MEASURES
    return {name: name for name in programme.measures(family)}


def sum_per_element(
    df: DataFrame, family: str, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Aggregate the ``summed_measures`` per parent, month and element, with ``_cells`` counts.

    Date measures cannot be summed, so the latest date is used.
    """
    rollup_cols = summed_measures(family, programme)
    measures = programme.measures(family)

    def aggregate_measure(measure: str) -> Column:
        return F.max(measure) if measures[measure].kind == "date" else F.sum(measure)

    return (
        df.filter("summed")
        .dropna(how="all", subset=list(rollup_cols))
        .groupBy(*REPORT_KEY, "target_id", "element")
        .agg(
            *(
                aggregate_measure(measure).alias(name)
                for measure, name in rollup_cols.items()
            ),
            *(
                F.max(valid_seq(measure)).alias(f"{name}_seq")
                for measure, name in rollup_cols.items()
            ),
            *(
                count(measure).alias(f"{name}_cells")
                for measure, name in rollup_cols.items()
            ),
            count("*").alias("sites"),
        )
    )


def rollup_stock(df: DataFrame) -> DataFrame:
    """Compute ``aggr_consumed``, ``aggr_on_hand`` and ``sites`` per parent, month and element."""
    return sum_per_element(df, STOCK)


def rollup_patients(df: DataFrame) -> DataFrame:
    """Compute the patient ``total`` and number of ``sites`` per parent, month and element."""
    return sum_per_element(df, PATIENTS)


def drop_rollup_inputs(df: DataFrame) -> DataFrame:
    """Drop the rows that are rolled up to a parent, keeping those reported for their own site."""
    return df.filter(~col("summed"))


def append_rollups(site_rows: DataFrame, rollups: DataFrame) -> DataFrame:
    """Union site-level rows with parent rollups to form the input for report items."""
    return site_rows.unionByName(rollups, allowMissingColumns=True)
