import re

from tallyhouse.operators.accounts import CellReconciliationCheck
from tallyhouse.operators.tally import pass_over
from tallyhouse.programme import STANDARD_PROGRAMME


def test_collect_metrics_only_sums_cell_counts_computed_in_codegen(spark):
    check = CellReconciliationCheck(STANDARD_PROGRAMME)
    df = spark.range(4).selectExpr("id AS count_seq", "nullif(id, 0) AS losses_seq")
    observed_df = check.form_rows(df)
    plan = observed_df._jdf.queryExecution().executedPlan().toString()
    (metrics_node,) = re.findall(r"CollectMetrics .*", plan)
    assert "_seq" not in metrics_node and observed_df.columns == df.columns
    pass_over(observed_df)
    pass_over(check.rejects(spark.range(7)))
    assert check.settle() == {"current": 7, "loaded": 0, "summed": 0, "rejected": 7}
