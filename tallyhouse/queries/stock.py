"""Stock levels, stock-outs, expiry and redistribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import stock
from tallyhouse.queries.inputs import CLOSED_MONTH, LAST_MONTH, Tables
from tallyhouse.queries.shared_sql import MONTHLY_STOCK_METRICS, PROCUREMENT_PLAN


def months_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate months of stock per facility and drug from recent average consumption."""
    return stock.months_of_stock(Tables(spark, data_dir).stock_lines())


MONTHS_OF_STOCK_SQL = f"""
WITH {MONTHLY_STOCK_METRICS}
SELECT facility_id, drug_id, now.period_begin, now.count AS on_hand,
       count(recent.dispensed_packs)::INT AS months_used,
       avg(recent.dispensed_packs)::DOUBLE AS average_consumption,
       CASE WHEN average_consumption > 0 THEN on_hand / average_consumption END AS months_of_stock
FROM figures AS now JOIN figures AS recent USING (facility_id, drug_id)
WHERE now.count IS NOT NULL
  AND datediff('month', recent.period_begin, now.period_begin) BETWEEN 0 AND 2
GROUP BY facility_id, drug_id, now.period_begin, now.count
"""


def resupply_orders(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Compare each facility's requested resupply with what it needs for three months of stock."""
    return stock.resupply_orders(Tables(spark, data_dir).stock_lines(), month)


RESUPPLY_ORDERS_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
needs AS (
    SELECT facility_id, drug_id, 30 * sum(dispensed_packs)::DOUBLE / nullif(sum(greatest(
               day(last_day(period_begin)) - greatest(out_of_stock, 0), 0)), 0) AS monthly_need
    FROM figures
    WHERE period_begin BETWEEN DATE '2024-03-01' AND DATE '2024-05-01' AND dispensed_packs >= 0
      AND coalesce(out_of_stock, 0) < day(last_day(period_begin))
    GROUP BY facility_id, drug_id
)
SELECT facility_id, drug_id, count AS on_hand, monthly_need, resupply AS requested,
       CASE WHEN monthly_need IS NOT NULL THEN
           greatest(ceil((3 * monthly_need - greatest(count, 0))::DECIMAL(28, 6)), 0)::BIGINT
       END AS recommended
FROM figures LEFT JOIN needs USING (facility_id, drug_id)
WHERE period_begin = DATE '2024-05-01' AND count IS NOT NULL
"""


def stockout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the share of reporting facilities with a stock-out, per drug and month."""
    return stock.stockout_rates(Tables(spark, data_dir).stock_lines())


STOCKOUT_RATES_SQL = f"""
WITH {MONTHLY_STOCK_METRICS}
SELECT drug_id, period_begin, count(*) AS reporting,
       count(*) FILTER (count <= 0 OR out_of_stock > 0) AS stocked_out,
       stocked_out / reporting AS rate,
       coalesce(sum(out_of_stock) FILTER (out_of_stock > 0), 0)::DECIMAL(28, 4) AS days_out
FROM figures WHERE count IS NOT NULL OR out_of_stock IS NOT NULL GROUP BY drug_id, period_begin
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval of consecutive stock-out months and whether the facility restocked."""
    return stock.stockout_intervals(Tables(spark, data_dir).stock_lines())


STOCKOUT_SPELLS_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
empty_months AS (
    SELECT *, datediff('month', DATE '2000-01-01', period_begin)
              - row_number() OVER (PARTITION BY facility_id, drug_id ORDER BY period_begin) AS run
    FROM figures WHERE count <= 0
),
spells AS (
    SELECT facility_id, drug_id, min(period_begin) AS spell_begin, max(period_begin) AS spell_end,
           count(*)::INT AS months
    FROM empty_months GROUP BY facility_id, drug_id, run
)
SELECT s.*, coalesce(f.count > 0, false) AS recovered
FROM spells AS s LEFT JOIN figures AS f ON f.facility_id = s.facility_id AND f.drug_id = s.drug_id
 AND f.period_begin = s.spell_end + INTERVAL 1 MONTH
"""


def carry_forward_stock(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Forward-fill short gaps in the stock series so that missing counts do not lower totals."""
    return stock.forward_fill_stock(Tables(spark, data_dir).stock_lines(), month)


CARRY_FORWARD_STOCK_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
aged AS (SELECT *, unnest([0, 1, 2, 3]) AS age FROM figures WHERE count IS NOT NULL),
carried AS (SELECT * REPLACE ((period_begin + to_months(age))::DATE AS period_begin) FROM aged)
SELECT facility_id, drug_id, period_begin, arg_min(count, age) AS on_hand, min(age) AS age_months
FROM carried WHERE period_begin <= DATE '2024-06-01' GROUP BY ALL
"""


def expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum expiring packs by drug and expiry month, using the facilities' latest reports."""
    return stock.expiry_risk(Tables(spark, data_dir).stock_lines())


EXPIRY_RISK_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
latest AS (
    SELECT * FROM stock_lines WHERE dataset = 'F-CDRR'
    QUALIFY period_begin = max(period_begin) OVER (PARTITION BY facility_id, drug_id)
),
expiring AS (
    SELECT drug_id, date_trunc('month', expiry_date)::DATE AS expiry_month,
           sum(expiry_quant)::DECIMAL(28, 4) AS packs, count(DISTINCT facility_id) AS facilities
    FROM latest WHERE expiry_date IS NOT NULL AND expiry_quant > 0 GROUP BY ALL
)
SELECT *, (sum(packs) OVER (PARTITION BY drug_id ORDER BY expiry_month))::DECIMAL(28, 4)
          AS cumulative_packs
FROM expiring
"""


def stock_redistribution(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Propose transfers from overstocked to understocked facilities under the same parent."""
    tables = Tables(spark, data_dir)
    return stock.stock_redistribution(tables.stock_lines(), tables["facility"], month)


STOCK_REDISTRIBUTION_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
sites AS (
    SELECT parent_id, drug_id, id, count - 3 * dispensed_packs AS surplus,
           dispensed_packs - count AS need
    FROM figures JOIN facility ON id = facility_id
    WHERE period_begin = DATE '2024-05-01' AND count >= 0 AND dispensed_packs >= 0
),
donors AS (
    SELECT *, sum(surplus) OVER (PARTITION BY parent_id, drug_id ORDER BY surplus DESC, id) AS upto
    FROM sites WHERE surplus > 0
),
receivers AS (
    SELECT *, sum(need) OVER (PARTITION BY parent_id, drug_id ORDER BY need DESC, id) AS upto
    FROM sites WHERE need > 0
)
SELECT parent_id, drug_id, d.id AS donor_id, r.id AS receiver_id,
       (least(d.upto, r.upto) - greatest(d.upto - d.surplus, r.upto - r.need))::DECIMAL(28, 4)
       AS packs
FROM donors AS d JOIN receivers AS r USING (parent_id, drug_id) WHERE packs > 0
"""


def national_stock_projection(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Project national stock per drug over twelve months from orders and current consumption."""
    tables = Tables(spark, data_dir)
    plan, orders = tables.each("procurement", "procurement_items")
    return stock.national_stock_projection(plan, orders, tables.stock_lines(), month)


NATIONAL_STOCK_PROJECTION_SQL = f"""
WITH RECURSIVE {PROCUREMENT_PLAN}, {MONTHLY_STOCK_METRICS},
due AS (SELECT drug_id, period_begin, sum(quantity) AS packs FROM order_lines GROUP BY ALL),
used AS (SELECT drug_id, period_begin, sum(dispensed_packs) AS packs FROM figures GROUP BY ALL),
projected(drug_id, period_begin, arrivals, demand, balance, stock) AS (
    SELECT drug_id, period_begin, 0::DECIMAL(28, 4), coalesce(max(used.packs), 0)::DECIMAL(28, 4),
           0::DECIMAL(28, 4), coalesce(sum(closing), 0)::DECIMAL(28, 4)
    FROM plan LEFT JOIN used USING (drug_id, period_begin)
    WHERE period_begin = DATE '2024-05-01' AND drug_id IS NOT NULL GROUP BY drug_id, period_begin
    UNION ALL
    SELECT p.drug_id, (p.period_begin + INTERVAL 1 MONTH)::DATE, coalesce(packs, 0), demand,
           stock + coalesce(packs, 0) - demand, greatest(stock + coalesce(packs, 0) - demand, 0)
    FROM projected AS p LEFT JOIN due
      ON due.drug_id = p.drug_id AND due.period_begin = p.period_begin + INTERVAL 1 MONTH
    WHERE p.period_begin < DATE '2025-05-01'
)
SELECT drug_id, period_begin, arrivals, demand, stock, greatest(-balance, 0) AS shortfall
FROM projected WHERE period_begin > DATE '2024-05-01'
"""
