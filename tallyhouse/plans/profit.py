"""Pipeline entry points for revenue, cost and profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import profit
from tallyhouse.plans.defaults import create_workspace

COSTED_LINES_CTE = """
costed AS (
    SELECT o_custkey, o_orderdate,
           coalesce(o_orderkey IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice)
                    AND isfinite(l_discount) AND isfinite(p_retailprice), false) AS is_priced,
           if(is_priced, l_extendedprice * (1 - l_discount), 0) AS earned,
           if(is_priced, l_quantity * p_retailprice, 0) AS spent
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN part ON l_partkey = p_partkey)
"""


def unit_profit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line costs, then load each customer's revenue, cost and profit."""
    return profit.load_unit_profit(*create_workspace(spark, data_dir))


UNIT_PROFIT_LOAD_SQL = f"""
WITH {COSTED_LINES_CTE},
customers AS (SELECT c_custkey AS customer_id FROM customer UNION SELECT o_custkey FROM orders)
SELECT customer_id, if(md5('signup_offer:' || customer_id) < '8', 'control', 'test') AS variant,
       count(*) FILTER (is_priced) AS priced_lines,
       count(*) FILTER (NOT is_priced) AS unpriced_lines,
       coalesce(sum(earned), 0) AS revenue, coalesce(sum(spent), 0) AS cost,
       revenue - cost AS profit
FROM customers LEFT JOIN costed ON customer_id = o_custkey
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def investor_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines with costs, then reconcile and publish profit by month, quarter and year."""
    inputs, warehouse = create_workspace(spark, data_dir)
    profit.load_order_lines(inputs, warehouse)
    return profit.publish_investor_report(inputs, warehouse)


INVESTOR_PROFIT_REPORT_SQL = f"""
WITH {COSTED_LINES_CTE},
placed AS (
    SELECT period_type, date_trunc(period_type, o_orderdate)::DATE AS period_start, costed.*
    FROM costed, unnest(['month', 'quarter', 'year']) kinds(period_type)
    WHERE o_orderdate IS NOT NULL
    UNION ALL BY NAME SELECT 'total' AS period_type, * FROM costed
    UNION ALL BY NAME SELECT 'total' AS period_type),
periods AS (
    SELECT period_type, period_start, count(*) FILTER (is_priced) AS priced_lines,
           count(*) FILTER (NOT is_priced) AS unpriced_lines,
           count(DISTINCT o_custkey) FILTER (is_priced) AS buyers,
           coalesce(sum(earned), 0) AS revenue, coalesce(sum(spent), 0) AS cost,
           revenue - cost AS profit, profit / nullif(revenue, 0) AS margin
    FROM placed GROUP BY period_type, period_start)
SELECT this.*, prior.profit AS prior_year_profit
FROM periods this LEFT JOIN periods prior
  ON prior.period_type = this.period_type
 AND prior.period_start + INTERVAL 1 YEAR = this.period_start
"""
