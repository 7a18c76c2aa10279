"""Profit from order lines: per customer for experiments, and per period for investors.

Order lines are priced once and stored. Both reports read the stored lines to stay consistent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null, finite_or_null, first_match
from tallyhouse.jobs.experiments import SIGNUP_OFFER
from tallyhouse.operators.experiments import assign_variants
from tallyhouse.operators.quality import ReconciliationError
from tallyhouse.operators.rollups import aggregate_levels
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import truncate_lineage, run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

ORDER_LINE_SCHEMA = "order_id bigint, line_number int, part_id bigint, customer_id bigint, order_date date"
PRICED_LINES = Table(
    "priced_lines", f"{ORDER_LINE_SCHEMA}, revenue double, cost double"
)
UNPRICED_LINES = Table("unpriced_lines", f"{ORDER_LINE_SCHEMA}, reason string")

CUSTOMER_PROFIT = Table(
    "customer_profit",
    """
    customer_id bigint, variant string, priced_lines bigint, unpriced_lines bigint,
    revenue double, cost double, profit double
    """,
    key=["customer_id"],
)

INVESTOR_REPORT = Table(
    "investor_profit_report",
    """
    period_type string, period_start date, priced_lines bigint, unpriced_lines bigint,
    buyers bigint, revenue double, cost double, profit double, margin double,
    prior_year_profit double
    """,
)

MEASURE_COLUMNS = ("priced_lines", "unpriced_lines", "revenue", "cost")
MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def price_order_lines(inputs: Inputs) -> DataFrame:
    """Compute each order line's revenue and cost, with the first failed check, if any, as `reason`.

    A part's retail price is used as its unit cost.
    """
    lines = inputs.read("lineitem")
    orders = inputs.read("orders").withColumn("l_orderkey", F.col("o_orderkey"))
    parts = inputs.read("part").withColumn("l_partkey", F.col("p_partkey"))
    lines_with_orders = lookup_join(lines, orders, ["l_orderkey"], "left")
    joined = lookup_join(
        lines_with_orders, parts, ["l_partkey"], "left", hot_as_in=lines
    )
    required_values = {
        "unknown_order": F.col("o_orderkey"),
        "unknown_part": F.col("p_partkey"),
        "bad_quantity": finite_or_null("l_quantity"),
        "bad_price": finite_or_null("l_extendedprice"),
        "bad_discount": finite_or_null("l_discount"),
        "bad_unit_cost": finite_or_null("p_retailprice"),
    }
    return joined.select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("part_id"),
        F.col("o_custkey").alias("customer_id"),
        F.to_date("o_orderdate").alias("order_date"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        (F.col("l_quantity") * F.col("p_retailprice")).alias("cost"),
        first_match(
            (value.isNull(), reason) for reason, value in required_values.items()
        ).alias("reason"),
    )


def load_order_lines(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite the priced lines table and quarantine unpriced lines with their failure reason."""
    lines = truncate_lineage(price_order_lines(inputs))
    is_unpriced = all_not_null("reason")
    writes = [
        partial(warehouse.overwrite, PRICED_LINES, lines.filter(~is_unpriced)),
        partial(warehouse.overwrite, UNPRICED_LINES, lines.filter(is_unpriced)),
    ]
    run_concurrently(inputs.spark, writes)


def load_unit_profit(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Price all order lines and rebuild the table of profit and offer variant per customer.

    Customers with no purchases are included because they count toward the experiment's mean.
    """
    load_order_lines(inputs, warehouse)
    customer_ids = inputs.read("customer").select("c_custkey")
    customer_ids = customer_ids.union(inputs.read("orders").select("o_custkey")).toDF(
        "customer_id"
    )
    amounts = _read_line_amounts(warehouse).unionByName(
        customer_ids, allowMissingColumns=True
    )
    customer_totals = (
        amounts.filter(all_not_null("customer_id")).groupBy("customer_id").agg(*_sums())
    )
    with_variants = assign_variants(customer_totals, "customer_id", SIGNUP_OFFER)
    warehouse.overwrite(
        CUSTOMER_PROFIT, with_variants.withColumn("profit", _profit_expr())
    )
    return warehouse.read(CUSTOMER_PROFIT)


def publish_investor_report(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored lines by month, quarter, year and overall, then reconcile and publish.

    Raises `ReconciliationError` and leaves the previous report in place if the line count differs
    from the input or the monthly totals do not add up to the quarterly and yearly totals.
    """
    report = truncate_lineage(
        _aggregate_profit_by_period(_read_line_amounts(warehouse))
    )
    # Safe to collect: the report has one row per calendar period regardless of input size.
    _reconcile(report.collect(), inputs.read("lineitem").count())
    prior_year = report.select(
        "period_type",
        F.add_months("period_start", 12).alias("period_start"),
        F.col("profit").alias("prior_year_profit"),
    )
    year_over_year = report.join(prior_year, ["period_type", "period_start"], "left")
    warehouse.overwrite(INVESTOR_REPORT, year_over_year)
    return warehouse.read(INVESTOR_REPORT)


def _read_line_amounts(warehouse: Warehouse) -> DataFrame:
    priced = warehouse.read(PRICED_LINES).withColumn("priced_lines", F.lit(1))
    unpriced = warehouse.read(UNPRICED_LINES).withColumn("unpriced_lines", F.lit(1))
    return priced.unionByName(unpriced, allowMissingColumns=True)


def _sums() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in MEASURE_COLUMNS]


def _profit_expr() -> Column:
    return F.col("revenue") - F.col("cost")


def _aggregate_profit_by_period(amounts: DataFrame) -> DataFrame:
    # Add a placeholder row so the grand total is emitted even for empty input.
    amounts = amounts.unionByName(
        amounts.sparkSession.range(1), allowMissingColumns=True
    )
    period_starts = [
        F.trunc("order_date", period).alias(period) for period in MONTHS_PER_PERIOD
    ]
    customer_months = amounts.groupBy(*period_starts, "customer_id").agg(*_sums())
    buyers = F.count_distinct(F.when(F.col("priced_lines") > 0, F.col("customer_id")))
    grouping_sets = {period: [period] for period in MONTHS_PER_PERIOD} | {"total": []}
    measures = [*_sums(), buyers.alias("buyers")]
    return (
        aggregate_levels(customer_months, grouping_sets, measures, label="period_type")
        .withColumn("period_start", F.coalesce(*MONTHS_PER_PERIOD))
        .filter(all_not_null("period_start") | (F.col("period_type") == "total"))
        .withColumns(
            {
                "profit": _profit_expr(),
                "margin": F.try_divide(_profit_expr(), "revenue"),
            }
        )
        .drop(*MONTHS_PER_PERIOD)
    )


def _reconcile(report: Sequence[Row], input_count: int) -> None:
    (total,) = (row for row in report if row.period_type == "total")
    if (stored_count := total.priced_lines + total.unpriced_lines) != input_count:
        raise ReconciliationError(
            f"{stored_count} lines are stored, but the input has {input_count}"
        )

    expected, reported = Counter(), Counter()
    for row in (row for row in report if row.period_start):
        for measure in MEASURE_COLUMNS:
            reported[row.period_type, row.period_start, measure] = row[measure]
            for period, months in (
                MONTHS_PER_PERIOD.items() if row.period_type == "month" else ()
            ):
                start_month = (
                    row.period_start.month - (row.period_start.month - 1) % months
                )
                expected[
                    period, row.period_start.replace(month=start_month), measure
                ] += row[measure]
    for key in reported.keys() | expected.keys():
        if not math.isclose(reported[key], expected[key], rel_tol=1e-10, abs_tol=0.005):
            period, start, measure = key
            raise ReconciliationError(
                f"the months of the {period} of {start} differ in {measure}"
            )
