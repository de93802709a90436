"""Physical-plan checks: no Python in the hot path, pruned scans, pushed filters, no needless shuffles."""

from __future__ import annotations

import re

import pytest

from confluo.operators.conform import conform
from confluo.plans import conforming, quality, sales, star
from confluo.sources.landed import read_landed, scan_partition


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize("query", [
    sales.regional_sales, sales.basket_pairs, sales.rfm_scores,
    conforming.conform_customers, quality.data_quality_profile, star.fact_orders,
])
def test_no_python_evaluation(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_conform_is_a_projection(spark, sf001):
    df = conform(read_landed(spark, sf001, "asia_orders"), "orders", "asia")
    plan = plan_of(df)
    assert "Exchange" not in plan and "Sort" not in plan


def test_batch_scan_pushes_load_date(spark, sf001):
    landed = read_landed(spark, sf001, "asia_orders")
    latest = landed.agg({"load_date": "max"}).first()[0]
    df = scan_partition(landed, latest)
    formatted = formatted_plan(spark, df)
    assert re.search(r"PushedFilters: \[[^\]]*load_date", formatted)


def test_reports_bring_orders_together_once(spark, sf001):
    """Choosing the current row of an order takes one shuffle by order id for each region."""
    plan = plan_of(sales.order_status_funnel(spark, sf001))
    assert len(re.findall(r"hashpartitioning\(order_id", plan)) == 3


def test_small_rate_table_is_broadcast(spark, sf001):
    plan = plan_of(sales.convert_currency_report(spark, sf001))
    assert "BroadcastHashJoin" in plan
