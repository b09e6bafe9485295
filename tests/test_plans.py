"""Physical plans: filters and column pruning reach the scan, the calendar is broadcast, no Python runs per row."""

from __future__ import annotations

import pytest

from tellerlake import queries


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_status_filter_and_pruning_reach_the_transaction_scan(spark, sf001, capsys):
    plan = plan_of(queries.branch_performance(spark, sf001), capsys)
    assert "EqualTo(status,SUCCESS)" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<") and "amount" in line][0]
    assert "transaction_at" not in scan and "reference_no" not in scan and "balance_after" not in scan


def test_calendar_join_is_a_broadcast(spark, sf001, capsys):
    plan = plan_of(queries.daily_transactions(spark, sf001), capsys)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


@pytest.mark.parametrize("name", [
    "daily_transactions", "top_customers", "segment_distribution", "branch_performance", "channel_usage",
    "digital_trend", "product_performance", "fraud_watchlist", "period_transactions", "customer_360_profile",
    "customer_rfm", "median_balance_by_product", "feed_channel_summary",
])
def test_no_python_udf_and_no_cross_join(spark, sf001, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, sf001), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
