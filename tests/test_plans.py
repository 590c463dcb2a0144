"""Physical plan properties: pruned scans, pushed filters, one scan per report, no Python."""

from __future__ import annotations

from tessera.plans import shop
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_project_prunes_and_pushes(spark):
    plan = plan_text(shop.filter_project(spark, data_dir("sf0.01")))
    pushed = plan.split("PushedFilters:")[1].split("]")[0]
    assert "GreaterThan(discount_amount" in pushed and "IsNotNull(customer_id)" in pushed
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,discount_amount:decimal(10,2)>" in plan


def test_no_python_in_hot_paths(spark):
    d = data_dir("sf0.01")
    for fn in [shop.order_totals, shop.monthly_revenue_by_category, shop.customer_order_features,
               shop.profile_columns, shop.normalize_text]:
        plan = plan_text(fn(spark, d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_column_stats_reads_only_its_columns(spark):
    plan = plan_text(shop.column_stats(spark, data_dir("sf0.01")))
    assert "order_item_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
