"""Synthetic tables: invariants hold and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import synthetic as plan
from tessera.synthetic import shop as gen
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_generated_tables_have_no_orphans(spark):
    out = {r.table_name: r for r in plan.generate_ecommerce_tables(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"categories", "products", "customers", "orders", "order_items", "reviews",
                        "inventory_logs"}
    assert out["categories"].rows == 184
    assert all(r.orphan_keys == 0 for r in out.values())
    assert out["order_items"].rows >= out["orders"].rows


def test_invariants(spark):
    products = gen.gen_products(spark, 500)
    assert products.filter((F.col("price") < 10) | (F.col("price") > 1000)).count() == 0
    assert products.filter((F.col("cost") < F.col("price") * 0.3 - 0.01)
                           | (F.col("cost") > F.col("price") * 0.8 + 0.01)).count() == 0
    customers = gen.gen_customers(spark, 500)
    assert customers.filter(F.col("last_login") < F.col("registration_date")).count() == 0
    orders = gen.gen_orders(spark, 800, 500)
    joined = orders.join(customers, "customer_id")
    assert joined.count() == 800
    assert joined.filter(F.col("order_date") < F.col("registration_date")).count() == 0
    items = gen.gen_order_items(orders, products, 500)
    assert items.groupBy("order_id", "product_id").count().filter("count > 1").count() == 0
    logs = gen.gen_inventory_logs(spark, 600, 500)
    assert logs.filter(((F.col("movement_type") == "IN") & (F.col("quantity_change") <= 0))
                       | ((F.col("movement_type") == "OUT") & (F.col("quantity_change") >= 0))).count() == 0


def test_generation_ignores_partitioning(spark):
    a = gen.gen_orders(spark, 300, 100)
    b = gen.gen_orders(spark, 300, 100).repartition(7)
    assert spark_rows(a) == spark_rows(b)
    e = gen.gen_employees(spark, 50)
    assert e.filter(~F.col("employee_id").rlike("^EMP[0-9]{6}$")).count() == 0
    assert e.filter((F.col("age") < 22) | (F.col("age") > 65)).count() == 0
