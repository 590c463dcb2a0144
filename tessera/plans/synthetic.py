"""Synthetic table jobs sized by the tables they stand in for.

The requested size is the row count of the matching given table, so the generated
volume grows with the data the jobs run next to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_table
from tessera.synthetic import shop as gen


def generate_ecommerce_tables(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate categories, products, customers, orders, lines, reviews and inventory logs.

    Returns one row per generated table with its row count and the number of rows whose
    foreign key names no parent (always 0 by construction).
    """
    size = {t: read_table(spark, data_dir, t).count() for t in ["products", "customers", "shop_orders", "reviews"]}
    n_products, n_customers = max(1, size["products"]), max(1, size["customers"])
    categories = gen.gen_categories(spark)
    products = gen.gen_products(spark, n_products, seed)
    customers = gen.gen_customers(spark, n_customers, seed)
    orders = gen.gen_orders(spark, max(1, size["shop_orders"]), n_customers, seed)
    items = gen.gen_order_items(orders, products, n_products, seed)
    reviews = gen.gen_reviews(spark, max(1, size["reviews"]), n_customers, n_products, seed)
    logs = gen.gen_inventory_logs(spark, 2 * n_products, n_products, seed)

    def summary(name: str, child: DataFrame, key: str | None = None, parent: DataFrame | None = None,
                pkey: str | None = None) -> DataFrame:
        if parent is None:
            return child.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                             F.lit(0).cast("bigint").alias("orphan_keys"))
        keys = parent.select(F.col(pkey).alias("__k")).dropDuplicates().withColumn("__hit", F.lit(1))
        j = child.select(F.col(key).alias("__k")).join(keys, "__k", "left")
        return j.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("__hit").isNull()).alias("orphan_keys"))

    parts = [
        summary("categories", categories),
        summary("products", products, "category_id", categories, "category_id"),
        summary("customers", customers),
        summary("orders", orders, "customer_id", customers, "customer_id"),
        summary("order_items", items, "order_id", orders, "order_id"),
        summary("reviews", reviews, "product_id", products, "product_id"),
        summary("inventory_logs", logs, "product_id", products, "product_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def generate_employees(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """An employee table with one employee per customer row of the given tables."""
    n = read_table(spark, data_dir, "customers").count()
    return gen.gen_employees(spark, max(1, n), seed)
