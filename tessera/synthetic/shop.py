"""Related synthetic shop tables built from ``spark.range`` and hashing.

Every random draw is ``xxhash64(seed, table, column, key)`` scaled to [0, 1), so a table
does not depend on partitioning or task retries, and a parent's attributes can be
recomputed from its key wherever a child needs them (no lookup join for dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCALE = float(2 ** 53)

# Our own department and sub-type names for the two-level category taxonomy
# (23 departments x 7 sub-types + 23 departments = 184 categories).
DEPARTMENTS = ["Apparel", "Appliances", "Arts", "Automotive", "Baby", "Beauty", "Books", "Cameras",
               "Computers", "Crafts", "Electronics", "Garden", "Grocery", "Health", "Home",
               "Jewelry", "Kitchen", "Music", "Office", "Outdoors", "Pets", "Sports", "Toys"]
SUBTYPES = ["Basics", "Premium", "Accessories", "Kits", "Parts", "Sets", "Essentials"]
SEGMENTS = [("Premium", 0.2), ("Regular", 0.6), ("Budget", 0.2)]
STATUSES = [("completed", 0.70), ("shipped", 0.15), ("processing", 0.08), ("cancelled", 0.04),
            ("returned", 0.02), ("refunded", 0.01)]
CURRENCIES = [("USD", 0.6), ("EUR", 0.2), ("GBP", 0.1), ("CAD", 0.1)]
RATINGS = [(1, 0.03), (2, 0.07), (3, 0.15), (4, 0.40), (5, 0.35)]
MOVEMENTS = [("IN", 0.4), ("OUT", 0.4), ("ADJUSTMENT", 0.2)]
PAYMENTS = [("credit_card", 0.5), ("paypal", 0.2), ("debit_card", 0.2), ("bank_transfer", 0.1)]


def uniform(seed: int, table: str, column: str, key: Column) -> Column:
    """A deterministic draw in [0, 1) for one (table, column, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), key)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_SCALE)


def pick(u: Column, weighted) -> Column:
    """Inverse-CDF choice among ``(value, weight)`` pairs for a uniform draw ``u``."""
    acc, expr = 0.0, None
    for value, weight in weighted[:-1]:
        acc += weight
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(weighted[-1][0]))


def _between(u: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + u * F.lit(hi - lo)


def gen_categories(spark: SparkSession) -> DataFrame:
    """The full two-level taxonomy: departments (no parent) then their sub-types."""
    rows = [(i + 1, d, None) for i, d in enumerate(DEPARTMENTS)]
    k = len(DEPARTMENTS)
    for i, d in enumerate(DEPARTMENTS):
        for j, s in enumerate(SUBTYPES):
            rows.append((k + i * len(SUBTYPES) + j + 1, f"{d} {s}", d))
    return spark.createDataFrame(rows, "category_id bigint, category_name string, parent_category string") \
        .withColumn("created_at", F.lit("2023-01-01T00:00:00Z").cast("timestamp"))


def gen_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Products in child categories: price 10-1000, cost 30-80% of price, 85% active."""
    k, s = len(DEPARTMENTS), len(SUBTYPES)
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    def u(c):
        return uniform(seed, "products", c, F.col("product_id"))
    price = F.round(_between(u("price"), 10, 1000), 2).cast("decimal(10,2)")
    return ids.select(
        "product_id",
        F.concat(F.lit("Product "), F.col("product_id")).alias("product_name"),
        (F.lit(k + 1) + F.floor(u("category") * k * s)).cast("bigint").alias("category_id"),
        F.concat(F.lit("Brand "), (F.floor(u("brand") * 50) + 1).cast("int")).alias("brand"),
        price.alias("price"),
        F.round(price * _between(u("cost"), 0.3, 0.8), 2).cast("decimal(10,2)").alias("cost"),
        F.floor(u("stock") * 500).cast("bigint").alias("stock_quantity"),
        (u("active") < 0.85).alias("is_active"))


def _registration(seed: int, customer_id: Column, as_of: dt.datetime) -> Column:
    """Registration instant of a customer, recomputable from its key (within 3 years)."""
    secs = F.floor(uniform(seed, "customers", "registered", customer_id) * 3 * 365 * 86400)
    return F.timestamp_seconds(F.lit(int(as_of.timestamp())) - secs)


def gen_customers(spark: SparkSession, n: int, seed: int = 42,
                  as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Customers aged 16-85, registered within 3 years, login after registration."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    def u(c):
        return uniform(seed, "customers", c, F.col("customer_id"))
    reg = _registration(seed, F.col("customer_id"), as_of)
    age_days = F.floor(_between(u("age"), 16, 86) * 365.25).cast("int")
    login = F.timestamp_seconds(F.unix_seconds(reg) + F.floor(u("login") * (int(as_of.timestamp()) - F.unix_seconds(reg))))
    return ids.select(
        "customer_id",
        F.concat(F.lit("customer"), F.col("customer_id"), F.lit("@example.test")).alias("email"),
        F.date_sub(F.lit(as_of.date()), age_days).alias("date_of_birth"),
        reg.alias("registration_date"), login.alias("last_login"),
        (u("active") < 0.9).alias("is_active"),
        pick(u("segment"), SEGMENTS).alias("customer_segment"),
        (u("consent") < 0.7).alias("marketing_consent"))


def gen_orders(spark: SparkSession, n: int, num_customers: int, seed: int = 42,
               as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Orders after their customer registered; statuses, discounts and currencies by weight."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    def u(c):
        return uniform(seed, "orders", c, F.col("order_id"))
    cust = (F.floor(u("customer") * num_customers) + 1).cast("bigint")
    reg = F.unix_seconds(_registration(seed, cust, as_of))
    order_ts = F.timestamp_seconds(reg + F.floor(u("date") * (F.lit(int(as_of.timestamp())) - reg)))
    return ids.select(
        "order_id", cust.alias("customer_id"), order_ts.alias("order_date"),
        pick(u("status"), STATUSES).alias("status"), pick(u("payment"), PAYMENTS).alias("payment_method"),
        F.when(u("discounted") < 0.25, F.round(_between(u("discount"), 1, 50), 2)).otherwise(F.lit(0.0))
        .cast("decimal(10,2)").alias("discount_amount"),
        F.round(_between(u("shipping"), 0, 25), 2).cast("decimal(10,2)").alias("shipping_cost"),
        pick(u("currency"), CURRENCIES).alias("currency"),
        order_ts.alias("created_at"),
        F.timestamp_seconds(F.unix_seconds(order_ts) + F.floor(u("updated") * 7 * 86400)).alias("updated_at"))


def _poisson_at_least_one(u: Column, mean: float) -> Column:
    """max(1, Poisson(mean - 1) + 1)-style line counts with the given mean (inverse CDF)."""
    import math
    lam = max(mean - 1.0, 0.0)
    acc, expr, k = 0.0, None, 0
    while acc < 0.999999 and k < 40:
        acc += math.exp(-lam) * lam ** k / math.factorial(k)
        expr = F.when(u < acc, F.lit(k + 1)) if expr is None else expr.when(u < acc, F.lit(k + 1))
        k += 1
    return expr.otherwise(F.lit(k + 1))


def gen_order_items(orders: DataFrame, products: DataFrame, num_products: int, seed: int = 42,
                    avg_items: float = 2.8) -> DataFrame:
    """Distinct products per order (a coprime stride from a hashed start), quantity 1-10 at
    list price, 30% discounted by up to 15%. Every order gets at least one line."""
    def u(c, key):
        return uniform(seed, "order_items", c, key)
    per_order = orders.select("order_id", _poisson_at_least_one(u("count", F.col("order_id")), avg_items)
                              .alias("__k"))
    lines = per_order.select("order_id", F.explode(F.sequence(F.lit(0), F.col("__k") - 1)).alias("__j"))
    start = F.floor(u("start", F.col("order_id")) * num_products)
    stride = _coprime_stride(num_products)
    line_key = F.col("order_id") * 64 + F.col("__j")
    lines = lines.select(
        (line_key + 1).alias("order_item_id"), "order_id",
        (F.pmod(start + F.col("__j") * stride, F.lit(num_products)) + 1).cast("bigint").alias("product_id"),
        (F.floor(u("quantity", line_key) * 10) + 1).cast("int").alias("quantity"),
        u("discounted", line_key).alias("__ud"), u("discount", line_key).alias("__d"))
    priced = lines.join(products.select("product_id", F.col("price").alias("unit_price")), "product_id")
    line_total = (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)")
    return priced.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", line_total.alias("line_total"),
        F.when(F.col("__ud") < 0.3, F.round(line_total * F.col("__d") * 0.15, 2)).otherwise(F.lit(0.0))
        .cast("decimal(10,2)").alias("discount_amount"))


def _coprime_stride(n: int) -> int:
    import math
    stride = max(1, int(n * 0.618)) | 1
    while math.gcd(stride, n) != 1:
        stride += 2
    return stride


def gen_reviews(spark: SparkSession, n: int, num_customers: int, num_products: int, seed: int = 42) -> DataFrame:
    """Reviews with ratings weighted 3/7/15/40/35 and 80% flagged verified."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "review_id")
    def u(c):
        return uniform(seed, "reviews", c, F.col("review_id"))
    return ids.select(
        "review_id", (F.floor(u("customer") * num_customers) + 1).cast("bigint").alias("customer_id"),
        (F.floor(u("product") * num_products) + 1).cast("bigint").alias("product_id"),
        pick(u("rating"), RATINGS).cast("int").alias("rating"),
        (u("verified") < 0.8).alias("is_verified_purchase"))


def gen_inventory_logs(spark: SparkSession, n: int, num_products: int, seed: int = 42) -> DataFrame:
    """Stock movements: IN +1..500, OUT -1..-500, ADJUSTMENT -100..100; 30% with notes."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "log_id")
    def u(c):
        return uniform(seed, "inventory_logs", c, F.col("log_id"))
    kind = pick(u("type"), MOVEMENTS)
    size = F.floor(u("size") * 500).cast("int") + 1
    change = (F.when(kind == "IN", size).when(kind == "OUT", -size)
              .otherwise(F.floor(u("adj") * 201).cast("int") - 100))
    return ids.select(
        "log_id", (F.floor(u("product") * num_products) + 1).cast("bigint").alias("product_id"),
        kind.alias("movement_type"), change.alias("quantity_change"),
        F.when(u("note") < 0.3, F.concat(F.lit("note for movement "), F.col("log_id"))).alias("notes"))


def gen_employees(spark: SparkSession, n: int, seed: int = 42,
                  as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Employees: padded id, age 22-65, salary 40,000-120,000, five departments, hired within 3 years."""
    departments = [("Engineering", 0.2), ("Sales", 0.2), ("Marketing", 0.2), ("Finance", 0.2), ("Operations", 0.2)]
    ids = spark.range(1, n + 1).withColumnRenamed("id", "k")
    def u(c):
        return uniform(seed, "employees", c, F.col("k"))
    return ids.select(
        F.format_string("EMP%06d", F.col("k")).alias("employee_id"),
        F.concat(F.lit("Employee "), F.col("k")).alias("name"),
        (F.floor(u("age") * 44) + 22).cast("bigint").alias("age"),
        (F.floor(u("salary") * 80001) + 40000).cast("bigint").alias("salary"),
        pick(u("department"), departments).alias("department"),
        F.date_sub(F.lit(as_of), F.floor(u("hired") * 3 * 365).cast("int")).cast("timestamp").alias("hire_date"))
