"""Jobs over the shop's exports: orders, order lines, products, categories, customers, reviews.

Each job is a function of ``(spark, data_dir)`` that reads ``<data_dir>/<table>.parquet``
and returns a lazy DataFrame. Jobs that must land data take an ``output_path`` (by
default a fresh folder under the session's checkpoint directory) and return the data
read back from it. Reference SQL (DuckDB dialect, tables as views under their names)
sits beside the jobs whose result SQL can state.

Shared conventions of the exports: ``shop_orders`` holds several versions of an order
(the greatest ``updated_at`` is current) plus exact copies; ``order_items`` holds exact
copies and lines of orders not yet exported; one product takes a large share of lines.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.common import scratch_path
from tessera.functions.dates import utc_month
from tessera.functions.text import normalize_text as normalize_text_expr
from tessera.functions.text import phone_std, year_in_parens
from tessera.functions.text import collapse_whitespace
from tessera.operators import aggregates as agg
from tessera.operators import cleaning, columns, features, joins, profiling, quality
from tessera.sinks.keyed_tables import KeyedTable
from tessera.sources.files import read_table

ORDER_LINE_COLUMNS = ["quantity", "unit_price", "line_total", "discount_amount"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each order (greatest ``updated_at``), whole rows, spread by order."""
    return agg.latest_row(_t(spark, data_dir, "shop_orders").repartition("order_id"), ["order_id"], "updated_at")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact copies removed.

    Copies share their order, so one shuffle by order serves both this and what is
    then computed for each order.
    """
    return _t(spark, data_dir, "order_items").repartition("order_id").dropDuplicates()


# ---------------------------------------------------------------- order totals

def compute_order_totals(orders: DataFrame, lines: DataFrame, tax_rate="0.085") -> DataFrame:
    """Subtotal, item discount, tax and total per order, in decimal arithmetic.

    ``orders`` holds one row per order (``order_id, discount_amount, shipping_cost``);
    lines of unknown orders are ignored. Tax is taken on the subtotal before discounts
    and rounded half up to cents; an order without lines totals its shipping cost.
    """
    rate = F.lit(Decimal(str(tax_rate)))
    per_order = lines.groupBy("order_id").agg(
        F.sum("line_total").alias("__sub"),
        F.sum(F.coalesce(F.col("discount_amount"), F.lit(Decimal("0.00")))).alias("__disc"),
        (F.count(F.lit(1)) > 0).alias("__has_lines"))
    j = orders.select("order_id", F.col("discount_amount").alias("__odisc"), "shipping_cost").join(
        per_order, "order_id", "left")
    has = F.coalesce(F.col("__has_lines"), F.lit(False))
    tax = F.round(F.col("__sub") * rate, 2)
    total = F.round(F.col("__sub") - F.col("__disc") - F.coalesce(F.col("__odisc"), F.lit(Decimal("0.00")))
                    + tax + F.col("shipping_cost"), 2)
    d = "decimal(14,2)"
    return j.select(
        "order_id",
        F.coalesce(F.col("__sub"), F.lit(Decimal("0.00"))).cast(d).alias("subtotal"),
        F.coalesce(F.col("__disc"), F.lit(Decimal("0.00"))).cast(d).alias("item_discount"),
        F.when(has, tax).otherwise(F.lit(Decimal("0.00"))).cast(d).alias("tax_amount"),
        F.when(has, total).otherwise(F.col("shipping_cost")).cast(d).alias("total_amount"))


def order_totals(spark: SparkSession, data_dir: str, tax_rate="0.085") -> DataFrame:
    """Each current order's subtotal, item discounts, tax and total from its distinct lines."""
    return compute_order_totals(current_orders(spark, data_dir), distinct_lines(spark, data_dir), tax_rate)


ORDER_TOTALS_SQL = """
WITH o AS (
  SELECT order_id, discount_amount, shipping_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT order_id, sum(line_total) AS sub, sum(coalesce(discount_amount, 0)) AS disc
      FROM l GROUP BY order_id)
SELECT o.order_id,
  CAST(coalesce(s.sub, 0) AS DECIMAL(14,2)) AS subtotal,
  CAST(coalesce(s.disc, 0) AS DECIMAL(14,2)) AS item_discount,
  CAST(CASE WHEN s.order_id IS NULL THEN 0 ELSE round(s.sub * 0.085, 2) END AS DECIMAL(14,2)) AS tax_amount,
  CAST(CASE WHEN s.order_id IS NULL THEN o.shipping_cost
       ELSE round(s.sub - s.disc - coalesce(o.discount_amount, 0) + round(s.sub * 0.085, 2)
                  + o.shipping_cost, 2) END AS DECIMAL(14,2)) AS total_amount
FROM o LEFT JOIN s ON o.order_id = s.order_id
"""


# ---------------------------------------------------------------- joins

def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their products (key kept once), repeats kept.

    The best-selling product holds a large share of the lines; adaptive execution splits
    its partition. Lines without a product drop out.
    """
    lines = _t(spark, data_dir, "order_items").select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total")
    products = _t(spark, data_dir, "products").select("product_id", "product_name", "category_id", "brand")
    return joins.skew_join(lines, products, "product_id").select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total",
        "product_name", "category_id", "brand")


ORDER_LINE_DETAILS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.line_total,
       p.product_name, p.category_id, p.brand
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""


def customer_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """customers LEFT JOIN orders LEFT JOIN order lines, raw, every customer row kept."""
    customers = _t(spark, data_dir, "customers").select("customer_id")
    orders = _t(spark, data_dir, "shop_orders").select("customer_id", "order_id", "updated_at")
    lines = _t(spark, data_dir, "order_items").select("order_id", "order_item_id")
    return joins.multi_left_join(customers, [(orders, "customer_id"), (lines, "order_id")]).select(
        "customer_id", "order_id", "updated_at", "order_item_id")


CUSTOMER_ORDERS_LEFT_SQL = """
SELECT c.customer_id, o.order_id, o.updated_at, i.order_item_id
FROM customers c
LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON o.order_id = i.order_id
"""


# ---------------------------------------------------------------- aggregates

def review_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the non-null count of every other review column."""
    return agg.group_non_null_counts(_t(spark, data_dir, "reviews"), ["product_id"])


REVIEW_NON_NULL_COUNTS_SQL = """
SELECT product_id, count(review_id) AS review_id, count(customer_id) AS customer_id,
       count(rating) AS rating, count(title) AS title, count(comment) AS comment,
       count(is_verified_purchase) AS is_verified_purchase, count(helpful_votes) AS helpful_votes,
       count(created_at) AS created_at
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id
"""


def distinct_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog brands exactly as stored, null included."""
    return agg.distinct_values(_t(spark, data_dir, "products"), "brand")


DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand FROM products"


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric order-line column."""
    return agg.column_stats(_t(spark, data_dir, "order_items"), ORDER_LINE_COLUMNS)


COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, CAST(avg({c}) AS DOUBLE) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM order_items" for c in ORDER_LINE_COLUMNS)


def approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, stddev, min, max and approximate quartiles of price and quantity."""
    return agg.summary(_t(spark, data_dir, "order_items"), ["quantity", "unit_price"])


def price_describe_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price description per top-level category with exact interpolated quartiles."""
    products = _t(spark, data_dir, "products").select("category_id", "price")
    cats = _t(spark, data_dir, "categories").select("category_id", "parent_category")
    j = products.join(cats, "category_id").filter(F.col("parent_category").isNotNull())
    return agg.grouped_describe(j, "parent_category", "price")


PRICE_DESCRIBE_BY_PARENT_SQL = """
SELECT c.parent_category, count(p.price) AS count, CAST(avg(p.price) AS DOUBLE) AS mean,
       stddev_samp(CAST(p.price AS DOUBLE)) AS std, CAST(min(p.price) AS DOUBLE) AS min,
       quantile_cont(CAST(p.price AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(p.price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(p.price AS DOUBLE), 0.75) AS p75, CAST(max(p.price) AS DOUBLE) AS max
FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE c.parent_category IS NOT NULL AND p.price IS NOT NULL
GROUP BY c.parent_category
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: rated reviews, mean, population stddev and percent above the mean."""
    return agg.score_distribution(_t(spark, data_dir, "reviews"), "rating", ["product_id"]).select(
        "product_id", "n", "mean", "stddev_pop", "pct_above")


RATING_DISTRIBUTION_SQL = """
WITH r AS (SELECT product_id, rating FROM reviews WHERE rating IS NOT NULL),
s AS (SELECT product_id, count(*) AS n, avg(rating) AS mean, stddev_pop(rating) AS sd
      FROM r GROUP BY product_id)
SELECT s.product_id, s.n, CAST(s.mean AS DOUBLE) AS mean, CAST(s.sd AS DOUBLE) AS stddev_pop,
       100.0 * (SELECT count(*) FROM r WHERE r.product_id = s.product_id AND r.rating > s.mean) / s.n
         AS pct_above
FROM s
"""


def replace_min_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: mean stock, the product whose minimum stock is replaced, range after."""
    return agg.replace_min_with_mean(_t(spark, data_dir, "products"), "stock_quantity",
                                     "product_id", ["brand"])


REPLACE_MIN_WITH_MEAN_SQL = """
WITH p AS (SELECT brand, product_id, stock_quantity AS v FROM products WHERE stock_quantity IS NOT NULL),
g AS (SELECT brand, avg(v) AS mean, CAST(trunc(avg(v)) AS BIGINT) AS r,
             arg_min(product_id, (v, product_id)) AS k FROM p GROUP BY brand),
a AS (SELECT p.brand, CASE WHEN p.product_id = g.k THEN g.r ELSE p.v END AS v2
      FROM p JOIN g ON p.brand IS NOT DISTINCT FROM g.brand)
SELECT g.brand, CAST(g.mean AS DOUBLE) AS mean, g.k AS replaced_product_id,
       CAST(max(a.v2) - min(a.v2) AS BIGINT) AS range_after
FROM g JOIN a ON g.brand IS NOT DISTINCT FROM a.brand
GROUP BY g.brand, g.mean, g.k
"""


# ---------------------------------------------------------------- projections and cleaning

def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted orders of known customers: order_id, customer_id, discount_amount."""
    df = _t(spark, data_dir, "shop_orders")
    return columns.filter_project(
        df, (F.col("discount_amount") > 0) & F.col("customer_id").isNotNull(),
        ["order_id", "customer_id", "discount_amount"])


FILTER_PROJECT_SQL = """
SELECT order_id, customer_id, discount_amount FROM shop_orders
WHERE discount_amount > 0 AND customer_id IS NOT NULL
"""

REQUESTED_CUSTOMER_COLUMNS = ["email", "Customer_ID", "customer_id", "loyalty_tier", "first_name"]


def select_columns_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested customer columns in requested order; unknown names warned about and skipped."""
    return columns.select_columns_safe(_t(spark, data_dir, "customers"), REQUESTED_CUSTOMER_COLUMNS)


SELECT_COLUMNS_SAFE_SQL = "SELECT email, customer_id, first_name FROM customers"

CUSTOMER_RENAMES = [("customer_segment", "segment"), ("segment", "tier"),
                    ("loyalty_points", "points"), ("email", "contact_email")]


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascading renames of customer columns; unknown names skipped."""
    renamed = columns.rename_columns(_t(spark, data_dir, "customers"), CUSTOMER_RENAMES)
    return renamed.select("customer_id", "contact_email", "tier")


RENAME_COLUMNS_SQL = "SELECT customer_id, email AS contact_email, customer_segment AS tier FROM customers"


def dedup_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer per normalised email (trimmed, lower-cased), smallest customer_id wins.

    Rows without email are never merged with each other: one per customer_id. A single
    aggregation keyed by (email key, id for null emails) picks ``min(struct(id, ...))``.
    """
    c = _t(spark, data_dir, "customers")
    key = F.lower(F.trim(F.col("email")))
    best = F.min(F.struct("customer_id", "email", "first_name", "last_name")).alias("b")
    return (c.groupBy(key.alias("__k"), F.when(key.isNull(), F.col("customer_id")).alias("__id"))
            .agg(best).select("b.customer_id", "b.email", "b.first_name", "b.last_name"))


DEDUP_CUSTOMERS_BY_EMAIL_SQL = """
SELECT customer_id, email, first_name, last_name FROM (
  SELECT *, row_number() OVER (
    PARTITION BY lower(trim(email, ' ')), CASE WHEN email IS NULL THEN customer_id END
    ORDER BY customer_id) AS rn
  FROM customers) WHERE rn = 1
"""


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with email, phone and date of birth all present."""
    c = _t(spark, data_dir, "customers")
    return cleaning.drop_nulls(c, ["email", "phone", "date_of_birth"]).select(
        "customer_id", "email", "phone", "date_of_birth")


DROP_NULLS_SQL = """
SELECT customer_id, email, phone, date_of_birth FROM customers
WHERE email IS NOT NULL AND phone IS NOT NULL AND date_of_birth IS NOT NULL
"""


def replace_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing brand, weight and dimensions become 'UNKNOWN'; those columns become text."""
    p = _t(spark, data_dir, "products")
    return cleaning.replace_missing(p, ["brand", "weight_kg", "dimensions"]).select(
        "product_id", "brand", "weight_kg", "dimensions")


REPLACE_MISSING_SQL = """
SELECT product_id, coalesce(brand, 'UNKNOWN') AS brand,
       coalesce(CAST(weight_kg AS VARCHAR), 'UNKNOWN') AS weight_kg,
       coalesce(dimensions, 'UNKNOWN') AS dimensions
FROM products
"""


def clean_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names and address with whitespace runs collapsed and ends trimmed."""
    c = _t(spark, data_dir, "customers").select("customer_id", "first_name", "last_name", "address")
    return cleaning.clean_string_columns(c, ["first_name", "last_name", "address"])


def _ws_sql(col: str) -> str:
    return f"trim(regexp_replace({col}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')"


CLEAN_STRING_COLUMNS_SQL = (
    f"SELECT customer_id, {_ws_sql('first_name')} AS first_name, {_ws_sql('last_name')} AS last_name, "
    f"{_ws_sql('address')} AS address FROM customers")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review comments lower-cased, reduced to a-z, 0-9 and single spaces."""
    r = _t(spark, data_dir, "reviews")
    return r.select("review_id", normalize_text_expr(F.col("comment")).alias("comment_norm"))


NORMALIZE_TEXT_SQL = (
    "SELECT review_id, " + _ws_sql("regexp_replace(lower(comment), '[^a-z0-9 \\t\\n\\r\\f\\v]', '', 'g')")
    + " AS comment_norm FROM reviews")


def standardize_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer phones rewritten as (AAA) BBB-CCCC blocks from their digits."""
    c = _t(spark, data_dir, "customers")
    return c.select("customer_id", "phone", phone_std(F.col("phone")).alias("phone_std"))


STANDARDIZE_PHONE_NUMBERS_SQL = """
SELECT customer_id, phone,
  regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'),
                 '([0-9]{3})([0-9]{3})([0-9]{4})', '(\\1) \\2-\\3', 'g') AS phone_std
FROM customers
"""


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number written as '(digits)' in a product name, or null."""
    p = _t(spark, data_dir, "products")
    return p.select("product_id", year_in_parens(F.col("product_name")).alias("year"))


EXTRACT_YEAR_SQL = """
SELECT product_id, TRY_CAST(nullif(regexp_extract(product_name, '\\(([0-9]+)\\)', 1), '') AS BIGINT) AS year
FROM products
"""


def union_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and student contact rows stacked by column name, absent columns null."""
    left = _t(spark, data_dir, "customers").select("customer_id", "email", "phone")
    right = _t(spark, data_dir, "student_phones").select(
        "student_id", "type", F.col("phone_number").alias("phone"), "email")
    return agg.union_mismatched(left, right)


UNION_CONTACTS_SQL = """
SELECT customer_id, email, phone, CAST(NULL AS BIGINT) AS student_id, CAST(NULL AS VARCHAR) AS type
FROM customers
UNION ALL
SELECT NULL, email, phone_number, student_id, type FROM student_phones
"""


# ---------------------------------------------------------------- features

def create_features(spark: SparkSession, data_dir: str, handle_invalid: str = "skip") -> DataFrame:
    """Order vectors [shipping_cost, discount_amount, currency indicators]; null inputs skipped."""
    o = _t(spark, data_dir, "shop_orders")
    f = features.create_features(o, ["shipping_cost", "discount_amount"], ["currency"],
                                 handle_invalid=handle_invalid)
    from pyspark.ml.functions import vector_to_array
    return f.select("order_id", vector_to_array("features").alias("features"))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product price, cost and stock standardised to mean 0 and sample stddev 1."""
    p = _t(spark, data_dir, "products")
    return features.scale_standard(p, ["price", "cost", "stock_quantity"]).select("product_id", "scaled")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product price, cost and stock rescaled into [0, 1]."""
    p = _t(spark, data_dir, "products")
    return features.scale_minmax(p, ["price", "cost", "stock_quantity"]).select("product_id", "scaled")


def customer_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, units, net spend, first and last order date.

    Lines are aggregated per order before joining orders, and orders per customer before
    joining customers, so nothing multiplies.
    """
    customers = _t(spark, data_dir, "customers").select("customer_id").distinct()
    orders = (_t(spark, data_dir, "shop_orders").filter(F.col("customer_id").isNotNull())
              .groupBy("order_id", "customer_id")
              .agg(F.min("order_date").alias("__first"), F.max("order_date").alias("__last")))
    per_order = distinct_lines(spark, data_dir).groupBy("order_id").agg(
        F.sum("quantity").alias("__units"),
        F.sum(F.col("line_total") - F.coalesce(F.col("discount_amount"), F.lit(Decimal("0.00")))).alias("__net"))
    per_customer = orders.join(per_order, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("__units").alias("__units"),
        F.sum("__net").alias("__net"), F.min("__first").alias("first_order"),
        F.max("__last").alias("last_order"))
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("__units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("__net"), F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("net_spent"),
        "first_order", "last_order")


CUSTOMER_ORDER_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customers),
o AS (SELECT order_id, customer_id, min(order_date) AS f, max(order_date) AS l
      FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY order_id, customer_id),
li AS (SELECT order_id, sum(quantity) AS units, sum(line_total - coalesce(discount_amount, 0)) AS net
       FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
pc AS (SELECT o.customer_id, count(*) AS n, sum(li.units) AS units, sum(li.net) AS net,
              min(o.f) AS f, max(o.l) AS l
       FROM o LEFT JOIN li ON o.order_id = li.order_id GROUP BY o.customer_id)
SELECT c.customer_id, CAST(coalesce(pc.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(pc.units, 0) AS BIGINT) AS units,
       CAST(coalesce(pc.net, 0) AS DECIMAL(18,2)) AS net_spent, pc.f AS first_order, pc.l AS last_order
FROM c LEFT JOIN pc ON c.customer_id = pc.customer_id
"""


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and net revenue per UTC month, top-level category and currency.

    Lines meet their order (one row per order) and product; adaptive execution splits
    the partition of the best-selling product.
    """
    orders = (_t(spark, data_dir, "shop_orders").groupBy("order_id")
              .agg(F.min("order_date").alias("order_date"), F.min("currency").alias("currency")))
    lines = distinct_lines(spark, data_dir).select("order_id", "product_id", "quantity",
                                                   "line_total", "discount_amount")
    products = _t(spark, data_dir, "products").select("product_id", "category_id")
    cats = _t(spark, data_dir, "categories").select("category_id", "parent_category")
    with_product = joins.skew_join(lines, products, "product_id").join(cats, "category_id")
    j = with_product.join(orders, "order_id")
    return j.groupBy(utc_month(F.col("order_date")).alias("month"), "parent_category", "currency").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("line_total") - F.coalesce(F.col("discount_amount"), F.lit(Decimal("0.00"))))
        .cast("decimal(18,2)").alias("net_revenue"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS order_date, min(currency) AS currency
           FROM shop_orders GROUP BY order_id),
li AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(date_trunc('month', timezone('UTC', o.order_date)) AS DATE) AS month,
       c.parent_category, o.currency, count(DISTINCT li.order_id) AS orders,
       CAST(sum(li.quantity) AS BIGINT) AS units,
       CAST(sum(li.line_total - coalesce(li.discount_amount, 0)) AS DECIMAL(18,2)) AS net_revenue
FROM li JOIN o ON li.order_id = o.order_id
JOIN products p ON li.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
GROUP BY ALL
"""


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold (ties by product_id), with names."""
    units = distinct_lines(spark, data_dir).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    top = agg.top_k(units, k, [F.col("units").desc(), F.col("product_id").asc()])
    names = _t(spark, data_dir, "products").select("product_id", "product_name")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("units").desc(), F.col("product_id").asc())).cast("int"))
    return ranked.join(names, "product_id", "left").select("rank", "product_id", "product_name", "units")


TOP_PRODUCTS_BY_UNITS_SQL = """
WITH u AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id),
t AS (SELECT *, CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM u)
SELECT t.rank, t.product_id, p.product_name, t.units
FROM t LEFT JOIN products p ON t.product_id = p.product_id WHERE t.rank <= 10
"""


# ---------------------------------------------------------------- profiles and checks

def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of country, city, gender and segment."""
    return profiling.frequent_values(_t(spark, data_dir, "customers"),
                                     ["country", "city", "gender", "customer_segment"], 5)


FREQUENT_VALUES_SQL = """
WITH l AS (
  SELECT 'country' AS column_name, country AS value FROM customers
  UNION ALL SELECT 'city', city FROM customers
  UNION ALL SELECT 'gender', gender FROM customers
  UNION ALL SELECT 'customer_segment', customer_segment FROM customers),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER)
             AS rank FROM c)
SELECT column_name, rank, value, count FROM r WHERE rank <= 5
"""


def rows_at_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, every line holding the order's greatest line total (ties and repeats kept)."""
    return agg.rows_at_max(_t(spark, data_dir, "order_items"), "line_total", ["order_id"])


ROWS_AT_MAX_SQL = """
SELECT i.* FROM order_items i
JOIN (SELECT order_id, max(line_total) AS m FROM order_items GROUP BY order_id) x
  ON i.order_id = x.order_id AND i.line_total = x.m
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the numeric order-line columns."""
    return profiling.profile_columns(_t(spark, data_dir, "order_items"), ORDER_LINE_COLUMNS, exact=True)


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the numeric order-line columns with approximate quantiles and distinct counts."""
    return profiling.profile_columns(_t(spark, data_dir, "order_items"), ORDER_LINE_COLUMNS, exact=False)


SHOP_PRIMARY_KEYS = {"categories": "category_id", "products": "product_id", "customers": "customer_id",
                     "shop_orders": "order_id", "order_items": "order_item_id", "reviews": "review_id"}
SHOP_FOREIGN_KEYS = [("products", "category_id", "categories"), ("shop_orders", "customer_id", "customers"),
                     ("reviews", "customer_id", "customers"), ("order_items", "order_id", "shop_orders"),
                     ("order_items", "product_id", "products"), ("reviews", "product_id", "products")]


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, duplicate and orphan key counts across the shop's tables."""
    tables = {t: _t(spark, data_dir, t) for t in SHOP_PRIMARY_KEYS}
    return quality.validate_keys(tables, SHOP_PRIMARY_KEYS, SHOP_FOREIGN_KEYS)


VALIDATE_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'primary' AS kind, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS null_keys, count({c}) - count(DISTINCT {c}) AS duplicate_keys, "
     f"CAST(NULL AS BIGINT) AS orphan_keys FROM {t}" for t, c in SHOP_PRIMARY_KEYS.items()]
    + [f"SELECT '{t}', '{c}', 'foreign', count(*) FILTER (WHERE {c} IS NULL), CAST(NULL AS BIGINT), "
       f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {SHOP_PRIMARY_KEYS[r]} FROM {r} "
       f"WHERE {SHOP_PRIMARY_KEYS[r]} IS NOT NULL)) FROM {t}" for t, c, r in SHOP_FOREIGN_KEYS])


def order_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with each column's latest non-null value across versions."""
    return agg.latest_non_null(_t(spark, data_dir, "shop_orders"), ["order_id"], "updated_at")


ORDER_LATEST_VALUES_SQL = "SELECT order_id, " + ", ".join(
    f"arg_max({c}, updated_at) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["customer_id", "order_date", "status", "payment_method", "shipping_address",
              "billing_address", "discount_amount", "shipping_cost", "currency", "created_at"]
) + ", max(updated_at) AS updated_at FROM shop_orders GROUP BY order_id"


def customer_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: sorted distinct payment methods, their number and a comma-joined list."""
    o = _t(spark, data_dir, "shop_orders").filter(F.col("customer_id").isNotNull())
    return agg.group_value_list(o, ["customer_id"], "payment_method", ",", name="methods").select(
        "customer_id", "methods", F.col("methods_count").alias("method_count"),
        F.col("methods_joined").alias("methods_joined"))


CUSTOMER_PAYMENT_METHODS_SQL = """
SELECT customer_id,
       coalesce(list_sort(list_distinct(list(payment_method) FILTER (WHERE payment_method IS NOT NULL))), [])
         AS methods,
       CAST(count(DISTINCT payment_method) AS INTEGER) AS method_count,
       coalesce(array_to_string(list_sort(list_distinct(list(payment_method)
         FILTER (WHERE payment_method IS NOT NULL))), ','), '') AS methods_joined
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per customer: current orders, each with its distinct lines, nested.

    Nesting collects distinct lines, so copies need no step of their own.

    Lines are nested per order and orders per customer before the joins, so no order or
    line repeats; customers without orders get null.
    """
    items = agg.nest_children(_t(spark, data_dir, "order_items"), ["order_id"],
                              ["product_id", "quantity", "line_total"], "items")
    orders = current_orders(spark, data_dir).filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", "status")
    docs = (orders.join(items, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.sort_array(F.collect_list(F.struct("order_id", "order_date", "status", "items")))
                 .alias("orders")))
    customers = _t(spark, data_dir, "customers").select("customer_id", "email").dropDuplicates(["customer_id"])
    return customers.join(docs, "customer_id", "left").select("customer_id", "email", "orders")


# ---------------------------------------------------------------- table loading

def incremental_load(spark: SparkSession, data_dir: str, as_of=None, output_path: str | None = None
                     ) -> DataFrame:
    """Current state of the order batches (latest ``updated_at`` per order), as of a cut-off.

    The state lies in buckets by order. Where ``output_path`` holds an earlier state, the batches are merged into it and
    only buckets with changed orders are rewritten, so loading the same batches again changes nothing.
    """
    batches = _t(spark, data_dir, "shop_orders")
    if as_of is not None:
        batches = batches.filter(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    state = KeyedTable(output_path or scratch_path(spark, "incremental-load"), batches.schema, ("order_id",), "updated_at")
    state.upsert(batches)
    return state.rows(spark)


INCREMENTAL_LOAD_SQL = """
SELECT order_id, customer_id, order_date, status, payment_method, shipping_address, billing_address,
       discount_amount, shipping_cost, currency, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""


def delete_rows(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Orders without the cancelled ones (status trimmed, lower-cased), written anew.

    A null status makes the condition null, and such rows are kept.
    """
    from tessera.sinks.tables import delete_rows as delete
    o = _t(spark, data_dir, "shop_orders")
    cond = F.lower(F.trim(F.col("status"))) == F.lit("cancelled")
    path = output_path or scratch_path(spark, "delete-rows")
    return delete(o, cond, path)


DELETE_ROWS_SQL = """
SELECT * FROM shop_orders WHERE NOT coalesce(lower(trim(status, ' ')) = 'cancelled', false)
"""
