"""Declared schemas: the named record schemas and the shop export tables.

Named schemas are looked up case-insensitively; an unknown name is an error.
Non-null flags document intent only - Spark's file readers load every field nullable,
and ``tessera.operators.quality.validate_schema`` is what enforces them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four named record schemas: user, transaction, log and product.
USER_SCHEMA = StructType([
    StructField("user_id", StringType(), False),
    StructField("username", StringType(), False),
    StructField("email", StringType(), True),
    StructField("first_name", StringType(), True),
    StructField("last_name", StringType(), True),
    StructField("created_at", TimestampType(), False),
    StructField("is_active", BooleanType(), False),
])

TRANSACTION_SCHEMA = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("user_id", StringType(), False),
    StructField("amount", DoubleType(), False),
    StructField("currency", StringType(), False),
    StructField("transaction_date", DateType(), False),
    StructField("transaction_type", StringType(), False),
    StructField("status", StringType(), False),
])

LOG_SCHEMA = StructType([
    StructField("timestamp", TimestampType(), False),
    StructField("level", StringType(), False),
    StructField("logger", StringType(), False),
    StructField("message", StringType(), False),
    StructField("exception", StringType(), True),
])

PRODUCT_SCHEMA = StructType([
    StructField("product_id", StringType(), False),
    StructField("name", StringType(), False),
    StructField("category", StringType(), True),
    StructField("price", DoubleType(), False),
    StructField("description", StringType(), True),
    StructField("in_stock", BooleanType(), False),
    StructField("created_at", TimestampType(), False),
])

NAMED_SCHEMAS = {
    "user": USER_SCHEMA,
    "transaction": TRANSACTION_SCHEMA,
    "log": LOG_SCHEMA,
    "product": PRODUCT_SCHEMA,
}


def named_schema(name: str) -> StructType:
    """Schema registered under ``name``, matched case-insensitively."""
    schema = NAMED_SCHEMAS.get(name.strip().lower())
    if schema is None:
        raise KeyError(f"unknown schema name {name!r}; known: {sorted(NAMED_SCHEMAS)}")
    return schema


# Column types of the shop's exports, as DDL.
SHOP_DDL = {
    "categories": "category_id bigint, category_name string, parent_category string, "
                  "created_at timestamp",
    "products": "product_id bigint, product_name string, category_id bigint, brand string, "
                "price decimal(10,2), cost decimal(10,2), stock_quantity bigint, "
                "weight_kg decimal(8,2), dimensions string, description string, "
                "is_active boolean, created_at timestamp",
    "customers": "customer_id bigint, email string, first_name string, last_name string, "
                 "phone string, date_of_birth date, gender string, country string, "
                 "city string, postal_code string, address string, "
                 "registration_date timestamp, last_login timestamp, is_active boolean, "
                 "customer_segment string, marketing_consent boolean",
    "shop_orders": "order_id bigint, customer_id bigint, order_date timestamp, status string, "
                   "payment_method string, shipping_address string, billing_address string, "
                   "discount_amount decimal(10,2), shipping_cost decimal(10,2), "
                   "currency string, created_at timestamp, updated_at timestamp",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
                   "unit_price decimal(10,2), line_total decimal(12,2), "
                   "discount_amount decimal(10,2)",
    "reviews": "review_id bigint, customer_id bigint, product_id bigint, rating int, "
               "title string, comment string, is_verified_purchase boolean, "
               "helpful_votes int, created_at timestamp",
}


def shop_schema(table: str) -> StructType:
    """Declared ``StructType`` of one shop export table."""
    return StructType.fromDDL(SHOP_DDL[table])
