"""Data-quality reports over the landed regional tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.functions.common import strip_whitespace
from confluo.functions.dates import parse_timestamps
from confluo.functions.privacy import MASKED_NAME, MASKED_PHONE, SHA256_HEX
from confluo.functions.text import normalize_emails
from confluo.operators.entities import ENTITIES
from confluo.operators.quality import (
    ContractColumn,
    apply_contract,
    count_violations,
    foreign_key_violations,
    not_null_violations,
    profile_columns,
    range_violations,
    repeated_rows,
    union_all,
    unique_violations,
)
from confluo.plans.inputs import conformed, raw

# The landed regional tables, in a fixed order.
LANDED_TABLES = [
    "asia_customers", "eu_customers", "asia_products", "asia_variants", "asia_campaigns",
    "asia_orders", "eu_orders", "us_orders", "asia_order_items", "asia_payments", "asia_shipments",
]

# Standardized target of asia products: name, type and default for an absent column.
PRODUCT_CONTRACT = [
    ContractColumn("product_id", "bigint"),
    ContractColumn("product_sku", "string"),
    ContractColumn("product_name", "string"),
    ContractColumn("product_description", "string"),
    ContractColumn("category_id", "bigint"),
    ContractColumn("price", "decimal(10,2)"),
    ContractColumn("cost", "decimal(10,2)"),
    ContractColumn("weight_kg", "decimal(8,3)"),
    ContractColumn("length_cm", "decimal(8,2)"),
    ContractColumn("width_cm", "decimal(8,2)"),
    ContractColumn("height_cm", "decimal(8,2)"),
    ContractColumn("is_active", "boolean", True),
    ContractColumn("created_at", "timestamp"),
    ContractColumn("_region", "string", "asia"),
    ContractColumn("_source", "string", "postgres"),
]


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every column of every landed table."""
    return union_all([profile_columns(raw(spark, root, t), t) for t in LANDED_TABLES + ["fx_quotes"]])


def duplicate_landings_report(spark: SparkSession, root: str) -> DataFrame:
    """Per regional table and load date with repeats: rows, distinct rows and repeated rows."""
    return union_all([repeated_rows(raw(spark, root, t), t) for t in LANDED_TABLES])


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the target constraints in the asia tables, one row per finding."""
    products = raw(spark, root, "asia_products")
    variants = raw(spark, root, "asia_variants")
    items = raw(spark, root, "asia_order_items")
    orders = raw(spark, root, "asia_orders")
    customers = raw(spark, root, "asia_customers")
    variant_ids = variants.select("variant_id").distinct()
    return union_all([
        not_null_violations(products, "asia_products", "name", "product_id"),
        range_violations(items, "asia_order_items", "qty", "order_item_id", minimum=1),
        unique_violations(variants, "asia_variants", "sku", "variant_id"),
        foreign_key_violations(items, "asia_order_items", "variant_id", "order_item_id", variant_ids, "variant_id"),
        foreign_key_violations(orders, "asia_orders", "cust_id", "order_id", customers, "cust_id"),
    ])


#: Longest texts that the target tables take, in characters, by (region, entity).
TEXT_LENGTHS = {
    ("asia", "customers"): {"email": 255, "first_name": 100, "last_name": 100, "acquisition_channel": 100, "phone": 50,
                            "customer_segment": 50, "gender": 20},
    ("eu", "customers"): {"email": 64, "first_name": 100, "last_name": 100, "acquisition_channel": 100, "phone": 20,
                          "customer_segment": 50, "country_code": 2},
    ("asia", "products"): {"product_sku": 30, "product_name": 255},
    ("asia", "product_variants"): {"product_sku": 100, "variant_name": 100, "variant_value": 100, "variant_type": 50},
    ("asia", "orders"): {"order_reference": 60, "order_status": 30},
    ("eu", "orders"): {"order_reference": 50, "order_status": 20},
    ("us", "orders"): {"order_reference": 50, "order_status": 20},
    ("asia", "order_items"): {},
    ("asia", "payments"): {"payment_method": 50, "payment_status": 20, "transaction_id": 255},
    ("asia", "shipments"): {"tracking_number": 100, "carrier": 100, "shipping_method": 100, "shipment_status": 20},
}
REQUIRED = {
    ("eu", "orders"): ["order_reference", "subtotal", "total_amount"],
    ("us", "orders"): ["order_reference", "subtotal", "total_amount"],
    ("asia", "order_items"): ["quantity", "unit_price", "total_price"],
    ("asia", "payments"): ["payment_amount"],
}
UNIQUE = {("eu", "orders"): ["order_reference"], ("us", "orders"): ["order_reference"], ("asia", "products"): ["product_sku"]}


def validate_target_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows and violations of every constraint that the target tables declare, over all conformed rows."""
    frames = []
    for (region, entity), lengths in TEXT_LENGTHS.items():
        rows = conformed(spark, root, region, entity, keep=("load_date",))
        frames.append(count_violations(
            rows, ENTITIES[entity].key, lengths=lengths, required=REQUIRED.get((region, entity), ()),
            unique=UNIQUE.get((region, entity), ())).select(
                F.lit(region).alias("_region"), F.lit(entity).alias("entity"), "rule", "column_name", "rows", "violations"))
    return union_all(frames)


def apply_product_contract(spark: SparkSession, root: str) -> DataFrame:
    """Conformed asia products cast to the standardized target types and order."""
    return apply_contract(conformed(spark, root, "asia", "products"), PRODUCT_CONTRACT)


def pii_leak_scan(spark: SparkSession, root: str) -> DataFrame:
    """Eu customer rows whose hashed or masked columns still hold clear personal data."""
    c = raw(spark, root, "eu_customers")
    checks = {
        "email_hash": SHA256_HEX,
        "first_name_masked": MASKED_NAME,
        "last_name_masked": MASKED_NAME,
        "phone_masked": MASKED_PHONE,
    }
    failed = []
    for column, shape in checks.items():
        v = strip_whitespace(F.col(column))
        fails = F.col(column).isNotNull() & (v != "") & ~v.rlike(shape)
        failed.append(F.when(fails, F.lit(column)))
    return (c.select("customer_id", "load_date", F.explode(F.array_compact(F.array(*failed))).alias("column_name"))
            .groupBy("customer_id", "load_date", "column_name").agg(F.count(F.lit(1)).alias("rows")))


def _order_event_times(spark: SparkSession, root: str) -> DataFrame:
    asia = raw(spark, root, "asia_orders").select(
        F.lit("asia").alias("_region"), parse_timestamps("order_time").alias("event_at"), "load_date")
    eu = raw(spark, root, "eu_orders").select(
        F.lit("eu").alias("_region"), F.col("order_timestamp").cast("timestamp").alias("event_at"), "load_date")
    us = raw(spark, root, "us_orders").select(
        F.lit("us").alias("_region"), F.col("order_date").cast("timestamp").alias("event_at"), "load_date")
    return union_all([asia, eu, us])


def late_arrivals_report(spark: SparkSession, root: str, late_after_days: int = 7) -> DataFrame:
    """Per region and event month: landed order rows, rows landed over a week late, worst lag."""
    rows = _order_event_times(spark, root).where(F.col("event_at").isNotNull())
    lag = F.datediff("load_date", F.to_date("event_at"))
    return (rows.groupBy("_region", F.trunc(F.to_date("event_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.count_if(lag > late_after_days).alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def freshness_check(spark: SparkSession, root: str, cursors: dict | None = None) -> DataFrame:
    """Per regional order table: newest change time landed, rows without one, and whether it beats the cursor."""
    cursors = cursors or {}
    frames = []
    sources = {
        "asia": (raw(spark, root, "asia_orders"), parse_timestamps("processed_date")),
        "eu": (raw(spark, root, "eu_orders"), F.col("updated_at").cast("timestamp")),
        "us": (raw(spark, root, "us_orders"), F.col("updated_at").cast("timestamp")),
    }
    for region, (df, change) in sources.items():
        cursor = cursors.get(region)
        cursor_col = F.lit(cursor).cast("timestamp")
        agg = df.select(change.alias("_t")).agg(
            F.max("_t").alias("high_water"), F.count_if(F.col("_t").isNull()).alias("null_time_rows"))
        fresh = (F.when(F.col("high_water").isNull(), F.lit(False))
                 .when(cursor_col.isNull(), F.lit(True))
                 .otherwise(F.col("high_water") > cursor_col))
        frames.append(agg.select(F.lit(region).alias("_region"), F.lit("orders").alias("entity"), "high_water",
                                 F.col("null_time_rows").cast("bigint").alias("null_time_rows"),
                                 fresh.alias("has_new_data")))
    return union_all(frames)


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned e-mail addresses held by two or more asia customer ids, with those ids."""
    c = raw(spark, root, "asia_customers").select(normalize_emails("email").alias("email_clean"), "cust_id")
    pairs = c.where(F.col("email_clean").isNotNull()).distinct()
    return (pairs.groupBy("email_clean")
            .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("cust_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))
