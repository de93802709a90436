"""Conformed views of the landed regional tables.

Each function maps every landed row (repeats kept, nothing filtered) to the
canonical schema of its entity.  ``combine_regions_orders`` additionally
keeps only the current version per ``(_region, order_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from confluo.operators.conform import combine_regions
from confluo.plans.inputs import conformed, conformed_orders, current_orders


def conform_customers(spark: SparkSession, root: str) -> DataFrame:
    """Asia customers cleaned and eu customers masked, on one customer schema."""
    return combine_regions([conformed(spark, root, "asia", "customers"),
                            conformed(spark, root, "eu", "customers")])


def conform_products(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "products")


def conform_product_variants(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "product_variants")


def conform_marketing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "marketing_campaigns")


def conform_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of asia, eu and us on one schema, amounts local with a currency column."""
    return conformed_orders(spark, root)


def conform_order_items(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "order_items")


def conform_payments(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "payments")


def conform_shipments(spark: SparkSession, root: str) -> DataFrame:
    return conformed(spark, root, "asia", "shipments")


def combine_regions_orders(spark: SparkSession, root: str) -> DataFrame:
    """One current row per ``(_region, order_id)`` across all regions."""
    return current_orders(spark, root)
