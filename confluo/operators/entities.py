"""Canonical entity schemas and the per-region column maps that feed them.

Regional differences are data here, not code: every entity has one
canonical column list, and every region has a map from canonical column to
the expression that produces it from that region's raw columns.  ``conform``
turns a map into a single ``select``, so a new region needs only a new map.

Rules for reading a map:

* a canonical column not in the map comes from the raw column of the same
  name, or is a typed NULL when the region has no such column;
* ``currency`` is added for entities with money, from the region's currency;
* text times go through ``parse_timestamps``; typed times are only cast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.dates import parse_timestamps
from confluo.functions.privacy import hash_emails, mask_names, mask_phones, standardize_phones
from confluo.functions.text import (
    int_flag,
    loose_flag,
    normalize_emails,
    normalize_gender,
    normalize_names,
    status_code_flag,
    status_word_flag,
    yes_no_flag,
)
from confluo.functions.units import dimensions_from_inches, dimensions_from_mm, weight_to_kg

REGIONS = ("asia", "eu", "us")
# Local currency of each region's money columns.
REGION_CURRENCY = {"asia": "JPY", "eu": "EUR", "us": "USD"}
MONEY = "decimal(14,2)"
LINEAGE = [("_region", "string"), ("_source", "string")]


@dataclass(frozen=True)
class Rule:
    """How one canonical column is computed from named raw columns."""

    sources: tuple[str, ...]
    build: Callable[[], Column]


ColumnRule = Rule | str | None


@dataclass(frozen=True)
class Entity:
    """A canonical table: its key, columns and per-region column maps."""

    name: str
    key: str
    columns: list[tuple[str, str]]
    regions: dict[str, dict[str, ColumnRule | str]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def has_money(self) -> bool:
        return "currency" in self.column_names


def _p(name: str) -> Rule:
    """A text time parsed by the mixed-format rule."""
    return Rule((name,), lambda: parse_timestamps(name))


def _f(fn, name: str, **kw) -> Rule:
    """A cleaning rule applied to one raw column."""
    return Rule((name,), lambda: fn(name, **kw))


def _mm(i: int) -> Rule:
    return Rule(("size_info",), lambda: dimensions_from_mm(F.col("size_info"))[i])


def _inch(i: int) -> Rule:
    return Rule(("dimensions_inches",), lambda: dimensions_from_inches(F.col("dimensions_inches"))[i])


CATEGORIES = Entity(
    "categories", "category_id",
    [("category_id", "bigint"), ("category_name", "string"), ("category_name_local", "string"),
     ("parent_category_id", "bigint"), ("category_path", "string"), ("is_active", "boolean"),
     ("is_gdpr_sensitive", "boolean"), ("created_at", "timestamp"), ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"category_id": "cat_id", "category_name": _f(normalize_names, "name"),
                 "parent_category_id": "parent_id", "category_path": "path",
                 "is_active": _f(yes_no_flag, "active_flag"), "created_at": _p("create_time"),
                 "updated_at": "modify_time"},
        "eu": {"category_name": _f(normalize_names, "category_name"),
               "category_name_local": _f(normalize_names, "category_name_local"),
               "is_gdpr_sensitive": "gdpr_sensitive", "is_active": _f(int_flag, "is_active")},
        "us": {"category_name": _f(normalize_names, "category_name")},
    },
)

PRODUCTS = Entity(
    "products", "product_id",
    [("product_id", "bigint"), ("product_sku", "string"), ("product_name", "string"),
     ("product_description", "string"), ("category_id", "bigint"), ("price", MONEY), ("cost", MONEY),
     ("currency", "string"), ("vat_rate", "decimal(5,2)"), ("weight_kg", "decimal(14,4)"),
     ("length_cm", "double"), ("width_cm", "double"), ("height_cm", "double"),
     ("energy_rating", "string"), ("is_active", "boolean"), ("created_at", "timestamp"),
     ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"product_sku": Rule(("item_code",), lambda: F.trim(F.col("item_code"))),
                 "product_name": _f(normalize_names, "name"), "product_description": "description",
                 "category_id": "cat_id", "price": "price_jpy", "cost": "cost_jpy",
                 "weight_kg": Rule(("weight_g",), lambda: weight_to_kg(F.col("weight_g"), "g")),
                 "length_cm": _mm(0), "width_cm": _mm(1), "height_cm": _mm(2),
                 "is_active": _f(status_word_flag, "active_status", strict_default=True),
                 "created_at": _p("create_date"), "vat_rate": None, "energy_rating": None,
                 "updated_at": None},
        "eu": {"product_name": _f(normalize_names, "product_name"), "price": "base_price_eur",
               "cost": "cost_price_eur", "is_active": _f(int_flag, "is_active")},
        "us": {"product_sku": "product_code", "product_name": _f(normalize_names, "product_name"),
               "price": "base_price_usd", "cost": "cost_price_usd",
               "weight_kg": Rule(("weight_lbs",), lambda: weight_to_kg(F.col("weight_lbs"), "lb")),
               "length_cm": _inch(0), "width_cm": _inch(1), "height_cm": _inch(2)},
    },
)

PRODUCT_VARIANTS = Entity(
    "product_variants", "variant_id",
    [("variant_id", "bigint"), ("product_id", "bigint"), ("product_sku", "string"),
     ("variant_name", "string"), ("variant_type", "string"), ("variant_value", "string"),
     ("price_diff", MONEY), ("currency", "string"), ("is_active", "boolean"),
     ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"product_sku": "sku", "price_diff": "price_diff_jpy",
                 "is_active": _f(status_word_flag, "status"), "created_at": _p("created")},
        "eu": {"product_sku": "sku", "price_diff": "price_adjustment_eur",
               "is_active": _f(int_flag, "is_active")},
        "us": {"product_sku": "sku", "price_diff": "price_adjustment_usd"},
    },
)

INVENTORY = Entity(
    "inventory", "inventory_id",
    [("inventory_id", "bigint"), ("variant_id", "bigint"), ("warehouse_location", "string"),
     ("quantity_available", "int"), ("quantity_reserved", "int"), ("reorder_level", "int"),
     ("last_restocked_at", "timestamp"), ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"warehouse_location": "warehouse", "quantity_available": "qty_available",
                 "quantity_reserved": "qty_reserved", "reorder_level": "reorder_point",
                 "last_restocked_at": _p("last_restock"), "updated_at": _p("updated")},
        "eu": {},
        "us": {},
    },
)

CUSTOMERS = Entity(
    "customers", "customer_id",
    [("customer_id", "bigint"), ("email", "string"), ("first_name", "string"), ("last_name", "string"),
     ("phone", "string"), ("birth_date", "timestamp"), ("gender", "string"), ("country_code", "string"),
     ("registration_date", "timestamp"), ("last_login", "timestamp"), ("is_active", "boolean"),
     ("customer_segment", "string"), ("gdpr_consent_date", "timestamp"),
     ("data_retention_until", "timestamp"), ("acquisition_channel", "string"),
     ("created_at", "timestamp"), ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"customer_id": "cust_id", "email": _f(normalize_emails, "email"),
                 "first_name": _f(normalize_names, "fname"), "last_name": _f(normalize_names, "lname"),
                 "phone": _f(standardize_phones, "phone"), "birth_date": _p("birth_date"),
                 "gender": _f(normalize_gender, "sex"), "registration_date": _p("reg_date"),
                 "last_login": _p("login_time"), "customer_segment": "segment",
                 "acquisition_channel": "source", "created_at": "created"},
        "eu": {"email": _f(hash_emails, "email_hash"), "first_name": _f(mask_names, "first_name_masked"),
               "last_name": _f(mask_names, "last_name_masked"), "phone": _f(mask_phones, "phone_masked"),
               "last_login": "last_login_at", "is_active": _f(status_code_flag, "status_code"),
               "customer_segment": "customer_tier"},
        "us": {"email": _f(normalize_emails, "email"), "first_name": _f(normalize_names, "first_name"),
               "last_name": _f(normalize_names, "last_name"), "phone": _f(standardize_phones, "phone"),
               "birth_date": "date_of_birth", "gender": _f(normalize_gender, "gender"),
               "last_login": "last_login_at"},
    },
)

CUSTOMER_ADDRESSES = Entity(
    "customer_addresses", "address_id",
    [("address_id", "bigint"), ("customer_id", "bigint"), ("address_type", "string"),
     ("street_address", "string"), ("city", "string"), ("region", "string"), ("postal_code", "string"),
     ("country", "string"), ("is_default", "boolean"), ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"address_id": "addr_id", "customer_id": "cust_id",
                 "address_type": _f(normalize_names, "addr_type"), "street_address": "street",
                 "city": _f(normalize_names, "city"), "region": _f(normalize_names, "prefecture"),
                 "postal_code": "postal", "country": _f(normalize_names, "country"),
                 "is_default": _f(yes_no_flag, "is_default"), "created_at": "created"},
        "eu": {"country": "country_code"},
        "us": {"region": "state", "postal_code": "zip_code"},
    },
)

MARKETING_CAMPAIGNS = Entity(
    "marketing_campaigns", "campaign_id",
    [("campaign_id", "bigint"), ("campaign_name", "string"), ("campaign_type", "string"),
     ("channel", "string"), ("start_date", "timestamp"), ("end_date", "timestamp"), ("budget", MONEY),
     ("currency", "string"), ("target_audience", "string"), ("campaign_status", "string"),
     ("is_gdpr_compliant", "boolean"), ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"campaign_name": "name", "campaign_type": "type", "start_date": _p("start_dt"),
                 "end_date": _p("end_dt"), "budget": "budget_jpy", "target_audience": "target",
                 "campaign_status": "status", "created_at": _p("created")},
        "eu": {"budget": "budget_eur", "is_gdpr_compliant": "gdpr_compliant"},
        "us": {"budget": "budget_usd"},
    },
)

DISCOUNTS = Entity(
    "discounts", "discount_id",
    [("discount_id", "bigint"), ("discount_code", "string"), ("discount_name", "string"),
     ("discount_type", "string"), ("discount_value", "decimal(10,2)"),
     ("minimum_order_amount", MONEY), ("maximum_discount_amount", MONEY), ("currency", "string"),
     ("usage_limit", "int"), ("usage_count", "int"), ("start_date", "timestamp"),
     ("end_date", "timestamp"), ("is_active", "boolean"), ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"discount_code": "code", "discount_name": "name", "discount_type": "type",
                 "discount_value": "value", "minimum_order_amount": "min_order_jpy",
                 "maximum_discount_amount": "max_discount_jpy", "start_date": _p("start_dt"),
                 "end_date": _p("end_dt"), "is_active": _f(yes_no_flag, "active"),
                 "created_at": _p("created")},
        "eu": {"minimum_order_amount": "minimum_order_amount_eur",
               "maximum_discount_amount": "maximum_discount_amount_eur",
               "is_active": _f(int_flag, "is_active")},
        "us": {"minimum_order_amount": "minimum_order_amount_usd",
               "maximum_discount_amount": "maximum_discount_amount_usd"},
    },
)

SHOPPING_CARTS = Entity(
    "shopping_carts", "cart_id",
    [("cart_id", "bigint"), ("customer_id", "bigint"), ("session_id", "string"),
     ("created_at", "timestamp"), ("updated_at", "timestamp"), ("abandoned_at", "timestamp"),
     ("is_abandoned", "boolean")] + LINEAGE,
    {
        "asia": {"customer_id": "cust_id", "created_at": _p("created"), "updated_at": _p("updated"),
                 "abandoned_at": _p("abandoned")},
        "eu": {"is_abandoned": _f(loose_flag, "is_abandoned")},
        "us": {"is_abandoned": _f(loose_flag, "is_abandoned")},
    },
)

CART_ITEMS = Entity(
    "cart_items", "cart_item_id",
    [("cart_item_id", "bigint"), ("cart_id", "bigint"), ("variant_id", "bigint"), ("quantity", "int"),
     ("unit_price", MONEY), ("currency", "string"), ("added_at", "timestamp"),
     ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"quantity": "qty", "unit_price": "unit_price_jpy", "added_at": _p("added"),
                 "updated_at": _p("updated")},
        "eu": {"unit_price": "unit_price_eur"},
        "us": {"unit_price": "unit_price_usd"},
    },
)

ORDERS = Entity(
    "orders", "order_id",
    [("order_id", "bigint"), ("order_reference", "string"), ("customer_id", "bigint"),
     ("order_status", "string"), ("order_timestamp", "timestamp"), ("subtotal", MONEY),
     ("tax_amount", MONEY), ("shipping_amount", MONEY), ("discount_amount", MONEY),
     ("total_amount", MONEY), ("currency", "string"), ("billing_address_id", "bigint"),
     ("shipping_address_id", "bigint"), ("campaign_id", "bigint"), ("discount_id", "bigint"),
     ("invoice_required", "boolean"), ("created_at", "timestamp"), ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"order_reference": "order_no", "customer_id": "cust_id", "order_status": "status",
                 "order_timestamp": _p("order_time"), "subtotal": "subtotal_jpy", "tax_amount": "tax_jpy",
                 "shipping_amount": "shipping_jpy", "discount_amount": "discount_jpy",
                 "total_amount": "total_jpy", "billing_address_id": "billing_addr_id",
                 "shipping_address_id": "shipping_addr_id", "created_at": _p("processed_date")},
        "eu": {"subtotal": "subtotal_eur", "tax_amount": "vat_amount_eur", "shipping_amount": "shipping_eur",
               "discount_amount": "discount_eur", "total_amount": "total_eur"},
        "us": {"order_reference": "order_number", "order_timestamp": "order_date",
               "subtotal": "subtotal_usd", "tax_amount": "tax_amount_usd",
               "shipping_amount": "shipping_amount_usd", "discount_amount": "discount_amount_usd",
               "total_amount": "total_amount_usd"},
    },
)

ORDER_ITEMS = Entity(
    "order_items", "order_item_id",
    [("order_item_id", "bigint"), ("order_id", "bigint"), ("variant_id", "bigint"), ("quantity", "int"),
     ("unit_price", MONEY), ("vat_rate", "decimal(5,2)"), ("total_price", MONEY), ("currency", "string"),
     ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"quantity": "qty", "unit_price": "unit_price_jpy", "total_price": "total_price_jpy",
                 "created_at": _p("created")},
        "eu": {"unit_price": "unit_price_eur", "total_price": "total_price_eur"},
        "us": {"unit_price": "unit_price_usd", "total_price": "total_price_usd"},
    },
)

PAYMENTS = Entity(
    "payments", "payment_id",
    [("payment_id", "bigint"), ("order_id", "bigint"), ("payment_method", "string"),
     ("payment_status", "string"), ("payment_amount", MONEY), ("currency", "string"),
     ("payment_timestamp", "timestamp"), ("transaction_id", "string"), ("gateway_response", "string"),
     ("psd2_compliant", "boolean"), ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"payment_method": "method", "payment_status": "status", "payment_amount": "amount_jpy",
                 "payment_timestamp": _p("payment_time"), "transaction_id": "transaction_ref",
                 "gateway_response": "gateway_resp", "created_at": _p("created")},
        "eu": {"payment_amount": "payment_amount_eur"},
        "us": {"payment_amount": "payment_amount_usd", "payment_timestamp": "payment_date"},
    },
)

SHIPMENTS = Entity(
    "shipments", "shipment_id",
    [("shipment_id", "bigint"), ("order_id", "bigint"), ("tracking_number", "string"),
     ("carrier", "string"), ("shipping_method", "string"), ("shipped_timestamp", "timestamp"),
     ("estimated_delivery_date", "timestamp"), ("actual_delivery_timestamp", "timestamp"),
     ("shipment_status", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp")] + LINEAGE,
    {
        "asia": {"tracking_number": "tracking_no", "shipping_method": "method",
                 "shipped_timestamp": _p("shipped_time"), "estimated_delivery_date": _p("est_delivery"),
                 "actual_delivery_timestamp": _p("actual_delivery"), "shipment_status": "status",
                 "created_at": _p("created"), "updated_at": _p("updated")},
        "eu": {},
        "us": {"shipped_timestamp": "shipped_date", "actual_delivery_timestamp": "actual_delivery_date"},
    },
)

RETURNS = Entity(
    "returns", "return_id",
    [("return_id", "bigint"), ("order_id", "bigint"), ("return_reason", "string"),
     ("return_status", "string"), ("return_timestamp", "timestamp"), ("refund_amount", MONEY),
     ("currency", "string"), ("refund_timestamp", "timestamp"), ("cooling_off_period_days", "int"),
     ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"return_reason": "reason", "return_status": "status", "return_timestamp": _p("return_time"),
                 "refund_amount": "refund_jpy", "refund_timestamp": _p("refund_time"),
                 "created_at": _p("created")},
        "eu": {"refund_amount": "refund_amount_eur"},
        "us": {"return_timestamp": "return_date", "refund_amount": "refund_amount_usd",
               "refund_timestamp": "refund_date"},
    },
)

PRODUCT_REVIEWS = Entity(
    "product_reviews", "review_id",
    [("review_id", "bigint"), ("product_id", "bigint"), ("customer_id", "bigint"), ("order_id", "bigint"),
     ("rating", "int"), ("review_title", "string"), ("review_text", "string"),
     ("is_verified_purchase", "boolean"), ("helpful_votes", "int"), ("moderation_status", "string"),
     ("created_at", "timestamp")] + LINEAGE,
    {
        "asia": {"customer_id": "cust_id", "review_title": "title",
                 "is_verified_purchase": _f(yes_no_flag, "verified"), "helpful_votes": "helpful_count",
                 "created_at": "created"},
        "eu": {},
        "us": {},
    },
)

WISHLISTS = Entity(
    "wishlists", "wishlist_id",
    [("wishlist_id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"),
     ("added_at", "timestamp")] + LINEAGE,
    {
        "asia": {"customer_id": "cust_id", "added_at": _p("added")},
        "eu": {},
        "us": {},
    },
)

ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (CATEGORIES, PRODUCTS, PRODUCT_VARIANTS, INVENTORY, CUSTOMERS, CUSTOMER_ADDRESSES,
              MARKETING_CAMPAIGNS, DISCOUNTS, SHOPPING_CARTS, CART_ITEMS, ORDERS, ORDER_ITEMS,
              PAYMENTS, SHIPMENTS, RETURNS, PRODUCT_REVIEWS, WISHLISTS)
}

# Landed raw table name of each (region, entity) pair.
RAW_TABLE_NAMES = {
    ("asia", "customers"): "asia_customers",
    ("eu", "customers"): "eu_customers",
    ("asia", "products"): "asia_products",
    ("asia", "product_variants"): "asia_variants",
    ("asia", "marketing_campaigns"): "asia_campaigns",
    ("asia", "orders"): "asia_orders",
    ("eu", "orders"): "eu_orders",
    ("us", "orders"): "us_orders",
    ("asia", "order_items"): "asia_order_items",
    ("asia", "payments"): "asia_payments",
    ("asia", "shipments"): "asia_shipments",
}
