"""Every region's column map of every entity, on one made-up row with a known result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from confluo.operators.conform import conform
from confluo.operators.entities import ENTITIES

AT, LATER = dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 4, 6, 1, 2, 3)
AT_TEXT, LATER_TEXT = "2024-03-05T10:11:12", "2024-04-06 01:02:03"
DAY, NEXT = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
DAY_AT, NEXT_AT = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6)

#: entity -> region -> row of the source, expected values in canonical order without lineage.
MAPS = {
    "categories": {
        "asia": ((7, "gReen TEA", 3, "/food", "Y", AT_TEXT, LATER),
                 (7, "Green Tea", None, 3, "/food", True, None, AT, LATER)),
        "eu": ((7, "green tea", "grüner TEE", 3, "/food", 0, True, AT, LATER),
               (7, "Green Tea", "Grüner Tee", 3, "/food", False, True, AT, LATER)),
        "us": ((7, "green tea", 3, "/food", True, AT, LATER),
               (7, "Green Tea", None, 3, "/food", True, None, AT, LATER)),
    },
    "products": {
        "asia": ((8, " AB-1 ", "oolong", "leaf", 3, D(900), D(400), D("160.5"), "155mm x 76mm x 8mm", "Active", AT_TEXT),
                 (8, "AB-1", "Oolong", "leaf", 3, D(900), D(400), "JPY", None, D("0.1605"), 15.5, 7.6, 0.8, None, True,
                  AT, None)),
        "eu": ((8, "AB", "oolong", "leaf", 3, D("9.5"), D(19), D(4), D("0.25"), D("1.5"), D("2.5"), D("3.5"), "A", 1,
                AT, LATER),
               (8, "AB", "Oolong", "leaf", 3, D("9.5"), D(4), "EUR", D(19), D("0.25"), 1.5, 2.5, 3.5, "A", True,
                AT, LATER)),
        "us": ((8, "AB", "oolong", "leaf", 3, D("9.5"), D(4), D("2.5"), "2X4", False, AT, LATER),
               (8, "AB", "Oolong", "leaf", 3, D("9.5"), D(4), "USD", None, D("1.1340"), 5.08, 10.16, None, None, False,
                AT, LATER)),
    },
    "product_variants": {
        "asia": ((9, 8, "AB-L", "Large", "size", "L", D(50), "INACTIVE", AT_TEXT),
                 (9, 8, "AB-L", "Large", "size", "L", D(50), "JPY", False, AT)),
        "eu": ((9, 8, "AB-L", "Large", "size", "L", D("0.5"), 1, AT),
               (9, 8, "AB-L", "Large", "size", "L", D("0.5"), "EUR", True, AT)),
        "us": ((9, 8, "AB-L", "Large", "size", "L", D("0.5"), False, AT),
               (9, 8, "AB-L", "Large", "size", "L", D("0.5"), "USD", False, AT)),
    },
    "inventory": {
        "asia": ((1, 9, "Osaka", 30, 4, 5, AT_TEXT, LATER_TEXT), (1, 9, "Osaka", 30, 4, 5, AT, LATER)),
        "eu": ((1, 9, "Ulm", 30, 4, 5, AT, LATER), (1, 9, "Ulm", 30, 4, 5, AT, LATER)),
        "us": ((1, 9, "Reno", 30, 4, 5, AT, LATER), (1, 9, "Reno", 30, 4, 5, AT, LATER)),
    },
    "customers": {
        "asia": ((5, " Ann@Example.COM ", "ann", "LEE", "+81 90-1234-5678", "1990-02-03", "FEMALE", AT_TEXT, LATER_TEXT,
                  "gold", "web", AT),
                 (5, "ann@example.com", "Ann", "Lee", "+819012345678", dt.datetime(1990, 2, 3), "Female", None, AT,
                  LATER, None, "gold", None, None, "web", AT, None)),
        "eu": ((5, "a@b.co", "élise", "J***", "+49-30-12345678", "DE", AT, LATER, 2, "gold", AT, DAY, "web", AT, LATER),
               (5, "80305c9bb1bb2480e03894350e0a8a366dcbdeb302e69e0817aa0743abd77054", "É***", "J***",
                "+49-***-***-5678", None, None, "DE", AT, LATER, False, "gold", AT, DAY_AT, "web", AT, LATER)),
        "us": ((5, "ann@example", "ann", "lee", "(202) 555-0142", DAY, "M", AT, LATER, True, "gold", "web", AT, LATER),
               (5, None, "Ann", "Lee", "+12025550142", DAY_AT, "Male", None, AT, LATER, True, "gold", None, None,
                "web", AT, LATER)),
    },
    "customer_addresses": {
        "asia": ((6, 5, "HOME", "1 sakura", "kobe", "hyogo", "650", "japan", "N", AT),
                 (6, 5, "Home", "1 sakura", "Kobe", "Hyogo", "650", "Japan", False, AT)),
        "eu": ((6, 5, "home", "Weg 1", "Ulm", "Bavaria", "890", "DE", True, AT),
               (6, 5, "home", "Weg 1", "Ulm", "Bavaria", "890", "DE", True, AT)),
        "us": ((6, 5, "home", "1 Main St", "Reno", "NV", "89501", "USA", True, AT),
               (6, 5, "home", "1 Main St", "Reno", "NV", "89501", "USA", True, AT)),
    },
    "marketing_campaigns": {
        "asia": ((4, "Spring", "sale", "mail", AT_TEXT, LATER_TEXT, D(1000), "all", "done", AT_TEXT),
                 (4, "Spring", "sale", "mail", AT, LATER, D(1000), "JPY", "all", "done", None, AT)),
        "eu": ((4, "Spring", "sale", "mail", DAY, NEXT, D("10.5"), "all", "done", True, AT),
               (4, "Spring", "sale", "mail", DAY_AT, NEXT_AT, D("10.5"), "EUR", "all", "done", True, AT)),
        "us": ((4, "Spring", "sale", "mail", DAY, NEXT, D("10.5"), "all", "done", AT),
               (4, "Spring", "sale", "mail", DAY_AT, NEXT_AT, D("10.5"), "USD", "all", "done", None, AT)),
    },
    "discounts": {
        "asia": ((3, "TEN", "Ten off", "percent", D(10), D(500), D(900), 7, 2, AT_TEXT, LATER_TEXT, "no", AT_TEXT),
                 (3, "TEN", "Ten off", "percent", D(10), D(500), D(900), "JPY", 7, 2, AT, LATER, False, AT)),
        "eu": ((3, "TEN", "Ten off", "percent", D(10), D(5), D(9), 7, 2, AT, LATER, 1, AT),
               (3, "TEN", "Ten off", "percent", D(10), D(5), D(9), "EUR", 7, 2, AT, LATER, True, AT)),
        "us": ((3, "TEN", "Ten off", "percent", D(10), D(5), D(9), 7, 2, AT, LATER, False, AT),
               (3, "TEN", "Ten off", "percent", D(10), D(5), D(9), "USD", 7, 2, AT, LATER, False, AT)),
    },
    "shopping_carts": {
        "asia": ((2, 5, "s1", AT_TEXT, LATER_TEXT, "2024-03-06"), (2, 5, "s1", AT, LATER, NEXT_AT, None)),
        "eu": ((2, 5, "s1", AT, LATER, NEXT_AT, 1), (2, 5, "s1", AT, LATER, NEXT_AT, True)),
        "us": ((2, 5, "s1", AT, LATER, None, False), (2, 5, "s1", AT, LATER, None, False)),
    },
    "cart_items": {
        "asia": ((1, 2, 9, 3, D(900), AT_TEXT, LATER_TEXT), (1, 2, 9, 3, D(900), "JPY", AT, LATER)),
        "eu": ((1, 2, 9, 3, D("9.5"), AT, LATER), (1, 2, 9, 3, D("9.5"), "EUR", AT, LATER)),
        "us": ((1, 2, 9, 3, D("9.5"), AT, LATER), (1, 2, 9, 3, D("9.5"), "USD", AT, LATER)),
    },
    "orders": {
        "asia": ((1, "A-1", 5, "paid", AT_TEXT, D(100), D(10), D(20), D(5), D(125), 11, 12, 4, 3, LATER_TEXT),
                 (1, "A-1", 5, "paid", AT, D(100), D(10), D(20), D(5), D(125), "JPY", 11, 12, 4, 3, None, LATER, None)),
        "eu": ((1, "E-1", 5, "paid", AT, D(100), D(10), D(20), D(5), D(125), 11, 12, 4, 3, True, AT, LATER),
               (1, "E-1", 5, "paid", AT, D(100), D(10), D(20), D(5), D(125), "EUR", 11, 12, 4, 3, True, AT, LATER)),
        "us": ((1, "U-1", 5, "paid", AT, D(100), D(10), D(20), D(5), D(125), 11, 12, 4, 3, AT, LATER),
               (1, "U-1", 5, "paid", AT, D(100), D(10), D(20), D(5), D(125), "USD", 11, 12, 4, 3, None, AT, LATER)),
    },
    "order_items": {
        "asia": ((2, 1, 9, 3, D(900), D(2700), AT_TEXT), (2, 1, 9, 3, D(900), None, D(2700), "JPY", AT)),
        "eu": ((2, 1, 9, 3, D("9.5"), D(19), D("28.5"), AT), (2, 1, 9, 3, D("9.5"), D(19), D("28.5"), "EUR", AT)),
        "us": ((2, 1, 9, 3, D("9.5"), D("28.5"), AT), (2, 1, 9, 3, D("9.5"), None, D("28.5"), "USD", AT)),
    },
    "payments": {
        "asia": ((3, 1, "card", "completed", D(125), AT_TEXT, "t1", "ok", LATER_TEXT),
                 (3, 1, "card", "completed", D(125), "JPY", AT, "t1", "ok", None, LATER)),
        "eu": ((3, 1, "card", "completed", D("12.5"), AT, "t1", "ok", True, LATER),
               (3, 1, "card", "completed", D("12.5"), "EUR", AT, "t1", "ok", True, LATER)),
        "us": ((3, 1, "card", "completed", D("12.5"), AT, "t1", "ok", LATER),
               (3, 1, "card", "completed", D("12.5"), "USD", AT, "t1", "ok", None, LATER)),
    },
    "shipments": {
        "asia": ((4, 1, "n1", "Post", "air", AT_TEXT, "2024-03-06", LATER_TEXT, "sent", AT_TEXT, LATER_TEXT),
                 (4, 1, "n1", "Post", "air", AT, NEXT_AT, LATER, "sent", AT, LATER)),
        "eu": ((4, 1, "n1", "Post", "air", AT, NEXT, LATER, "sent", AT, LATER),
               (4, 1, "n1", "Post", "air", AT, NEXT_AT, LATER, "sent", AT, LATER)),
        "us": ((4, 1, "n1", "Post", "air", AT, NEXT, LATER, "sent", AT, LATER),
               (4, 1, "n1", "Post", "air", AT, NEXT_AT, LATER, "sent", AT, LATER)),
    },
    "returns": {
        "asia": ((5, 1, "torn", "open", AT_TEXT, D(125), LATER_TEXT, AT_TEXT),
                 (5, 1, "torn", "open", AT, D(125), "JPY", LATER, None, AT)),
        "eu": ((5, 1, "torn", "open", AT, D("12.5"), LATER, 14, AT),
               (5, 1, "torn", "open", AT, D("12.5"), "EUR", LATER, 14, AT)),
        "us": ((5, 1, "torn", "open", AT, D("12.5"), LATER, AT),
               (5, 1, "torn", "open", AT, D("12.5"), "USD", LATER, None, AT)),
    },
    "product_reviews": {
        "asia": ((6, 8, 5, 1, 4, "Good", "Nice tea", "yes", 2, AT),
                 (6, 8, 5, 1, 4, "Good", "Nice tea", True, 2, None, AT)),
        "eu": ((6, 8, 5, 1, 4, "Good", "Nice tea", False, 2, "approved", AT),
               (6, 8, 5, 1, 4, "Good", "Nice tea", False, 2, "approved", AT)),
        "us": ((6, 8, 5, 1, 4, "Good", "Nice tea", True, 2, AT),
               (6, 8, 5, 1, 4, "Good", "Nice tea", True, 2, None, AT)),
    },
    "wishlists": {
        "asia": ((7, 5, 8, AT_TEXT), (7, 5, 8, AT)),
        "eu": ((7, 5, 8, AT), (7, 5, 8, AT)),
        "us": ((7, 5, 8, AT), (7, 5, 8, AT)),
    },
}


def test_every_column_map_has_a_row():
    assert {e: set(regions) for e, regions in MAPS.items()} == {e.name: set(e.regions) for e in ENTITIES.values()}


def test_values_that_do_not_fit_become_null(spark):
    rows = spark.createDataFrame([(1, "many", 9)], "inventory_id int, quantity_available string, variant_id int")
    got = conform(rows, "inventory", "us").first()
    assert (got["inventory_id"], got["quantity_available"], got["variant_id"]) == (1, None, 9)
