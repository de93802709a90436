"""Reports without exact SQL: approximations within their bounds, round trips and laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from confluo.plans import conforming, customers, sales, star
from confluo.plans.inputs import orders_in_usd, raw


def test_approx_distinct_customers_within_five_percent(spark, sf01):
    approx = {(r._region, r.month): (r.orders, r.approx_customers)
              for r in sales.approx_distinct_customers(spark, sf01).collect()}
    exact = {(r._region, r.month): (r.orders, r.customers) for r in sales.regional_sales(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, (orders, est) in approx.items():
        assert orders == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1] + 1e-9


def test_approx_quantiles_rank_within_one_percent(spark, sf01):
    values = {}
    for r in orders_in_usd(spark, sf01).where("total_amount_usd IS NOT NULL").select(
            "_region", "total_amount_usd").collect():
        values.setdefault(r._region, []).append(float(r.total_amount_usd))
    for r in sales.approx_order_value_quantiles(spark, sf01).collect():
        vals = sorted(values[r._region])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_heavy_variants_cover_every_one_percent_variant(spark, sf01):
    lines = sales.current_asia_lines(spark, sf01)
    n = lines.count()
    exact = {r.variant_id: r.c for r in lines.where("variant_id IS NOT NULL").groupBy("variant_id")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.variant_id: r.approx_lines for r in sales.approx_heavy_variants(spark, sf01).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.009 * n and abs(got[v] - exact[v]) <= 0.001 * n for v in got)
    best = max(exact, key=exact.get)
    assert best in got


def test_upsert_equals_latest_rows_per_key(spark, sf01):
    merged = customers.upsert_customers(spark, sf01)
    rows = customers.conformed_customers(spark, sf01)
    newest = rows.groupBy("_region", "customer_id").agg(F.max("load_date").alias("load_date"))
    assert merged.count() == newest.count()
    got = merged.select("_region", "customer_id", "load_date")
    assert got.exceptAll(newest).count() == 0


def test_dim_customer_keys_unique_and_facts_point_to_them(spark, sf01):
    dim = star.dim_customer(spark, sf01)
    assert dim.count() == dim.select("customer_key").distinct().count()
    facts = star.fact_orders(spark, sf01)
    dangling = facts.join(dim.select("customer_key"), "customer_key", "left_anti")
    assert dangling.count() == 0
    assert facts.count() == conforming.combine_regions_orders(spark, sf01).count()


def test_conform_keeps_one_row_per_input_row(spark, sf01):
    for query, tables in ((conforming.conform_customers, ["asia_customers", "eu_customers"]),
                          (conforming.conform_orders, ["asia_orders", "eu_orders", "us_orders"])):
        assert query(spark, sf01).count() == sum(raw(spark, sf01, t).count() for t in tables)
