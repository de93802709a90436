"""Sales reports over the current orders of all regions.

Each function takes ``(spark, root)``, where ``root`` is the folder of landed
tables, and returns a lazy DataFrame.  Orders are the current version per
``(_region, order_id)``; USD values use the as-of FX conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.operators.currency import to_usd, with_fx_rate
from confluo.operators.ranking import equal_groups, global_row_number
from confluo.session import checkpoint_root
from confluo.plans.inputs import (
    conformed,
    current_orders,
    current_raw,
    current_rows,
    fx_rates,
    month_of,
    orders_in_usd,
)

USD_SUM = "decimal(20,2)"


def _sum_or_zero(c, dtype: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def convert_currency_report(spark: SparkSession, root: str) -> DataFrame:
    """Current orders of all regions with the as-of FX rate and the USD total."""
    return orders_in_usd(spark, root).select(
        "_region", "order_id", "currency", "order_timestamp", "total_amount", "fx_rate", "total_amount_usd")


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per region and UTC month: orders, distinct customers, USD revenue, unconverted orders.

    All statuses count; orders without a time form a NULL month.
    """
    orders = orders_in_usd(spark, root, columns=["customer_id"])
    return (orders.groupBy("_region", month_of("order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 _sum_or_zero("total_amount_usd", USD_SUM).alias("revenue_usd"),
                 F.count_if(F.col("total_amount_usd").isNull()).alias("unconverted_orders")))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per region and month: exact orders and a HyperLogLog++ estimate of distinct customers."""
    orders = current_orders(spark, root, columns=["customer_id", "order_timestamp"])
    return (orders.groupBy("_region", month_of("order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", 0.01).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per region: count and approximate 50th, 90th and 99th percentile of USD order totals."""
    orders = orders_in_usd(spark, root).where(F.col("total_amount_usd").isNotNull())
    q = F.percentile_approx("total_amount_usd", [0.5, 0.9, 0.99], 10000)
    return (orders.groupBy("_region")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("_region", "n",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per region and customer: orders, first and last order time, USD revenue, unconverted orders."""
    orders = orders_in_usd(spark, root, columns=["customer_id"]).where(F.col("customer_id").isNotNull())
    return (orders.groupBy("_region", "customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("order_timestamp").alias("first_order_at"),
                 F.max("order_timestamp").alias("last_order_at"),
                 _sum_or_zero("total_amount_usd", USD_SUM).alias("revenue_usd"),
                 F.count_if(F.col("total_amount_usd").isNull()).alias("unconverted_orders")))


def daily_revenue_running(spark: SparkSession, root: str) -> DataFrame:
    """Per region and UTC day: orders, USD revenue, running total and 7-day rolling sum.

    The windows run over the daily aggregate (regions × days), not over orders.
    """
    orders = orders_in_usd(spark, root).where(F.col("order_timestamp").isNotNull())
    daily = (orders.groupBy("_region", F.to_date("order_timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  _sum_or_zero("total_amount_usd", USD_SUM).alias("revenue_usd")))
    running = Window.partitionBy("_region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rolling = Window.partitionBy("_region").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "_region", "day", "orders", "revenue_usd",
        F.sum("revenue_usd").over(running).cast("decimal(24,2)").alias("running_usd"),
        F.sum("revenue_usd").over(rolling).cast("decimal(24,2)").alias("rolling_7d_usd"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per region, month and trimmed lower-case status."""
    orders = current_orders(spark, root, columns=["order_timestamp", "order_status"])
    return (orders.groupBy("_region", month_of("order_timestamp").alias("month"),
                           F.lower(F.trim("order_status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("orders")))


def order_amount_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose total is not subtotal + tax + shipping − discount, or that lack a part."""
    parts = ["subtotal", "tax_amount", "shipping_amount", "discount_amount", "total_amount"]
    o = current_orders(spark, root, columns=["currency", *parts])
    parts = ["subtotal", "tax_amount", "shipping_amount", "discount_amount", "total_amount"]
    incomplete = F.lit(False)
    for p in parts:
        incomplete = incomplete | F.col(p).isNull()
    expected = (F.col("subtotal") + F.col("tax_amount") + F.col("shipping_amount")
                - F.col("discount_amount")).cast("decimal(16,2)")
    return (o.select("_region", "order_id", "currency", expected.alias("expected"), "total_amount",
                     (F.col("total_amount") - expected).cast("decimal(16,2)").alias("difference"),
                     F.when(incomplete, F.lit("incomplete"))
                     .when(F.col("total_amount") != expected, F.lit("mismatch")).alias("issue"))
            .where(F.col("issue").isNotNull()))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order-month cohort ordering again in each later month, per region.

    Active months are collected per customer (at most one entry per calendar
    month, so bounded by the time span), which gives the cohort and the
    months-since offsets in one shuffle by customer.
    """
    o = current_orders(spark, root, columns=["customer_id", "order_timestamp"]).where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    per_customer = (o.groupBy("_region", "customer_id")
                    .agg(F.collect_set(month_of("order_timestamp")).alias("months"))
                    .withColumn("cohort_month", F.array_min("months")))
    active = per_customer.select(
        "_region", "cohort_month", "customer_id",
        F.explode("months").alias("month")).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = (active.groupBy("_region", "cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = (per_customer.groupBy("_region", "cohort_month")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    return (counts.join(sizes, ["_region", "cohort_month"])
            .select("_region", "cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def rfm_scores(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of asia customers over current orders.

    Scores split the customers into five consecutive, near-equal groups in
    each order (ties by customer id).  Positions come from a distributed
    sort, never from a single-partition window.
    """
    o = current_orders(spark, root, regions=("asia",),
                       columns=["customer_id", "order_timestamp", "total_amount"]).where(
        F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
    per = (o.groupBy("customer_id")
           .agg(F.max(F.to_date("order_timestamp")).alias("_last"),
                F.count(F.lit(1)).alias("frequency"),
                _sum_or_zero("total_amount", USD_SUM).alias("monetary"))
           .withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("_last")).cast("int"))
           .drop("_last"))
    checkpoint_root(spark)
    per = per.checkpoint()  # one row per customer, ranked three times below
    total = per.count()
    scored = global_row_number(per, [F.col("recency_days").desc(), F.col("customer_id")], "_r")
    scored = global_row_number(scored, [F.col("frequency"), F.col("customer_id")], "_f")
    scored = global_row_number(scored, [F.col("monetary"), F.col("customer_id")], "_m")
    n = F.lit(total)
    out = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        equal_groups(F.col("_r"), n, 5).alias("r_score"),
        equal_groups(F.col("_f"), n, 5).alias("f_score"),
        equal_groups(F.col("_m"), n, 5).alias("m_score"))
    return out.withColumn("rfm", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def current_asia_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current asia order lines (latest version per ``order_item_id``), raw columns."""
    return current_raw(spark, root, "asia_order_items", "order_item_id",
                       columns=["order_id", "variant_id", "qty", "unit_price_jpy"])


def _asia_order_months(spark: SparkSession, root: str) -> DataFrame:
    return (current_orders(spark, root, regions=("asia",), columns=["order_timestamp"])
            .where(F.col("order_timestamp").isNotNull())
            .select("order_id", "order_timestamp", month_of("order_timestamp").alias("month")))


def top_variants_by_month(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` asia variants of every month by yen line revenue (ties by smaller id)."""
    lines = current_asia_lines(spark, root).select(
        "order_id", "variant_id", "qty", (F.col("qty") * F.col("unit_price_jpy")).alias("line_amount"))
    monthly = (lines.where(F.col("variant_id").isNotNull()).join(_asia_order_months(spark, root), "order_id")
               .groupBy("month", "variant_id")
               .agg(F.sum("qty").cast("bigint").alias("units"),
                    F.sum("line_amount").cast("decimal(20,0)").alias("revenue")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("variant_id").asc_nulls_last())
    return (monthly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("month", "rank", "variant_id", "units", "revenue"))


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, units and yen revenue per product category over current asia lines."""
    lines = current_asia_lines(spark, root).select(
        "order_id", "variant_id", "qty", (F.col("qty") * F.col("unit_price_jpy")).alias("line_amount"))
    variants = current_raw(spark, root, "asia_variants", "variant_id", columns=["product_id"]).select(
        "variant_id", "product_id")
    products = current_raw(spark, root, "asia_products", "product_id", columns=["cat_id"]).select("product_id", F.col("cat_id").alias("category_id"))
    catalogue = variants.join(products, "product_id", "left").select("variant_id", "category_id")
    joined = (lines.join(_asia_order_months(spark, root), "order_id")
              .join(catalogue, "variant_id", "left"))
    return (joined.groupBy("category_id", "month")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum("qty").cast("bigint").alias("units"),
                 F.sum("line_amount").cast("decimal(20,0)").alias("revenue")))


def basket_pairs(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Variant pairs bought together in at least ``min_orders`` asia orders.

    Each order's distinct variants are gathered once (a basket holds at most
    one entry per catalogue variant), pairs ``a < b`` are generated inside the
    basket with array functions instead of a self-join, and pair counts are
    combined map-side.  Variants in fewer than ``min_orders`` baskets cannot
    be in a frequent pair and are dropped before pairing.  Lines without an
    order id belong to no basket.
    """
    lines = current_asia_lines(spark, root).where(F.col("order_id").isNotNull()).select("order_id", "variant_id")
    checkpoint_root(spark)  # baskets are gathered once and read three times
    per_order = lines.groupBy("order_id").agg(F.collect_set("variant_id").alias("items")).checkpoint()
    n_baskets = F.lit(per_order.count())
    item_counts = (per_order.select(F.explode("items").alias("variant_id"))
                   .groupBy("variant_id").agg(F.count(F.lit(1)).alias("baskets")))
    frequent = item_counts.where(F.col("baskets") >= min_orders)
    frequent_ids = frequent.select("variant_id")
    kept = (per_order.select("order_id", F.explode("items").alias("variant_id"))
            .join(frequent_ids, "variant_id")
            .groupBy("order_id").agg(F.array_sort(F.collect_list("variant_id")).alias("items")))
    pairs = kept.select(F.explode(F.flatten(F.transform(
        "items", lambda a: F.transform(F.filter("items", lambda b: b > a),
                                       lambda b: F.struct(a.alias("variant_a"), b.alias("variant_b")))))).alias("p"))
    counted = (pairs.groupBy(F.col("p.variant_a").alias("variant_a"), F.col("p.variant_b").alias("variant_b"))
               .agg(F.count(F.lit(1)).alias("orders"))
               .where(F.col("orders") >= min_orders))
    a = frequent.select(F.col("variant_id").alias("variant_a"), F.col("baskets").alias("_ba"))
    b = frequent.select(F.col("variant_id").alias("variant_b"), F.col("baskets").alias("_bb"))
    support = F.col("orders") / n_baskets
    return (counted.join(a, "variant_a").join(b, "variant_b")
            .select("variant_a", "variant_b", "orders",
                    support.cast("double").alias("support"),
                    (F.col("orders") / F.col("_ba")).cast("double").alias("confidence"),
                    (support / ((F.col("_ba") / n_baskets) * (F.col("_bb") / n_baskets))).cast("double").alias("lift")))


def approx_heavy_variants(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Variants on at least ``min_share`` of current asia order lines, with line counts.

    Line counts per variant are combined map-side (one partial count per
    variant and partition; variants are bounded by the catalogue), which is
    as cheap as a sketch and exact.
    """
    lines = current_asia_lines(spark, root).select("variant_id")
    counts = lines.where(F.col("variant_id").isNotNull()).groupBy("variant_id").agg(F.count(F.lit(1)).alias("_c"))
    total = lines.count()
    return (counts.where(F.col("_c") >= F.lit(min_share * total))
            .select("variant_id", F.col("_c").cast("double").alias("approx_lines"),
                    (F.col("_c") / F.lit(total)).cast("double").alias("share")))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per asia campaign: orders, USD revenue and discount, USD budget at start, revenue over budget."""
    rates = fx_rates(spark, root)
    orders = orders_in_usd(spark, root, amounts=("total_amount", "discount_amount"), regions=("asia",),
                           columns=["campaign_id"])
    per_campaign = (orders.where(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("orders"),
                         F.sum("total_amount_usd").alias("_rev"),
                         F.sum("discount_amount_usd").alias("_disc")))
    campaigns = conformed(spark, root, "asia", "marketing_campaigns")
    campaigns = with_fx_rate(campaigns, rates, at="start_date", rate_col="_rate").withColumn(
        "budget_usd", to_usd("budget", "_rate"))
    roi = F.when(F.col("budget_usd").isNull() | (F.col("budget_usd") == 0), F.lit(None)).otherwise(
        F.col("revenue_usd") / F.col("budget_usd"))
    return (campaigns.join(per_campaign, "campaign_id", "left")
            .select("_region", "campaign_id", "campaign_name",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("_rev", F.lit(0)).cast(USD_SUM).alias("revenue_usd"),
                    F.coalesce("_disc", F.lit(0)).cast(USD_SUM).alias("discount_usd"),
                    "budget_usd")
            .withColumn("roi", roi.cast("double")))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each current asia order against its completed payments: matched, under-, overpaid, unpaid or unknown."""
    orders = current_orders(spark, root, regions=("asia",), columns=["total_amount"]).select(
        "order_id", "total_amount")
    pays = current_raw(spark, root, "asia_payments", "payment_id",
                       columns=["order_id", "amount_jpy", "status"]).select(
        "order_id", "amount_jpy", F.lower(F.trim("status")).alias("_status"))
    per_order = (pays.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("payments"),
                      F.sum(F.when(F.col("_status") == "completed", F.col("amount_jpy"))).alias("_paid"),
                      F.count_if(F.col("_status") == "completed").alias("_completed"),
                      F.sum(F.when(F.col("_status") == "refunded", F.col("amount_jpy"))).alias("_refunded")))
    j = orders.join(per_order, "order_id", "left")
    paid = F.coalesce("_paid", F.lit(0)).cast("decimal(20,0)")
    state = (F.when(F.col("total_amount").isNull(), F.lit("unknown"))
             .when(F.coalesce("_completed", F.lit(0)) == 0, F.lit("unpaid"))
             .when(paid == F.col("total_amount"), F.lit("matched"))
             .when(paid < F.col("total_amount"), F.lit("underpaid"))
             .otherwise(F.lit("overpaid")))
    return j.select("order_id", "total_amount",
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    paid.alias("paid"),
                    F.coalesce("_refunded", F.lit(0)).cast("decimal(20,0)").alias("refunded"),
                    state.alias("state"))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and month: shipments, deliveries, on-time deliveries, mean delivery hours (asia)."""
    s = current_rows(spark, root, "asia", "shipments", "shipment_id",
                     columns=["carrier", "shipped_timestamp", "estimated_delivery_date", "actual_delivery_timestamp"])
    delivered = F.col("actual_delivery_timestamp").isNotNull()
    on_time = delivered & (F.to_date("actual_delivery_timestamp") <= F.to_date("estimated_delivery_date"))
    hours = (F.unix_micros("actual_delivery_timestamp") - F.unix_micros("shipped_timestamp")) / F.lit(3_600_000_000)
    return (s.groupBy(F.lower(F.trim("carrier")).alias("carrier"), month_of("shipped_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count_if(delivered).alias("delivered"),
                 F.count_if(F.coalesce(on_time, F.lit(False))).alias("on_time"),
                 F.avg(hours).cast("double").alias("avg_delivery_hours")))



def campaign_attribution_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per asia campaign and UTC order month: orders, USD revenue and USD discount.

    Orders are the current asia orders naming a campaign that exists;
    amounts are converted at the order time.  Orders without a time form a
    NULL month.
    """
    orders = orders_in_usd(spark, root, amounts=("total_amount", "discount_amount"), regions=("asia",),
                           columns=["campaign_id"]).where(F.col("campaign_id").isNotNull())
    campaigns = conformed(spark, root, "asia", "marketing_campaigns").select("campaign_id", "campaign_name").distinct()
    return (orders.join(campaigns, "campaign_id")
            .groupBy("campaign_id", "campaign_name", month_of("order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 _sum_or_zero("total_amount_usd", USD_SUM).alias("revenue_usd"),
                 _sum_or_zero("discount_amount_usd", USD_SUM).alias("discount_usd")))
