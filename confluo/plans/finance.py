"""Reports for accounting: restated revenue, VAT per country, and order amounts spread over lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.operators.entities import RAW_TABLE_NAMES, REGION_CURRENCY
from confluo.operators.quality import union_all
from confluo.operators.versions import latest_per_key
from confluo.plans.inputs import ORDER_REGIONS, current_orders, month_of, newest_orders, raw


def revisions_of_region(landed: DataFrame, region: str) -> DataFrame:
    """Orders and revenue per order month as known at the end of each month in which ``region`` landed rows.

    An order's newest row of a month is what is known of it from then on.  Each such row adds to its own order month and
    takes away what the row before it had added; figures are running totals of these changes.  No
    month's state is ever built as a whole.
    """
    rows = landed.withColumn("known_month", month_of("load_date"))
    known = newest_orders(rows, region, by=("known_month",)).select(
        "order_id", "known_month", F.struct(month_of("order_timestamp").alias("order_month"),
                                            F.coalesce("total_amount", F.lit(0)).alias("amount")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month"))
    sides = F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("o")), F.struct(F.lit(-1).alias("n"), F.col("before").alias("o")))
    changes = (known.withColumn("before", before)
               .select("known_month", F.explode(sides).alias("c")).where("c.o.order_month IS NOT NULL")
               .groupBy(F.col("known_month").alias("since"), F.col("c.o.order_month").alias("order_month"))
               .agg(F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("c.o.amount")).alias("amount")))
    months = rows.agg(F.sort_array(F.collect_set("known_month"))).first()[0]  # a calendar's months
    known_months = F.explode(F.array(*(F.lit(m) for m in months)).cast("array<date>"))
    return (changes.withColumn("known_month", known_months).where("known_month >= since")
            .groupBy("order_month", "known_month")
            .agg(F.sum("n").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
            .where("orders > 0")
            .select(F.lit(region).alias("_region"), "order_month", "known_month",
                    F.lit(REGION_CURRENCY[region]).alias("currency"), "orders", "revenue"))


def revenue_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each order month's revenue changed as later batches landed, per region."""
    return union_all([revisions_of_region(raw(spark, root, RAW_TABLE_NAMES[(r, "orders")]), r) for r in ORDER_REGIONS])


def vat_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly VAT and net sales of eu orders that were not cancelled, per country of the customer."""
    code = F.nullif(F.upper(F.trim("country_code")), F.lit(""))
    customers = raw(spark, root, "eu_customers").select(
        "customer_id", "load_date", F.col("updated_at").cast("timestamp").alias("updated_at"), code.alias("country_code"))
    country = latest_per_key(customers, "customer_id", ["load_date", "updated_at", "country_code"]).select(
        "customer_id", "country_code")
    orders = current_orders(spark, root, ("eu",), ["customer_id", "order_status", "order_timestamp", "tax_amount", "total_amount"])
    kept = orders.where("coalesce(lower(trim(order_status)), '') <> 'cancelled'")
    return (kept.join(country, "customer_id", "left")
            .groupBy("country_code", month_of("order_timestamp").alias("month"))
            .agg(F.count("*").alias("orders"),
                 F.coalesce(F.sum("tax_amount"), F.lit(0)).cast("decimal(20,2)").alias("vat_eur"),
                 F.coalesce(F.sum(F.col("total_amount") - F.col("tax_amount")), F.lit(0)).cast("decimal(20,2)").alias("net_eur"),
                 F.count_if(F.col("tax_amount").isNull()).alias("orders_without_vat")))


#: Order amounts that are spread over lines, by the name of a line's share.
SPREAD = {"tax": "tax_amount", "shipping": "shipping_amount", "discount": "discount_amount"}


def spread_over_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line's share of its order's amounts, in whole yen that add up exactly.

    ``lines`` has one row per ``order_item_id`` with ``order_id, variant_id, line_amount``.  Shares follow line amounts, are rounded
    down, and the yen left over go one each to the largest fractions cut off, then to the smaller id.
    """
    of_order = Window.partitionBy("order_id")
    whole = "CAST({} AS DECIMAL(38, 0))"
    out = (lines.join(orders.select("order_id", *SPREAD.values()), "order_id")
           .withColumn("weight", F.greatest("line_amount", F.lit(0)))
           .withColumn("weights", F.sum("weight").over(of_order))
           .withColumn("weight", F.when(F.col("weights") == 0, 1).otherwise(F.col("weight")).cast("decimal(20,0)"))
           .withColumn("weights", F.sum("weight").over(of_order)))
    for share, amount in SPREAD.items():
        part = f"CAST(CAST({amount} AS DECIMAL(14, 0)) AS DECIMAL(16, 0)) * weight"
        # the remainder of a division that rounds down, below 0 too
        out = (out.withColumn("cut", F.expr(f"pmod({whole.format(part)}, {whole.format('weights')})"))
               .withColumn(share, F.expr(f"({whole.format(part)} - cut) DIV {whole.format('weights')}"))
               .withColumn("left", F.col(amount).cast("decimal(14,0)") - F.sum(share).over(of_order))
               .withColumn("nth", F.row_number().over(of_order.orderBy(F.desc("cut"), "order_item_id")))
               .withColumn(share, (F.col(share) + (F.col("nth") <= F.col("left")).cast("int")).cast("decimal(14,0)")))
    return out.select("order_item_id", "order_id", "variant_id", "line_amount", *SPREAD,
                      (F.col("line_amount") - F.col("discount")).cast("decimal(21,0)").alias("net_amount"))


def allocate_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Tax, shipping and discount of current asia orders, spread over their lines to the exact yen."""
    landed = raw(spark, root, "asia_order_items")
    rest = [c for c in landed.columns if c not in ("order_item_id", "load_date")]
    lines = latest_per_key(landed, "order_item_id", ["load_date", *rest]).select(
        "order_item_id", "order_id", "variant_id",
        (F.col("qty").cast("decimal(10,0)") * F.col("unit_price_jpy").cast("decimal(10,0)")).cast("decimal(20,0)").alias("line_amount"))
    return spread_over_lines(lines, current_orders(spark, root, ("asia",), list(SPREAD.values())))
