"""Operational reports over payments, shipments and customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.operators.currency import to_usd, with_fx_rate
from confluo.plans.inputs import current_orders, current_rows, fx_rates, month_of, orders_in_usd


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per payment month and method: payments, completed payments and completed yen amount.

    Payments are the current version per ``payment_id``; the method and status
    are compared trimmed and lower-cased (NULL method is its own group), and
    the month is the UTC month of the payment time (NULL when unreadable).
    ``completed_share`` is the method's part of the month's completed amount.
    """
    p = current_rows(spark, root, "asia", "payments", "payment_id",
                     columns=["payment_method", "payment_status", "payment_amount", "payment_timestamp"])
    done = F.lower(F.trim("payment_status")) == "completed"
    per = (p.groupBy(month_of("payment_timestamp").alias("month"),
                     F.lower(F.trim("payment_method")).alias("payment_method"))
           .agg(F.count(F.lit(1)).alias("payments"),
                F.count_if(F.coalesce(done, F.lit(False))).alias("completed"),
                F.coalesce(F.sum(F.when(done, F.col("payment_amount"))), F.lit(0))
                .cast("decimal(20,0)").alias("completed_jpy")))
    # One row per month: bounded by the calendar span.
    month_total = per.groupBy(F.col("month").alias("_m")).agg(F.sum("completed_jpy").alias("_month_jpy"))
    return (per.join(F.broadcast(month_total), per["month"].eqNullSafe(month_total["_m"]))
            .select("month", "payment_method", "payments", "completed", "completed_jpy",
                    F.when(F.col("_month_jpy") > 0, F.col("completed_jpy") / F.col("_month_jpy"))
                    .cast("double").alias("completed_share")))


def order_fulfillment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: orders, orders shipped, split shipments and hours from order to first shipment.

    Orders are the current asia orders with an order time; shipments are the
    current version per ``shipment_id``.  An order is shipped when one of its
    shipments has a shipped time; ``split_orders`` have two or more shipments;
    the lag is from the order time to its earliest shipped time.
    """
    orders = current_orders(spark, root, regions=("asia",), columns=["order_timestamp"]).where(
        F.col("order_timestamp").isNotNull())
    ships = current_rows(spark, root, "asia", "shipments", "shipment_id", columns=["order_id", "shipped_timestamp"])
    per_order = (ships.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_parcels"), F.min("shipped_timestamp").alias("_first_shipped")))
    j = orders.join(per_order, "order_id", "left")
    lag = (F.unix_micros("_first_shipped") - F.unix_micros("order_timestamp")) / F.lit(3_600_000_000)
    return (j.groupBy(month_of("order_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("_first_shipped").isNotNull()).alias("shipped_orders"),
                 F.count_if(F.coalesce(F.col("_parcels"), F.lit(0)) >= 2).alias("split_orders"),
                 F.avg(lag).cast("double").alias("avg_hours_to_ship"),
                 F.percentile_approx(lag, 0.5, 10000).cast("double").alias("median_hours_to_ship")))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per region and customer: orders, USD revenue, USD refunded, net USD revenue and tenure in days.

    Revenue is over current orders converted at the order time; refunds are
    the current asia payments with status refunded, converted at their
    payment time and attributed to their order's customer (other regions
    land no payments, so their refunds are 0).  Orders without a customer
    are left out.
    """
    orders = orders_in_usd(spark, root, columns=["customer_id"]).where(F.col("customer_id").isNotNull())
    per = (orders.groupBy("_region", "customer_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.coalesce(F.sum("total_amount_usd"), F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"),
                F.datediff(F.to_date(F.max("order_timestamp")), F.to_date(F.min("order_timestamp")))
                .cast("int").alias("tenure_days")))
    pays = current_rows(spark, root, "asia", "payments", "payment_id",
                        columns=["order_id", "payment_status", "payment_amount", "currency", "payment_timestamp"])
    refunds = pays.where(F.lower(F.trim("payment_status")) == "refunded")
    refunds = with_fx_rate(refunds, fx_rates(spark, root), at="payment_timestamp", rate_col="_rate")
    owners = current_orders(spark, root, regions=("asia",), columns=["customer_id"]).select("order_id", "customer_id")
    refunded = (refunds.select("order_id", to_usd("payment_amount", "_rate").alias("_usd"))
                .join(owners, "order_id")
                .where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.sum("_usd").alias("_refunded"))
                .withColumn("_region", F.lit("asia")))
    out = per.join(refunded, ["_region", "customer_id"], "left")
    refunded_usd = F.coalesce("_refunded", F.lit(0)).cast("decimal(20,2)")
    return out.select("_region", "customer_id", "orders", "revenue_usd", refunded_usd.alias("refunded_usd"),
                      (F.col("revenue_usd") - refunded_usd).cast("decimal(20,2)").alias("net_revenue_usd"),
                      "tenure_days")
