"""Orders still unpaid a day after they were placed, kept current from an order and a payment stream.

Both streams feed one query, so one checkpoint tells what has been read of each.  The ``orders`` table
holds one row per order id: the order's current version, if it has arrived, and how many of its payments
paid it or failed.  It doesn't matter which stream is ahead.  The ``payments`` table remembers each
payment's current version, so that a newer one takes back what the older one had counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from confluo.operators.conform import conform
from confluo.operators.versions import latest_per_key
from confluo.plans.inputs import ORDER_RANK
from confluo.sources.tables import path_exists
from confluo.streaming.jobs import DEFAULT_BUCKET_WIDTH
from confluo.streaming.state import BUCKET, Stage, bucket_of, read_partitions, replace_partitions

VERSION = ["load_date", *ORDER_RANK]  # an order's current row by the same rule as in every report
PAYMENT_VERSION = ["load_date", "order_id", "status"]
GRACE = "24 hours"


def _plain(status) -> Column:
    return F.lower(F.trim(status))


def _buckets(rows: DataFrame, key: str, width: int) -> list[int]:
    """The key ranges that a micro-batch touches."""
    return [r[0] for r in rows.select(bucket_of(F.col(key), width)).distinct().collect()]


def unpaid_batch(batch: DataFrame, batch_id: int, *, folder: str, staging: str,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Fold a micro-batch of landed ``order`` and ``payment`` rows into the tables in ``folder``.

    Only key ranges that the batch touches are rewritten.  A replayed batch changes nothing.
    """
    spark = batch.sparkSession
    orders, payments, progress = (f"{folder}/{n}" for n in ("orders", "payments", "progress"))
    # Everything is staged before any table changes, since each part is computed from the tables as they were.
    # What arrived is staged too: its texts are then parsed once, however often a later step reads it.
    staged = Stage(spark, staging, batch_id)
    landed = conform(batch.where("order IS NOT NULL").select("order.*"), "orders", "asia", keep=("load_date",))
    landed = landed.select("order_id", F.struct(*VERSION).alias("version"))
    paid = latest_per_key(batch.where("payment IS NOT NULL").select("payment.*").select(
        "payment_id", "load_date", "order_id", _plain("status").alias("status")), "payment_id", PAYMENT_VERSION)
    paid = staged.write(paid.withColumn(BUCKET, bucket_of(F.col("payment_id"), bucket_width)), "new_payments")

    known = read_partitions(spark, payments, BUCKET, _buckets(paid, "payment_id", bucket_width), paid.schema)
    current = staged.write(latest_per_key(known.unionByName(paid), "payment_id", PAYMENT_VERSION), "payments")
    changed = [rows.join(paid.select("payment_id"), "payment_id").select("order_id", "status", F.lit(sign).alias("n"))
               for rows, sign in ((known, -1), (current, 1))]
    counts = (changed[0].unionByName(changed[1]).where("order_id IS NOT NULL").groupBy("order_id")
              .agg(F.sum(F.when(F.col("status").isin("completed", "refunded"), F.col("n")).otherwise(0)).alias("paid"),
                   F.sum(F.when(F.col("status") == "failed", F.col("n")).otherwise(0)).alias("failed")))
    news = staged.write(landed.withColumns({"paid": F.lit(0).cast("long"), "failed": F.lit(0).cast("long")})
                        .unionByName(counts, allowMissingColumns=True)
                        .withColumn(BUCKET, bucket_of(F.col("order_id"), bucket_width)), "new_orders")
    touched = _buckets(news, "order_id", bucket_width)
    merged = staged.write(
        read_partitions(spark, orders, BUCKET, touched, news.schema).unionByName(news).groupBy("order_id", BUCKET)
        .agg(F.max("version").alias("version"), F.sum("paid").alias("paid"), F.sum("failed").alias("failed")), "orders")
    seen = news.agg(F.max("version.order_timestamp").alias("latest"))
    if path_exists(spark, progress):
        seen = seen.unionByName(spark.read.parquet(progress)).agg(F.max("latest").alias("latest"))
    seen = staged.write(seen, "progress")

    replace_partitions(current, payments, BUCKET)
    replace_partitions(merged, orders, BUCKET)
    seen.write.mode("overwrite").parquet(progress)
    staged.clear()


def stream_unpaid_orders(spark: SparkSession, orders: str, order_schema: StructType, payments: str,
                         payment_schema: StructType, folder: str, checkpoint: str, *,
                         files_per_batch: int | None = None) -> None:
    """Read what is new under ``orders`` and ``payments``, bring the tables in ``folder`` up to date, and stop."""
    def arriving(path: str, schema: StructType, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path).select(F.struct("*").alias(name))

    both = arriving(orders, order_schema, "order").unionByName(
        arriving(payments, payment_schema, "payment"), allowMissingColumns=True)
    handle = partial(unpaid_batch, folder=folder, staging=f"{checkpoint}/staging")
    (both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that no payment has paid, placed at least a day before the latest order time read."""
    latest = spark.read.parquet(f"{folder}/progress").select(
        F.unix_micros(F.col("latest") - F.expr(f"INTERVAL {GRACE}"))).first()[0]
    due = F.col("version.order_timestamp") <= F.timestamp_micros(F.lit(latest).cast("long"))
    cancelled = F.coalesce(_plain("version.order_status") == "cancelled", F.lit(False))
    return (spark.read.parquet(f"{folder}/orders").where((F.col("paid") == 0) & due & ~cancelled)
            .select("order_id", "version.customer_id", "version.order_timestamp", "version.total_amount",
                    F.col("failed").alias("failed_payments")))
