"""Structured Streaming jobs over landed files.

Each job reads a folder of Parquet files as a stream and handles every
micro-batch with ``foreachBatch``, writing through idempotent steps so that a
stopped and restarted query (same checkpoint) neither loses nor repeats
rows.  ``run_stream`` processes everything available and stops; a scheduler
calls it again when new files land, or a long-running query uses the same
batch functions with a processing-time trigger.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from confluo.operators.conform import conform
from confluo.operators.versions import latest_per_key
from confluo.plans.inputs import ORDER_RANK
from confluo.sources.fx import parse_quotes
from confluo.sources.tables import path_exists
from confluo.streaming.state import BUCKET, Stage, bucket_of, read_partitions, replace_partitions

DEFAULT_BUCKET_WIDTH = 1_000_000
WATERMARK = "2 days"


def run_stream(spark: SparkSession, source: str, schema: StructType, handle, checkpoint: str,
               *, files_per_batch: int | None = None) -> None:
    """Feed every file available under ``source`` to ``handle(batch_df, batch_id)`` and stop."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- landing orders exactly once

def land_new_rows(batch: DataFrame, batch_id: int, *, zone: str) -> None:
    """Append the batch's rows that the raw zone does not hold yet, partitioned by ``load_date``.

    Rows identical in every column are repeats.  A row can only equal a
    landed row of its own ``load_date``, so only those partitions are read.
    A replayed micro-batch finds its rows already landed and appends nothing.
    """
    spark = batch.sparkSession
    rows = batch.distinct()
    dates = [r[0] for r in rows.select("load_date").distinct().collect()]  # dates in one micro-batch
    if not dates:
        return
    if path_exists(spark, zone):
        landed = spark.read.schema(batch.schema).parquet(zone).where(F.col("load_date").isin(dates))
        rows = rows.subtract(landed)
    rows = rows.checkpoint()  # fix the rows before appending to the folder they were compared with
    rows.write.mode("append").partitionBy("load_date").parquet(zone)


def stream_land(spark: SparkSession, source: str, schema: StructType, zone: str, checkpoint: str, **kw) -> None:
    run_stream(spark, source, schema, partial(land_new_rows, zone=zone), checkpoint, **kw)


# ---------------------------------------------------------------- keyed upserts

def upsert_batch(batch: DataFrame, batch_id: int, *, table: str, staging: str, key: str, order_by: list[str],
                 prepare, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Upsert a micro-batch into a bucketed state table: per key the greatest ``order_by`` wins.

    Arrival order does not matter and a replayed micro-batch changes nothing.
    """
    spark = batch.sparkSession
    rows = prepare(batch).withColumn(BUCKET, bucket_of(F.col(key), bucket_width))
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]  # one value per touched key range
    if not touched:
        return
    stored = read_partitions(spark, table, BUCKET, touched, rows.schema)
    merged = latest_per_key(stored.unionByName(rows), key, order_by=order_by)
    staged = Stage(spark, staging, batch_id)
    replace_partitions(staged.write(merged, "upsert"), table, BUCKET)
    staged.clear()


def read_state(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop(BUCKET)


def conform_eu_customers(batch: DataFrame) -> DataFrame:
    return conform(batch, "customers", "eu", keep=("load_date",))


def stream_upsert_customers(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                            **kw) -> None:
    """Keep a conformed eu customer table current from a stream of landed customer files."""
    handle = partial(upsert_batch, table=table, staging=f"{checkpoint}/staging", key="customer_id",
                     order_by=["load_date", "updated_at"], prepare=conform_eu_customers)
    run_stream(spark, source, schema, handle, checkpoint, **kw)


# ---------------------------------------------------------------- FX quotes

def fx_batch(batch: DataFrame, batch_id: int, *, history: str, rejects: str) -> None:
    """Append unseen or higher-priced ``(symbol, fetched_at)`` quotes; rejects to a side output.

    The history is append-only; ``read_fx_history`` keeps the greatest price
    per pair, so a replayed micro-batch, which appends nothing new, leaves it
    unchanged.
    """
    spark = batch.sparkSession
    parsed = parse_quotes(batch).checkpoint()
    valid = (parsed.where(F.col("reason").isNull())
             .groupBy("symbol", "fetched_at").agg(F.max("price").alias("price")))
    if path_exists(spark, history):
        known = (spark.read.parquet(history).groupBy("symbol", "fetched_at")
                 .agg(F.max("price").alias("_known")))
        valid = (valid.join(known, ["symbol", "fetched_at"], "left")
                 .where(F.col("_known").isNull() | (F.col("price") > F.col("_known"))).drop("_known"))
    valid.select("symbol", "price", "fetched_at").write.mode("append").parquet(history)
    bad = parsed.where(F.col("reason").isNotNull()).select("symbol", "fetched_at", "reason").distinct()
    if path_exists(spark, rejects):
        bad = bad.subtract(spark.read.parquet(rejects))
    bad.write.mode("append").parquet(rejects)


def read_fx_history(spark: SparkSession, history: str) -> DataFrame:
    return (spark.read.parquet(history).groupBy("symbol", "fetched_at")
            .agg(F.max("price").alias("price")).select("symbol", "price", "fetched_at"))


def stream_fx_rates(spark: SparkSession, source: str, schema: StructType, history: str, rejects: str,
                    checkpoint: str, **kw) -> None:
    run_stream(spark, source, schema, partial(fx_batch, history=history, rejects=rejects), checkpoint, **kw)


# ---------------------------------------------------------------- hourly revenue by event time

# An order's current row by the same rule as in every report, of which its time and total count.
ORDER_STATE = ["order_id", "load_date", *ORDER_RANK]
WINDOW_SCHEMA = "window_start timestamp, orders bigint, revenue_jpy decimal(22,0), _day date"


def _hour(c) -> F.Column:
    return F.date_trunc("hour", c)


def _by_hour(orders: DataFrame, sign: int) -> DataFrame:
    """What each order adds to its hour, or with ``sign`` -1 takes from it."""
    return orders.where("order_id IS NOT NULL AND order_timestamp IS NOT NULL").select(
        _hour("order_timestamp").alias("window_start"), F.lit(sign).cast("bigint").alias("orders"),
        (F.lit(sign) * F.coalesce("total_amount", F.lit(0))).alias("revenue_jpy"))


def revenue_batch(batch: DataFrame, batch_id: int, *, folder: str, staging: str,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> None:
    """Fold a micro-batch of order rows into hourly order counts and yen revenue.

    Each order counts once, with its latest version.  The per-order state
    (``orders``) records what each order currently contributes.  What the
    touched key ranges contributed before is taken from their hours and what
    they contribute now is added, so only days that have changed hours, or
    that the watermark passes, are rewritten in ``windows``.  The watermark
    trails the latest event time of any row seen by two days; ``final`` holds
    exactly the windows behind it, restated when a late version changes one
    of them.
    """
    spark = batch.sparkSession
    orders, windows, final, progress = (f"{folder}/{n}" for n in ("orders", "windows", "final", "progress"))
    staged = Stage(spark, staging, batch_id)
    # What arrived is staged too: its texts are then parsed once, however often a later step reads it.
    arrived = staged.write(conform(batch, "orders", "asia", keep=("load_date",)).select(*ORDER_STATE).withColumn(
        BUCKET, bucket_of(F.col("order_id"), bucket_width)), "arrived")
    # one row per touched key range
    ranges = arrived.groupBy(BUCKET).agg(F.unix_micros(F.max("order_timestamp")).alias("latest")).collect()
    if not ranges:
        staged.clear()
        return
    touched, times = [r[BUCKET] for r in ranges], [r["latest"] for r in ranges if r["latest"] is not None]
    stored = read_partitions(spark, orders, BUCKET, touched, arrived.schema)
    staged_orders = staged.write(latest_per_key(stored.unionByName(arrived), "order_id", ORDER_STATE[1:]), "orders")

    # At most one row for each hour; kept, since both the days and their new windows are read from it.
    changes = (_by_hour(stored, -1).unionByName(_by_hour(staged_orders, 1)).groupBy("window_start")
               .agg(F.sum("orders").alias("orders"), F.sum("revenue_jpy").alias("revenue_jpy"))
               .where("orders <> 0 OR revenue_jpy <> 0").withColumn("_day", F.to_date("window_start")).checkpoint())
    days = [r[0] for r in changes.select("_day").distinct().collect()]  # days touched by this batch
    known = spark.createDataFrame([], "m timestamp")
    if path_exists(spark, progress):
        known = spark.read.schema(known.schema).parquet(progress)
    latest = F.timestamp_micros(F.lit(max(times, default=None)).cast("bigint"))
    staged_progress = staged.write(known.agg(F.max("m").alias("before")).withColumn("m", F.greatest("before", latest)),
                                   "progress")
    mark = F.col("m") - F.expr(f"INTERVAL {WATERMARK}")
    moved = staged_progress.select(F.to_date(F.col("before") - F.expr(f"INTERVAL {WATERMARK}")).alias("first_day"),
                                   F.to_date(mark).alias("last_day"), mark.alias("mark")).first()
    # Besides the changed days, those that the watermark passed: together they hold all that changes in ``final``.
    passed = (moved["first_day"], moved["last_day"]) if moved["first_day"] else None
    current = read_partitions(spark, windows, "_day", days, spark.createDataFrame([], WINDOW_SCHEMA).schema, passed)
    # A day partition is rewritten whole, as one file; an hour whose orders all moved away keeps a zero row.
    updated = (current.unionByName(changes).repartition("_day").groupBy("window_start", "_day")
               .agg(F.sum("orders").alias("orders"), F.sum("revenue_jpy").cast("decimal(22,0)").alias("revenue_jpy")))
    staged_windows = staged.write(updated, "windows")
    replace_partitions(staged_orders, orders, BUCKET)
    replace_partitions(staged_windows, windows, "_day")
    if moved["mark"]:
        ended = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(moved["mark"])
        replace_partitions(staged_windows.where(ended), final, "_day")
    staged_progress.select("m").write.mode("overwrite").parquet(progress)
    staged.clear()


def read_hourly_revenue(spark: SparkSession, windows: str) -> DataFrame:
    """Hourly windows holding at least one order, read from a ``windows`` or ``final`` table."""
    schema = spark.createDataFrame([], WINDOW_SCHEMA).schema
    if not path_exists(spark, windows):
        return spark.createDataFrame([], schema).select("window_start", "orders", "revenue_jpy")
    return (spark.read.schema(schema).parquet(windows).where(F.col("orders") > 0)
            .select("window_start", "orders", "revenue_jpy"))


def stream_revenue_by_hour(spark: SparkSession, source: str, schema: StructType, folder: str, checkpoint: str,
                           **kw) -> None:
    handle = partial(revenue_batch, folder=folder, staging=f"{checkpoint}/staging")
    run_stream(spark, source, schema, handle, checkpoint, **kw)
