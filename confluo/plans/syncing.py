"""Keeping targets current although rows arrive late.

``sync_table`` looks back behind its cursor, so that rows that land late are still taken, and never takes one
twice.  ``repair_gaps`` compares a target with the full history and mends only what is missing or stale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.functions.dates import parse_timestamps
from confluo.operators.quality import union_all
from confluo.operators.versions import latest_per_key
from confluo.plans.inputs import newest_orders, raw
from confluo.plans.loading import load_orders_incrementally, read_cursor, write_cursor
from confluo.plans.quality import LANDED_TABLES
from confluo.session import checkpoint_root, run_folder
from confluo.sources.tables import latest_version_path, path_exists, read_table, write_table

#: Where a table's change time is not ``created``.
CHANGE_COLUMNS = {"eu_customers": "updated_at", "eu_orders": "updated_at", "us_orders": "updated_at",
                  "asia_shipments": "updated", "asia_orders": "processed_date", "asia_products": "create_date"}


def change_time(rows: DataFrame, table: str) -> Column:
    """When a landed row last changed: a time, or text read by the rule for mixed formats."""
    column = CHANGE_COLUMNS.get(table, "created")
    if rows.schema[column].dataType.simpleString() == "string":
        return parse_timestamps(column)
    return F.col(column).cast("timestamp")


def sync_table(spark: SparkSession, rows: DataFrame, folder: str, table: str, lookback: str = "7 days") -> DataFrame:
    """Bring the target of one table up to date with all batches in ``rows``, and report each batch.

    ``rows`` has the change time as ``cursor_at``.  A row is taken when it changed after the cursor less
    ``lookback``; the cursor before a batch is the greatest change time of the batches before.  Per id (the
    first column) the greatest change time stays, then the later batch.  All batches are
    worked out together.

    The report is written first, the target next and the cursor last.  A run after a stop finds
    the report of the run before and writes the same target again.
    """
    key, target, cursors = rows.columns[0], f"{folder}/targets/{table}", f"{folder}/cursors/{table}"
    cursor = read_cursor(spark, cursors, "sync", "", table)
    start = F.lit(cursor).cast("timestamp")
    since = f"since={'start' if cursor is None else cursor.strftime('%Y%m%dT%H%M%S%f')}"
    log, read = f"{folder}/log/{table}/{since}", f"{folder}/read/{table}/{since}"
    # written first, so that change times given as text are parsed once and not again for each count
    rows.write.mode("overwrite").parquet(read)
    rows = spark.read.parquet(read)
    per_batch = rows.groupBy("load_date").agg(F.max("cursor_at").alias("high"))
    so_far = Window.orderBy("load_date")  # one row per batch
    cuts = (per_batch.withColumn("after", F.greatest(F.max("high").over(so_far), start))
            .select("load_date", "after", F.coalesce(F.lag("after").over(so_far), start).alias("before")))
    judged = rows.join(F.broadcast(cuts), "load_date").withColumn("taken", F.expr(
        f"cursor_at IS NOT NULL AND (before IS NULL OR cursor_at > before - INTERVAL {lookback})"))
    stored = read_table(spark, target) if latest_version_path(spark, target) else None

    if not path_exists(spark, f"{log}/_SUCCESS"):
        version = F.struct("cursor_at", "load_date")
        best = judged.where("taken").groupBy(F.col(key).alias("id"), "load_date", "before").agg(F.max(version).alias("v"))
        events = best.select("id", "load_date", "before", "v", F.lit(1).alias("nth"))
        if stored is not None:
            events = events.unionByName(stored.select(
                F.col(key).alias("id"), "load_date", F.lit(None).cast("timestamp").alias("before"), version.alias("v"),
                F.lit(0).alias("nth")))
        earlier = Window.partitionBy("id").orderBy("nth", "load_date").rowsBetween(Window.unboundedPreceding, -1)
        written = (events.withColumn("held", F.max("v").over(earlier))
                   .where("nth = 1 AND (held IS NULL OR v > held)").groupBy("load_date")
                   .agg(F.count_if(F.col("held").isNull()).alias("inserted"), F.count("held").alias("replaced"),
                        F.count_if(F.expr("v.cursor_at <= before")).alias("late")))
        counts = judged.groupBy("load_date").agg(
            F.count("*").alias("rows"), F.count_if(F.col("cursor_at").isNull()).alias("no_time"),
            F.count_if(~F.col("taken") & F.col("cursor_at").isNotNull()).alias("skipped"))
        (counts.join(written, "load_date", "left").join(cuts, "load_date").select(
            F.lit(table).alias("table_name"), "load_date", "rows", "no_time", "skipped",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "replaced", "late")),
            F.col("after").alias("cursor_at")).coalesce(1).write.mode("overwrite").parquet(log))

    merged = judged.where("taken").select(*rows.columns)
    if stored is not None:
        merged = stored.unionByName(merged)
    write_table(latest_per_key(merged, key, ["cursor_at", "load_date"]), target)
    high = cuts.agg(F.max("after")).first()[0]
    if high is not None and high != cursor:
        write_cursor(spark, cursors, "sync", "", table, high)
    return spark.read.parquet(log)


def sync_tables_with_lookback(spark: SparkSession, root: str, lookback: str = "7 days") -> DataFrame:
    """Replay the batches of every regional table into its own target; the log of all batches."""
    checkpoint_root(spark)
    folder = run_folder(spark, "sync")
    logs = []
    for table in LANDED_TABLES:
        landed = raw(spark, root, table)
        logs.append(sync_table(spark, landed.withColumn("cursor_at", change_time(landed, table)), folder, table, lookback))
    return union_all(logs)


# ---------------------------------------------------------------- gaps

def find_gaps(history: DataFrame, target: DataFrame) -> DataFrame:
    """``order_id, state, reason, loaded_date, newest_date`` of orders that ``target`` lacks or holds in an older version.

    ``history`` has ``order_id, load_date`` and the change time ``cursor_at`` of every landed row.
    """
    newest = history.groupBy("order_id").agg(
        F.max(F.struct("load_date", F.col("cursor_at").isNotNull().alias("timed"))).alias("newest"))
    held = target.select("order_id", F.col("load_date").alias("loaded_date"))
    return (newest.join(held, "order_id", "left").where("loaded_date IS NULL OR loaded_date < newest.load_date")
            .select("order_id", F.when(F.col("loaded_date").isNull(), "missing").otherwise("stale").alias("state"),
                    F.when(F.col("newest.timed"), "behind_cursor").otherwise("no_change_time").alias("reason"),
                    "loaded_date", F.col("newest.load_date").alias("newest_date")))


def repair_gaps(spark: SparkSession, landed: DataFrame, target: str, report: str) -> DataFrame:
    """Put the current row of each missing or stale asia order into ``target``; returns the gaps as found before.

    Other orders and the load's cursor stay as they are; without gaps nothing is written but the report.
    """
    stored = read_table(spark, target)
    history = landed.select("order_id", "load_date", parse_timestamps("processed_date").alias("cursor_at"))
    find_gaps(history, stored).write.mode("overwrite").parquet(report)
    gaps = spark.read.parquet(report)
    if not gaps.isEmpty():
        current = newest_orders(landed.join(gaps.select("order_id"), "order_id", "left_semi"), "asia")
        mended = (current.join(gaps.select("order_id", F.col("newest_date").alias("load_date")), "order_id")
                  .withColumn("cursor_at", F.col("created_at")).select(*stored.columns))
        write_table(stored.join(gaps.select("order_id"), "order_id", "left_anti").select(*stored.columns)
                    .unionByName(mended), target)
    return gaps


def backfill_incremental_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Load asia orders incrementally, then find and mend what that load left out."""
    checkpoint_root(spark)
    folder = run_folder(spark, "backfill")
    load_orders_incrementally(spark, root, folder)
    return repair_gaps(spark, raw(spark, root, "asia_orders"), f"{folder}/orders", f"{folder}/gaps")
