"""Customer jobs: upserts, type-2 history, retention purges and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.functions.text import normalize_emails
from confluo.operators.conform import combine_regions
from confluo.operators.graph import connected_components, star_edges
from confluo.operators.versions import change_history, distinct_versions, latest_per_key, scd2_periods, upsert
from confluo.plans.inputs import conformed, current_orders, current_rows, raw
from confluo.session import checkpoint_root, run_folder
from confluo.sources.tables import fs_and_path, path_exists, read_table, write_table

CUSTOMER_KEY = ["_region", "customer_id"]
TRACKED = ["email", "first_name", "last_name", "phone", "country_code", "is_active", "customer_segment"]


def conformed_customers(spark: SparkSession, root: str, regions=("asia", "eu")) -> DataFrame:
    """Every landed customer row of ``regions`` conformed, with its ``load_date``."""
    return combine_regions([conformed(spark, root, r, "customers", keep=("load_date",)) for r in regions])


def upsert_table(spark: SparkSession, table: str, changes: DataFrame, keys, order_by=("load_date",)) -> str:
    """Merge ``changes`` into the versioned ``table`` as a new snapshot.

    The stored snapshot is only read; the merged rows go to the next
    snapshot, which becomes current once fully written.
    """
    merged = upsert(read_table(spark, table), changes, keys, order_by)
    return write_table(merged, table)


def upsert_customers(spark: SparkSession, root: str, cut_date: str = "2024-07-01") -> DataFrame:
    """Customers landed before ``cut_date`` as the stored table, merged with the later rows as changes.

    The result is read back from the versioned table.
    """
    rows = conformed_customers(spark, root)
    cut = F.lit(cut_date).cast("date")
    target = latest_per_key(rows.where(F.col("load_date") < cut), CUSTOMER_KEY)
    changes = rows.where(F.col("load_date") >= cut)
    table = run_folder(spark, "customers-upsert")
    write_table(target, table)
    upsert_table(spark, table, changes, CUSTOMER_KEY)
    return read_table(spark, table)


def eu_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """One conformed eu customer row per ``(customer_id, load_date)``."""
    rows = conformed(spark, root, "eu", "customers", keep=("load_date",))
    return distinct_versions(rows, "customer_id")


def customer_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 periods of eu customers over their tracked conformed attributes."""
    periods = scd2_periods(eu_customer_versions(spark, root), "customer_id", "load_date", TRACKED)
    return periods.select("customer_id", "valid_from", "valid_to", "is_current", *TRACKED)


def scd2_merge(history: DataFrame, versions: DataFrame, key: str = "customer_id") -> DataFrame:
    """Apply a batch of versions (newer than the history) to a type-2 history.

    Keys without new versions keep their periods.  For the others, the
    period starts plus the new versions are re-read in order: an unchanged
    version extends the open period, a changed one closes it and opens a new
    one.  Applying the same batch again yields the same history.
    """
    touched = versions.select(key).distinct()
    keep = history.join(touched, key, "left_anti")
    starts = history.join(touched, key).select(key, F.col("valid_from").alias("load_date"), *TRACKED)
    incoming = versions.select(key, "load_date", *TRACKED)
    merged = distinct_versions(starts.unionByName(incoming), key)
    redone = scd2_periods(merged, key, "load_date", TRACKED).select(
        key, "valid_from", "valid_to", "is_current", *TRACKED)
    return keep.unionByName(redone)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each asia order's status changes across its landed versions (trimmed, lower-cased)."""
    o = raw(spark, root, "asia_orders").select(
        "order_id", "load_date", F.lower(F.trim("status")).alias("status"))
    versions = distinct_versions(o, "order_id")
    changes = change_history(versions, "order_id", "load_date", ["status"])
    return changes.select("order_id", "load_date", "status", F.col("_prev.status").alias("previous_status"))


def purge_expired(customers: DataFrame, as_of: str) -> DataFrame:
    """Erase e-mail, names and phone of customers whose retention date is before ``as_of``."""
    purged = F.coalesce(F.col("data_retention_until") < F.lit(as_of).cast("timestamp"), F.lit(False))
    erased = {c: F.when(purged, F.lit(None).cast("string")).otherwise(F.col(c))
              for c in ("email", "first_name", "last_name", "phone")}
    return customers.withColumns(erased).withColumn("purged", purged)


def purge_customer_table(spark: SparkSession, table: str, purge_log: str, as_of: str) -> DataFrame:
    """Rewrite a versioned customer table without expired personal data; log each purged id once.

    The new snapshot holds none of it.  Earlier snapshots still do: whoever made them
    deletes them when this function has returned.
    """
    result = purge_expired(read_table(spark, table), as_of).checkpoint()
    write_table(result.drop("purged"), table)
    purged = result.where("purged").select("customer_id").distinct()
    if path_exists(spark, purge_log):
        logged = spark.read.schema("customer_id bigint").parquet(purge_log)
        purged = purged.join(logged, "customer_id", "left_anti")
    (purged.withColumn("purged_as_of", F.lit(as_of).cast("date"))
     .write.mode("append").parquet(purge_log))
    return result


def gdpr_retention_purge(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Current eu customers with personal data erased where retention has passed.

    The snapshot written before the purge is deleted once the purged one is in force.
    """
    checkpoint_root(spark)
    current = current_rows(spark, root, "eu", "customers", "customer_id")
    folder = run_folder(spark, "gdpr-purge")
    unpurged = write_table(current, f"{folder}/customers")
    result = purge_customer_table(spark, f"{folder}/customers", f"{folder}/purged_ids", as_of)
    _, files, path = fs_and_path(spark, unpurged)
    files.delete(path, True)
    return result.select("customer_id", "email", "first_name", "last_name", "phone",
                         "data_retention_until", "purged")


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of asia customer ids linked, directly or transitively, by a shared e-mail or phone."""
    checkpoint_root(spark)
    c = raw(spark, root, "asia_customers")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    keys = c.select(
        "cust_id",
        F.explode(F.array(
            F.concat(F.lit("e:"), normalize_emails("email")),
            F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)),
        )).alias("key"))
    nodes = c.select(F.col("cust_id").alias("node")).distinct()
    edges = star_edges(keys, node="cust_id", key="key")
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("cust_id"), F.col("component").alias("cluster_id"), "cluster_size")


#: Details of which each has its own best value in a merged record.
MERGED = ["email", "first_name", "last_name", "phone", "birth_date", "gender", "customer_segment"]


def merge_records(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster: of each detail the newest value known of any of its customers.

    ``rows`` are conformed customers with ``load_date``; ``clusters`` has ``cust_id, cluster_id, cluster_size``.
    NULL and empty values are passed over; ties go to the smaller id, then to the greater value.
    """
    def best(name: str) -> Column:
        known = F.col(name).isNotNull() & (F.col(name).cast("string") != "")
        return F.max(F.when(known, F.struct("load_date", -F.col("customer_id"), F.col(name).alias("value")))).alias(name)

    members = rows.join(clusters.withColumnRenamed("cust_id", "customer_id"), "customer_id")
    return (members.groupBy("cluster_id", "cluster_size").agg(*map(best, MERGED))
            .select(F.col("cluster_id").alias("customer_id"), F.col("cluster_size").alias("merged_customers"),
                    *(F.col(f"{c}.value").alias(c) for c in MERGED)))


def merge_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Asia customers found to be one person as one record, with the orders of all of them."""
    clusters = customer_identity_resolution(spark, root).checkpoint()
    merged = merge_records(conformed(spark, root, "asia", "customers", keep=("load_date",)), clusters)
    orders = current_orders(spark, root, ("asia",), ["customer_id", "total_amount"])
    bought = (orders.join(clusters.withColumnRenamed("cust_id", "customer_id"), "customer_id")
              .groupBy(F.col("cluster_id").alias("customer_id")).agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")))
    return merged.join(bought, "customer_id", "left").withColumns({
        "orders": F.coalesce("orders", F.lit(0)).cast("bigint"), "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)")})
