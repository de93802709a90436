"""Star schema: customer, product, campaign and date dimensions; order and order-line facts.

Surrogate keys are computed, not numbered: ``region index × 2^40 + id``.
They are unique as long as source ids lie in ``[0, 2^40)``, need no global
ordering pass, and are stable across rebuilds, so facts and dimensions can
be rebuilt independently.  Facts look a key up only to learn whether the
member exists; a missing member points to the unknown member ``-1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.operators.currency import to_usd, with_fx_rate
from confluo.operators.quality import union_all
from confluo.operators.versions import latest_per_key, scd2_periods
from confluo.plans.inputs import (
    ORDER_RANK,
    conformed,
    current_orders,
    current_raw,
    current_rows,
    fx_rates,
    newest_orders,
    raw,
)
from confluo.session import run_folder
from confluo.sources.tables import latest_version_path, read_table, write_table

UNKNOWN_KEY = -1
ID_BITS = 40
REGION_INDEX = {"asia": 0, "eu": 1, "us": 2}


def surrogate_key(region: Column, id_col: Column) -> Column:
    idx = None
    for name, i in REGION_INDEX.items():
        idx = F.when(region == name, F.lit(i)) if idx is None else idx.when(region == name, F.lit(i))
    return (F.shiftleft(idx.cast("bigint"), ID_BITS) + id_col.cast("bigint")).cast("bigint")


def _with_unknown(dim: DataFrame, values: dict) -> DataFrame:
    """Append the unknown member: the given values, NULL elsewhere."""
    row = [(F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
           for f in dim.schema.fields]
    unknown = dim.sparkSession.range(1).select(*row)
    return dim.unionByName(unknown)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    current = union_all([current_rows(spark, root, r, "customers", "customer_id") for r in ("asia", "eu")])
    dim = current.select(
        surrogate_key(F.col("_region"), F.col("customer_id")).alias("customer_key"),
        "_region", "customer_id", "email", "first_name", "last_name", "gender", "country_code",
        "customer_segment", "is_active", "registration_date")
    return _with_unknown(dim, {"customer_key": UNKNOWN_KEY, "_region": "unknown", "customer_id": -1})


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    variants = conformed(spark, root, "asia", "product_variants")
    products = conformed(spark, root, "asia", "products").select(
        "product_id", F.col("product_sku").alias("_psku"), "product_name", "category_id",
        F.col("price").alias("_price"), "weight_kg")
    joined = variants.join(products, "product_id", "left")
    dim = joined.select(
        surrogate_key(F.col("_region"), F.col("variant_id")).alias("product_key"),
        "_region", "variant_id", "product_id", F.col("product_sku").alias("variant_sku"),
        F.col("_psku").alias("product_sku"), "product_name", "variant_name", "category_id",
        (F.col("_price") + F.col("price_diff")).cast("decimal(15,2)").alias("list_price"),
        F.lit("JPY").alias("currency"), "is_active", "weight_kg")
    return _with_unknown(dim, {"product_key": UNKNOWN_KEY, "variant_id": -1, "_region": "unknown"})


def dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    campaigns = conformed(spark, root, "asia", "marketing_campaigns")
    priced = with_fx_rate(campaigns, fx_rates(spark, root), at="start_date", rate_col="_rate")
    dim = priced.select(
        surrogate_key(F.col("_region"), F.col("campaign_id")).alias("campaign_key"),
        "_region", "campaign_id", "campaign_name", "campaign_type", "channel", "start_date", "end_date",
        "budget", "currency", to_usd("budget", "_rate").alias("budget_usd"))
    return _with_unknown(dim, {"campaign_key": UNKNOWN_KEY, "campaign_id": -1, "_region": "unknown"})


def date_key(ts: Column) -> Column:
    d = F.to_date(ts)
    return F.coalesce((F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(UNKNOWN_KEY))


def dim_date(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Every UTC day from the first to the last order day, gaps included, plus the unknown day.

    ``orders`` are the current orders, where they are at hand; so too in the facts.
    """
    orders = orders or current_orders(spark, root, columns=["order_timestamp"])
    span = orders.agg(F.min(F.to_date("order_timestamp")).alias("a"), F.max(F.to_date("order_timestamp")).alias("b"))
    days = span.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("date"))
    dim = days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), (F.weekday("date") + 1).alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"))
    return _with_unknown(dim, {"date_key": UNKNOWN_KEY})


FACT_COLUMNS = ["customer_id", "campaign_id", "order_timestamp", "order_status", "currency", "total_amount", "discount_amount"]


def _known(keys: DataFrame, on: list[str]) -> DataFrame:
    return keys.select(*on).distinct().withColumn("_known", F.lit(True))


def fact_orders(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """One row per current order of every region with dimension keys, local and USD totals."""
    orders = orders or current_orders(spark, root, columns=FACT_COLUMNS)
    usd = with_fx_rate(orders, fx_rates(spark, root), at="order_timestamp", rate_col="_rate")
    ids = union_all([current_rows(spark, root, r, "customers", "customer_id", columns=[]) for r in ("asia", "eu")])
    customers = _known(ids, ["_region", "customer_id"])
    campaigns = _known(conformed(spark, root, "asia", "marketing_campaigns"), ["_region", "campaign_id"])
    j = (usd.join(customers.withColumnRenamed("_known", "_kc"), ["_region", "customer_id"], "left")
         .join(campaigns.withColumnRenamed("_known", "_kk"), ["_region", "campaign_id"], "left"))
    return j.select(
        "_region", "order_id", "customer_id",
        F.when(F.col("_kc"), surrogate_key(F.col("_region"), F.col("customer_id"))).otherwise(F.lit(UNKNOWN_KEY))
        .cast("bigint").alias("customer_key"),
        "campaign_id",
        F.when(F.col("_kk"), surrogate_key(F.col("_region"), F.col("campaign_id"))).otherwise(F.lit(UNKNOWN_KEY))
        .cast("bigint").alias("campaign_key"),
        date_key(F.col("order_timestamp")).alias("date_key"),
        "order_status", "currency", "total_amount", "discount_amount",
        to_usd("total_amount", "_rate").alias("total_amount_usd"),
        to_usd("discount_amount", "_rate").alias("discount_amount_usd"))


def fact_order_lines(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Each current asia order line with product and date keys and its amount in yen and USD."""
    lines = current_rows(spark, root, "asia", "order_items", "order_item_id",
                         columns=["order_id", "variant_id", "quantity", "unit_price", "currency"])
    orders = (orders or current_orders(spark, root, regions=("asia",), columns=["order_timestamp"])).where(
        "_region = 'asia'").select("order_id", F.col("order_timestamp").alias("_at"))
    variants = _known(current_raw(spark, root, "asia_variants", "variant_id", columns=[]), ["variant_id"])
    j = (lines.join(orders, "order_id", "left")
         .join(variants, "variant_id", "left"))
    priced = with_fx_rate(j, fx_rates(spark, root), at="_at", rate_col="_rate")
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    return priced.select(
        "_region", "order_item_id", "order_id", "variant_id",
        F.when(F.col("_known"), surrogate_key(F.col("_region"), F.col("variant_id"))).otherwise(F.lit(UNKNOWN_KEY))
        .cast("bigint").alias("product_key"),
        date_key(F.col("_at")).alias("date_key"),
        "quantity", "unit_price", amount.alias("line_amount"),
        to_usd(amount, F.col("_rate"), "decimal(18,2)").alias("line_amount_usd"))


def build_star_schema(spark: SparkSession, root: str, orders: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "dim_customer": dim_customer(spark, root),
        "dim_product": dim_product(spark, root),
        "dim_campaign": dim_campaign(spark, root),
        "dim_date": dim_date(spark, root, orders),
        "fact_orders": fact_orders(spark, root, orders),
        "fact_order_lines": fact_order_lines(spark, root, orders),
    }


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write all dimensions and facts as Parquet tables; report rows and orphan counts per table."""
    folder = run_folder(spark, "star-schema")
    current_orders(spark, root, columns=FACT_COLUMNS).write.parquet(f"{folder}/current_orders")
    orders = spark.read.parquet(f"{folder}/current_orders")
    reports = []
    for name, df in build_star_schema(spark, root, orders).items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        key_cols = [c for c in written.columns if c.endswith("_key")]
        orphan = F.lit(False)
        if name.startswith("fact"):
            for k in key_cols:
                orphan = orphan | (F.col(k) == UNKNOWN_KEY)
        reports.append(written.agg(F.count(F.lit(1)).alias("rows"), F.count_if(orphan).alias("unknown_refs"))
                       .select(F.lit(name).alias("table_name"), "rows", "unknown_refs"))
    return union_all(reports)


# ---------------------------------------------------------------- customer history

HISTORY = ["cust_id", "valid_from", "customer_segment"]


def merge_star(spark: SparkSession, customers: DataFrame, orders: DataFrame, folder: str) -> None:
    """Merge batches of landed asia customers and orders into ``dim_customer`` and ``fact_orders`` under ``folder``.

    The dimension has a row for each period in which a customer's segment stayed the same; its key
    is made of customer and first day, so later merges keep it.  Every order is tied anew to the
    period of its own day: also one that landed before its customer.  Merging a batch again changes nothing.
    """
    dim, fact = f"{folder}/dim_customer", f"{folder}/fact_orders"
    versions = customers.select("cust_id", F.col("load_date").alias("valid_from"), F.col("segment").alias("customer_segment"))
    current = newest_orders(orders, "asia")
    batch_of = orders.groupBy("order_id").agg(F.max("load_date").alias("load_date"))
    current = current.join(batch_of, "order_id")
    if latest_version_path(spark, dim):
        versions = read_table(spark, dim).select(*HISTORY).unionByName(versions)
        current = latest_per_key(read_table(spark, f"{folder}/orders").unionByName(current), "order_id", ["load_date", *ORDER_RANK])
    one_a_day = versions.groupBy("cust_id", "valid_from").agg(F.max("customer_segment").alias("customer_segment"))
    periods = scd2_periods(one_a_day.withColumnRenamed("valid_from", "day"), "cust_id", "day", ["customer_segment"])
    write_table(periods.select(F.xxhash64("cust_id", "valid_from").alias("customer_key"), *HISTORY, "valid_to", "is_current"), dim)
    write_table(current, f"{folder}/orders")

    period = F.struct("valid_from", "customer_segment", "is_current", "customer_key")
    known = read_table(spark, dim).groupBy(F.col("cust_id").alias("customer_id")).agg(
        F.sort_array(F.collect_list(period)).alias("periods"))  # at most one for each batch
    begun = F.filter("periods", lambda p: F.col("order_timestamp").isNull() | (p["valid_from"] <= F.to_date("order_timestamp")))
    tied = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("periods", F.lit(1))).alias("p")
    write_table(read_table(spark, f"{folder}/orders").join(known, "customer_id", "left")
                .select("order_id", "customer_id", "order_timestamp", "total_amount", tied)
                .select("order_id", "customer_id", "order_timestamp", "total_amount", "p.*"), fact)


def load_star_with_history(spark: SparkSession, root: str, cut_date: str = "2024-07-01") -> DataFrame:
    """Asia orders with the segment that their customer had then, merged in two batches."""
    customers, orders = raw(spark, root, "asia_customers"), raw(spark, root, "asia_orders")
    folder, early = run_folder(spark, "star-history"), F.col("load_date") < F.lit(cut_date).cast("date")
    for part in (early, ~early):
        merge_star(spark, customers.where(part), orders.where(part), folder)
    return read_table(spark, f"{folder}/fact_orders").drop("customer_key")
