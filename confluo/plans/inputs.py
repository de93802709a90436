"""Shared inputs of the reports: conformed and current tables read from a landing root.

Every function takes the Spark session and the folder holding the landed
tables, and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.operators.conform import combine_regions, conform, source_columns
from confluo.operators.currency import convert_currency
from confluo.operators.entities import ENTITIES, RAW_TABLE_NAMES
from confluo.operators.versions import latest_per_key
from confluo.session import use_utc
from confluo.sources.fx import rate_history
from confluo.sources.landed import read_landed

ORDER_REGIONS = ("asia", "eu", "us")


def raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_landed(spark, root, table)


def conformed(spark: SparkSession, root: str, region: str, entity: str, *, keep=()) -> DataFrame:
    """One regional table conformed to its entity, every landed row kept."""
    return conform(raw(spark, root, RAW_TABLE_NAMES[(region, entity)]), entity, region, keep=keep)


def conformed_orders(spark: SparkSession, root: str, *, keep=()) -> DataFrame:
    """Orders of all regions on the canonical schema, every landed row kept."""
    return combine_regions([conformed(spark, root, r, "orders", keep=keep) for r in ORDER_REGIONS])


def _needed(df: DataFrame, keys: list[str], columns) -> DataFrame:
    """Only the key, version and requested columns, so that scans and shuffles carry nothing else."""
    if columns is None:
        return df
    wanted = list(dict.fromkeys([*keys, *columns, "load_date"]))
    return df.select(*wanted)


def _current(raw_rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The given columns of the current row per key.

    When a key's newest batch holds differing rows, a hash of the whole raw row decides, so
    every report sees the same one whichever columns it asks for.
    """
    tie = F.xxhash64(*sorted(raw_rows.columns)).alias("_tie")
    return latest_per_key(raw_rows.select(*columns, tie), key, ["load_date", "_tie"]).drop("_tie")


def current_conformed(raw_rows: DataFrame, entity: str, region: str, columns=None) -> DataFrame:
    """Current version per key of a raw regional table, conformed.

    The version is chosen on the raw rows (over only the raw columns the
    requested canonical columns come from) and only the chosen rows are
    conformed, so cleaning runs once per key, after the shuffle, in parallel.
    """
    spec = ENTITIES[entity]
    names = spec.column_names if columns is None else list(dict.fromkeys([spec.key, *columns]))
    raw_key = source_columns(spec, region, [spec.key], raw_rows.columns)[0]
    needed = source_columns(spec, region, names, raw_rows.columns)
    keep = list(dict.fromkeys([raw_key, *needed, "load_date"]))
    latest = _current(raw_rows, raw_key, keep)
    if columns is None:
        return conform(latest, spec, region)
    out = conform(latest, spec, region, only=[*names, "_region"])
    return out.select(*dict.fromkeys([*names, "_region"]))


#: What decides between different rows of one order in its newest batch, greatest first.
ORDER_RANK = ["updated_at", "created_at", *(c for c in ENTITIES["orders"].column_names
                                            if c not in ("order_id", "updated_at", "created_at"))]


def newest_orders(raw_rows: DataFrame, region: str, by=()) -> DataFrame:
    """The current row of each order of one region, conformed; of each order and ``by`` where given.

    Orders are brought together once.  Only rows of an order's newest batch are then
    conformed and compared, nearly always exact repeats.
    """
    newest = Window.partitionBy("order_id", *by)
    rows = raw_rows.withColumn("_newest", F.max("load_date").over(newest)).where("load_date = _newest")
    return latest_per_key(conform(rows, "orders", region, keep=by), ["order_id", *by], ORDER_RANK)


def current_orders(spark: SparkSession, root: str, regions=ORDER_REGIONS, columns=None,
                   landed_before: str | None = None) -> DataFrame:
    """One row per ``(_region, order_id)``: the version from the greatest ``load_date``.

    Every report sees the same whole row, whichever ``columns`` (besides ``_region`` and ``order_id``) it asks for.
    With ``landed_before``, the orders are those known before that day.
    """
    landed = {r: raw(spark, root, RAW_TABLE_NAMES[(r, "orders")]) for r in regions}
    if landed_before is not None:
        landed = {r: rows.where(F.col("load_date") < F.lit(landed_before).cast("date")) for r, rows in landed.items()}
    orders = combine_regions([newest_orders(rows, r) for r, rows in landed.items()])
    return orders if columns is None else orders.select(*dict.fromkeys(["order_id", *columns, "_region"]))


def current_rows(spark: SparkSession, root: str, region: str, entity: str, key: str, columns=None) -> DataFrame:
    """Current conformed rows of one regional table."""
    return current_conformed(raw(spark, root, RAW_TABLE_NAMES[(region, entity)]), entity, region, columns)


def current_raw(spark: SparkSession, root: str, table: str, key: str, columns=None) -> DataFrame:
    """Latest landed version per id of a raw table (lineage columns kept unless ``columns`` is given)."""
    rows = raw(spark, root, table)
    return _current(rows, key, _needed(rows, [key], columns).columns)


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated USD rate history from the landed quotes."""
    return rate_history(raw(spark, root, "fx_quotes"))


def orders_in_usd(spark: SparkSession, root: str, amounts=("total_amount",), regions=ORDER_REGIONS,
                  columns=()) -> DataFrame:
    """Current orders with ``fx_rate`` and ``<amount>_usd`` at the order time.

    Carries ``_region, order_id, currency, order_timestamp``, the amounts and
    any extra ``columns``.
    """
    needed = ["currency", "order_timestamp", *amounts, *columns]
    return convert_currency(current_orders(spark, root, regions, columns=needed), fx_rates(spark, root),
                            list(amounts), at="order_timestamp")


def month_of(c) -> F.Column:
    return F.trunc(F.to_date(c), "month")
