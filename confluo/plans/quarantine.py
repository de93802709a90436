"""Loading tables that refer to each other, with rows set aside whose parent is missing.

Tables are loaded in dependency order.  A row is loaded when every id it refers to has a loaded row in
the parent table; otherwise it is quarantined, and so is everything that refers to it alone.
Each table is written once, rows and verdict together, so that every landed row is in exactly one place.
"""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.operators.quality import union_all
from confluo.plans.inputs import raw
from confluo.session import checkpoint_root, run_folder

#: Column and parent table of each reference between the asia tables.
ASIA_REFERENCES = {
    "asia_customers": {},
    "asia_products": {},
    "asia_campaigns": {},
    "asia_variants": {"product_id": "asia_products"},
    "asia_orders": {"cust_id": "asia_customers", "campaign_id": "asia_campaigns"},
    "asia_order_items": {"order_id": "asia_orders", "variant_id": "asia_variants"},
    "asia_payments": {"order_id": "asia_orders"},
    "asia_shipments": {"order_id": "asia_orders"},
}
OUTCOME, FAILURES = "_outcome", "_failures"
_FAILURE = "struct<column_name: string, parent_id: bigint, cause: string>"


def judge_references(rows: DataFrame, references: dict[str, str], known: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the references that fail and the outcome, ``loaded`` or ``quarantined``.

    ``known`` has for each parent table ``id, loaded``: whether any of the id's rows was loaded.
    A NULL reference never fails; rows without one are spread by their own id in the join.
    """
    key = rows.columns[0]
    judged = rows.select(F.struct(*rows.columns).alias("row"))
    failures = []
    for i, (column, parent) in enumerate(references.items()):
        value = F.col(f"row.{column}")
        judged = (judged.withColumn(f"id{i}", F.coalesce(value, F.xxhash64(f"row.{key}")))
                  .join(known[parent].select(F.col("id").alias(f"id{i}"), F.col("loaded").alias(f"loaded{i}")), f"id{i}", "left"))
        cause = F.when(F.col(f"loaded{i}").isNull(), F.lit("absent")).otherwise(F.lit("quarantined"))
        failures.append(F.when(value.isNotNull() & ~F.coalesce(f"loaded{i}", F.lit(False)), F.struct(
            F.lit(column).alias("column_name"), value.cast("bigint").alias("parent_id"), cause.alias("cause"))))
    failed = F.array_compact(F.array(*failures)) if failures else F.array()
    return (judged.withColumn(FAILURES, failed.cast(f"array<{_FAILURE}>"))
            .select("row.*", FAILURES, F.when(F.size(FAILURES) == 0, "loaded").otherwise("quarantined").alias(OUTCOME)))


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], references: dict[str, dict[str, str]],
                folder: str) -> DataFrame:
    """Load ``tables`` under ``folder`` and return the quarantined references, counted.

    ``references`` names for each table its parent tables by column; ids are the tables' first columns.
    A reference within a table or in a ring is an error.
    """
    known, findings = {}, []
    for table in TopologicalSorter({t: r.values() for t, r in references.items()}).static_order():
        key, path = tables[table].columns[0], f"{folder}/{table}"
        judge_references(tables[table], references[table], known).write.partitionBy(OUTCOME).parquet(path)
        written = spark.read.schema(tables[table].select(
            F.col(key).alias(key), F.lit(None).cast(f"array<{_FAILURE}>").alias(FAILURES),
            F.lit("").alias(OUTCOME)).schema).parquet(path)
        known[table] = (written.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
                        .agg(F.max(F.col(OUTCOME) == "loaded").alias("loaded")))
        findings.append(written.where(F.col(OUTCOME) == "quarantined")
                        .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                                F.explode(FAILURES).alias("f"))
                        .groupBy("table_name", "row_key", "f.column_name", "f.parent_id", "f.cause")
                        .agg(F.count("*").alias("rows")))
    return union_all(findings)


def read_outcome(spark: SparkSession, folder: str, table: str, outcome: str) -> DataFrame:
    """Rows of a table that were ``loaded`` or ``quarantined``; the latter with their failed references."""
    rows = spark.read.parquet(f"{folder}/{table}").where(F.col(OUTCOME) == outcome).drop(OUTCOME)
    return rows.drop(FAILURES) if outcome == "loaded" else rows


def load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load the asia tables; report what was set aside because of which missing parent."""
    checkpoint_root(spark)
    tables = {t: raw(spark, root, t) for t in ASIA_REFERENCES}
    return load_tables(spark, tables, ASIA_REFERENCES, run_folder(spark, "quarantine"))
