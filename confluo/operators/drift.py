"""Schema drift between successive landed snapshots, and reading them under one schema.

The landing job knows the schema of every batch it writes, so it records
it in a small schema log (``table_name, load_date, column_name, data_type,
position``).  Drift is then a comparison of consecutive snapshots in that
log, computed with a window over ``(table, column)`` ordered by date; the
data files are never opened.  Reading all snapshots under one schema reads
each group of snapshots that share a schema once and casts it to the newest
schema (missing columns NULL, retyped ones ``try_cast``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from confluo.operators.quality import conform_to_schema

SCHEMA_LOG_COLUMNS = "table_name string, load_date date, column_name string, data_type string, position int"


def schema_rows(table: str, schema: StructType) -> list[tuple]:
    """Schema log rows (without the load date) for one landed schema."""
    return [(table, f.name, f.dataType.simpleString(), i) for i, f in enumerate(schema.fields)
            if f.name != "load_date"]


def schema_log(batches: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Log rows for every ``load_date`` of ``batches`` landed with ``schema``."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), F.lit(pos).alias("position"))
        for _, name, dtype, pos in schema_rows(table, schema)
    ])
    return (batches.select("load_date").distinct()
            .select(F.lit(table).alias("table_name"), "load_date", F.explode(entries).alias("c"))
            .select("table_name", "load_date", "c.column_name", "c.data_type", "c.position"))


def drift_report(log: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between each snapshot and the previous one of its table.

    ``change`` is ``added``, ``removed`` or ``retyped``; the first snapshot
    of a table reports nothing.
    """
    snaps = log.select("table_name", "load_date").distinct()
    w = Window.partitionBy("table_name").orderBy("load_date")
    pairs = snaps.select("table_name", "load_date", F.lag("load_date").over(w).alias("prev_date")).where(
        F.col("prev_date").isNotNull())
    cur = log.select("table_name", "load_date", "column_name", F.col("data_type").alias("new_type"))
    prev = log.select("table_name", F.col("load_date").alias("prev_date"), "column_name",
                      F.col("data_type").alias("old_type"))
    now = pairs.join(cur, ["table_name", "load_date"], "left")
    before = pairs.join(prev, ["table_name", "prev_date"], "left")
    both = now.join(before, ["table_name", "load_date", "prev_date", "column_name"], "full_outer")
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("removed"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped")))
    return (both.where(F.col("column_name").isNotNull())
            .select("table_name", "load_date", "prev_date", "column_name", change.alias("change"),
                    "old_type", "new_type")
            .where(F.col("change").isNotNull()))


def widest_schema(spark: SparkSession, log: DataFrame) -> StructType:
    """Every column of any snapshot of one table, each with its type in the earliest snapshot that has it."""
    first = F.min(F.struct("load_date", "position", "data_type"))
    columns = log.groupBy("column_name").agg(first.alias("f")).orderBy("f.load_date", "f.position", "column_name").collect()
    return spark.createDataFrame([], ", ".join(f"`{c.column_name}` {c.f.data_type}" for c in columns)).schema


def read_snapshots(spark: SparkSession, table_path: str, log: DataFrame, target: StructType) -> DataFrame:
    """All snapshots of a ``load_date``-partitioned table read under ``target``, with their ``load_date``.

    Snapshots with the same logged schema are read together, each group
    once; the groups are then aligned to ``target`` and unioned.
    """
    signature = (log.groupBy("load_date")
                 .agg(F.sort_array(F.collect_list(F.struct("position", "column_name", "data_type"))).alias("s"))
                 .select("load_date", F.sha2(F.to_json("s"), 256).alias("sig")))
    groups = signature.groupBy("sig").agg(F.collect_list("load_date").alias("dates")).collect()
    frames = []
    for g in groups:  # one entry per distinct schema, not per snapshot
        paths = [f"{table_path.rstrip('/')}/load_date={d.isoformat()}" for d in g["dates"]]
        df = spark.read.option("basePath", table_path).parquet(*paths)
        frames.append(conform_to_schema(df, StructType([*target.fields, StructField("load_date", DateType())])))
    return reduce(lambda a, b: a.unionByName(b), frames)
