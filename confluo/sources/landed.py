"""Reading landed raw tables.

A landed table is a Parquet dataset named after its region and entity
(``asia_orders``) under a root folder.  Each row carries ``_region``,
``_source`` and ``load_date``, the date of the extract batch that landed it.
A dataset may be one file or a folder partitioned by ``load_date``; both
read the same way, and a literal ``load_date`` predicate prunes files or
row groups at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingBatchError(LookupError):
    """A requested raw batch (table and load date) does not exist."""


def table_path(root: str, table: str) -> str:
    """Path of a landed table under ``root``: ``<root>/<table>.parquet`` or ``<root>/<table>``."""
    with_ext = f"{root.rstrip('/')}/{table}.parquet"
    bare = f"{root.rstrip('/')}/{table}"
    if "://" not in root and not os.path.exists(with_ext) and os.path.exists(bare):
        return bare
    return with_ext


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All landed rows of one table, every batch and repeat included."""
    return spark.read.parquet(table_path(root, table))


def scan_partition(df: DataFrame, load_date) -> DataFrame:
    """Rows of one batch.  Raises ``MissingBatchError`` when the batch holds no rows."""
    batch = df.where(F.col("load_date") == F.lit(load_date).cast("date"))
    if batch.isEmpty():
        raise MissingBatchError(f"no rows landed for load_date {load_date}")
    return batch


def latest_load_date(df: DataFrame):
    """The greatest ``load_date`` of a landed table; raises when it is empty."""
    row = df.agg(F.max("load_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise MissingBatchError("table has no landed batches")
    return row["d"]
