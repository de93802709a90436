"""Keyed state tables for ``foreachBatch`` stream jobs that survive restarts.

A state table is a Parquet folder partitioned by a range bucket of its key
(``key // width``).  Keys of growing tables are issued in increasing order,
so new rows fall in the newest buckets and a micro-batch touches only the
buckets of the keys it carries: it reads those partitions (partition
pruning), merges, and replaces exactly those partitions.  The merged rows
are first staged under the micro-batch id; if the job stops after staging,
the replayed micro-batch reuses the staged rows instead of re-merging
against half-replaced partitions, so every micro-batch takes effect exactly
once.  Staged rows are deleted when they are in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.sources.tables import fs_and_path, path_exists

BUCKET = "_bucket"


def bucket_of(key: Column, width: int) -> Column:
    """Range bucket of an integer key; NULL keys share bucket -1."""
    return F.coalesce(F.floor(key / F.lit(width)), F.lit(-1)).cast("bigint")


def read_partitions(spark: SparkSession, table: str, part_col: str, values: list, schema,
                    between: tuple | None = None) -> DataFrame:
    """Rows of the given partitions and of those ``between`` two values, or an empty frame when there is no table yet."""
    if path_exists(spark, table) and (values or between):
        wanted = F.col(part_col).isin(values)
        return spark.read.schema(schema).parquet(table).where(
            wanted | F.col(part_col).between(*between) if between else wanted)
    return spark.createDataFrame([], schema)


def _staged(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


class Stage:
    """Rows that one micro-batch writes before it puts them in place."""

    def __init__(self, spark: SparkSession, staging: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, staging.rstrip("/"), batch_id
        self._written: list[str] = []

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` once per micro-batch id and return them read back."""
        path = f"{self.folder}/{name}/batch={self.batch_id}"
        if not _staged(self.spark, path):
            self._written.append(path)
            rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def clear(self) -> None:
        """Delete what this run staged, once all of it is in place: handling the batch again then changes nothing."""
        for path in self._written:
            _, files, folder = fs_and_path(self.spark, path)
            files.delete(folder, True)


def replace_partitions(rows: DataFrame, table: str, part_col: str) -> None:
    """Replace the partitions ``rows`` fall in; other partitions stay as they are."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(table))
