"""Versioned Parquet tables: safe replacement without a transactional table format.

A table is a folder of numbered snapshots ``v00000001``, ``v00000002``, ...
A writer never touches the snapshot it reads: it writes the next number and
Spark's commit protocol drops a ``_SUCCESS`` marker only when every task has
committed.  Readers take the highest snapshot with a marker, so a failed or
stopped run leaves the previous table in force, and a rerun simply writes
another complete snapshot.

Listing snapshots is a metadata call through Hadoop's file system API, so
it works for any store Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Snapshot numbers of ``table`` whose write completed, ascending."""
    jvm, fs, hpath = fs_and_path(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    versions = committed_versions(spark, table)
    return f"{table.rstrip('/')}/{_PREFIX}{versions[-1]:08d}" if versions else None


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot of a versioned table."""
    path = latest_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table}")
    return spark.read.parquet(path)


def write_table(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table``; returns its path."""
    spark = df.sparkSession
    versions = committed_versions(spark, table)
    _, fs, hpath = fs_and_path(spark, table)
    taken = [int(s.getPath().getName()[1:]) for s in (fs.listStatus(hpath) if fs.exists(hpath) else [])
             if s.getPath().getName().startswith(_PREFIX) and s.getPath().getName()[1:].isdigit()]
    number = max(taken + versions + [0]) + 1
    path = f"{table.rstrip('/')}/{_PREFIX}{number:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path
