"""Reading regional source databases over JDBC.

Full extracts split the read on the table's serial key so that many tasks
read in parallel; incremental extracts push the cursor predicate into the
database query, so only changed rows cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of one regional database."""

    url: str
    schema: str
    properties: dict = field(default_factory=dict)
    fetch_size: int = 10_000


def _bounds(spark: SparkSession, src: JdbcSource, table: str, key: str):
    probe = (spark.read.format("jdbc").option("url", src.url)
             .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {src.schema}.{table}")
             .options(**src.properties).load().first())
    return probe["lo"], probe["hi"]


def jdbc_full_extract(spark: SparkSession, src: JdbcSource, table: str, *, key: str | None = None,
                      num_partitions: int = 8) -> DataFrame:
    """All rows of ``schema.table``, read in ``num_partitions`` key ranges when a key is given."""
    reader = (spark.read.format("jdbc").option("url", src.url).option("dbtable", f"{src.schema}.{table}")
              .option("fetchsize", src.fetch_size).options(**src.properties))
    if key:
        lo, hi = _bounds(spark, src, table, key)
        if lo is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", lo)
                      .option("upperBound", hi).option("numPartitions", num_partitions))
    return reader.load()


def jdbc_incremental_extract(spark: SparkSession, src: JdbcSource, table: str, change_column: str,
                             cursor, **kw) -> DataFrame:
    """Rows whose typed ``change_column`` is strictly after ``cursor`` (all rows when it is NULL).

    The predicate is a typed comparison, so Spark pushes it into the
    database query.
    """
    df = jdbc_full_extract(spark, src, table, **kw)
    if cursor is None:
        return df.where(F.col(change_column).isNotNull())
    return df.where(F.col(change_column) > F.lit(cursor))
