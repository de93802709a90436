"""Row versions: the current row per key, upserts and change histories.

Landed tables hold every version of a row, and exact repeats of a batch.
The current row per key is the one from the greatest ``load_date``.

``latest_per_key`` is written as an aggregation (``max`` of a struct led by
the ordering columns), not as ``row_number`` over a window.  The aggregate
is combined map-side before the shuffle, so a key that owns a large share of
all rows is reduced to one row per input partition before it reaches a
single reducer; a window would ship and sort every row of that key in one
task.  The struct comparison also makes the choice among rows sharing the
greatest ``load_date`` deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order_by=("load_date",)) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties (exact repeats of a batch) resolve to a single row.  Column order
    and types are preserved.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_latest")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_latest." + c).alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def distinct_versions(df: DataFrame, keys, version_col: str = "load_date") -> DataFrame:
    """One row per (key, version): repeats landed in the same batch count once."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return latest_per_key(df, keys + [version_col], order_by=[])


def upsert(target: DataFrame, changes: DataFrame, keys, order_by=("load_date",)) -> DataFrame:
    """Merge ``changes`` into ``target``: the newest change per key replaces or inserts.

    Keys without changes keep their target row; nothing is deleted.  Applying
    the same changes again gives the same table, because the newest change
    per key is chosen deterministically and replaces whatever is stored.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    newest = latest_per_key(changes.select(*target.columns), keys, order_by)
    kept = target.join(newest.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(newest).select(*target.columns)


def change_history(
    versions: DataFrame,
    key: str,
    version_col: str,
    tracked: list[str],
) -> DataFrame:
    """Rows where the tracked values differ from the key's previous version.

    ``versions`` must hold one row per (key, version).  The first version of
    every key is always kept.  NULL equals NULL.  Adds ``_prev`` struct of the
    previous tracked values (NULL for the first).
    """
    w = Window.partitionBy(key).orderBy(version_col)
    cur = F.struct(*[F.col(c) for c in tracked])
    prev = F.lag(cur).over(w)
    first = F.row_number().over(w) == 1
    return (versions.withColumn("_cur", cur).withColumn("_prev", prev).withColumn("_first", first)
            .where(F.col("_first") | ~F.col("_cur").eqNullSafe(F.col("_prev")))
            .drop("_cur", "_first"))


def scd2_periods(versions: DataFrame, key: str, version_col: str, tracked: list[str]) -> DataFrame:
    """Type-2 periods: one row per run of equal tracked values per key.

    ``valid_from`` is the version that opened the period, ``valid_to`` the
    next period's start (NULL for the open one), ``is_current`` marks the last.
    """
    starts = change_history(versions, key, version_col, tracked).drop("_prev")
    w = Window.partitionBy(key).orderBy(version_col)
    return (starts
            .withColumn("valid_from", F.col(version_col))
            .withColumn("valid_to", F.lead(version_col).over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))
