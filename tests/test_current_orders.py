"""The current row of an order, and repeats, against plain Python versions of their rules."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from confluo.operators.conform import conform
from confluo.operators.quality import repeated_rows
from confluo.plans.inputs import ORDER_RANK, newest_orders, raw


def test_ties_in_the_newest_batch_are_decided_by_the_conformed_row(spark, sf001):
    landed = raw(spark, sf001, "asia_orders").where("order_id % 3 = 0")
    newest = landed.groupBy("order_id").agg(F.max("load_date").alias("load_date"))
    # rows made up for the test: the newest rows again, each with one value changed or missing
    again = landed.join(newest, ["order_id", "load_date"]).select(*landed.columns)
    odd = [again.withColumn("processed_date", F.lit(t)) for t in ("March 5th 2029", "2029-03-04", None)]
    odd += [again.withColumn("status", F.when(F.col("order_id") % 2 == 0, "\U0001f600").otherwise("ﬁ")),
            again.withColumn("processed_date", F.lit("2029-03-05")).withColumn("total_jpy", F.lit(None).cast("decimal(12,0)")),
            again.withColumn("processed_date", F.lit("2029-03-05")).withColumn("cust_id", F.col("cust_id") + 1)]
    rows = landed
    for frame in odd:
        rows = rows.unionByName(frame)
    out = {r.order_id: r for r in newest_orders(rows, "asia").collect()}

    def rank(r):
        return [r.load_date, *((r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c] or 0) if not hasattr(
            r[c], "year") else (True, r[c].timestamp()) for c in ORDER_RANK)]

    every = sorted(conform(rows, "orders", "asia", keep=("load_date",)).collect(), key=lambda r: r.order_id)
    best = {k: max(g, key=rank) for k, g in itertools.groupby(every, key=lambda r: r.order_id)}
    assert len(out) == len(best) > 20
    assert all(out[k][c] == best[k][c] for k in best for c in ["order_id", *ORDER_RANK])


def test_rows_a_microsecond_apart_are_no_repeats(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1, timestamp_ntz'2024-01-01 00:00:00.000001', 'ab', 'c', date'2024-01-02'),
        (1, timestamp_ntz'2024-01-01 00:00:00.000002', 'ab', 'c', date'2024-01-02'),
        (2, NULL, 'a', 'bc', date'2024-01-02'), (2, NULL, 'ab', 'c', date'2024-01-02'), (2, NULL, 'ab', NULL, date'2024-01-02'),
        (2, NULL, 'ab', '', date'2024-01-02'), (2, NULL, 'ab', '', date'2024-01-02'), (2, NULL, 'ab', '-', date'2024-01-02'),
        (3, NULL, 'x', 'y', date'2024-01-03') AS t(id, at, a, b, load_date)""")
    assert [tuple(r)[2:] for r in repeated_rows(rows, "t").collect()] == [(8, 7, 1)]
