"""Unpaid orders: either stream may be ahead, versions arrive in any order, and the job may stop anywhere."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from confluo.streaming import unpaid
from tests.test_jobs import ORDERS_SCHEMA, order

PAYMENTS = "payment_id long, order_id long, status string, load_date date"


def day(n):
    return dt.date(2024, 1, n)


def placed(i, time, status="new", landed=9):
    row = order(i, status, None, day(landed), total=10 * i)
    return row[:4] + (time,) + row[5:]


# made up for the test
ORDERS = [
    [placed(1, "2024-01-05 10:00:00"), placed(2, "2024-01-05 10:00:00"), placed(3, "2024-01-05 10:00:00", " Cancelled "),
     placed(4, "2024-01-05 10:00:00", None), placed(5, "2024-01-05 10:00:00"), placed(6, "2024-01-07 09:00:00")],
    [placed(7, "2024-01-08 08:00:00"), placed(8, "2024-01-08 09:00:00", landed=8), placed(8, "2024-01-02 09:00:00"),
     placed(5, "2024-01-05 10:00:00", "cancelled", landed=10), placed(4, "2024-01-01 00:00:00", "cancelled", landed=2), placed(9, None)],
]
PAID = [
    [(20, 2, "failed", day(6)), (21, 2, " FAILED", day(6)), (10, 1, "completed", day(6)), (70, 7, "completed", day(9)), (80, None, "completed", day(6))],
    [(22, 2, "Refunded ", day(9)), (10, 4, "failed", day(9)), (10, 4, "failed", day(9)), (10, 6, "completed", day(3)), (60, 6, None, day(9))],
]
UNPAID = {1: 0, 4: 1, 6: 0, 8: 0}  # with failed payments; order 1 lost its payment to order 4


@pytest.mark.parametrize("stopped_at, waves", [(None, "both"), ("payments", "orders first"), ("orders", "payments first")])
def test_unpaid_orders(spark, scratch, monkeypatch, stopped_at, waves):
    o, p = ([spark.createDataFrame(rows, schema) for rows in tables] for tables, schema in ((ORDERS, ORDERS_SCHEMA), (PAID, PAYMENTS)))
    arrivals = {"both": [(o[0], p[0]), (o[1], p[1])], "orders first": [(o[1], p[0].limit(0)), (o[0], p[1].union(p[0]))],
                "payments first": [(o[0].limit(0), p[1]), (o[0].union(o[1]), p[0])]}[waves]
    put, stops = unpaid.replace_partitions, []

    def stopping(rows, table, part_col):
        if stopped_at and table.endswith(stopped_at) and len(stops) < wave:
            stops.append(wave)
            raise RuntimeError("stopped by the test")
        put(rows, table, part_col)

    def run():
        unpaid.stream_unpaid_orders(spark, f"{scratch}/o/*", o[0].schema, f"{scratch}/p/*", p[0].schema, f"{scratch}/state",
                                    f"{scratch}/checkpoint", files_per_batch=3)

    monkeypatch.setattr(unpaid, "replace_partitions", stopping)
    for wave, (orders, payments) in enumerate(arrivals, 1):
        orders.write.parquet(f"{scratch}/o/{wave}")
        payments.write.parquet(f"{scratch}/p/{wave}")
        if stopped_at:
            with pytest.raises(Exception, match="stopped by the test"):
                run()
        run()
    got = unpaid.read_unpaid_orders(spark, f"{scratch}/state").collect()
    assert {r.order_id: r.failed_payments for r in got} == UNPAID and len(got) == len(UNPAID)
    assert {r.order_id: r.total_amount for r in got} == {i: D(10 * i) for i in UNPAID}


def test_arriving_texts_are_read_once(spark, scratch):
    seen = {name: spark.sparkContext.accumulator(0) for name in ("order", "payment")}

    def counted(name):
        def read(status):
            seen[name].add(1)
            return status
        return F.udf(read, "string")

    orders = spark.createDataFrame(ORDERS[0], ORDERS_SCHEMA).withColumn("status", counted("order")("status"))
    payments = spark.createDataFrame(PAID[0], PAYMENTS).withColumn("status", counted("payment")("status"))
    batch = orders.select(F.struct("*").alias("order")).unionByName(
        payments.select(F.struct("*").alias("payment")), allowMissingColumns=True)
    unpaid.unpaid_batch(batch, 0, folder=f"{scratch}/state", staging=f"{scratch}/staging")
    assert {name: n.value for name, n in seen.items()} == {"order": len(ORDERS[0]), "payment": len(PAID[0])}
    assert {r.order_id for r in unpaid.read_unpaid_orders(spark, f"{scratch}/state").collect()} == {2, 4, 5}
