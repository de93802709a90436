"""Jobs that write: round trips, reruns, incremental loads and stream restarts.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from glob import glob

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from confluo.plans.customers import gdpr_retention_purge, purge_customer_table, scd2_merge
from confluo.sources.tables import read_table, write_table
from confluo.streaming import jobs

D = decimal.Decimal
T = dt.datetime
ORDERS_SCHEMA = (
    "order_id bigint, order_no string, cust_id bigint, status string, order_time string, "
    "subtotal_jpy decimal(12,0), tax_jpy decimal(12,0), shipping_jpy decimal(12,0), discount_jpy decimal(12,0), "
    "total_jpy decimal(12,0), billing_addr_id bigint, shipping_addr_id bigint, campaign_id bigint, "
    "discount_id bigint, processed_date string, _region string, _source string, load_date date")


def order(order_id, status, processed, load_date, order_no=None, total=100):
    return (order_id, order_no or f"AS-{order_id}", 7, status, "2024-01-05 10:00:00", D(total), D(0), D(0), D(0),
            D(total), None, None, None, None, processed, "asia", "postgres", load_date)


def test_versioned_table_ignores_unfinished_snapshot(spark, scratch):
    table = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,)], "x int"), table)
    os.makedirs(f"{table}/v00000002")  # a writer that stopped before committing
    assert [r.x for r in read_table(spark, table).collect()] == [1]
    write_table(spark.createDataFrame([(2,)], "x int"), table)
    assert [r.x for r in read_table(spark, table).collect()] == [2]


def test_purge_logs_each_customer_once(spark, scratch):
    rows = [(1, "a@example.com", "Ann", "Lee", "+1", T(2020, 1, 1)), (2, "b@example.com", "Bo", "Ray", "+2", None)]
    schema = ("customer_id bigint, email string, first_name string, last_name string, phone string, "
              "data_retention_until timestamp")
    write_table(spark.createDataFrame(rows, schema), f"{scratch}/customers")
    for _ in range(2):
        purge_customer_table(spark, f"{scratch}/customers", f"{scratch}/log", "2025-01-01")
    assert sorted(map(tuple, read_table(spark, f"{scratch}/customers").collect())) == [
        (1, None, None, None, None, T(2020, 1, 1)), rows[1]]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/log").collect()] == [(1, dt.date(2025, 1, 1))]


def test_purged_contact_data_is_in_no_file(spark, sf01):
    tables = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/gdpr-purge-*/customers"
    before = set(glob(tables))
    gdpr_retention_purge(spark, sf01)
    (table,) = set(glob(tables)) - before
    expired = spark.read.parquet(f"{table}/*").where("data_retention_until < '2025-01-01'")
    assert expired.count() > 0
    assert expired.where("coalesce(email, first_name, last_name, phone) IS NOT NULL").count() == 0


def _batches():
    return [
        [order(1, "pending", "2024-01-01 10:00", dt.date(2024, 1, 1)), order(2, "pending", None, dt.date(2024, 1, 1)),
         order(3, "new", "2024-01-01 09:00", dt.date(2024, 1, 1))],
        [order(1, "shipped", "2024-01-03 10:00", dt.date(2024, 1, 3)),
         order(3, "late", "2023-12-31 00:00", dt.date(2024, 1, 3)),
         order(4, "pending", "2024-01-02 12:00", dt.date(2024, 1, 3)),
         order(4, "pending", "2024-01-02 12:00", dt.date(2024, 1, 3))],
        [order(1, "old", "2024-01-02 00:00", dt.date(2024, 1, 5)),
         order(5, "new", "2024-01-04 00:00", dt.date(2024, 1, 5))],
        [order(6, "stale", "2024-01-03 23:00", dt.date(2024, 1, 6))],
    ]


def test_scd2_merge_equals_full_history(spark):
    from confluo.operators.versions import scd2_periods
    from confluo.plans.customers import TRACKED

    cols = ", ".join(f"{c} {'boolean' if c == 'is_active' else 'string'}" for c in TRACKED)
    schema = f"customer_id bigint, load_date date, {cols}"

    def v(cid, day, email, active=True):
        return (cid, dt.date(2024, 1, day), email, "A***", "B***", None, "DE", active, "gold")

    first = [v(1, 1, "x"), v(1, 2, "x"), v(2, 1, "y")]
    second = [v(1, 3, "z"), v(1, 4, "z"), v(3, 4, "w"), v(2, 5, "y", False)]
    full = scd2_periods(spark.createDataFrame(first + second, schema), "customer_id", "load_date", TRACKED)
    hist = scd2_periods(spark.createDataFrame(first, schema), "customer_id", "load_date", TRACKED).select(
        "customer_id", "valid_from", "valid_to", "is_current", *TRACKED)
    merged = scd2_merge(hist, spark.createDataFrame(second, schema))
    again = scd2_merge(merged, spark.createDataFrame(second, schema))
    want = sorted(map(tuple, full.select(*merged.columns).collect()))
    assert sorted(map(tuple, merged.collect())) == want
    assert sorted(map(tuple, again.collect())) == want


def test_stream_restart_lands_each_row_once(spark, scratch):
    rows = [order(i, "s", "2024-01-01", dt.date(2024, 1, 1 + i % 3)) for i in range(12)]
    rows += rows[:4]  # exact repeats
    rows += [order(1, "changed", "2024-01-02", dt.date(2024, 1, 2))]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    src, zone, ckpt = f"{scratch}/src", f"{scratch}/zone", f"{scratch}/ckpt"
    df.limit(8).write.parquet(f"{src}/a")
    jobs.stream_land(spark, f"{src}/*", df.schema, zone, ckpt, files_per_batch=1)
    df.write.parquet(f"{src}/b")  # the rest arrives, including rows already landed
    jobs.stream_land(spark, f"{src}/*", df.schema, zone, ckpt, files_per_batch=1)
    # Replaying a micro-batch by hand appends nothing.
    jobs.land_new_rows(df, 999, zone=zone)
    landed = spark.read.parquet(zone).select(*df.columns)
    assert sorted(map(str, landed.collect())) == sorted(map(str, df.distinct().collect()))


def test_stream_revenue_counts_latest_versions(spark, scratch):
    rows = [order(1, "a", None, dt.date(2024, 1, 1), total=100), order(2, "a", None, dt.date(2024, 1, 1), total=50),
            order(1, "b", None, dt.date(2024, 1, 9), total=300), order(3, "c", None, dt.date(2024, 1, 9), total=7)]
    rows[2] = rows[2][:4] + ("2024-01-05 11:30:00",) + rows[2][5:]
    rows[3] = rows[3][:4] + ("2024-01-08 09:00:00",) + rows[3][5:]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    src, folder, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    df.limit(2).write.parquet(f"{src}/a")
    jobs.stream_revenue_by_hour(spark, f"{src}/*", df.schema, folder, ckpt)
    df.where("load_date > '2024-01-01'").write.parquet(f"{src}/b")
    jobs.stream_revenue_by_hour(spark, f"{src}/*", df.schema, folder, ckpt)
    got = {(r.window_start, r.orders, r.revenue_jpy)
           for r in jobs.read_hourly_revenue(spark, f"{folder}/windows").collect()}
    assert got == {(T(2024, 1, 5, 10), 1, D(50)), (T(2024, 1, 5, 11), 1, D(300)), (T(2024, 1, 8, 9), 1, D(7))}
    # The watermark trails the latest event (2024-01-08 09:00) by two days: only January 5 is final.
    final = {(r.window_start, r.orders, r.revenue_jpy)
             for r in jobs.read_hourly_revenue(spark, f"{folder}/final").collect()}
    assert final == {(T(2024, 1, 5, 10), 1, D(50)), (T(2024, 1, 5, 11), 1, D(300))}


def test_stream_revenue_reads_arriving_rows_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(time):
        read.add(1)
        return time

    rows = [order(i, "a", None, dt.date(2024, 1, 1), total=i) for i in (1, 2, 2, 3)] + [order(None, "a", None, dt.date(2024, 1, 1))]
    rows += [order(4, "a", None, dt.date(2024, 1, 1))[:4] + (None,) + rows[0][5:], rows[0][:9] + (None,) + rows[0][10:]]
    batch = spark.createDataFrame(rows, ORDERS_SCHEMA).withColumn("order_time", F.udf(counted, "string")("order_time"))
    for batch_id in (0, 1):  # the same rows landing again change nothing
        jobs.revenue_batch(batch, batch_id, folder=f"{scratch}/state", staging=f"{scratch}/staging")
        assert read.value == len(rows) * (batch_id + 1)
        got = [tuple(r) for r in jobs.read_hourly_revenue(spark, f"{scratch}/state/windows").collect()]
        assert got == [(T(2024, 1, 5, 10), 3, D(6))]  # without the order that has no id and the one that has no time


def test_final_windows_need_no_second_read_of_the_windows(spark, scratch, monkeypatch):
    first = [order(i, "a", None, dt.date(2024, 1, 9), total=i) for i in range(1, 9)]
    first = [r[:4] + (f"2024-01-{r[0]:02d} 23:30:00",) + r[5:] for r in first]
    later = [order(9, "a", None, dt.date(2024, 1, 9))[:4] + ("2024-01-10 00:00:00",) + first[0][5:]]
    untimed = [order(10, "a", None, dt.date(2024, 1, 9))[:4] + (None,) + first[0][5:]]
    folder, read, parquet = f"{scratch}/state", [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **kw: read.extend(paths) or parquet(self, *paths, **kw))
    # No day of January 6 or 7 has news in the second batch with times; its watermark ends them.
    for batch_id, (rows, last) in enumerate([(untimed, 0), (first, 5), (later, 7), (untimed, 7)]):
        read.clear()
        jobs.revenue_batch(spark.createDataFrame(rows, ORDERS_SCHEMA), batch_id, folder=folder, staging=f"{scratch}/staging")
        assert read.count(f"{folder}/windows") <= 1 and f"{folder}/final" not in read
        final = {(r.window_start, r.orders, r.revenue_jpy) for r in jobs.read_hourly_revenue(spark, f"{folder}/final").collect()}
        assert final == {(T(2024, 1, i, 23), 1, D(i)) for i in range(1, last + 1)}


@pytest.mark.parametrize("stopped_at", ["orders", "windows", "final"])
def test_final_windows_survive_a_stop(spark, scratch, monkeypatch, stopped_at):
    """The job stops just before it puts a table in place, and starts again from its checkpoint."""
    def at(row, time):
        return row[:4] + (time,) + row[5:]

    first = [at(order(i, "a", None, dt.date(2024, 1, 9), total=i), f"2024-01-{i:02d} 10:30:00") for i in range(1, 9)]
    first += [at(order(1, "a", None, dt.date(2024, 1, 2)), "2024-01-20 00:00:00")]  # superseded, but moves the watermark
    later = [at(order(2, "b", None, dt.date(2024, 2, 1), total=900), "2024-01-05 10:59:59")]
    src, folder, ckpt = f"{scratch}/src", f"{scratch}/state", f"{scratch}/ckpt"
    put, stops = jobs.replace_partitions, [stopped_at, stopped_at]

    def stopping(rows, table, part_col):
        if len(stops) > stopping.wave and table.endswith(stopped_at):
            stops.pop()
            raise RuntimeError("stopped by the test")
        put(rows, table, part_col)

    monkeypatch.setattr(jobs, "replace_partitions", stopping)
    for stopping.wave, rows in ((1, first), (0, later)):
        df = spark.createDataFrame(rows, ORDERS_SCHEMA)
        df.write.parquet(f"{src}/{len(stops)}")
        with pytest.raises(Exception, match="stopped by the test"):
            jobs.stream_revenue_by_hour(spark, f"{src}/*", df.schema, folder, ckpt)
        jobs.stream_revenue_by_hour(spark, f"{src}/*", df.schema, folder, ckpt)
    final = {(r.window_start, r.orders, r.revenue_jpy) for r in jobs.read_hourly_revenue(spark, f"{folder}/final").collect()}
    assert final == {(T(2024, 1, i, 10), 1 + (i == 5), D(i + 900 * (i == 5))) for i in range(1, 9) if i != 2}
