"""Quarantine, lookback and repaired gaps against plain Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from confluo.plans import customers, quarantine, syncing
from confluo.plans.inputs import conformed, current_orders, newest_orders, raw
from confluo.sources.tables import committed_versions, read_table, write_table


def test_missing_parents_take_their_children_along(spark, scratch):
    tables = {
        "people": [(1, None), (2, None), (2, None)], "shops": [(1, None)],
        "sales": [(10, 1, 1), (10, 9, 1), (11, 9, 1), (11, 9, 1), (12, None, 8), (13, None, None), (14, 9, 8)],
        "lines": [(100, 10), (101, 11), (102, 12), (102, 12), (103, 77), (104, None), (None, 11)]}
    frames = {"people": spark.createDataFrame(tables["people"], "id long, name string"),
              "shops": spark.createDataFrame(tables["shops"], "id long, name string"),
              "sales": spark.createDataFrame(tables["sales"], "id long, person long, shop long"),
              "lines": spark.createDataFrame(tables["lines"], "id long, sale long")}
    links = {"lines": {"sale": "sales"}, "sales": {"person": "people", "shop": "shops"}, "people": {}, "shops": {}}
    out = {tuple(r) for r in quarantine.load_tables(spark, frames, links, scratch).collect()}
    assert out == {
        ("sales", 10, "person", 9, "absent", 1), ("sales", 11, "person", 9, "absent", 2), ("sales", 12, "shop", 8, "absent", 1),
        ("sales", 14, "person", 9, "absent", 1), ("sales", 14, "shop", 8, "absent", 1),
        ("lines", 101, "sale", 11, "quarantined", 1), ("lines", 102, "sale", 12, "quarantined", 2),
        ("lines", 103, "sale", 77, "absent", 1), ("lines", None, "sale", 11, "quarantined", 1)}
    for name, rows in tables.items():
        parts = [quarantine.read_outcome(spark, scratch, name, o).select(*frames[name].columns).collect()
                 for o in ("loaded", "quarantined")]
        assert Counter(tuple(r) for part in parts for r in part) == Counter(rows)


def replay(rows, lookback):
    """The lookback rule, batch by batch."""
    target, cursor, log = {}, None, []
    for day in sorted({r[2] for r in rows}):
        batch, before = [r for r in rows if r[2] == day], cursor
        taken = [r for r in batch if r[1] and (before is None or r[1] > before - lookback)]
        counts = Counter()
        for key in {r[0] for r in taken}:
            best = max((r[1], r[2]) for r in taken if r[0] == key)
            if key in target and target[key] >= best:
                continue
            counts["replaced" if key in target else "inserted"] += 1
            counts["late"] += before is not None and best[0] <= before
            target[key] = best
        cursor = max([r[1] for r in taken] + [cursor or dt.datetime.min])
        cursor = None if cursor == dt.datetime.min else cursor
        none = sum(r[1] is None for r in batch)
        log.append((day, len(batch), none, len(batch) - none - len(taken), counts["inserted"], counts["replaced"], counts["late"], cursor))
    return target, log


def test_late_rows_are_taken_once(spark, scratch):
    pick = random.Random(1)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(0, 60, 4)]
    rows = [(pick.randrange(40), None if pick.random() < 0.1 else dt.datetime.combine(d, dt.time()) - dt.timedelta(hours=pick.randrange(500)), d)
            for d in days for _ in range(12)]
    rows += rows[::9]
    frame = spark.createDataFrame(rows, "id long, cursor_at timestamp, load_date date")
    target, log = replay(rows, dt.timedelta(7))
    first = frame.where("load_date < '2024-01-30'")
    got = syncing.sync_table(spark, first, scratch, "t").collect() + syncing.sync_table(
        spark, frame.where("load_date >= '2024-01-30'"), scratch, "t").collect()
    assert sorted(tuple(r)[1:] for r in got) == log

    def held():
        return {r.id: (r.cursor_at, r.load_date) for r in read_table(spark, f"{scratch}/targets/t").collect()}

    assert held() == target and sum(r[3] for r in log) > 5 and sum(r[6] for r in log) > 5
    again = syncing.sync_table(spark, frame, scratch, "t").collect()  # all batches once more
    assert held() == target and sum(r.inserted + r.replaced for r in again) == 0


def test_gaps_are_found_and_mended(spark, sf001, scratch):
    landed = raw(spark, sf001, "asia_orders")
    syncing.load_orders_incrementally(spark, sf001, scratch)
    before = {r.order_id: r for r in read_table(spark, f"{scratch}/orders").collect()}
    write_table(read_table(spark, f"{scratch}/orders").withColumn(
        "load_date", F.when(F.col("order_id") % 4 == 0, F.date_sub("load_date", 30)).otherwise(F.col("load_date"))), f"{scratch}/orders")
    cursors = committed_versions(spark, f"{scratch}/cursors")
    gaps = {r.order_id: r for r in syncing.repair_gaps(spark, landed, f"{scratch}/orders", f"{scratch}/gaps").collect()}
    newest = {}
    for r in landed.select("order_id", "load_date", syncing.change_time(landed, "asia_orders").isNotNull().alias("timed")).collect():
        newest[r.order_id] = max(newest.get(r.order_id, (r.load_date, False)), (r.load_date, r.timed))
    assert set(newest) - set(before) == {i for i, g in gaps.items() if g.state == "missing"}
    assert {i for i in before if i % 4 == 0} <= {i for i, g in gaps.items() if g.state == "stale"}
    assert all((g.newest_date, g.reason == "behind_cursor") == newest[i] for i, g in gaps.items())
    after = {r.order_id: r for r in read_table(spark, f"{scratch}/orders").collect()}
    current = {r.order_id: r for r in newest_orders(landed, "asia").collect()}
    assert set(after) == set(newest)
    assert all(after[i].load_date == newest[i][0] for i in after) and all(after[i] == before[i] for i in set(after) - set(gaps))
    assert all((after[i].order_status, after[i].order_timestamp, after[i].total_amount)
               == (current[i].order_status, current[i].order_timestamp, current[i].total_amount) for i in gaps)
    assert syncing.repair_gaps(spark, landed, f"{scratch}/orders", f"{scratch}/gaps2").count() == 0
    assert committed_versions(spark, f"{scratch}/cursors") == cursors


def test_merged_customers_keep_the_newest_details(spark, sf001):
    out = {r.customer_id: r for r in customers.merge_customer_records(spark, sf001).collect()}
    cluster = {r.cust_id: r.cluster_id for r in customers.customer_identity_resolution(spark, sf001).collect()}
    best, orders = {}, Counter()
    for r in conformed(spark, sf001, "asia", "customers", keep=("load_date",)).collect():
        for c in customers.MERGED:
            if r[c] not in (None, ""):
                key, rank = (cluster[r.customer_id], c), (r.load_date, -r.customer_id, r[c])
                best[key] = max(best.get(key, rank), rank)
    for o in current_orders(spark, sf001, ("asia",)).collect():
        orders[cluster.get(o.customer_id)] += 1
    assert set(out) == set(cluster.values()) and sum(r.merged_customers for r in out.values()) == len(cluster)
    assert all(r[c] == best.get((i, c), (None,))[-1] for i, r in out.items() for c in customers.MERGED)
    assert all(r.orders == orders[i] for i, r in out.items())


def test_change_times_are_worked_out_once_a_row(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def counted(time):
        seen.add(1)
        return time

    rows = [(i % 20, dt.datetime(2024, 1, 1 + i % 9), dt.date(2024, 1, 2 + i % 9)) for i in range(60)]
    frame = spark.createDataFrame(rows, "id long, changed timestamp, load_date date").withColumn("cursor_at", counted("changed"))
    assert sum(r.rows for r in syncing.sync_table(spark, frame, scratch, "t").collect()) == seen.value == 60
