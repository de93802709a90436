"""Orders under the segment that their customer had then, against a plain Python version."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from confluo.plans import star
from confluo.plans.inputs import newest_orders, raw
from confluo.sources.tables import read_table


def test_orders_are_tied_to_the_period_of_their_day(spark, sf001, scratch):
    orders = raw(spark, sf001, "asia_orders")
    pick, first = random.Random(2), dt.date(2023, 1, 1)
    bought = [r[0] for r in orders.select("cust_id").distinct().collect() if r[0] is not None]
    # customers made up for the test, whose segment changes often; every fifth is unknown
    rows = [(c, pick.choice([None, "vip", "regular"]), first + dt.timedelta(pick.randrange(900)))
            for c in sorted(bought) if c % 5 for _ in range(6)]
    customers = spark.createDataFrame(rows + rows[::4], "cust_id long, segment string, load_date date")
    cuts = [dt.date(1900, 1, 1), dt.date(2023, 6, 1), dt.date(2024, 3, 1), dt.date(2100, 1, 1)]
    keys = []
    for a, b in zip(cuts, cuts[1:]):
        batch = (F.col("load_date") >= F.lit(a)) & (F.col("load_date") < F.lit(b))
        star.merge_star(spark, customers.where(batch), orders.where(batch), scratch)
        keys.append({(r.cust_id, r.valid_from, r.customer_key) for r in read_table(spark, f"{scratch}/dim_customer").collect()})
    assert keys[0] < keys[1] < keys[2]

    periods = {}
    for c in {r[0] for r in rows}:
        days = {}
        for _, segment, day in (r for r in rows if r[0] == c):
            days[day] = max(days.get(day, segment) or "", segment or "") or None
        found = periods.setdefault(c, [])
        for day in sorted(days):
            if not found or found[-1][1] != days[day]:
                found.append((day, days[day]))
    want = {}
    for o in newest_orders(orders, "asia").collect():
        own = periods.get(o.customer_id)
        begun = own and [p for p in own if o.order_timestamp is None or p[0] <= o.order_timestamp.date()]
        p = own and (begun or own[:1])[-1]
        want[o.order_id] = (*p, p == own[-1]) if own else (None, None, None)

    def facts():
        return {r.order_id: (r.valid_from, r.customer_segment, r.is_current) for r in read_table(spark, f"{scratch}/fact_orders").collect()}

    assert facts() == want and len({v for v in want.values()}) > 20
    star.merge_star(spark, customers.where(batch), orders.where(batch), scratch)
    assert facts() == want
