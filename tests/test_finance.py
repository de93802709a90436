"""Accounting reports against plain Python versions over the landed tables."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from confluo.plans import finance
from confluo.plans.inputs import conformed, current_orders, newest_orders, raw


def month(t):
    return t and (t.date() if hasattr(t, "date") else t).replace(day=1)


def test_revisions_equal_each_month_built_from_scratch(spark, sf001):
    landed = raw(spark, sf001, "asia_orders")
    # made up for the test: late versions that change an order's month or take its time away
    moved = landed.where("order_id % 5 = 0").withColumns({
        "order_time": F.when(F.col("order_id") % 2 == 0, "2023-02-03"), "load_date": F.date_add("load_date", 70)})
    rows = landed.unionByName(moved)
    got = {(r.order_month, r.known_month): (r.orders, r.revenue) for r in finance.revisions_of_region(rows, "asia").collect()}
    want = {}
    months = sorted({month(r.load_date) for r in rows.select("load_date").distinct().collect()})
    checked = months[::5] + months[-1:]
    for k in checked:
        known = newest_orders(rows.where(F.col("load_date") <= F.last_day(F.lit(k))), "asia").collect()
        figures = defaultdict(lambda: [0, 0])
        for r in known:
            if r.order_timestamp:
                figures[month(r.order_timestamp)][0] += 1
                figures[month(r.order_timestamp)][1] += r.total_amount or 0
        want |= {(m, k): tuple(f) for m, f in figures.items()}
    assert len(want) > 20 and {key: v for key, v in got.items() if key[1] in checked} == want


def test_each_eu_order_counts_in_one_vat_row(spark, sf001):
    landed = conformed(spark, sf001, "eu", "customers", keep=("load_date",)).collect()
    newest = {}
    for r in landed:
        code = (r.country_code or "").strip(" ").upper() or None
        rank = (r.load_date, r.updated_at is not None, r.updated_at and r.updated_at.timestamp(), code is not None, code or "")
        newest[r.customer_id] = max(newest.get(r.customer_id, rank), rank)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for o in current_orders(spark, sf001, ("eu",)).collect():
        if (o.order_status or "").strip(" ").lower() != "cancelled":
            row = want[(newest[o.customer_id][-1] or None) if o.customer_id in newest else None, month(o.order_timestamp)]
            row[0] += 1
            if o.tax_amount is None:
                row[3] += 1
            else:
                row[1] += o.tax_amount
                row[2] += (o.total_amount - o.tax_amount) if o.total_amount is not None else 0
    got = finance.vat_by_country(spark, sf001).collect()
    assert {tuple(r[:2]): list(r[2:]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("amounts", [(100, 7, 0), (-100, None, 1), (10**11 + 1, 3, 999)])
def test_shares_add_up_to_the_order(spark, amounts):
    orders = [(1, *amounts), (2, *amounts), (3, *amounts)]
    lines = [(10, 1, 5, 300), (11, 1, 5, 300), (12, 1, 6, 301), (13, 1, None, -50), (20, 2, 5, 0), (21, 2, 5, -3), (22, 2, 5, 0),
             (30, 3, 1, 10**15 + 7), (31, 3, 1, 1), (40, 4, 1, 5)]
    out = finance.spread_over_lines(
        spark.createDataFrame(lines, "order_item_id long, order_id long, variant_id long, line_amount long")
        .withColumn("line_amount", F.col("line_amount").cast("decimal(20,0)")),
        spark.createDataFrame(orders, "order_id long, a long, b long, c long").select(
            "order_id", *(F.col(x).cast("decimal(14,2)").alias(n) for x, n in zip("abc", finance.SPREAD.values())))).collect()
    got = {r.order_item_id: (r.tax, r.shipping, r.discount, r.net_amount) for r in out}
    assert 40 not in got and len(got) == 9
    for order, *each in orders:
        own = [(i, max(a, 0), a) for i, o, _, a in lines if o == order]
        weights = {i: w if sum(x for _, x, _ in own) else 1 for i, w, _ in own}
        for k, amount in enumerate(each):
            if amount is None:
                assert all(got[i][k] is None for i in weights)
                continue
            exact = {i: Fraction(amount * w, sum(weights.values())) for i, w in weights.items()}
            want = {i: e // 1 for i, e in exact.items()}
            for i in sorted(exact, key=lambda i: (-(exact[i] % 1), i))[:amount - sum(want.values())]:
                want[i] += 1
            assert {i: got[i][k] for i in weights} == want and sum(want.values()) == amount
        assert all(got[i][3] == a - got[i][2] for i, _, a in own)
