"""Operators checked against brute-force Python versions on small, odd inputs.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import random
from itertools import combinations

from pyspark.sql import functions as F

from confluo.operators.currency import convert_currency
from confluo.operators.graph import connected_components, star_edges
from confluo.operators.quality import ContractColumn, apply_contract, count_violations, count_wrong_values, profile_columns, repeated_rows
from confluo.operators.ranking import equal_groups, global_row_number
from confluo.operators.versions import latest_per_key, scd2_periods, upsert
from confluo.sources.fx import parse_quotes, rate_history

D = decimal.Decimal
T = dt.datetime


def test_latest_per_key_keeps_one_row_per_key(spark):
    rows = [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 1, 3), "c"), (1, dt.date(2024, 1, 3), "c"),
            (2, dt.date(2024, 1, 2), None), (3, None, "x"), (None, dt.date(2024, 1, 1), "n")]
    df = spark.createDataFrame(rows, "id bigint, load_date date, v string")
    got = sorted(latest_per_key(df, "id").collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in got] == [(1, dt.date(2024, 1, 3), "c"), (2, dt.date(2024, 1, 2), None),
                                       (3, None, "x"), (None, dt.date(2024, 1, 1), "n")]
    assert latest_per_key(df, "id").columns == df.columns


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, dt.date(2024, 1, 1), "old"), (2, dt.date(2024, 1, 1), "keep")],
                                   "id bigint, load_date date, v string")
    changes = spark.createDataFrame([(1, dt.date(2024, 2, 1), "new"), (1, dt.date(2024, 3, 1), "newer"),
                                     (3, dt.date(2024, 2, 1), "insert"), (3, dt.date(2024, 2, 1), "insert")],
                                    "id bigint, load_date date, v string")
    once = upsert(target, changes, "id")
    twice = upsert(once, changes, "id")
    want = {(1, "newer"), (2, "keep"), (3, "insert")}
    assert {(r.id, r.v) for r in once.collect()} == want
    assert {(r.id, r.v) for r in twice.collect()} == want
    assert once.count() == 3


def _brute_rate(rates, symbol, at):
    if at is None:
        return None
    best = None
    for s, p, t in rates:
        if s == symbol and t <= at and (best is None or t > best[0]):
            best = (t, p)
    return best[1] if best else None


def test_convert_currency_matches_brute_force(spark):
    rnd = random.Random(7)
    base = T(2024, 1, 1)
    rates = [("JPYUSD", D("0.0068") + D(i) / D(100000), base + dt.timedelta(hours=rnd.randint(0, 24 * 20)))
             for i in range(40)]
    rates += [("EURUSD", D("1.08") + D(i) / D(1000), base + dt.timedelta(hours=rnd.randint(0, 24 * 20)))
              for i in range(10)]
    rates = list({(s, t): (s, p, t) for s, p, t in rates}.values())
    orders = []
    for i in range(300):
        cur = rnd.choice(["JPY", "EUR", "USD"])
        at = None if i % 37 == 0 else base + dt.timedelta(hours=rnd.randint(-48, 24 * 25), seconds=rnd.randint(0, 59))
        orders.append((i, cur, at, D(rnd.randint(1, 99999)) / D(100)))
    # An order exactly at a quote time takes that quote.
    orders.append((999, "JPY", rates[0][2], D("100.00")))
    rdf = spark.createDataFrame(rates, "symbol string, price decimal(18,8), fetched_at timestamp")
    odf = spark.createDataFrame(orders, "order_id int, currency string, at timestamp, total decimal(14,2)")
    got = {r.order_id: (r.fx_rate, r.total_usd) for r in convert_currency(odf, rdf, "total", at="at").collect()}
    assert len(got) == len(orders)
    for oid, cur, at, total in orders:
        rate = D(1) if cur == "USD" else _brute_rate(rates, cur + "USD", at)
        if cur != "USD" and at is None:
            rate = None
        usd = None if rate is None else (total * rate).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert got[oid] == (rate, usd), oid


def test_fx_quotes_parsing(spark):
    # Payloads are made up; they mimic a quote feed with broken entries.
    quotes = [
        (" eurusd", '{"price": 1.065}', T(2024, 1, 1)),
        ("EURUSD", '{"price": "1.07"}', T(2024, 1, 1)),
        ("EURUSD", '{"price": "N/A"}', T(2024, 1, 2)),
        ("EURUSD", '{"price": null}', T(2024, 1, 3)),
        ("EURUSD", '{"status": "error"}', T(2024, 1, 4)),
        ("EURUSD", '{"price": 1.06, "ts', T(2024, 1, 5)),
        ("EURUSD", '{"price": -1}', T(2024, 1, 6)),
        ("JPYUSD", '{"price": 0.006812345678}', T(2024, 1, 7)),
    ]
    df = spark.createDataFrame(quotes, "symbol string, payload string, fetched_at timestamp")
    parsed = parse_quotes(df).collect()
    assert sum(r.reason is None for r in parsed) == 3
    hist = {(r.symbol, r.fetched_at): r.price for r in rate_history(df).collect()}
    assert hist == {("EURUSD", T(2024, 1, 1)): D("1.07000000"), ("JPYUSD", T(2024, 1, 7)): D("0.00681235")}


def test_global_row_number_and_groups(spark):
    rows = [(i, random.Random(i).randint(0, 20)) for i in range(103)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    got = {r.id: r.pos for r in global_row_number(df, [F.col("v").desc(), F.col("id")], "pos").collect()}
    want = {id_: i + 1 for i, (id_, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
    n = len(rows)
    pos = spark.createDataFrame([(p,) for p in range(1, n + 1)], "p int")
    groups = [r.g for r in pos.select(equal_groups(F.col("p"), F.lit(n), 5).alias("g")).orderBy("p").collect()]
    sizes = [groups.count(g) for g in range(1, 6)]
    assert sizes == [21, 21, 21, 20, 20] and groups == sorted(groups)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    members = [(n, f"k{rnd.randint(0, 60)}") for n in range(150)] + [(n, None) for n in range(150, 160)]
    # A long chain: each node shares a key with the next one.
    members += [(200 + i, f"chain{i}") for i in range(30)] + [(201 + i, f"chain{i}") for i in range(30)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in members:
        find(n)
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for a, b in zip(ns, ns[1:]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), set()).add(n)
    want = {n: min(c) for c in comp.values() for n in c}

    mdf = spark.createDataFrame(members, "node bigint, key string")
    nodes = mdf.select("node").distinct()
    got = {r.node: r.component for r in connected_components(nodes, star_edges(mdf)).collect()}
    assert got == want


def test_profile_matches_python(spark):
    rows = [("a", 1, None), (" ", 1, dt.date(2024, 1, 1)), ("\t\n", None, dt.date(2024, 1, 1)), (None, 2, None),
            ("a", 2, None), ("A", 3, None), ("", 3, None)]
    df = spark.createDataFrame(rows, "s string, n int, d date")
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values)
           for r in profile_columns(df, "t").collect()}
    assert got == {"s": (7, 1, 3, 5), "n": (7, 1, None, 3), "d": (7, 5, None, 1)}


def test_repeated_rows(spark):
    rows = [(1, "x", dt.date(2024, 1, 1)), (1, "x", dt.date(2024, 1, 1)), (1, "y", dt.date(2024, 1, 1)),
            (None, None, dt.date(2024, 1, 2)), (None, None, dt.date(2024, 1, 2)), (2, "z", dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, "id int, v string, load_date date")
    got = {(r.load_date, r.rows, r.distinct_rows, r.repeated) for r in repeated_rows(df, "t").collect()}
    assert got == {(dt.date(2024, 1, 1), 3, 2, 1), (dt.date(2024, 1, 2), 2, 1, 1)}


def test_apply_contract(spark):
    df = spark.createDataFrame([(1, D("0.1605"), 123.456, None), (2, D("123456.7891"), 1.005, True)],
                               "id bigint, kg decimal(14,4), cm double, is_active boolean")
    contract = [ContractColumn("id", "bigint"), ContractColumn("kg", "decimal(8,3)"),
                ContractColumn("cm", "decimal(4,2)"), ContractColumn("is_active", "boolean", True),
                ContractColumn("_region", "string", "asia")]
    got = [tuple(r) for r in apply_contract(df, contract).orderBy("id").collect()]
    # Values that do not fit the target precision become NULL; the row stays.
    assert got == [(1, D("0.161"), None, None, "asia"), (2, None, D("1.01"), True, "asia")]


def test_scd2_periods(spark):
    rows = [(1, dt.date(2024, 1, d), v) for d, v in [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, "a"), (6, None),
                                                     (7, None)]]
    df = spark.createDataFrame(rows, "id int, load_date date, v string")
    got = [(r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current, r.v)
           for r in scd2_periods(df, "id", "load_date", ["v"]).orderBy("valid_from").collect()]
    assert got == [(1, 3, False, "a"), (3, 5, False, "b"), (5, 6, False, "a"), (6, None, True, None)]


def test_basket_pairs_brute_force(spark, scratch):
    from confluo.plans.sales import basket_pairs

    rnd = random.Random(11)
    lines = []
    item = 0
    for order in range(200):
        for _ in range(rnd.randint(1, 4)):
            item += 1
            variant = rnd.choice([1, 2, 3, 4, 5, 6, None])
            lines.append((item, order, variant, 1, D(100), D(100), None, "asia", "postgres", dt.date(2024, 1, 1)))
    schema = ("order_item_id bigint, order_id bigint, variant_id bigint, qty int, unit_price_jpy decimal(10,0), "
              "total_price_jpy decimal(10,0), created string, _region string, _source string, load_date date")
    spark.createDataFrame(lines, schema).write.parquet(f"{scratch}/asia_order_items.parquet")
    got = {(r.variant_a, r.variant_b): (r.orders, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
           for r in basket_pairs(spark, scratch, min_orders=5).collect()}
    baskets = {}
    for _, order, variant, *_ in lines:
        baskets.setdefault(order, set())
        if variant is not None:
            baskets[order].add(variant)
    n = len(baskets)
    holding = {v: sum(v in b for b in baskets.values()) for v in range(1, 7)}
    want = {}
    for a, b in combinations(range(1, 7), 2):
        both = sum(a in s and b in s for s in baskets.values())
        if both >= 5:
            support = both / n
            want[(a, b)] = (both, round(support, 9), round(both / holding[a], 9),
                            round(support / ((holding[a] / n) * (holding[b] / n)), 9))
    assert got == want


def test_components_settle_on_long_chains(spark):
    order = [1, *range(200, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 202)], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 201: 201}


def test_every_kind_of_violation_is_counted(spark):
    rows = [(1, "a", None, "2024-01-01"), (1, "a", 5, "2024-01-01"), (1, "b", 5, "2024-01-02"), (2, "b", 5, "2024-01-02"),
            (3, "\U0001f600" * 3, 5, "2024-01-02"), (4, "abcd", None, "2024-01-03"), (5, None, 5, "2024-01-03")]
    df = spark.createDataFrame(rows, "id long, code string, price int, load_date string")
    rules = dict(key="id", lengths={"code": 3}, required=["price", "id"], unique=["code"])
    out = {(r.rule, r.column_name): (r.rows, r.violations) for r in count_violations(df, **rules).collect()}
    assert out == {("length", "code"): (7, 1), ("not_null", "price"): (7, 2), ("not_null", "id"): (7, 0),
                   ("primary_key", "id"): (7, 2), ("unique", "code"): (7, 2)}
    assert {r.violations for r in count_violations(df.limit(0), **rules).collect()} == {0}


def test_wrong_missing_and_surplus_values_are_counted(spark):
    known = spark.createDataFrame([("eu", 1, "a", 1.5), ("eu", 2, None, None), ("us", 1, "b", 2.0), ("us", 2, "x", 1.0)],
                                  "_region string, id int, name string, size double")
    loaded = spark.createDataFrame([("eu", 1, "a", 1.5000000001), ("eu", 2, None, 3.0), ("us", 1, "c", None), ("us", 3, None, 1.0)],
                                   known.schema)
    out = {r._region: tuple(r)[1:] for r in count_wrong_values(loaded, known, ["_region", "id"]).collect()}
    assert out == {"eu": (2, 2, 1), "us": (2, 2, 2 + 2 + 1)}
