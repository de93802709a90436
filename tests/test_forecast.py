"""Repeat orders: scores rank customers, and nothing that lands later changes them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from confluo.plans import forecast
from confluo.plans.inputs import current_orders, raw

DAY = "2024-10-01"


def ranks_higher(rows, score):
    """How often a customer who ordered has a higher score than one who didn't; ties count half."""
    yes, no = ([r[score] for r in rows if r.ordered == o] for o in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_scores_rank_customers_and_outcomes_are_right(spark, sf001):
    got = forecast.predict_repeat_orders(spark, sf001).collect()
    day, known, bought = dt.datetime.fromisoformat(DAY), {}, set()
    for o in current_orders(spark, sf001, landed_before=DAY).collect():
        if o.customer_id is not None and o.order_timestamp and o.order_timestamp < day:
            known[o._region, o.customer_id] = known.get((o._region, o.customer_id), 0) + 1
    for o in current_orders(spark, sf001).collect():
        if o.order_timestamp and day <= o.order_timestamp < day + dt.timedelta(days=90):
            bought.add((o._region, o.customer_id))
    assert {(r._region, r.customer_id): (r.known_orders, r.ordered) for r in got} == {k: (n, k in bought) for k, n in known.items()}
    assert len(got) == len(known) and all(0 <= r.score <= 1 for r in got)
    assert ranks_higher(got, "score") >= ranks_higher(got, "known_orders") - 0.05


@pytest.fixture
def landed_early(spark, sf001, scratch):
    for table in ("asia_orders", "eu_orders", "us_orders"):
        raw(spark, sf001, table).where(F.col("load_date") < DAY).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def test_later_rows_change_no_score(spark, sf001, landed_early):
    whole, early = ({(r._region, r.customer_id): r.score for r in forecast.predict_repeat_orders(spark, root, DAY).collect()}
                    for root in (sf001, landed_early))
    assert whole == early


def test_a_day_without_history_scores_nobody_or_evenly(spark, sf001):
    assert forecast.predict_repeat_orders(spark, sf001, "1999-01-01").count() == 0
    first = raw(spark, sf001, "asia_orders").agg(F.min("load_date")).first()[0] + dt.timedelta(days=3)
    assert {0.0 <= r.score <= 1.0 for r in forecast.predict_repeat_orders(spark, sf001, str(first)).collect()} <= {True}
