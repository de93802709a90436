"""Reports against their reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_over
from confluo.plans import (customers, operations,
                           reference_sql as ref)


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


def test_fulfilment_lag_without_median(spark, sf01, con):
    df = operations.order_fulfillment_lag(spark, sf01)
    assert_same_rows(df, con, ref.FULFILMENT_LAG_SQL, ["month", "orders", "shipped_orders", "split_orders",
                                              "avg_hours_to_ship"])
