"""Currency conversion: an as-of join of rows to the USD rate history.

A row converts at the price of the latest quote of its currency's symbol at
or before the row's time.  Spark has no as-of join, so the rate history is
turned into validity intervals ``[fetched_at, next fetched_at)`` that are
expanded to the hours they cover.  Rows then join on the equi-key
``(symbol, hour)`` with the interval as a residual test: each row meets only
the few quotes of its own hour instead of the whole history, and exactly one
interval contains its time.  Times after the last quote use the last quote
through a one-row-per-symbol table.

Spark broadcasts the expanded rate table when its size in bytes allows;
otherwise both sides are shuffled, and adaptive execution splits an hour that
holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confluo.sources.fx import CURRENCY_SYMBOLS, RATE_TYPE


def rate_intervals(rates: DataFrame) -> DataFrame:
    """``symbol, price, fetched_at, valid_to``: each quote until the next one (NULL for the last).

    The next quote is found within the quote's own UTC day; the last quote of
    a day is followed by the first quote of the next day that has one, taken
    from a table with one row per symbol and day.  No window spans a whole
    symbol's history.
    """
    dated = rates.withColumn("_qday", F.to_date("fetched_at"))
    in_day = Window.partitionBy("symbol", "_qday").orderBy("fetched_at")
    firsts = dated.groupBy("symbol", "_qday").agg(F.min("fetched_at").alias("_first"))
    by_day = Window.partitionBy("symbol").orderBy("_qday")
    # One row per symbol and quote day: bounded by the calendar span, not by the quotes.
    following = firsts.select("symbol", "_qday", F.lead("_first").over(by_day).alias("_next_day_first"))
    return (dated.withColumn("_next_in_day", F.lead("fetched_at").over(in_day))
            .join(F.broadcast(following), ["symbol", "_qday"])
            .select("symbol", "price", "fetched_at",
                    F.coalesce("_next_in_day", "_next_day_first").alias("valid_to")))


def hour_of(ts: Column) -> Column:
    """Whole hours since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / 3600)


def rate_hours(rates: DataFrame) -> DataFrame:
    """Rate intervals expanded to each hour they overlap; the open last one keeps its first hour."""
    intervals = rate_intervals(rates)
    last = F.coalesce(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), F.col("fetched_at"))
    return intervals.select(
        "symbol", "price", "fetched_at", "valid_to",
        F.explode(F.sequence(hour_of(F.col("fetched_at")), hour_of(last))).alias("hour"),
    )


def last_rates(rates: DataFrame) -> DataFrame:
    """The newest quote per symbol: one row per symbol."""
    return (rates.groupBy("symbol")
            .agg(F.max(F.struct("fetched_at", "price")).alias("_l"))
            .select("symbol", F.col("_l.fetched_at").alias("last_at"), F.col("_l.price").alias("last_price")))


def symbol_for(currency: Column) -> Column:
    out = None
    for cur, sym in CURRENCY_SYMBOLS.items():
        out = F.when(currency == cur, F.lit(sym)) if out is None else out.when(currency == cur, F.lit(sym))
    return out


def with_fx_rate(
    df: DataFrame,
    rates: DataFrame,
    *,
    at: str,
    currency: str = "currency",
    rate_col: str = "fx_rate",
) -> DataFrame:
    """Add ``rate_col``: USD per unit of the row's currency at time ``at``.

    USD is 1 always.  No quote at or before the time, a NULL time, or an
    unknown currency gives NULL.  Rows are never dropped or repeated.
    """
    hours = rate_hours(rates).select(
        F.col("symbol").alias("_sym"), F.col("hour").alias("_hour"), F.col("price").alias("_price"),
        F.col("fetched_at").alias("_from"), F.col("valid_to").alias("_to"))
    last = F.broadcast(last_rates(rates).withColumnRenamed("symbol", "_lsym"))  # one row per symbol

    t = F.col(at)
    keyed = df.withColumn("_sym", symbol_for(F.col(currency))).withColumn("_hour", hour_of(t))
    cond = [
        keyed["_sym"] == hours["_sym"],
        keyed["_hour"] == hours["_hour"],
        hours["_from"] <= t,
        hours["_to"].isNull() | (t < hours["_to"]),
    ]
    joined = keyed.join(hours, cond, "left").drop(hours["_sym"], hours["_hour"])
    joined = joined.join(last, joined["_sym"] == last["_lsym"], "left")
    rate = (F.when(F.col(currency) == "USD", F.lit(1).cast(RATE_TYPE))
            .when(t.isNull(), F.lit(None).cast(RATE_TYPE))
            .otherwise(F.coalesce(F.col("_price"), F.when(t >= F.col("last_at"), F.col("last_price")))))
    return joined.withColumn(rate_col, rate.cast(RATE_TYPE)).drop(
        "_sym", "_hour", "_price", "_from", "_to", "_lsym", "last_at", "last_price")


def to_usd(amount, rate, scale_type: str = "decimal(14,2)") -> Column:
    """``amount × rate`` rounded half up to cents; NULL if either is NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.round(amount * rate, 2).cast(scale_type)


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    amounts,
    *,
    at: str,
    currency: str = "currency",
    rate_col: str = "fx_rate",
) -> DataFrame:
    """Add ``<amount>_usd`` for each amount column at the row's as-of rate."""
    amounts = [amounts] if isinstance(amounts, str) else list(amounts)
    out = with_fx_rate(df, rates, at=at, currency=currency, rate_col=rate_col)
    return out.withColumns({f"{a}_usd": to_usd(a, rate_col) for a in amounts})
