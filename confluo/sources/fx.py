"""FX quotes: parsing landed payloads into a USD rate history.

A quote is a landed JSON payload for a symbol such as ``EURUSD`` or
``JPYUSD``; its ``price`` is USD per one unit of the first currency.  Parsing
is a projection with ``from_json``; the history is deduplicated on
``(symbol, fetched_at)`` with an aggregation that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,8)"
_PAYLOAD_SCHEMA = "price string, _corrupt_record string"
# A price written as a JSON string must be a plain decimal number.
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A price written as a JSON string (quoted) rather than a number.
_QUOTED_PRICE = r'"price"\s*:\s*"'

# Symbol of the USD rate for each local currency; USD itself converts at 1.
CURRENCY_SYMBOLS = {"JPY": "JPYUSD", "EUR": "EURUSD"}


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Every quote with ``symbol`` cleaned, ``price`` parsed and a ``reason`` when rejected.

    ``price`` is NULL and ``reason`` set for payloads that are not JSON
    objects, lack a price, hold a null, non-numeric or non-positive price.
    """
    parsed = F.from_json(F.col("payload"), _PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    raw_price = parsed.getField("price")
    quoted = F.col("payload").rlike(_QUOTED_PRICE)
    number = raw_price.try_cast("decimal(38,18)")
    number = F.when(quoted & ~F.coalesce(raw_price.rlike(_PLAIN_DECIMAL), F.lit(False)), F.lit(None)).otherwise(number)
    price = F.round(number, 8).try_cast(RATE_TYPE)
    malformed = F.col("payload").isNull() | parsed.isNull() | parsed.getField("_corrupt_record").isNotNull()
    reason = (F.when(malformed, F.lit("malformed payload"))
              .when(raw_price.isNull(), F.lit("no price"))
              .when(price.isNull(), F.lit("price not a number"))
              .when(price <= 0, F.lit("price not positive")))
    return quotes.select(
        F.upper(F.trim(F.col("symbol"))).alias("symbol"),
        F.when(reason.isNull(), price).alias("price"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        reason.alias("reason"),
    )


def valid_quotes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("symbol", "price", "fetched_at")


def rejected_quotes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("symbol", "fetched_at", "reason")


def rate_history(quotes: DataFrame) -> DataFrame:
    """Deduplicated USD rate history: one row per ``(symbol, fetched_at)``.

    Repeated landings count once; when repeats disagree the greatest price wins.
    """
    return (valid_quotes(parse_quotes(quotes))
            .groupBy("symbol", "fetched_at").agg(F.max("price").alias("price"))
            .select("symbol", "price", "fetched_at"))


def unseen_rates(new_rates: DataFrame, history: DataFrame) -> DataFrame:
    """Rates whose ``(symbol, fetched_at)`` is not yet in ``history``."""
    return new_rates.join(history.select("symbol", "fetched_at"), ["symbol", "fetched_at"], "left_anti")
