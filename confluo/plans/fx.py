"""FX rate history jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from confluo.session import checkpoint_root, run_folder
from confluo.sources.fx import parse_quotes, rate_history, rejected_quotes, unseen_rates
from confluo.plans.inputs import fx_rates, raw


def append_rate_history(spark: SparkSession, quotes: DataFrame, history_path: str, rejects_path: str) -> int:
    """Append the unseen valid quotes to a Parquet rate history; write rejects aside.

    The history is keyed by ``(symbol, fetched_at)``: only pairs it does not
    hold yet are appended, and only rejects not set aside before, so rerunning
    with the same quotes adds nothing.
    Returns the number of rows appended.
    """
    checkpoint_root(spark)
    batch = rate_history(quotes)
    try:
        existing = spark.read.parquet(history_path)
        new = unseen_rates(batch, existing)
    except Exception as exc:  # first run: no history yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        new = batch
    new = new.checkpoint()  # the history is read above; fix the new rows before appending to it
    n = new.count()
    if n:
        new.write.mode("append").parquet(history_path)
    rejects = rejected_quotes(parse_quotes(quotes)).distinct()
    try:
        rejects = rejects.subtract(spark.read.parquet(rejects_path)).checkpoint()
    except AnalysisException as exc:  # first run: no rejects yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    rejects.write.mode("append").parquet(rejects_path)
    return n


def refresh_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Run the history append into a fresh folder and read it back."""
    quotes = raw(spark, root, "fx_quotes")
    folder = run_folder(spark, "fx-history")
    history, rejects = f"{folder}/rates", f"{folder}/rejects"
    append_rate_history(spark, quotes, history, rejects)
    return spark.read.parquet(history)


def fx_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day from its first to its last quote: closing price, quote count, carried flag.

    Days come from ``sequence`` over each symbol's span; the close of a day
    without quotes is carried from the last earlier quote.  Windows are per
    symbol over the daily table, whose size is days × symbols.
    """
    rates = fx_rates(spark, root)
    daily = (rates.groupBy("symbol", F.to_date("fetched_at").alias("day"))
             .agg(F.max(F.struct("fetched_at", "price")).alias("_last"), F.count(F.lit(1)).alias("quotes")))
    spans = (daily.groupBy("symbol").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
             .select("symbol", F.explode(F.sequence("_a", "_b")).alias("day")))
    w = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.join(daily, ["symbol", "day"], "left")
            .select("symbol", "day",
                    F.last(F.col("_last.price"), ignorenulls=True).over(w).alias("close"),
                    F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
                    F.col("quotes").isNull().alias("carried")))
