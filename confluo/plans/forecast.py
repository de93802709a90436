"""Which customers will order again soon, learned from how earlier customers went on."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.plans.inputs import ORDER_REGIONS, current_orders
from confluo.session import run_folder

HORIZON = 90  # days
CUSTOMER = ["_region", "customer_id"]
FEATURES = ["many", "lately", "silent", "since", *(f"in_{r}" for r in ORDER_REGIONS[1:])]


def _steps(n: Column) -> Column:
    """A count on a logarithmic scale, in eighths: few different values, however large counts grow."""
    return F.round(8 * F.log2(1 + F.greatest(n, F.lit(0)))) / 8


def customer_features(orders: DataFrame, day: Column) -> DataFrame:
    """Per customer with an order before ``day``: ``known_orders`` and ``FEATURES``."""
    at = F.col("order_timestamp")
    past = orders.where(F.col("customer_id").isNotNull() & (at < day)).groupBy(*CUSTOMER).agg(
        F.count("*").alias("known_orders"), F.count_if(at >= day - F.expr(f"INTERVAL {HORIZON} DAYS")).alias("recent"),
        F.datediff(day, F.max(at)).alias("silent"), F.datediff(day, F.min(at)).alias("since"))
    return past.select(*CUSTOMER, "known_orders", _steps(F.col("known_orders")).alias("many"), _steps(F.col("recent")).alias("lately"),
                       _steps(F.col("silent")).alias("silent"), _steps(F.col("since")).alias("since"),
                       *((F.col("_region") == r).cast("double").alias(f"in_{r}") for r in ORDER_REGIONS[1:]))


def with_outcome(customers: DataFrame, orders: DataFrame, day: Column) -> DataFrame:
    """``customers`` with ``ordered``: whether they have an order in the ``HORIZON`` days from ``day`` on."""
    at = F.col("order_timestamp")
    buyers = orders.where((at >= day) & (at < day + F.expr(f"INTERVAL {HORIZON} DAYS"))).select(*CUSTOMER).distinct()
    return (customers.join(buyers.withColumn("_buys", F.lit(True)), CUSTOMER, "left")
            .withColumn("ordered", F.col("_buys").isNotNull()).drop("_buys"))


def fit_repeat_model(orders: DataFrame, day: str, path: str) -> None:
    """Learn from ``orders``, as known on ``day``, who orders again, and store the model under ``path``.

    Customers are looked at as they were ``HORIZON`` days earlier, so that all outcomes are known by ``day``.
    Equal customers are counted together and handed over in order: the table stays small at any number
    of customers, and the model is the same however Spark splits the rows.
    """
    cut = F.lit(day).cast("timestamp") - F.expr(f"INTERVAL {HORIZON} DAYS")
    seen = (with_outcome(customer_features(orders, cut), orders, cut)
            .groupBy(*FEATURES, F.col("ordered").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight")))
    # one customer of each outcome without any history: both outcomes exist, even before the first order
    unknown = orders.sparkSession.createDataFrame([(*[0.0] * len(FEATURES), y, 1.0) for y in (0.0, 1.0)], seen.schema)
    rows = seen.unionByName(unknown).coalesce(1).sortWithinPartitions(*FEATURES, "label")
    learner = LogisticRegression(featuresCol="features", weightCol="weight", regParam=1e-4)
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(rows).write().save(path)


def score_customers(orders: DataFrame, day: str, path: str) -> DataFrame:
    """``_region, customer_id, known_orders, score`` on ``day``, by the model stored under ``path``."""
    customers = customer_features(orders, F.lit(day).cast("timestamp"))
    return PipelineModel.load(path).transform(customers).select(
        *CUSTOMER, "known_orders", vector_to_array("probability")[1].alias("score"))


def predict_repeat_orders(spark: SparkSession, root: str, day: str = "2024-10-01") -> DataFrame:
    """Customers known on ``day``, how likely each was to order again within 90 days, and whether they did."""
    path = run_folder(spark, "repeat-orders-model")
    known = current_orders(spark, root, columns=["customer_id", "order_timestamp"], landed_before=day).checkpoint()
    fit_repeat_model(known, day, path)
    orders = current_orders(spark, root, columns=["customer_id", "order_timestamp"])
    return with_outcome(score_customers(known, day, path), orders, F.lit(day).cast("timestamp"))
