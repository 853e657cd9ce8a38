"""Predicting unpaid orders: which order events will time out without a payment.

Labels come from the timeout rule (``keyline.plans.orders.unpaid_alerts``): an order event is
positive when it waits a full timeout unpaid.  Features are the event's own fields only
(channel, status, currency, amount, guest checkout, hour and weekday of the event, arrival
delay, note length), so the model can score an order as it arrives.  Training and scoring are
Spark ML (distributed logistic regression); the train/test assignment is a hash of the event
id, so it is repeatable and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.plans.orders import PAYMENT_TIMEOUT_S, clean_orders, unpaid_alerts
from keyline.session import checkpoint_root

CATEGORICAL = ["channel_c", "status_c", "currency_c"]
NUMERIC = ["log_amount", "amount_missing", "amount_negative", "guest", "hour", "weekday",
           "log_delay", "log_note"]
TEST_SHARE = 0.2


def labelled_orders(spark: SparkSession, base_dir: str, timeout_s: float = PAYMENT_TIMEOUT_S) -> DataFrame:
    """Cleaned order events with ``label`` 1.0 when the event times out unpaid."""
    orders = clean_orders(spark, base_dir)
    alerts = unpaid_alerts(clean_orders(spark, base_dir, once=False),
                           clean_orders(spark, base_dir, "payment_feed", once=False), timeout_s)
    positives = alerts.select(F.col("order_event_id").alias("event_id"), F.lit(1.0).alias("label"))
    return orders.join(positives, "event_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0.0)))


def features(df: DataFrame) -> DataFrame:
    """Model inputs derived from the event's own fields."""
    secs = F.unix_seconds("event_ts")
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    return df.select(
        "*",
        F.coalesce(F.lower("channel"), F.lit("none")).alias("channel_c"),
        F.coalesce(F.lower("status"), F.lit("none")).alias("status_c"),
        F.coalesce(F.upper("currency"), F.lit("none")).alias("currency_c"),
        F.log1p(F.least(F.abs(F.coalesce("amount", F.lit(0.0))), F.lit(1e9))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        (F.coalesce("amount", F.lit(0.0)) < 0).cast("double").alias("amount_negative"),
        F.col("customer_id").isNull().cast("double").alias("guest"),
        F.pmod(F.floor(secs / 3600), F.lit(24)).cast("double").alias("hour"),
        F.pmod(F.floor(secs / 86400) + F.lit(3), F.lit(7)).cast("double").alias("weekday"),
        (F.signum(delay) * F.log1p(F.abs(delay))).alias("log_delay"),
        F.log1p(F.coalesce(F.length("note"), F.lit(0))).cast("double").alias("log_note"),
        (F.abs(F.xxhash64("event_id")) % F.lit(1_000_000) < F.lit(int(TEST_SHARE * 1_000_000))
         ).alias("is_test"),
    )


def pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def train(data: DataFrame) -> PipelineModel:
    return pipeline().fit(data.where(~F.col("is_test")))


def score(model: PipelineModel, data: DataFrame) -> DataFrame:
    out = model.transform(data)
    return out.select(
        "event_id", "order_id", "label",
        vector_to_array("probability")[1].alias("p_timeout"),
        F.col("prediction"),
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def unpaid_order_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned order event scored with its probability of timing out unpaid."""
    checkpoint_root(spark)
    # Written once: fitting reads the labels many times, and each read would match all payments anew.
    data = features(labelled_orders(spark, base_dir)).checkpoint()
    return score(train(data), data)


def held_out_metrics(scored: DataFrame) -> dict:
    """Accuracy, area under ROC and base rate on the test split."""
    test = scored.where(F.col("split") == "test")
    row = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                   F.avg("label").alias("base")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_timeout", labelCol="label").evaluate(test)
    return {"accuracy": row["acc"], "auc": auc, "positive_rate": row["base"]}
