"""Predicting an order's review score from delivery, price, freight and payments.

Features are built per order with Spark aggregations (lines and payments are
summed per order before they meet the orders, so no order gathers more than
its own rows).  Orders are only scrubbed and parsed, not cleaned, so late
deliveries, which cleaning removes, still inform the model.  Training runs
on Spark ML's distributed linear regression; orders are split 80/20 by a
hash of the order id, so the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import delivery_delay, day_diff

FEATURES = (
    "delivered",
    "delay_days",
    "late",
    "days_to_deliver",
    "line_count",
    "total_price",
    "total_freight",
    "freight_share",
    "payment_count",
    "total_payment",
    "max_installments",
    "paid_by_voucher",
    "paid_by_boleto",
)
TEST_PERCENT = 20


def order_features(
    parsed_orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per reviewed order: the label ``review_score`` and the feature columns."""
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
    )
    pays = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_value").cast("double").alias("total_payment"),
        F.max("payment_installments").alias("max_installments"),
        F.max((F.col("payment_type") == "voucher").cast("int")).alias("paid_by_voucher"),
        F.max((F.col("payment_type") == "boleto").cast("int")).alias("paid_by_boleto"),
    )
    delivered = F.col("order_delivered_customer_date").isNotNull()
    orders = parsed_orders.select(
        "order_id",
        delivered.cast("int").alias("delivered"),
        F.coalesce(delivery_delay(), F.lit(0)).alias("delay_days"),
        F.coalesce((delivery_delay() > 0).cast("int"), F.lit(0)).alias("late"),
        F.coalesce(day_diff("order_delivered_customer_date", "order_purchase_timestamp"), F.lit(0)).alias(
            "days_to_deliver"
        ),
    )
    labels = reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    joined = (
        labels.join(orders, "order_id")
        .join(lines, "order_id", "left")
        .join(pays, "order_id", "left")
        .withColumn(
            "freight_share",
            F.when(F.col("total_price") > 0, F.col("total_freight") / F.col("total_price")).otherwise(0.0),
        )
    )
    filled = joined.na.fill(0, subset=[c for c in FEATURES])
    return filled.select(
        "order_id",
        F.col("review_score").cast("double").alias("review_score"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        ((F.abs(F.xxhash64("order_id")) % 100) < TEST_PERCENT).alias("is_test"),
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the scaler and linear regression on the training orders."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LinearRegression(featuresCol="features", labelCol="review_score", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(features.where(~F.col("is_test")))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Per order: true score, predicted score clipped to 1..5, and whether it was held out."""
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "review_score",
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_score"),
        "is_test",
    )


def review_score_model(
    parsed_orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Train on 80% of reviewed orders and return predictions for all of them."""
    features = order_features(parsed_orders, items, payments, reviews).cache()
    model = train(features)
    return predict(model, features)


def held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of the training mean on the held-out orders."""
    train_mean = predictions.where(~F.col("is_test")).agg(F.avg("review_score")).first()[0]
    baseline = F.lit(train_mean if train_mean is not None else 0.0)
    return predictions.where(F.col("is_test")).agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_score") - F.col("review_score"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(baseline - F.col("review_score"), 2))).alias("mean_rmse"),
        F.count(F.lit(1)).alias("test_orders"),
    )
