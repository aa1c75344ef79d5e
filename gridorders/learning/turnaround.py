"""Predict an order's turnaround time from features known at creation."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
)

from gridorders.functions.times import timestamp_literal
from gridorders.operators.rows import with_placeholders
from gridorders.plans.orders import current_orders_with_locality, turnaround_hours
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage, work_folder

# Features that are available at order creation and affect turnaround time.
FEATURES = (
    "order_type",
    "subtype",
    "region_code",
    "district_code",
    "weekday(created_at)",
)

_MAX_VOCAB_SIZE = 2**31 - 1


def _with_features(orders: DataFrame) -> DataFrame:
    """Add `traits`, an array of feature tokens like 'subtype=722'. Null is its own category."""
    tokens = (
        concat_ws("=", lit(feature), expr(feature).cast("string"))
        for feature in FEATURES
    )
    return orders.withColumn("traits", array(*tokens))


def train_turnaround_model(orders: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log-transformed `actual_hours`, so effects are multiplicative.

    The vocabulary includes every observed feature value, regardless of cardinality.
    Orders with identical features are aggregated into one weighted mean, which gives the same
    least-squares fit. A 24-hour placeholder row keeps the model defined when no orders have
    concluded yet.
    """
    examples = _with_features(with_placeholders(orders, "actual_hours", [24.0]))
    training_data = examples.groupBy("traits").agg(
        avg(log1p("actual_hours")).alias("label"), count("*").alias("weight")
    )
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
        ),
        LinearRegression(
            solver="l-bfgs", weightCol="weight", regParam=0.01, maxIter=1000
        ),
    ]
    return Pipeline(stages=stages).fit(checkpoint_to_storage(training_data))


def predict_turnaround(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `predicted_hours` to orders with locality columns. Unseen feature values are ignored."""
    predicted_hours = expm1(greatest("prediction", lit(0.0))).alias("predicted_hours")
    return model.transform(_with_features(orders)).select(
        *orders.columns, predicted_hours
    )


def learn_order_turnaround(
    spark: SparkSession,
    sources: Sources,
    cutoff: date = date(2025, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Train on orders concluded before `cutoff`, save the model, and score orders created since."""
    with_locality = current_orders_with_locality(Tables(spark, sources))
    input_columns = (
        "order_type",
        "subtype",
        "region_code",
        "district_code",
        "created_at",
        "concluded_at",
    )
    actual_hours = turnaround_hours().alias("actual_hours")
    orders = checkpoint_to_storage(
        with_locality.select("order_no", *input_columns, actual_hours)
    )
    is_training_row = col("actual_hours").isNotNull() & (
        col("concluded_at") < timestamp_literal(cutoff)
    )
    model = train_turnaround_model(orders.filter(is_training_row))
    model.save(output or work_folder(spark, "turnaround-model"))
    predictions = predict_turnaround(
        model, orders.filter(col("created_at") >= timestamp_literal(cutoff))
    )
    return predictions.select("order_no", "actual_hours", "predicted_hours")
