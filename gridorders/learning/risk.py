"""Predict next month's equipment failure risk to prioritize inspections."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    to_date,
    when,
)

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.times import calendar_day
from gridorders.operators.rows import with_placeholders
from gridorders.plans.impact import qualifying_interruptions
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage, work_folder

# Lookback window in days for each interruption count feature.
LOOKBACKS = {"month_count": 30, "recent_count": 90, "year_count": 365}
_FEATURES = (*LOOKBACKS, "total_count", "quiet_days")


def build_equipment_features(events_df: DataFrame, *month_starts: date) -> DataFrame:
    """Build per-equipment features as of each month start, with that month's `failed` label."""
    age_days = datediff("month", to_date("reference_at"))
    in_month = (age_days <= 0) & (to_date("reference_at") < add_months("month", 1))
    exploded_df = events_df.withColumn(
        "month", explode(array(*map(calendar_day, month_starts)))
    )
    features_df = exploded_df.groupBy("equipment_code", "month").agg(
        *(
            count_if(age_days.between(1, days)).alias(name)
            for name, days in LOOKBACKS.items()
        ),
        count_if(age_days > 0).alias("total_count"),
        F.min(when(age_days > 0, age_days)).alias("quiet_days"),
        bool_or(in_month).alias("failed"),
    )
    return features_df.filter("total_count > 0")


def _feature_vector() -> Column:
    log_features = (log1p(coalesce(name, lit(0))) for name in _FEATURES)
    return array_to_vector(array(*log_features)).alias("features")


def train_risk_model(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Placeholder rows ensure both classes exist in small datasets."""
    padded_df = with_placeholders(features_df, "failed", [False, True])
    train_df = padded_df.select(
        _feature_vector(), col("failed").cast("double").alias("label")
    )
    return Pipeline(stages=[LogisticRegression(regParam=0.01, tol=1e-4)]).fit(train_df)


def score_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add `risk`: the predicted probability of an interruption in the row's month."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(features_df.select("*", _feature_vector())).select(
        *features_df.columns, risk
    )


def learn_equipment_risk(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Train on the month before the as-of month, save the model, and score the as-of month.

    The returned `failed` column is the outcome observed so far. It is included for evaluation
    only and does not affect the scores.
    """
    scoring_month = config.as_of.date().replace(day=1)
    training_month = (scoring_month - timedelta(days=1)).replace(day=1)
    events_df = qualifying_interruptions(
        Tables(spark, sources)["interruptions"], config
    )
    features_df = checkpoint_to_storage(
        build_equipment_features(events_df, training_month, scoring_month)
    )
    model = train_risk_model(
        features_df.filter(col("month") == calendar_day(training_month))
    )
    model.save(output or work_folder(spark, "risk-model"))
    scored_df = score_risk(
        model, features_df.filter(col("month") == calendar_day(scoring_month))
    )
    return scored_df.select("equipment_code", "recent_count", "failed", "risk")
