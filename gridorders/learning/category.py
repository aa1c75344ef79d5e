"""Predict an order's category from its description, for orders missing a programme hashtag."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, coalesce, col, concat, lit

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.text import plain_words, remove_hashtags, distinct_bigrams
from gridorders.functions.times import timestamp_literal
from gridorders.operators.joins import lookup
from gridorders.operators.rows import with_placeholders
from gridorders.plans.notes import with_category
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import checkpoint_to_storage, work_folder


def _with_terms(notes_df: DataFrame) -> DataFrame:
    """Add `terms`: the unigrams and bigrams of the description after removing hashtags."""
    terms = col("terms")
    text = remove_hashtags(coalesce("description", lit("")))
    tokenized_df = notes_df.withColumn("terms", plain_words(text))
    return tokenized_df.withColumn("terms", concat(terms, distinct_bigrams(terms)))


def train_category_model(labeled_df: DataFrame, config: ReportConfig) -> PipelineModel:
    """Fit naive Bayes to predict `category` from `description`, using balanced class weights.

    Feature vectors are L2-normalized to avoid overconfident predictions on long texts.
    One empty placeholder row per category ensures that every class exists in the training data.
    """
    labels = list(
        dict.fromkeys([config.default_category, *dict(config.category_rules).values()])
    )
    padded_df = with_placeholders(
        labeled_df.select("description", "category"), "category", labels
    )
    class_counts = dict(padded_df.groupBy("category").count().collect())
    weights = [
        sum(class_counts.values()) / len(labels) / class_counts[label]
        for label in labels
    ]
    label_idx = (array_position(lit(labels), col("category")) - 1).cast("int")
    train_df = padded_df.withColumns(
        {"label": label_idx, "weight": lit(weights)[label_idx]}
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="presence", numFeatures=1 << 15, binary=True
        ),
        Normalizer(inputCol="presence", outputCol="features"),
        NaiveBayes(weightCol="weight"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(_with_terms(train_df))


def suggest_categories(model: PipelineModel, notes_df: DataFrame) -> DataFrame:
    """Add `predicted_category` and its probability, `confidence`, to rows with a `description`."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    scored_df = model.transform(_with_terms(notes_df))
    return scored_df.select(*notes_df.columns, "predicted_category", confidence)


def learn_order_category(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    cutoff: date = date(2025, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Train a category model on orders created before `cutoff`, save it, and score later orders."""
    tables = Tables(spark, sources)
    split_df = (
        tables["service_orders"]
        .groupBy("order_no")
        .agg((F.min("created_at") < timestamp_literal(cutoff)).alias("is_past"))
    )
    descriptions_df = (
        tables["order_notes"].select("order_no", "description").dropna().distinct()
    )
    joined_df = lookup(descriptions_df, split_df, ["order_no"], "inner")
    labeled_df = checkpoint_to_storage(with_category(joined_df, config))
    model = train_category_model(labeled_df.filter("is_past"), config)
    model.save(output or work_folder(spark, "category-model"))
    return suggest_categories(model, labeled_df.filter("NOT is_past").drop("is_past"))
