"""Text classification of pages into teams, tournaments, players and other kinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    count,
    get,
    lit,
)

from pitchdex.functions.analysis import terms
from pitchdex.learning.models import (
    predict_probabilities,
    report_metrics,
    train_classifier,
)
from pitchdex.sources.scratch import materialize
from pitchdex.sources.store import Store


def page_features() -> Column:
    """Return the distinct terms of a cleaned page as model features."""
    return array_distinct(terms(col("content")))


def train(pages: DataFrame, store: Store) -> None:
    """Train on (clues, page_kind) rows and commit the model with its class names."""
    class_counts = dict(pages.groupBy("page_kind").count().collect())
    classes = sorted(class_counts)
    label = array_position(lit(classes).cast("array<string>"), col("page_kind")) - 1
    examples = pages.select("clues", label.alias("label"))
    train_classifier(examples, list(class_counts.values()), store, kinds=classes)


def predict(pages: DataFrame, store: Store) -> DataFrame:
    """Add `predicted_kind` and `confidence` from `clues`; null if the training set was empty."""
    classes = store.latest().marks["kinds"]
    scored = predict_probabilities(pages, store)
    if scored is None:
        scored = pages.withColumn("probabilities", array_repeat(lit(1.0), len(classes)))
    confidence = array_max("probabilities")
    class_index = array_position("probabilities", confidence).cast("int") - 1
    predicted_class = get(lit(classes).cast("array<string>"), class_index)
    predictions = scored.withColumns(
        {"predicted_kind": predicted_class, "confidence": confidence}
    )
    return predictions.drop("probabilities")


def classify_pages(texts: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """Fit on the labeled training pages, report holdout accuracy, and classify all pages."""
    is_labeled = col("page_kind").isNotNull()
    pages = materialize(
        texts.select("url", page_features().alias("clues"))
        .join(labels.select("url", "page_kind", "held_out"), "url", "left")
        .withColumn("in_training", is_labeled & ~col("held_out"))
    )
    train(pages.where("in_training"), store)
    predictions = predict(pages, store)
    is_correct = (col("predicted_kind") == col("page_kind")).cast("double")
    holdout = predictions.where(is_labeled & col("held_out"))
    report_metrics(
        store,
        holdout.agg(count("*").alias("n_held_out"), avg(is_correct).alias("accuracy")),
    )
    return predictions.select("url", "predicted_kind", "confidence", "in_training")
