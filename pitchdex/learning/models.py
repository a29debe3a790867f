"""Train MLlib models and persist them in a store with their metadata and metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from pitchdex.sources.store import Store

log = logging.getLogger(__name__)

# Number of feature hashing buckets. Keeps the model small regardless of vocabulary size.
N_FEATURES = 1 << 14
# Target partition size. Amortizes the full gradient that each task sends on every iteration.
_EXAMPLES_PER_TASK = 10_000


def _hash_features(df: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(df)


def train_classifier(
    examples: DataFrame,
    class_counts: Sequence[int],
    store: Store,
    n_features: int = N_FEATURES,
    **metadata: Any,
) -> None:
    """Fit a logistic regression to (clues, label) rows and commit it.

    `clues` is an array of string features, and labels are zero-based. If fewer than two classes
    have examples, training is skipped and the commit records `model=None`.
    """
    model_dir, n_examples = None, sum(class_counts)
    if sum(count > 0 for count in class_counts) > 1:
        model_dir = f"model/{uuid4().hex}"
        coalesced = examples.coalesce(n_examples // _EXAMPLES_PER_TASK + 1)
        estimator = LogisticRegression(
            regParam=0.003, standardization=False, maxIter=25, tol=1e-3
        )
        estimator.fit(_hash_features(coalesced, n_features)).save(
            f"{store.path}/{model_dir}"
        )
    store.draft().commit(model=model_dir, **metadata)


def predict_probabilities(df: DataFrame, store: Store) -> DataFrame | None:
    """Add a `probabilities` array predicted from `clues`. Return None if no model is stored."""
    model_dir = store.latest().marks.get("model")
    if model_dir is None:
        return None
    model = LogisticRegressionModel.load(f"{store.path}/{model_dir}")
    predictions = model.transform(_hash_features(df, model.numFeatures))
    return predictions.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )


def report_metrics(store: Store, metrics_df: DataFrame) -> dict[str, Any]:
    """Log one row of evaluation metrics and commit it as `report` metadata alongside the model."""
    metrics = metrics_df.first().asDict()
    log.info("%s: %s", store.path, metrics)
    store.draft().commit(report=metrics)
    return metrics
