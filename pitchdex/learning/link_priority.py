"""Crawl prioritization: predict whether a URL points to a football page before fetching it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    translate,
    try_divide,
    try_url_decode,
    when,
)

from pitchdex.learning.models import (
    predict_probabilities,
    report_metrics,
    train_classifier,
)
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import with_preceding_aggregates
from pitchdex.sources.scratch import materialize, measure
from pitchdex.sources.store import Store

# An anchor or source word becomes a feature if it occurs in this fraction of a URL's inbound links.
_LOW_LINK_FRACTION = 0.25
_HIGH_LINK_FRACTION = 0.75


def _extract_tagged_words(text: Column, prefix: str) -> Column:
    """Return the text's distinct words tagged with `prefix`, with all digits normalized to 0."""
    normalized = translate(
        lower(coalesce(try_url_decode(text), text)), "123456789", "0" * 9
    )
    words = array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0))
    return transform(words, lambda word: concat(lit(f"{prefix}:"), word))


def extract_url_features(links: DataFrame) -> DataFrame:
    """Return (url, n_sources, clues) for each target of the (src, dst, anchor) links.

    Anchor and source words become features (`clues`) only if they occur in a minimum fraction of a
    URL's inbound links. The feature count is therefore bounded by link length, not by in-degree.
    """
    links = materialize(
        links.where("src != dst").select("src", col("dst").alias("url"), "anchor")
    )
    targets = measure(
        links.groupBy("url").agg(
            count("*").alias("n_links"), count_distinct("src").alias("n_sources")
        )
    )
    words = concat(
        _extract_tagged_words(col("anchor"), "anchor"),
        _extract_tagged_words(col("src"), "source"),
    )
    word_counts = (
        links.select("url", explode(words).alias("word")).groupBy("url", "word").count()
    )
    link_fraction = col("count") / col("n_links")
    dominant_word = when(
        link_fraction >= _HIGH_LINK_FRACTION, concat(lit("most "), "word")
    )
    link_features = (
        skew_aware_join(word_counts, targets, "url")
        .where(link_fraction >= _LOW_LINK_FRACTION)
        .groupBy("url")
        .agg(concat(collect_list("word"), collect_list(dominant_word)).alias("agreed"))
    )
    features = concat(
        _extract_tagged_words(col("url"), "url"), coalesce("agreed", array())
    )
    return targets.df.join(link_features, "url", "left").select(
        "url", "n_sources", features.alias("clues")
    )


def predict_priority(urls: DataFrame, store: Store) -> DataFrame:
    """Add `priority`, predicted from `clues` by the stored model, or 0.5 if there is no model."""
    predictions = predict_probabilities(urls, store)
    if predictions is None:
        return urls.withColumn("priority", lit(0.5))
    return predictions.withColumn("priority", col("probabilities")[1]).drop(
        "probabilities"
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the fraction of (football, other) pairs where the football URL ranks higher.

    Ties count as 0.5. Pairs are counted with cumulative sums to avoid a cross join.
    """
    label_counts = predictions.groupBy("priority").agg(
        count_if("is_football").alias("yes"), count_if(~col("is_football")).alias("no")
    )
    label_counts = with_preceding_aggregates(
        label_counts, [], ["priority"], sums={"no_below": col("no")}
    )
    n_concordant = F.sum(col("yes") * (col("no_below") + col("no") / 2))
    n_pairs = F.sum("yes").cast("double") * F.sum("no")
    return label_counts.agg(
        try_divide(n_concordant, n_pairs).alias("ordered_pair_share")
    )


def train_link_priority(links: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """Fit on the labeled training URLs, report metrics on the holdout set, and score all URLs."""
    valid_labels = labels.select("url", "is_football", "held_out").dropna()
    is_training = ~col("held_out")
    urls = measure(
        extract_url_features(links).join(valid_labels, "url", "left"),
        n_yes=count_if(is_training & col("is_football")),
        n_no=count_if(is_training & ~col("is_football")),
    )
    examples = urls.df.where(is_training).select(
        "clues", col("is_football").cast("int").alias("label")
    )
    train_classifier(examples, [urls.metrics["n_no"], urls.metrics["n_yes"]], store)
    predictions = predict_priority(urls.df, store)
    report_metrics(store, compute_roc_auc(predictions.where("held_out")))
    return predictions.select("url", "n_sources", "priority")
