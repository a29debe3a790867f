"""Pointwise learning to rank: fit per-field weights from relevance judgments.

Each query-document pair has two *signals* per field: coverage (the fraction of query terms found in
the field) and the BM25 score. The URL's words are treated as an extra field. The model is a linear
regression of the relevance grade on these signals, stored as a table with one row of weights per
field.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from pitchdex.functions.analysis import group_positions_by_term, terms
from pitchdex.functions.urls import url_slug
from pitchdex.index.documents import CONTENT, URL, document_fields
from pitchdex.index.postings import TERM_KEY, Index, build_postings
from pitchdex.learning.models import report_metrics
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import number_rows, with_preceding_aggregates
from pitchdex.parallel import run_concurrently
from pitchdex.search.evaluation import compute_ideal_dcg, compute_ranking_metrics
from pitchdex.search.hits import top_hits
from pitchdex.search.scoring import tf_saturation, with_idf
from pitchdex.sources.scratch import materialize, measure
from pitchdex.sources.store import Store
from pitchdex.sources.tables import create_dataframe

PAIR_KEY = ["query_text", "doc_id"]
URL_WORDS_FIELD = "url words"
SIGNALS = ("coverage", "bm25")

# The normal equation solver supports up to 4,096 features. Fields beyond this limit share weights.
N_FIELD_SLOTS = 4096 // len(SIGNALS)


def build_ranking_index(docs: DataFrame) -> Index:
    """Build an index that uses the words of each URL's slug instead of the full URL."""
    is_url = col("field") == URL
    slug_words = translate(url_slug(col("value")), "_", " ")
    fields = document_fields(docs).withColumns(
        {
            "value": when(is_url, slug_words).otherwise(col("value")),
            "field": when(is_url, URL_WORDS_FIELD).otherwise(col("field")),
        }
    )
    return Index.over(docs, materialize(build_postings(fields).drop("positions")))


def compute_pair_signals(index: Index, pairs: DataFrame) -> DataFrame:
    """Return (query_text, doc_id, field, coverage, bm25) for each field matching a query term."""
    query_terms = (
        pairs.select(*PAIR_KEY, terms(col("query_text")).alias("terms"))
        .select(
            *PAIR_KEY,
            size("terms").alias("n_terms"),
            inline(group_positions_by_term(col("terms"))),
        )
        .select(*PAIR_KEY, "n_terms", "term", size("positions").alias("weight"))
    )
    matches = skew_aware_join(index.postings, query_terms, ["doc_id", "term"])
    matches_with_idf = with_idf(
        index, skew_aware_join(index.term_stats, matches, TERM_KEY)
    )
    return matches_with_idf.groupBy(*PAIR_KEY, "field").agg(
        F.sum(col("weight") / col("n_terms")).alias("coverage"),
        F.sum(col("weight") * col("idf") * tf_saturation()).alias("bm25"),
    )


def _build_training_examples(
    signals: DataFrame, judgments: DataFrame, n_slots: int
) -> DataFrame:
    """Return (grade, features) per judgment, with features ordered by signal and then by `slot`."""
    slot_sums = signals.groupBy(*PAIR_KEY, "slot").agg(
        array(*map(F.sum, SIGNALS)).alias("values")
    )
    sparse_features = slot_sums.groupBy(*PAIR_KEY).agg(
        map_from_entries(collect_list(struct("slot", "values"))).alias("held")
    )
    dense_features = transform(
        sequence(lit(0), lit(len(SIGNALS) * n_slots - 1)),
        lambda i: zeroifnull(col("held")[i % n_slots][(i / n_slots).cast("int")]),
    )
    examples = judgments.join(sparse_features, PAIR_KEY, "left").select(
        "grade", array_to_vector(dense_features).alias("dense")
    )
    return (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(examples)
        .drop("dense")
    )


def train(signals: DataFrame, judgments: DataFrame, store: Store) -> None:
    """Fit weights for every field with a match in a judged pair, and commit the `weights` table."""
    signals = signals.join(judgments, PAIR_KEY, "left_semi")
    fields = number_rows(signals.select("field").distinct(), ["field"], "slot", start=0)
    fields = measure(
        fields.withColumn("slot", (col("slot") % N_FIELD_SLOTS).cast("int"))
    )
    n_slots = min(fields.n_rows, N_FIELD_SLOTS)
    coefficients = []
    if n_slots:
        examples = materialize(
            _build_training_examples(
                skew_aware_join(signals, fields, "field"), judgments, n_slots
            )
        )
        estimator = LinearRegression(labelCol="grade", regParam=0.05, solver="normal")
        coefficients = estimator.fit(examples).coefficients.toArray().tolist()
    rows = zip(range(n_slots), coefficients[:n_slots], coefficients[n_slots:])
    schema = "slot int, coverage_weight double, bm25_weight double"
    weights = broadcast(create_dataframe(store.spark, rows, schema))
    store.publish(weights=fields.df.join(weights, "slot").drop("slot"))


def score_pairs(signals: DataFrame, pairs: DataFrame, store: Store) -> DataFrame:
    """Add the stored model's `score` and the content BM25 baseline `plain_score` to each pair."""
    field_score = sum(col(signal) * col(f"{signal}_weight") for signal in SIGNALS)
    weighted = skew_aware_join(signals, store.latest().read("weights"), "field", "left")
    scores = weighted.groupBy(*PAIR_KEY).agg(
        F.round(F.sum(field_score), 6).alias("score"),
        F.sum(when(col("field") == CONTENT, col("bm25"))).alias("plain_score"),
    )
    return pairs.join(scores, PAIR_KEY, "left").fillna(0.0, ["score", "plain_score"])


def _compute_mean_ndcg(scored: DataFrame) -> DataFrame:
    score_cols = ["score", "plain_score"]
    hits = top_hits(
        scored.unpivot(PAIR_KEY, score_cols, "by", "score"), ["query_text", "by"]
    )
    queries = compute_ideal_dcg(scored).withColumn("by", explode(lit(score_cols)))
    model_ndcg, baseline_ndcg = (
        avg(when(col("by") == name, col("ndcg"))) for name in score_cols
    )
    query_metrics = compute_ranking_metrics(
        hits, scored.select(*PAIR_KEY, "grade"), queries
    )
    return query_metrics.agg(
        model_ndcg.alias("model_ndcg"), baseline_ndcg.alias("plain_ndcg")
    )


def _rank_pairs(scored: DataFrame) -> DataFrame:
    ranked = with_preceding_aggregates(
        scored.withColumn("cost", -col("score")),
        ["query_text"],
        ["cost", "doc_id"],
        sums={"n_better": lit(1)},
    )
    return ranked.select(
        *PAIR_KEY, "score", (col("n_better") + 1).cast("int").alias("rank"), "grade"
    )


def train_ranking_model(index: Index, judgments: DataFrame, store: Store) -> DataFrame:
    """Fit on the `build_relevance_judgments` training split; rank and evaluate the test split."""
    signals = materialize(compute_pair_signals(index, judgments))
    train(signals, judgments.where(~col("is_test")), store)
    scored = materialize(score_pairs(signals, judgments.where("is_test"), store))
    ranked, _ = run_concurrently(
        store.spark,
        lambda: _rank_pairs(scored),
        lambda: report_metrics(store, _compute_mean_ndcg(scored)),
    )
    return ranked
