"""Topic clustering of pages using spherical k-means over IDF-weighted terms."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    size,
    sort_array,
    struct,
)

from pitchdex.functions.analysis import terms
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.ordering import top_k
from pitchdex.sources.scratch import MaterializedTable, materialize, measure
from pitchdex.sources.store import Store

N_CLUSTERS = 16

# Must be positive: cosine distance is undefined for an all-zero feature vector.
_MIN_WEIGHT = 0.01


def _fit_vectorizer(
    texts: MaterializedTable, n_features: int, min_doc_fraction: float
) -> PipelineModel:
    """Fit a pipeline that converts `terms` to hashed, IDF-weighted `features`."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="held", numFeatures=n_features, binary=True
    )
    idf = IDF(inputCol="held", minDocFreq=int(min_doc_fraction * texts.n_rows))
    weights = np.maximum(
        idf.fit(hashing_tf.transform(texts.df)).idf.toArray(), _MIN_WEIGHT
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="held", outputCol="features"
    )
    return PipelineModel([hashing_tf, idf_scaler])


def _choose_num_partitions(texts: MaterializedTable) -> int:
    """Choose a low partition count, since each task sends full centroids on every iteration."""
    size_mb = texts.n_bytes >> 20
    n_cores = texts.df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_cores, size_mb), size_mb // 256)


def assign_clusters(
    pages: DataFrame,
    n_clusters: int = N_CLUSTERS,
    seed: int = 1,
    n_features: int = 1 << 14,
    min_doc_fraction: float = 0.005,
) -> DataFrame:
    """Add `cluster_no` to rows with a non-empty array of distinct `terms`.

    Centroids are fitted on deduplicated texts, so duplicates can't bias them. Terms are hashed into
    `n_features` buckets. Terms that occur in less than `min_doc_fraction` of the texts carry little
    topic information and get almost no weight.
    """
    texts = measure(pages.select("terms").distinct())
    if texts.n_rows < 2:
        return pages.withColumn("cluster_no", lit(0))
    vectorizer = _fit_vectorizer(texts, n_features, min_doc_fraction)
    # Initial centroids are sampled by row position, so reproducibility needs fixed partitioning.
    partitioned = texts.df.repartition(_choose_num_partitions(texts), "terms")
    kmeans = KMeans(
        k=n_clusters,
        seed=seed,
        initMode="random",
        distanceMeasure="cosine",
        maxIter=15,
        predictionCol="cluster_no",
    )
    model = kmeans.fit(vectorizer.transform(partitioned.sortWithinPartitions("terms")))
    return model.transform(vectorizer.transform(pages)).select(
        *pages.columns, "cluster_no"
    )


def describe_clusters(clustered: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return (cluster_no, n_pages, terms) with each cluster's most distinctive terms."""
    cluster_sizes = measure(
        clustered.groupBy("cluster_no").agg(count("*").alias("n_pages")),
        total=F.sum("n_pages"),
    )
    cluster_counts = (
        clustered.select("cluster_no", explode("terms").alias("term"))
        .groupBy("cluster_no", "term")
        .agg(count("*").alias("inside"))
    )
    corpus_counts = cluster_counts.groupBy("term").agg(F.sum("inside").alias("overall"))
    doc_fraction = col("inside") / col("n_pages")
    term_score = doc_fraction * log(
        doc_fraction * (cluster_sizes.metrics["total"] or 0) / col("overall")
    )
    term_stats = skew_aware_join(
        cluster_counts.join(corpus_counts, "term"), cluster_sizes, "cluster_no"
    )
    top_terms = top_k(term_stats, ["cluster_no"], [term_score.desc(), "term"], n_terms)
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return top_terms.groupBy("cluster_no", "n_pages").agg(sorted_terms.alias("terms"))


def cluster_pages(
    texts: DataFrame, store: Store, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Commit the `clusters` table and return (url, cluster_no), null for pages without terms."""
    page_terms = sort_array(array_distinct(terms(col("content"))))
    pages = materialize(texts.select("url", page_terms.alias("terms")))
    has_terms = size("terms") > 0
    clustered = materialize(assign_clusters(pages.where(has_terms), n_clusters))
    store.publish(clusters=describe_clusters(clustered))
    return clustered.unionByName(
        pages.where(~has_terms), allowMissingColumns=True
    ).drop("terms")
