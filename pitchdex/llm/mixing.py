"""Mixing sources to target weights by Poisson replication, in built-in expressions alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pitchdex.operators.joins import skew_aware_join, get_shuffle_partitions
from pitchdex.sources.scratch import measure

# A Poisson distribution has less than 2^-53 of its mass beyond this many (deviations + 1).
_TAIL_DEVIATIONS = 12
# Copies that one task makes of a document. More than that are shared out first.
_COPIES_PER_BATCH = 64


def _hash_to_uniform(*values: Column | str) -> Column:
    """A number in [0, 1) that depends only on the values."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """(source, n_docs, n_bytes, share, rate): how often to repeat each source's documents.

    The mixture has `epochs` times the bytes of the input, and `share` of them from each source.
    Shares follow `weights`, in which a missing source has none and None names the null source.
    Without weights they follow each source's size to the power of `exponent`, which tempers large
    sources. A source without any text gets no share; the others divide it.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    source = col("source")
    n_bytes = col("n_bytes")
    if weights is None:
        weight = F.pow(n_bytes, exponent)
    else:
        named = {name: float(it) for name, it in weights.items() if name is not None}
        names = lit(list(named)).cast("array<string>")
        table = map_from_arrays(names, lit(list(named.values())).cast("array<double>"))
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            table[source]
        )
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"),
        zeroifnull(F.sum(octet_length("text"))).alias("n_bytes"),
    )
    weighted = measure(
        sizes.withColumn("weight", zeroifnull(when(n_bytes > 0, weight))),
        weight=F.sum("weight"),
        n_bytes=F.sum(n_bytes),
    )
    share = col("weight") / (weighted.metrics["weight"] or 1.0)
    rate = (
        share * epochs * (weighted.metrics["n_bytes"] or 0) / greatest(n_bytes, lit(1))
    )
    return weighted.df.withColumns({"share": share, "rate": rate}).drop("weight")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """(key, rate, lowest, cdf): each source's distribution function, from the count `lowest` on.

    Masses are built from the ratios of neighbours, in logarithms, so no rate is too high.
    """
    rate, count = col("rate"), col("count")
    tail = _TAIL_DEVIATIONS * (sqrt(rate) + 1)
    counts = sequence(greatest(floor(rate - tail), lit(0)), ceil(rate + tail))
    source = Window.partitionBy("key")
    so_far = source.orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rates.where(rate > 0)
        .select(struct("source").alias("key"), "rate", explode(counts).alias("count"))
        .withColumn("log", F.sum(log(rate / greatest(count, lit(1)))).over(so_far))
        .withColumn("mass", exp(col("log") - F.max("log").over(source)))
        .withColumn("cdf", F.sum("mass").over(so_far) / F.sum("mass").over(source))
        .groupBy("key", "rate")
        .agg(F.min(count).alias("lowest"), sort_array(collect_list("cdf")).alias("cdf"))
    )


def _explode_copies(counted: DataFrame, highest_rate: float) -> DataFrame:
    """One row per copy, numbered from 0 in `copy`."""
    first = col("first")
    n_copies = col("n_copies")
    starts = sequence(lit(0), n_copies - 1, lit(_COPIES_PER_BATCH))
    batches = counted.withColumn("first", explode(when(n_copies > 0, starts)))
    if highest_rate > _COPIES_PER_BATCH:
        n_tasks = get_shuffle_partitions(counted.sparkSession)
        further = batches.where(first > 0).repartition(n_tasks, "draw", "first")
        batches = batches.where(first == 0).unionByName(further)
    last = least(first + _COPIES_PER_BATCH, n_copies) - 1
    return batches.withColumn("copy", explode(sequence(first, last)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat and drop documents so that each `source` has its target share, and shuffle them.

    A document's number of copies is a Poisson quantile, with its source's rate from
    `repetition_rates` as the mean, at a hash of (seed, doc_id, text). So a rerun task draws the
    same. Adds `n_copies`, `copy` from 0, and `shuffle_key` in [0, 1), by which the result is sorted
    across all partitions. Keys are uniform, so neither a large source nor a sample of keys matters.

    Null sources form one source. Null and empty texts have no size, but are drawn at their source's
    rate. Rows with the same id and text, null or not, draw alike. Texts are never cut.
    """
    rates = compute_sampling_rates(docs, weights, exponent, epochs)
    tables = measure(_build_poisson_cdfs(rates), highest=F.max("rate"))
    added = ("n_copies", "copy", "shuffle_key")
    docs = docs.drop(*added)
    carried = [f"column_{number}" for number in range(len(docs.columns))]
    rows = docs.select(
        "*", struct("source"), _hash_to_uniform(lit(seed), "doc_id", "text")
    )
    rows = skew_aware_join(rows.toDF(*carried, "key", "draw"), tables, "key")
    quantile = col("lowest") + size(F.filter("cdf", lambda below: below <= col("draw")))
    counted = rows.select(*carried, "draw", quantile.alias("n_copies"))
    copies = _explode_copies(counted, tables.metrics["highest"] or 0).select(
        *carried,
        "n_copies",
        "copy",
        _hash_to_uniform("draw", "copy").alias("shuffle_key"),
    )
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    key_range = (col("shuffle_key") * n_tasks).cast("int")
    ordered = copies.repartitionById(n_tasks, key_range).sortWithinPartitions(
        "shuffle_key"
    )
    return ordered.toDF(*docs.columns, *added)
