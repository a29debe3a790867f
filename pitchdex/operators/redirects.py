"""Resolve the redirect chains in a dump to their final pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import MaterializedTable, measure

_OPEN = "open"


def _measure_chains(chains: DataFrame) -> MaterializedTable:
    return measure(chains, n_open=count_if(col("end.status") == _OPEN))


def _get_first_hops(wiki: DataFrame) -> DataFrame:
    """Return (id, title, hops, end) per redirect. `end` is its direct target, or null if missing."""
    status = when(col("redirect._title").isNull(), "resolved").otherwise(_OPEN)
    targets = wiki.groupBy(col("title").alias("target")).agg(
        F.min(struct("id", "title", status.alias("status"))).alias("end")
    )
    redirects = wiki.select(
        "id", "title", col("redirect._title").alias("target")
    ).dropna()
    joined = skew_aware_join(redirects, targets, "target", "left")
    return joined.select("id", "title", lit(1).cast("long").alias("hops"), "end")


def _extend_chains(chains: MaterializedTable) -> DataFrame:
    """Extend each chain with the chain that starts at its current end (pointer jumping)."""
    next_chains = chains.narrow(
        lambda df: df.select(
            col("id").alias("via"), struct("hops", "end").alias("onward")
        )
    )
    joined = skew_aware_join(
        chains.df.withColumn("via", col("end.id")), next_chains, "via", "left"
    )
    return joined.select(
        "id",
        "title",
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        when(col("onward").isNull(), col("end"))
        .otherwise(col("onward.end"))
        .alias("end"),
    )


def resolve_redirects(wiki: DataFrame) -> DataFrame:
    """Return (id, title, status, final_id, final_title, hops) for every redirect.

    The status is `resolved`, `broken` or `loop`. Each iteration doubles the hops followed, so a
    chain of n hops takes log n iterations. If an iteration terminates no chain, the rest are loops:
    a longer finite chain would contain a subchain that terminated in that iteration.
    """
    chains = _measure_chains(_get_first_hops(wiki))
    while chains.metrics["n_open"]:
        previous = chains
        chains = _measure_chains(_extend_chains(chains))
        previous.release()
        if chains.metrics["n_open"] == previous.metrics["n_open"]:
            break
    end = col("end")
    is_resolved = end.status == "resolved"
    status = (
        when(end.isNull(), "broken").when(is_resolved, "resolved").otherwise("loop")
    )
    return chains.df.select(
        "id",
        "title",
        status.alias("status"),
        when(is_resolved, end.id).alias("final_id"),
        when(is_resolved, end.title).alias("final_title"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )
