"""PageRank and connected components on the link graph of stored pages."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pitchdex.functions.urls import FOOTBALL_WIKI, Site
from pitchdex.operators.joins import skew_aware_join
from pitchdex.operators.links import link_targets
from pitchdex.operators.pages import get_latest_pages
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

# Power iterations per query plan before the ranks are materialized and checked for convergence.
_ITERATIONS_PER_CHECKPOINT = 6
# Reusing a random order for several iterations lets a contracted hub merge all its neighbours at once.
_ITERATIONS_PER_SEED = 5


@dataclass(frozen=True)
class PageGraph:
    """Pages and the distinct links between them. Numeric node IDs avoid shuffling URLs in loops."""

    pages: MaterializedTable  # url, node
    edges: DataFrame  # src, dst


def build_page_graph(
    fetches: DataFrame, site: Site = FOOTBALL_WIKI, on_topic: bool = False
) -> PageGraph:
    """Build the graph of each URL's latest page, excluding self-links and links to missing pages."""
    targets = array_distinct(link_targets(col("content"), site, on_topic))
    page_targets = get_latest_pages(fetches, targets=array_remove(targets, col("url")))
    page_targets = materialize(
        page_targets.select(
            "url", "targets", monotonically_increasing_id().alias("node")
        )
    )
    pages = measure(page_targets.select("url", "node"))
    links = page_targets.select(
        col("node").alias("src"), explode("targets").alias("url")
    )
    edges = skew_aware_join(links, pages, "url").select("src", col("node").alias("dst"))
    return PageGraph(pages, edges)


def _propagate_rank(
    adjacency: MaterializedTable, ranks: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration. Map-side aggregation prevents skew from heavily linked pages."""
    # Each page sends its first message to itself, to retain its row and carry its previous rank.
    messages = ranks.join(adjacency.join_side, "node").select(
        "rank",
        try_divide(col("rank") * damping, size("targets")).alias("share"),
        concat(array("node"), "targets").alias("receivers"),
    )
    is_self_message = col("pos") == 0
    return (
        messages.select(
            "rank", "share", posexplode_outer("receivers").alias("pos", "node")
        )
        .groupBy("node")
        .agg(
            F.sum(when(is_self_message, 1 - damping).otherwise(col("share"))).alias(
                "rank"
            ),
            F.max(when(is_self_message, col("rank"))).alias("old_rank"),
        )
    )


def page_rank(
    graph: PageGraph, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute PageRank as (url, importance, n_out), with `importance` summing to 1.

    Iterates until no page's relative rank change exceeds `tolerance * (1 - damping)`, which bounds
    the relative error at about `tolerance`. Dangling pages distribute their rank uniformly over
    all pages; that only scales the solution, so normalising once at the end accounts for it.
    """
    all_nodes = graph.pages.df.select(col("node").alias("src"))
    adjacency = measure(
        graph.edges.unionByName(all_nodes, allowMissingColumns=True)
        .groupBy(col("src").alias("node"))
        .agg(collect_list("dst").alias("targets"))
    )
    ranks = adjacency.df.select("node", lit(1.0).alias("rank"))
    checkpoint = None
    while checkpoint is None or (checkpoint.metrics["change"] or 0) > tolerance * (
        1 - damping
    ):
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            ranks = _propagate_rank(adjacency, ranks, damping)
        max_change = F.max(F.abs(col("old_rank") / col("rank") - 1))
        previous = checkpoint
        checkpoint = measure(ranks, change=max_change, total=F.sum("rank"))
        if previous:
            previous.release()
        ranks = checkpoint.df
    return (
        ranks.join(adjacency.df, "node")
        .join(graph.pages.df, "node")
        .select(
            "url",
            (col("rank") / (checkpoint.metrics["total"] or 1.0)).alias("importance"),
            size("targets").cast("long").alias("n_out"),
        )
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("src") != col("dst"))
    return non_loop_edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), where `leader` is the node or neighbour with the lowest seeded hash."""
    endpoints = ("src", "dst")
    priorities = [
        struct(xxhash64(lit(seed), name), col(name).alias("id")) for name in endpoints
    ]
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), least(*priorities).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: MaterializedTable
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    lookup = representatives.narrow(lambda pairs: pairs.toDF(column, "_leader"))
    joined = skew_aware_join(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Return (node, leader) for the nodes of (src, dst) edges, with one `leader` per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into a neighbour, which shrinks the graph by a constant factor even along a chain. The mappings
    from each iteration are then composed in reverse, from the smallest graph to the largest.
    """
    mappings: list[MaterializedTable] = []
    graph = measure(_to_undirected(edges))
    while graph.n_rows or not mappings:
        mappings.append(
            measure(
                _select_representatives(
                    graph.df, seed=len(mappings) // _ITERATIONS_PER_SEED
                )
            )
        )
        contracted = _relabel_nodes(
            _relabel_nodes(graph.df, "src", mappings[-1]), "dst", mappings[-1]
        )
        previous = graph
        graph = measure(_to_undirected(contracted))
        previous.release()
    representatives = mappings.pop()
    for mapping in reversed(mappings):
        composed = _relabel_nodes(mapping.df, "leader", representatives)
        representatives = (
            replace(mapping, df=composed) if mapping.is_small else measure(composed)
        )
    return representatives


def find_link_components(graph: PageGraph, start_urls: DataFrame) -> DataFrame:
    """Return each page's `component`, identified by its lowest URL, with `n_pages` and `has_start`."""
    start_flags = start_urls.select("url", lit(True).alias("is_start")).distinct()
    members = materialize(
        graph.pages.df.join(connected_components(graph.edges).join_side, "node", "left")
        .join(start_flags, "url", "left")
        .select("url", "is_start", coalesce("leader", "node").alias("leader"))
    )
    components = members.groupBy("leader").agg(
        F.min("url").alias("component"),
        count("*").alias("n_pages"),
        (count("is_start") > 0).alias("has_start"),
    )
    return skew_aware_join(members, components, "leader").drop("leader", "is_start")
