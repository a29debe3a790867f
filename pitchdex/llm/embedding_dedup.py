"""Near-duplicate detection for embeddings, using a spill forest and connected components.

Vectors are compared by exact cosine similarity within each leaf. Vectors in sparse regions have few
edges, which are emitted and counted. A vector in a dense cluster has too many, so its leaves emit
only enough to connect it. Its exact degree is then computed within its component, tile by tile,
without emitting edges. A dense cluster's core needs no pairwise comparison: vectors within half the
threshold angle of the same centre are all adjacent.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from pitchdex.llm.components import UnionFind, min_per_component
from pitchdex.llm.projection_trees import SpillForest, to_matrix, assign_upper_cells
from pitchdex.llm.results import materialize_job
from pitchdex.llm.tiles import iter_unresolved_pairs, assign_tiles
from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import MaterializedTable, materialize, measure

# A vector is dense if a leaf has over _CROWD_SIZE neighbours within _CROWD_ANGLES threshold angles.
_CROWD_SIZE, _CROWD_ANGLES = 32, 1.5
# Each tree shuffles all vectors once. Limiting the trees per pass bounds disk usage.
_TREES_PER_PASS = 3
_TILE_VECTORS = 4096
# Bitmasks for pairs counted elsewhere: both outside dense clusters, or both within the core.
_ORDINARY, _CORE = 1, 2


def _compute_cell_edges(
    cell: pa.Table, forest: SpillForest, threshold: float
) -> pa.Table:
    """Return (src, dst, direct): direct edges in sparse regions, spanning edges in dense clusters.

    Each member of a dense cluster is also marked with a self-loop.
    """
    cell = cell.sort_by("node")
    matrix, norms = to_matrix(cell["embedding"])
    neighbour_threshold = math.cos(min(_CROWD_ANGLES * math.acos(threshold), math.pi))
    dense_clusters = UnionFind(len(cell))
    is_dense = np.zeros(len(cell), bool)
    pairs = []
    for rows in forest.leaves(matrix / norms[:, None], cell["cell"][0].as_py()):
        rows = np.sort(rows)
        cosines = matrix[rows] @ matrix[rows].T / np.outer(norms[rows], norms[rows])
        is_dense[
            rows[(cosines >= neighbour_threshold).sum(axis=1) > _CROWD_SIZE + 1]
        ] = True
        leaf_edges = rows[np.array(np.nonzero(np.triu(cosines >= threshold, 1)))]
        has_dense_endpoint = is_dense[leaf_edges].any(axis=0)
        dense_clusters.link(*leaf_edges[:, has_dense_endpoint])
        pairs.append(leaf_edges[:, ~has_dense_endpoint])
    direct_edges = np.unique(np.hstack(pairs), axis=1)
    edges = np.hstack(
        [direct_edges, dense_clusters.edges(), [np.flatnonzero(is_dense)] * 2]
    )
    src, dst = cell["node"].to_numpy()[edges]
    return pa.table(
        {"src": src, "dst": dst, "direct": np.arange(len(src)) < direct_edges.shape[1]}
    )


def _compute_edges(
    vectors: DataFrame, forest: SpillForest, threshold: float
) -> MaterializedTable:
    cells = assign_upper_cells(forest, vectors)
    edge_tables = []
    for start in range(0, forest.n_trees, _TREES_PER_PASS):
        pass_cells = cells.where(
            col("tree").between(start, start + _TREES_PER_PASS - 1)
        )
        cell_vectors = pass_cells.join(vectors, "node").select(
            "cell", "node", "embedding"
        )
        edges = cell_vectors.groupBy("cell").applyInArrow(
            lambda cell: _compute_cell_edges(cell, forest, threshold),
            "src long, dst long, direct boolean",
        )
        edge_tables.append(measure(edges))
    return reduce(MaterializedTable.union, edge_tables)


def _compute_tile_degrees(tile: pa.Table, threshold: float) -> pa.Table:
    matrix, norms = to_matrix(tile["embedding"])
    degrees = np.zeros(len(tile), np.int64)
    for rows, columns, pair_mask in iter_unresolved_pairs(tile["settled"].to_numpy()):
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        adjacency = (cosines >= threshold) & pair_mask
        degrees[rows] += adjacency.sum(axis=1)
        degrees[columns] += adjacency.sum(axis=0)
    return pa.table({"node": tile["node"], "n_links": degrees}).filter(degrees > 0)


def _cosine_similarity(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        products = zip_with(a, b, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(left, right), sqrt(dot(left, left)) * sqrt(dot(right, right)))


def _compute_dense_cluster_degrees(
    vectors: DataFrame,
    components: DataFrame,
    dense_nodes: MaterializedTable,
    threshold: float,
) -> DataFrame:
    """Return partial counts (node, n_links) of all edges with an endpoint in a dense cluster."""
    flags = dense_nodes.narrow(lambda df: df.withColumn("crowded", lit(True))).join_side
    members = components.selectExpr("node", "leader AS group").join(
        flags, "node", "left"
    )
    centres = members.where("crowded").groupBy("group").agg(F.min("node").alias("node"))
    centres = centres.join(vectors, "node").selectExpr("group", "embedding AS centre")
    similarity = _cosine_similarity("embedding", "centre")
    in_core = similarity.between(math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9)
    skip_mask = when(isnull("crowded"), _ORDINARY).when(in_core, _CORE).otherwise(0)
    members = materialize(
        skew_aware_join(members, centres, "group")
        .join(vectors, "node")
        .select(
            "group",
            "node",
            lit(1).alias("weight"),
            skip_mask.cast("long").alias("settled"),
        )
    )
    core = members.where(col("settled") == _CORE)
    core_degrees = core.groupBy("group").agg((count("*") - 1).alias("n_links"))
    tiled = assign_tiles(members, _TILE_VECTORS).join(
        vectors.select("node", "embedding"), "node"
    )
    tile_degrees = tiled.groupBy("tile").applyInArrow(
        lambda tile: _compute_tile_degrees(tile, threshold), "node long, n_links long"
    )
    return tile_degrees.unionByName(
        skew_aware_join(core, core_degrees, "group").select("node", "n_links")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row of (vec_id, embedding).

    Two vectors match if their double-precision cosine similarity is at least `threshold`. There are
    no false positives, but the forest can miss matches; see `SpillForest`. `n_links` counts a row's
    direct matches, and `component_id` is the smallest id in its connected component. `kept` is true
    for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do
    vectors of different dimensions. Duplicate rows are separate vectors that match each other. A
    row with a null id is matched as usual, but never supplies a `component_id` and is never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    length = when(is_finite & exists("embedding", lambda x: x != 0), size("embedding"))

    def compute_duplicate_groups() -> DataFrame:
        node = monotonically_increasing_id().alias("node")
        rows = materialize(
            embeddings.select("vec_id", "embedding", length.alias("length"), node)
        )
        vectors = rows.where(isnotnull("length"))
        edges = _compute_edges(vectors, forest, threshold).df
        components = min_per_component(rows, edges.select("src", "dst"), col("vec_id"))
        dense_nodes = measure(
            edges.where("src = dst").selectExpr("src AS node").distinct()
        )
        direct_edges = edges.where("direct").distinct()
        for endpoint in ("src", "dst"):
            direct_edges = direct_edges.join(
                dense_nodes.narrow(lambda df: df.toDF(endpoint)).join_side,
                endpoint,
                "anti",
            )
        degrees = direct_edges.selectExpr(
            "explode(array(src, dst)) AS node", "1L AS n_links"
        )
        if dense_nodes.n_rows:
            degrees = degrees.unionByName(
                _compute_dense_cluster_degrees(
                    vectors, components, dense_nodes, threshold
                )
            )
        degrees = degrees.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        joined = rows.join(components, "node", "left").join(degrees, "node", "left")
        return joined.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
            "coalesce(vec_id = coalesce(smallest, vec_id), false) AS kept",
        )

    return materialize_job(embeddings.sparkSession, compute_duplicate_groups).df
