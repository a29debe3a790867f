"""A forest of random-projection spill trees (Dasgupta and Sinha, 2015) over a table of vectors.

Each node splits its vectors at the median of their projections onto a random direction. Vectors
near the median go to both children, so near neighbors are rarely separated. Cells too large for one
task are split in distributed passes of several levels each; lower levels are built within a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    percentile_approx,
    sequence,
    transform,
    xxhash64,
)

from pitchdex.llm import arrays
from pitchdex.operators.joins import skew_aware_join
from pitchdex.sources.scratch import materialize, measure

_LEVELS_PER_PASS = 6
_ROWS_PER_BATCH = 1024
# Scale of the tie-breaking noise, which lets even identical vectors be split at a median.
_TIE_BREAK_EPSILON = 1e-9


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as doubles, scaled by powers of 2 to avoid overflow, and their norms."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(float)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.linalg.norm(matrix, axis=1)


@dataclass(frozen=True)
class SpillForest:
    """Forest configuration. Each child gets an extra `spill` fraction of vectors past the median.

    With the defaults, one split in 20 separates a pair with cosine similarity 0.95 among unrelated
    vectors. The probability that the pair shares a leaf in at least one tree is then above 0.99 for
    a million vectors, and 0.95 for a billion.
    """

    n_trees: int = 12
    spill: float = 0.03
    leaf_size: int = 128
    task_size: int = 8192
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.spill <= 0.2 and 8 <= self.leaf_size <= self.task_size):
            raise ValueError(
                "spill must be within 0 to 0.2, and leaf_size within 8 to task_size"
            )

    def leaves(self, unit_vectors: np.ndarray, cell: int) -> Iterator[np.ndarray]:
        """Split a cell of unit vectors into leaves and yield the row indices of each leaf."""
        rng = np.random.default_rng([self.seed, cell % 2**64])
        stack = [np.arange(len(unit_vectors))]
        while stack:
            indices = stack.pop()
            if len(indices) <= self.leaf_size:
                yield indices
                continue
            indices = indices[
                np.argsort(
                    unit_vectors[indices] @ rng.standard_normal(unit_vectors.shape[1])
                )
            ]
            child_size = math.ceil(len(indices) * (0.5 + self.spill))
            stack += [indices[:child_size], indices[-child_size:]]


def _compute_projections(
    forest: SpillForest, vectors: DataFrame, pass_number: int
) -> DataFrame:
    """Return (node, along) with each vector's projections for every tree and level in one pass."""
    n_directions = forest.n_trees * _LEVELS_PER_PASS

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                rng = np.random.default_rng([forest.seed, pass_number, dim])
                directions = rng.standard_normal((dim, n_directions))
                salts = rng.integers(2**64, size=n_directions, dtype=np.uint64)
                same_dim_batch = batch.filter(dims == dim)
                for start in range(0, len(same_dim_batch), _ROWS_PER_BATCH):
                    nodes, embeddings = same_dim_batch.slice(
                        start, _ROWS_PER_BATCH
                    ).columns
                    matrix, norms = to_matrix(embeddings)
                    noise = arrays.mix(
                        nodes.to_numpy().view(np.uint64)[:, None] + salts
                    )
                    projections = (
                        matrix @ directions / norms[:, None]
                        + noise / 2.0**64 * _TIE_BREAK_EPSILON
                    )
                    offsets = n_directions * np.arange(len(nodes) + 1)
                    projections = arrays.to_list_array(projections.ravel(), offsets)
                    yield pa.record_batch({"node": nodes, "along": projections})

    schema = "node long, along array<double>"
    return vectors.select("node", "embedding").mapInArrow(project, schema)


def _split_cells(
    forest: SpillForest, members: DataFrame, vectors: DataFrame, pass_number: int
) -> DataFrame:
    """Assign each (node, tree, cell, n_levels) row to descendant cells `n_levels` deeper."""
    tree_projections = F.slice(
        "along", col("tree") * _LEVELS_PER_PASS + 1, _LEVELS_PER_PASS
    )
    projected = members.join(
        _compute_projections(forest, vectors, pass_number), "node"
    ).withColumn("along", tree_projections)
    projected = materialize(projected)
    spill_quantiles = [0.5 - forest.spill, 0.5 + forest.spill]
    bands = (
        percentile_approx(col("along")[level], spill_quantiles, 500)
        for level in range(_LEVELS_PER_PASS)
    )
    splits = projected.groupBy("cell").agg(array(*bands).alias("bands"))

    def descend(cells: Column, level: Column) -> Column:
        projection = col("along")[level]
        band = col("bands")[level]
        sides = sequence(
            (projection > band[1]).cast("int"), (projection > band[0]).cast("int")
        )
        children = transform(
            cells, lambda cell: transform(sides, lambda side: xxhash64(cell, side))
        )
        return flatten(children)

    levels = sequence(lit(0), col("n_levels") - 1)
    cells = aggregate(levels, array("cell"), descend)
    joined = skew_aware_join(projected, splits, "cell")
    return materialize(joined.select("node", "tree", explode(cells).alias("cell")))


def assign_upper_cells(forest: SpillForest, vectors: DataFrame) -> DataFrame:
    """Return (node, tree, cell) assignments, splitting each tree until every cell fits in a task.

    Only ids and projections are shuffled, not vectors. Vectors of different lengths have separate roots.
    """
    tree = explode(sequence(lit(0), lit(forest.n_trees - 1))).alias("tree")
    members = vectors.select("node", "length", tree)
    members = members.select("node", "tree", xxhash64("tree", "length").alias("cell"))
    # Target a cell size well below the limit, since splits within a pass are not exactly even.
    n_levels = ceil(log2(4 * col("count") / forest.task_size)).cast("int")
    n_levels = least(n_levels, lit(_LEVELS_PER_PASS)).alias("n_levels")
    finished = []
    while True:
        cell_sizes = members.groupBy("cell").count()
        oversized_cells = measure(
            cell_sizes.where(col("count") > forest.task_size).select("cell", n_levels)
        )
        if not oversized_cells.n_rows:
            return reduce(DataFrame.unionByName, finished, members)
        joined = skew_aware_join(members, oversized_cells, "cell", "left")
        finished.append(joined.where(isnull("n_levels")).drop("n_levels"))
        members = _split_cells(
            forest, joined.where(isnotnull("n_levels")), vectors, len(finished)
        )
