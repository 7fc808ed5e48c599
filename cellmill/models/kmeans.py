"""k-means clustering of cell profiles, with multiple initializations (starts) sharing each pass over the data.

Sparse profiles are noisy, so a single start often ends in a poor local optimum or with an empty cluster.
Running the starts together widens the rows but avoids a separate fit for each start.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.models.profiles import GeneVectors, ExpressionProfiles, array_literal
from cellmill.operators.cells import CELL_KEY
from cellmill.sources.tables import empty_table
from cellmill.workspace import store

_CONVERGENCE_TOLERANCE = 0.01
_CELL_SCHEMA = "sample_id string, cb string"


@dataclass(frozen=True)
class Clustering:
    """A k-means result: each cell's ``cluster_no`` (``cells``) and per-gene centroids with ``n_cells`` (``means``)."""

    cells: DataFrame
    means: DataFrame


def fit_clusters(
    profiles: ExpressionProfiles, n_clusters: int = 5, n_starts: int = 12, seed: int = 0
) -> Clustering:
    """Fit k-means and return non-empty clusters, numbered from 1 by descending size.

    Returns fewer than ``n_clusters`` if there are too few distinct profiles. Iterates until the best start
    reassigns at most 1% of the cells. If every start has an empty cluster, retries with new initial centroids.
    """
    for attempt_seed in count(seed):
        seed_cells = profiles.draw_distinct(n_clusters * n_starts, attempt_seed)
        if not seed_cells:
            schemas = (
                f"{_CELL_SCHEMA}, cluster_no int",
                "cluster_no int, n_cells bigint, gene_id string, mean double",
            )
            return Clustering(
                *(
                    empty_table(profiles.entries.sparkSession, schema)
                    for schema in schemas
                )
            )
        if clustering := _run_lloyd_iterations(
            profiles, seed_cells, min(n_clusters, len(seed_cells))
        ):
            return clustering


def _run_lloyd_iterations(
    profiles: ExpressionProfiles, seed_cells: list[tuple], n_clusters: int
) -> Clustering | None:
    """Run Lloyd's algorithm to convergence, or return None if every start has an empty cluster.

    Cluster c of start s is column ``s * n_clusters + c``, and each cell is assigned to one column per start.
    """
    shape = (len(seed_cells) // n_clusters, n_clusters)
    width = shape[0] * n_clusters
    seed_rows = [(*cell, [column]) for column, cell in enumerate(seed_cells[:width])]
    assignments = profiles.entries.sparkSession.createDataFrame(
        seed_rows, f"{_CELL_SCHEMA}, columns array<int>"
    )
    sizes = 1
    one_hot = F.expr(
        f"transform(sequence(0, {width - 1}), c -> double(array_contains(columns, c))) as vector"
    )

    for iteration in count():
        sums = GeneVectors(
            profiles.transposed_times(assignments.select(*CELL_KEY, one_hot), width),
            width,
        )
        inv_sizes = np.ones(width) / np.maximum(sizes, 1)
        nearest = _nearest_centroids(
            2 * inv_sizes, sums.squared_lengths * inv_sizes**2, shape
        )
        new_assignments = store(
            profiles.times(sums).select(*CELL_KEY, nearest.alias("columns"))
        )
        new_sizes, n_reassigned = _count_assignments(
            new_assignments, assignments, width
        )
        if iteration:
            # Maximizing this score is equivalent to minimizing the within-cluster sum of squares.
            scores = (sums.squared_lengths * inv_sizes).reshape(shape).sum(
                axis=1
            ) * sizes.reshape(shape).all(axis=1)
            if not scores.any():
                return None
            best = int(scores.round(6).argmax())
            if (
                n_reassigned.reshape(shape)[best].sum()
                <= _CONVERGENCE_TOLERANCE * sizes.reshape(shape)[best].sum()
            ):
                return _build_clustering(
                    assignments, sums, best, sizes.reshape(shape)[best]
                )
        assignments, sizes = new_assignments, new_sizes


def _nearest_centroids(
    factors: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> Column:
    """Return the nearest centroid's column index per start, from a cell's dot products with the cluster sums."""
    n_starts, n_clusters = shape

    def distance(column: Column) -> Column:
        relative_dist = F.get(array_literal(offsets), column) - F.get(
            array_literal(factors), column
        ) * F.get("vector", column)
        return F.struct(
            F.rint(1e12 * relative_dist).alias("excess"), column.alias("column")
        )

    def find_nearest(first_column: Column) -> Column:
        return F.array_min(
            F.transform(
                F.sequence(first_column, first_column + n_clusters - 1), distance
            )
        )["column"]

    return F.transform(
        F.lit(list(range(0, n_starts * n_clusters, n_clusters))), find_nearest
    )


def _count_assignments(
    assignments: DataFrame, previous: DataFrame, width: int
) -> np.ndarray:
    """Count the total and newly assigned cells for each cluster column."""
    exploded = assignments.join(
        previous.toDF(*CELL_KEY, "earlier"), list(CELL_KEY), "left"
    ).withColumn("column", F.explode("columns"))
    is_new = ~F.array_contains("earlier", F.col("column"))
    cluster_counts = np.zeros((2, width), np.int64)
    for column, *counts in (
        exploded.groupBy("column").agg(F.count("*"), F.count_if(is_new)).collect()
    ):
        cluster_counts[:, column] = counts
    return cluster_counts


def _build_clustering(
    assignments: DataFrame, sums: GeneVectors, start: int, sizes: np.ndarray
) -> Clustering:
    size_order = np.argsort(-sizes, kind="stable")
    columns = F.lit((start * len(sizes) + size_order).tolist())
    n_cells = F.get(F.lit(sizes[size_order].tolist()), "rank")
    cells = assignments.select(
        *CELL_KEY,
        F.array_position(columns, F.get("columns", start))
        .cast("int")
        .alias("cluster_no"),
    )
    means = sums.table.select(
        "*", F.posexplode(columns).alias("rank", "column")
    ).select(
        (F.col("rank") + 1).alias("cluster_no"),
        n_cells.cast("long").alias("n_cells"),
        "gene_id",
        (F.get("vector", "column") / n_cells).alias("mean"),
    )
    return Clustering(cells, means)
