"""Principal component analysis of cell profiles, without materializing the gene-by-gene covariance matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmill.models.profiles import (
    GeneVectors,
    ExpressionProfiles,
    array_literal,
    compute_gram_matrix,
    multiply_by_matrix,
)
from cellmill.operators.cells import CELL_KEY
from cellmill.workspace import store

_KRYLOV_BLOCK_SIZE = 48
_RESIDUAL_TOLERANCE = 0.005
_ZERO_VARIANCE_TOLERANCE = 1e-10
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class PrincipalAxes:
    """A PCA result: each gene's ``mean`` and ``loadings`` on the unit-length axes, and the variance along each axis."""

    genes: DataFrame
    variances: np.ndarray
    total_variance: float


def fit_principal_axes(
    profiles: ExpressionProfiles, n_components: int = 10, seed: int = 0
) -> PrincipalAxes:
    """Compute the leading principal axes by restarted block Krylov iteration. Axes beyond the matrix rank are zero.

    Each pass over the cells multiplies a block of search directions by the covariance matrix. The residuals of the
    current axes form the next block, and iteration stops once they are within tolerance. All vectors are stored as
    columns of one table keyed by gene, and are combined using coefficients derived from their Gram matrix.
    """
    n_cells = max(profiles.entries.select(*CELL_KEY).distinct().count(), 1)
    width = max(_KRYLOV_BLOCK_SIZE, 2 * n_components)
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(width)),
        lambda i: F.xxhash64(F.lit(seed), "gene_id", i) / 2.0**63,
    )
    table = store(
        profiles.entries.groupBy("gene_id").agg(
            F.array(F.sum("level") / n_cells).alias("vector")
        )
    )
    directions = GeneVectors(
        table.select("gene_id", random_vector.alias("vector")), width
    )

    retained = F.col("vector")
    n_axes = 0
    explained_variance = -np.inf
    while True:
        products = profiles.transposed_times(profiles.times(directions), width).toDF(
            "gene_id", "products"
        )
        joined = table.join(
            directions.table.toDF("gene_id", "directions"), "gene_id"
        ).join(products, "gene_id")
        table = store(
            joined.select(
                "gene_id", F.concat(retained, "directions", "products").alias("vector")
            )
        )
        gram = compute_gram_matrix(table, 1 + 2 * (n_axes + width))
        variances, axes, cov_axes = _compute_leading_axes(
            gram, n_axes, n_cells, min(n_axes + width, 3 * width)
        )

        residuals = (cov_axes - axes * variances)[:, :width]
        directions = GeneVectors(
            table.select(
                "gene_id", multiply_by_matrix("vector", residuals).alias("vector")
            ),
            width,
        )
        top_variances = variances[:n_components]
        if np.all(
            np.sqrt(directions.squared_lengths[:n_components])
            <= _RESIDUAL_TOLERANCE * top_variances + _ZERO_VARIANCE_TOLERANCE
        ):
            break
        if top_variances.sum() <= explained_variance:
            raise ArithmeticError(
                "The principal axes have stopped improving without settling."
            )
        retained = F.concat(
            F.slice("vector", 1, 1),
            multiply_by_matrix("vector", np.hstack([axes, cov_axes])),
        )
        n_axes = len(variances)
        explained_variance = top_variances.sum()

    has_variance = top_variances > _ZERO_VARIANCE_TOLERANCE
    loadings = multiply_by_matrix("vector", axes[:, :n_components] * has_variance)
    genes = store(
        table.select(
            "gene_id", F.get("vector", 0).alias("mean"), loadings.alias("loadings")
        )
    )
    # Every profile has unit L2 norm, so the total variance can be computed from the mean alone.
    return PrincipalAxes(
        genes,
        top_variances * has_variance,
        float(1 - gram[0, 0]) if gram[0, 0] else 0.0,
    )


def project(profiles: ExpressionProfiles, axes: PrincipalAxes) -> DataFrame:
    """Project cells onto the principal axes, returning a ``pc_score`` per cell and 1-based ``component``."""
    width = len(axes.variances)
    mean_scores = axes.genes.agg(
        *(F.sum(F.col("mean") * F.get("loadings", axis)) for axis in range(width))
    ).first()
    uncentred = profiles.times(
        GeneVectors(
            axes.genes.select("gene_id", F.col("loadings").alias("vector")), width
        )
    )
    scores = F.zip_with(
        "vector",
        array_literal(np.nan_to_num(np.array(list(mean_scores), float))),
        lambda a, b: a - b,
    )
    by_component = uncentred.select(
        *CELL_KEY, F.posexplode(scores).alias("component", "pc_score")
    )
    return by_component.withColumn("component", F.col("component") + 1)


def _compute_leading_axes(
    gram: np.ndarray, n_axes: int, n_cells: int, n_retained: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top ``n_retained`` axes in the span of the previous axes and the new directions (Rayleigh-Ritz).

    ``gram`` covers these columns, in order: the mean, the previous axes, their covariance products, the directions
    and their uncentred products. Returns the variances, the axes and the axes' covariance products, the last two
    as zero-padded coefficients of those columns.
    """
    width = (len(gram) - 1) // 2 - n_axes
    mean, prev_axes, cov_prev_axes, directions, products = np.hsplit(
        np.eye(len(gram)), np.cumsum([1, n_axes, n_axes, width])
    )
    basis = np.hstack([prev_axes, directions])
    cov_basis = np.hstack(
        [cov_prev_axes, products / n_cells - mean @ (mean.T @ gram @ directions)]
    )

    basis_gram = basis.T @ gram @ basis
    norms = np.sqrt(np.diag(basis_gram))
    scales = (norms > _ZERO_VARIANCE_TOLERANCE) / np.maximum(
        norms, _ZERO_VARIANCE_TOLERANCE
    )
    eigvals, eigvecs = np.linalg.eigh(basis_gram * np.outer(scales, scales))
    orthonormal = (
        scales[:, None]
        * eigvecs[:, eigvals > _LINEAR_DEPENDENCE_TOLERANCE]
        / np.sqrt(eigvals[eigvals > _LINEAR_DEPENDENCE_TOLERANCE])
    )

    variances, eigvecs = np.linalg.eigh(
        orthonormal.T @ (basis.T @ gram @ cov_basis) @ orthonormal
    )
    top_selector = np.eye(len(variances), n_retained)[::-1]
    coefficients = orthonormal @ eigvecs @ top_selector
    return (
        np.maximum(variances @ top_selector, 0),
        basis @ coefficients,
        cov_basis @ coefficients,
    )
