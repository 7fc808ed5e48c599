"""Count molecules per cell and gene, including molecules whose reads map to multiple genes.

Input reads have the library key columns, ``cb``, ``ur`` and ``gene_ids``, and must all have valid tags.
``cell_key`` is the library key columns followed by ``cb``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmill.functions.arrays import (
    factorize,
    list_offsets,
    parent_indices,
    to_list_array,
)
from cellmill.operators.columns import with_columns_evaluated_once
from cellmill.operators.umis import count_clusters
from cellmill.workspace import checkpoint

# Maps each mode for allocating multi-gene molecules to the output column that holds its totals.
MULTI_GENE_MODES = {
    "Uniform": "n_uniform",
    "PropUnique": "n_prop_unique",
    "Rescue": "n_rescue",
    "EM": "n_em",
}

EM_TOLERANCE = 0.01
EM_MAX_ITERATIONS = 100


def filter_single_gene_reads(reads: DataFrame) -> DataFrame:
    """Keep reads assigned to exactly one gene and add that gene as ``gene_id``."""
    return reads.filter(F.size("gene_ids") == 1).withColumn(
        "gene_id", F.get("gene_ids", 0)
    )


def count_reads_per_umi(reads: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Count single-gene reads per cell, gene and raw UMI as ``n_reads``."""
    return (
        filter_single_gene_reads(reads)
        .groupBy(*cell_key, "gene_id", "ur")
        .agg(F.count("*").alias("n_reads"))
    )


def count_unique(
    reads: DataFrame, cell_key: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Compute ``n_reads``, ``n_raw_umis`` and ``n_molecules`` per cell and gene from single-gene reads.

    If identical reads were pre-aggregated into one row, ``copies`` names the column that holds their count.
    """
    n_reads = F.sum(copies) if copies else F.count("*")
    umis = F.sort_array(F.collect_set("ur")).alias("umis")
    per_gene = (
        filter_single_gene_reads(reads)
        .groupBy(*cell_key, "gene_id")
        .agg(n_reads.alias("n_reads"), umis)
    )
    count_columns = {
        "n_raw_umis": F.size("umis").cast("long"),
        "n_molecules": count_clusters(F.col("umis")),
    }
    return per_gene.withColumns(count_columns).drop("umis")


def resolve_multi_gene(reads: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Return one molecule per cell and UMI that has only multi-gene reads, with the intersection of their genes."""
    multi_gene_umis = _collect_gene_sets_per_umi(reads, cell_key).filter(
        "not is_unique"
    )
    molecules = with_columns_evaluated_once(
        multi_gene_umis, gene_ids=_intersect_gene_sets()
    )
    return molecules.filter(F.size("gene_ids") > 0).select(
        *cell_key, "ur", "gene_ids", "n_reads"
    )


def count_matrix(
    reads: DataFrame, cell_key: Sequence[str], modes: Sequence[str] = ("Uniform",)
) -> DataFrame:
    """Compute ``n_unique`` per cell and gene, plus one total per mode that includes shares of multi-gene molecules.

    A molecule's genes are weighted equally ('Uniform'), by their unique counts ('PropUnique'), by their
    uniform totals ('Rescue'), or by totals iterated to convergence ('EM'), as described by
    Kaminow, Yunusov and Dobin (2021). Single-gene and multi-gene molecules go through the same
    aggregations, so the reads are scanned only once.
    """
    validate_modes(modes)
    is_unique = F.col("is_unique")
    n_molecules = F.col("n_molecules")
    single_gene_sets = F.filter("gene_sets", lambda genes: F.size(genes) == 1)
    assigned_gene_sets = F.when(is_unique, single_gene_sets).otherwise(
        F.array(_intersect_gene_sets())
    )

    # Molecules with the same gene set are allocated identically. Their first UMI is used as the set ID.
    gene_set_counts = (
        _collect_gene_sets_per_umi(reads, cell_key)
        .select(
            *cell_key, "ur", is_unique, F.explode(assigned_gene_sets).alias("gene_ids")
        )
        .groupBy(*cell_key, is_unique, "gene_ids")
        .agg(F.sort_array(F.collect_list("ur")).alias("umis"))
        .withColumn(
            "n_molecules",
            F.when(is_unique, count_clusters(F.col("umis"))).otherwise(F.size("umis")),
        )
    )
    allocations = gene_set_counts.select(
        *cell_key,
        n_molecules,
        F.when(is_unique, n_molecules).alias("n_unique"),
        F.when(~is_unique, F.get("umis", 0)).alias("set_id"),
        F.when(~is_unique, F.try_divide(n_molecules, F.size("gene_ids"))).alias(
            "Uniform"
        ),
        F.explode("gene_ids").alias("gene_id"),
    )
    if set(modes) != {"Uniform"}:
        allocations = _with_weighted_shares(allocations, cell_key, modes)

    n_unique = F.coalesce(F.sum("n_unique"), F.lit(0))
    totals = [
        (n_unique + F.coalesce(F.sum(mode), F.lit(0.0))).alias(MULTI_GENE_MODES[mode])
        for mode in modes
    ]
    return allocations.groupBy(*cell_key, "gene_id").agg(
        n_unique.alias("n_unique"), *totals
    )


def validate_modes(modes: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``modes`` is empty, has duplicates or contains an unknown multi-gene mode."""
    if (
        not modes
        or len(set(modes)) < len(modes)
        or not set(modes) <= set(MULTI_GENE_MODES)
    ):
        raise ValueError(
            f"Modes must be one or more of {', '.join(MULTI_GENE_MODES)}, not {modes!r}."
        )


def _collect_gene_sets_per_umi(reads: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Collect the distinct gene sets per cell and UMI; duplicate reads do not grow the collection."""
    n_genes = F.size("gene_ids")
    return (
        reads.filter(n_genes > 0)
        .groupBy("ur", *cell_key)
        .agg(
            F.collect_set("gene_ids").alias("gene_sets"),
            F.bool_or(n_genes == 1).alias("is_unique"),
            F.count("*").alias("n_reads"),
        )
    )


def _intersect_gene_sets() -> Column:
    remaining_sets = F.slice("gene_sets", 2, F.size("gene_sets"))
    return F.aggregate(
        remaining_sets,
        F.get("gene_sets", 0),
        lambda acc, genes: F.array_intersect(acc, genes),
    )


def _with_weighted_shares(
    allocations: DataFrame, cell_key: Sequence[str], modes: Sequence[str]
) -> DataFrame:
    """Add each gene's share of each gene set's molecules for the weighted modes.

    The number of gene sets per cell is bounded by the number of UMIs, which bounds every window and list here.
    """
    gene_window = Window.partitionBy(*cell_key, "gene_id")
    gene_unique = F.coalesce(F.sum("n_unique").over(gene_window), F.lit(0))
    weights = {
        "gene_unique": gene_unique,
        "gene_uniform": gene_unique + F.sum("Uniform").over(gene_window),
    }
    weighted = checkpoint(allocations.withColumns(weights))
    shares = weighted.filter(F.col("set_id").isNotNull())

    if "EM" in modes:
        members = F.collect_list(
            F.struct(*(column for column in shares.columns if column not in cell_key))
        )
        em_udf = F.arrow_udf(_compute_em_shares, "array<double>")
        em_results = (
            shares.groupBy(*cell_key)
            .agg(members.alias("member"))
            .withColumn("EM", em_udf("member"))
        )
        shares = em_results.select(
            *cell_key, F.inline(F.arrays_zip("member", "EM"))
        ).select(*cell_key, "member.*", "EM")

    def allocate_by_weight(weight_col: str) -> Column:
        set_weight = F.sum(weight_col).over(Window.partitionBy(*cell_key, "set_id"))
        return F.try_divide(F.col("n_molecules") * F.col(weight_col), set_weight)

    single_pass_shares = {
        "PropUnique": F.coalesce(allocate_by_weight("gene_unique"), "Uniform"),
        "Rescue": allocate_by_weight("gene_uniform"),
    }
    return shares.withColumns(single_pass_shares).unionByName(
        weighted.filter(F.col("set_id").isNull()), allowMissingColumns=True
    )


def _compute_em_shares(cells: pa.Array) -> pa.Array:
    """Run expectation-maximisation on a batch of cells, each a list of (gene set, gene) members.

    Iterations are vectorised across cells. A cell stops updating once all its counts change by less than
    ``EM_TOLERANCE``.
    """
    offsets = list_offsets(cells)
    members = cells.flatten()
    cell_idx = parent_indices(offsets)

    def factorize_per_cell(field: str) -> np.ndarray:
        return np.unique(
            cell_idx << 32 | factorize(members.field(field)), return_inverse=True
        )[1]

    gene_idx = factorize_per_cell("gene_id")
    set_idx = factorize_per_cell("set_id")
    n_molecules, n_unique, counts = (
        members.field(field).to_numpy().astype(float)
        for field in ("n_molecules", "gene_unique", "gene_uniform")
    )
    shares = np.zeros(len(members))
    active = np.arange(len(members))
    for _ in range(EM_MAX_ITERATIONS):
        prev_counts = counts[active]
        genes = gene_idx[active]
        sets = set_idx[active]
        shares[active] = (
            n_molecules[active] * prev_counts / np.bincount(sets, prev_counts)[sets]
        )
        counts[active] = n_unique[active] + np.bincount(genes, shares[active])[genes]
        unconverged = np.abs(counts[active] - prev_counts).round(9) >= EM_TOLERANCE
        active = active[
            np.bincount(cell_idx[active], unconverged)[cell_idx[active]] > 0
        ]
        if not len(active):
            break
    return to_list_array(offsets, shares)
