"""Jobs that distinguish cells from empty droplets and summarise the called cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.models.ambient import rescue_cells
from cellmill.models.mixture import fit_mixture, with_cell_probability
from cellmill.operators.cells import (
    CELL_KEY,
    compute_barcode_totals,
    filter_to_cells,
    rank_barcodes,
    call_cells_by_threshold,
)
from cellmill.operators.summaries import compute_biotype_profile, compute_pseudobulk
from cellmill.plans.counts import count_multi_uniform
from cellmill.plans.inputs import DEEP_TABLES, Inputs
from cellmill.sources.folders import write_parquet, write_text
from cellmill.sources.matrix import MATRIX_FILE, write_matrices
from cellmill.workspace import checkpoint, resolve_output_dir


def barcode_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each sample's barcodes by UMI count, giving the knee curve that separates cells from empty droplets.

    Writes each sample's curve to ``umis_per_barcode`` as tab-separated rank and UMI count.
    """
    ranked = rank_barcodes(
        compute_barcode_totals(Inputs(spark, data_dir).unique_counts())
    )
    path = f"{resolve_output_dir(spark, out_dir, 'barcode_rank')}/umis_per_barcode"
    write_text(
        ranked, path, F.concat_ws("\t", "cb_rank", "n_umis"), ["sample_id"], ["cb_rank"]
    )
    return ranked


def call_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Call cells at a threshold of 10% of each sample's robust maximum UMI count, and write ``filtered`` matrices."""
    counts, barcodes = Inputs(spark, data_dir).called_counts()
    path = f"{resolve_output_dir(spark, out_dir, 'call_cells')}/filtered"
    cell_counts = checkpoint(filter_to_cells(counts, barcodes))
    write_matrices(
        cell_counts, path, ["sample_id"], "gene_id", {MATRIX_FILE: "n_molecules"}
    )
    return barcodes.select(*CELL_KEY, "n_umis", "min_umis", "is_cell")


def call_cells_against_ambient(
    spark: SparkSession,
    data_dir: str,
    n_simulations: int = 10_000,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Rescue cells below the UMI threshold whose expression profile differs significantly from ambient RNA."""
    return rescue_cells(
        *Inputs(spark, data_dir).called_counts(), n_simulations, false_discovery_rate
    )


def deep_cells_against_ambient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescue low-count cells in the deep libraries, where their counts are well above those of empty droplets."""
    return rescue_cells(*Inputs(spark, data_dir, stored_as=DEEP_TABLES).called_counts())


def fit_droplet_mixture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a two-component mixture of empty droplets and cells per sample, without an expected cell count.

    Writes each barcode's probability of being a cell to ``cell_probabilities``.
    """
    totals = checkpoint(
        compute_barcode_totals(Inputs(spark, data_dir).unique_counts()).select(
            *CELL_KEY, "n_umis"
        )
    )
    mixture = checkpoint(fit_mixture(totals))
    path = f"{resolve_output_dir(spark, out_dir, 'fit_droplet_mixture')}/cell_probabilities"
    write_parquet(with_cell_probability(totals, mixture), path)
    return mixture


def cell_biotype_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cell's molecules by biotype to identify cells high in ribosomal or mitochondrial RNA."""
    inputs = Inputs(spark, data_dir)
    return compute_biotype_profile(
        filter_to_cells(*inputs.called_counts()), inputs.table("gene_annotation")
    )


def pseudobulk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each sample's cells into a pseudobulk expression profile for cross-sample comparison."""
    counts = checkpoint(count_multi_uniform(spark, data_dir))
    totals = (
        counts.filter(F.col("n_unique") > 0)
        .groupBy(*CELL_KEY)
        .agg(F.sum("n_unique").alias("n_umis"))
    )
    return compute_pseudobulk(counts, call_cells_by_threshold(totals))
