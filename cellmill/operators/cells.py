"""Cell calling: distinguish cells from empty droplets by their UMI counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmill.operators.joins import join_group_summary
from cellmill.operators.ordering import with_row_numbers
from cellmill.protocol import CellCallingConfig

CELL_KEY = ("sample_id", "cb")


def compute_barcode_totals(counts: DataFrame) -> DataFrame:
    """Aggregate a ``count_unique`` matrix to ``n_umis``, ``n_reads`` and ``n_genes`` per barcode."""
    return counts.groupBy(*CELL_KEY).agg(
        F.sum("n_molecules").alias("n_umis"),
        F.sum("n_reads").alias("n_reads"),
        F.count("*").alias("n_genes"),
    )


def rank_barcodes(totals: DataFrame) -> DataFrame:
    """Add ``cb_rank``, the rank of each barcode within its sample by descending ``n_umis``."""
    return with_row_numbers(
        totals, "cb_rank", [F.desc("n_umis"), "cb"], within=["sample_id"]
    )


def call_cells_by_threshold(
    totals: DataFrame, config: CellCallingConfig = CellCallingConfig()
) -> DataFrame:
    """Add the per-sample threshold ``min_umis``, and flag barcodes at or above it with ``is_cell``.

    The threshold depends only on each sample's top barcodes, so a full ranking is not needed. ``totals``
    is read twice, so it should come from a materialised matrix.
    """
    rank = F.row_number().over(
        Window.partitionBy("sample_id").orderBy(F.desc("n_umis"))
    )
    top_barcodes = totals.withColumn("rank", rank).filter(
        F.col("rank") <= config.trusted_rank
    )
    min_umis = F.greatest(
        F.round(F.min("n_umis") / config.ratio).cast("long"), F.lit(1)
    )
    thresholds = top_barcodes.groupBy("sample_id").agg(min_umis.alias("min_umis"))
    with_thresholds = join_group_summary(
        totals, thresholds, ["sample_id"], spread_by="cb"
    )
    return with_thresholds.withColumn("is_cell", F.col("n_umis") >= F.col("min_umis"))


def filter_to_cells(counts: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Keep the matrix rows of called cells. A barcode has at most one row per gene, so the join has no hot keys."""
    return counts.join(barcodes.filter("is_cell"), list(CELL_KEY), "left_semi")
