"""Per-sample and per-cell metrics for assessing and comparing libraries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import CELL_KEY, filter_to_cells
from cellmill.operators.columns import fraction_of_group_total
from cellmill.operators.genes import get_gene_attribute
from cellmill.operators.joins import lookup_join
from cellmill.protocol import BarcodeLayout

OUTCOMES = ("unmapped", "no_gene", "one_gene", "several_genes")
TAG_OUTCOMES = (
    "exact",
    "corrected",
    "ambiguous",
    "no_match",
    "too_short",
    "has_n",
    "homopolymer",
)
DEPTH_PERCENTS = tuple(range(10, 101, 10))


def compute_outcome_statistics(reads: DataFrame) -> DataFrame:
    """Count assigned reads per sample and outcome, including outcomes with zero reads."""
    outcome_no = F.when(F.col("n_hits") == 0, 0).otherwise(
        F.least(F.size("gene_ids"), F.lit(2)) + 1
    )

    def aggregate_outcome(outcome_index: int, outcome: str) -> Column:
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.count_if(F.col("outcome_no") == outcome_index).alias("n_reads"),
            F.count_if(
                (F.col("outcome_no") == outcome_index) & F.col("is_usable")
            ).alias("n_usable_reads"),
        )

    return (
        reads.select(
            "sample_id",
            outcome_no.alias("outcome_no"),
            has_usable_tags().alias("is_usable"),
        )
        .groupBy("sample_id")
        .agg(
            F.array(*(aggregate_outcome(*item) for item in enumerate(OUTCOMES))).alias(
                "tallies"
            ),
            F.count("*").alias("n"),
        )
        .select("sample_id", F.inline("tallies"), "n")
        .withColumn("sample_share", F.col("n_reads") / F.col("n"))
        .drop("n")
    )


def summarise_libraries(
    reads: DataFrame,
    counts: DataFrame,
    barcodes: DataFrame,
    layout: BarcodeLayout = BarcodeLayout(),
) -> DataFrame:
    """Compute one row of summary metrics per sample from its assigned reads, unique counts and called barcodes.

    Each row of ``reads`` represents ``n_reads`` identical reads. The medians are exact, which is affordable
    because they need one counter per distinct value and the cardinality is low.
    """
    is_cell = F.col("is_cell")
    n_reads = F.sum("n_reads")
    n_valid = F.sum(F.col("n_reads") * has_usable_tags(layout).cast("int"))
    read_metrics = reads.groupBy("sample_id").agg(
        n_reads.alias("n_reads"), (n_valid / n_reads).alias("valid_share")
    )
    barcode_metrics = barcodes.groupBy("sample_id").agg(
        F.sum("n_reads").alias("n_gene_reads"),
        F.sum("n_umis").alias("n_molecules"),
        (1 - F.sum("n_umis") / F.sum("n_reads")).alias("saturation"),
        F.count_if(is_cell).alias("n_cells"),
        F.median(F.when(is_cell, F.col("n_umis"))).alias("median_umis"),
        F.median(F.when(is_cell, F.col("n_genes"))).alias("median_genes"),
        (F.sum(F.when(is_cell, F.col("n_reads"))) / F.sum("n_reads")).alias(
            "reads_in_cells_share"
        ),
    )
    gene_metrics = (
        filter_to_cells(counts, barcodes)
        .groupBy("sample_id")
        .agg(F.count_distinct("gene_id").alias("n_genes_detected"))
    )
    return (
        read_metrics.join(barcode_metrics, "sample_id", "left")
        .join(gene_metrics, "sample_id", "left")
        .fillna(0, ["n_gene_reads", "n_molecules", "n_cells", "n_genes_detected"])
        .select(
            "sample_id",
            "n_reads",
            "valid_share",
            "n_gene_reads",
            "n_molecules",
            "saturation",
            "n_cells",
            "n_genes_detected",
            "median_umis",
            "median_genes",
            "reads_in_cells_share",
        )
    )


def build_report_metrics(
    reads: DataFrame, summary: DataFrame, ranked_barcodes: DataFrame
) -> DataFrame:
    """Build each sample's four QC reports as rows of ``section``, ``line_no``, ``metric`` and string ``value``.

    ``reads`` is the output of ``tag_reads`` with an ``n_reads`` column, ``summary`` comes from
    ``summarise_libraries`` and ``ranked_barcodes`` from ``rank_barcodes``. A read with a valid barcode but an
    invalid UMI is counted under its UMI status.
    """

    def build_section(section: str, metrics: Mapping[str, Column]) -> list[Column]:
        return [
            F.struct(
                F.lit(section).alias("section"),
                F.lit(line_no).cast("long").alias("line_no"),
                F.lit(metric).alias("metric"),
                value.cast("string").alias("value"),
            )
            for line_no, (metric, value) in enumerate(metrics.items(), 1)
        ]

    def count_by_outcome(outcome: Column, names: Sequence[str]) -> dict[str, Column]:
        return {
            name: F.sum(F.when(outcome == name, F.col("n_reads")).otherwise(0))
            for name in names
        }

    tag_outcome = F.expr(
        "if(cb is not null and umi_status != 'ok', umi_status, cb_status)"
    )
    gene_outcome = F.get(
        F.lit(list(OUTCOMES)),
        F.expr("if(gene_ids is null, 0, least(size(gene_ids), 2) + 1)"),
    )
    outcome_lines = [
        *build_section("barcode", count_by_outcome(tag_outcome, TAG_OUTCOMES)),
        *build_section("feature", count_by_outcome(gene_outcome, OUTCOMES)),
    ]
    summary_lines = build_section(
        "summary", {name: F.col(name) for name in summary.drop("sample_id").columns}
    )
    return (
        reads.groupBy("sample_id")
        .agg(F.array(*outcome_lines).alias("lines"))
        .union(summary.select("sample_id", F.array(*summary_lines)))
        .select("sample_id", F.inline("lines"))
        .union(
            ranked_barcodes.selectExpr(
                "sample_id", "'umi'", "cb_rank", "string(cb_rank)", "string(n_umis)"
            )
        )
    )


def compute_biotype_profile(cell_counts: DataFrame, annotation: DataFrame) -> DataFrame:
    """Count molecules and genes per cell and ``biotype``, with each biotype's fraction of the cell's molecules."""
    counts_with_biotype = lookup_join(
        cell_counts, get_gene_attribute(annotation, "gene_biotype"), ["gene_id"]
    )
    totals = counts_with_biotype.groupBy(
        *CELL_KEY, F.coalesce("gene_biotype", F.lit("unknown")).alias("biotype")
    ).agg(F.sum("n_molecules").alias("n_molecules"), F.count("*").alias("n_genes"))
    return totals.withColumn(
        "cell_share", fraction_of_group_total("n_molecules", CELL_KEY)
    )


def compute_pseudobulk(counts: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Sum ``n_total`` per gene over each sample's cells, and add the detection rate and counts per million."""
    counts_by_gene = filter_to_cells(counts, barcodes).groupBy("sample_id", "gene_id")
    gene_totals = counts_by_gene.agg(
        F.sum("n_total").alias("n_total"), F.count("*").alias("n_cells")
    )
    cells_per_sample = (
        barcodes.filter("is_cell")
        .groupBy("sample_id")
        .agg(F.count("*").alias("all_cells"))
    )
    normalised_columns = {
        "detected_share": F.col("n_cells") / F.col("all_cells"),
        "per_million": 1_000_000 * fraction_of_group_total("n_total", ["sample_id"]),
    }
    return (
        gene_totals.join(cells_per_sample, "sample_id")
        .withColumns(normalised_columns)
        .drop("all_cells")
    )


def estimate_downsampled_yield(collapsed_umis: DataFrame) -> DataFrame:
    """Compute each sample's expected read and molecule counts when downsampled to fractions of its depth.

    If each read is sampled with probability p, a molecule with k reads is detected unless all k are dropped.
    The saturation curve can therefore be computed exactly from the histogram of reads per molecule.
    """
    molecules = collapsed_umis.groupBy(*CELL_KEY, "gene_id", "ub").agg(
        F.sum("n_reads").alias("k")
    )
    sampling_rate = F.col("depth_percent") / 100
    k = F.col("k")
    n_molecules = F.col("count")
    return (
        molecules.groupBy("sample_id", "k")
        .count()
        .withColumn("depth_percent", F.explode(F.lit(list(DEPTH_PERCENTS))))
        .groupBy("sample_id", "depth_percent")
        .agg(
            (sampling_rate * F.sum(n_molecules * k)).alias("expected_reads"),
            F.sum(n_molecules * (1 - F.pow(1 - sampling_rate, k))).alias(
                "expected_molecules"
            ),
        )
    )
