"""Jobs that build cell-by-gene count matrices from an external aligner's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import CELL_KEY, call_cells_by_threshold
from cellmill.operators.counting import (
    MULTI_GENE_MODES,
    validate_modes,
    count_matrix,
    resolve_multi_gene,
    count_reads_per_umi,
)
from cellmill.operators.genes import (
    assign_reads,
    get_gene_spans,
    get_mirna_spans,
    hits_to_placements,
)
from cellmill.operators.hits import get_best_hits
from cellmill.operators.libraries import get_library_columns, unpack_library_key
from cellmill.operators.umis import collapse
from cellmill.plans.inputs import Inputs
from cellmill.sources.buckets import checkpoint_bucketed
from cellmill.sources.folders import write_parquet
from cellmill.sources.matrix import MATRIX_FILE, read_matrices, write_matrices
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

_SAMPLE_KEY = ("sample_id",)


def assign_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each read to the genes whose full span, including introns, overlaps any of its hits."""
    return Inputs(spark, data_dir).assigned_reads().drop("batch_no")


def collapse_umis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse UMIs one mismatch apart per cell and gene, so sequencing errors do not inflate molecule counts."""
    return collapse(
        count_reads_per_umi(Inputs(spark, data_dir).usable_reads(), CELL_KEY),
        [*CELL_KEY, "gene_id"],
    )


def collapse_umis_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse only rare UMIs into abundant ones, keeping distinct molecules separate in highly expressed genes."""
    return collapse(
        count_reads_per_umi(Inputs(spark, data_dir).usable_reads(), CELL_KEY),
        [*CELL_KEY, "gene_id"],
        "directional",
    )


def count_unique_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads, raw UMIs and molecules per cell and gene, using only reads assigned to a single gene."""
    return Inputs(spark, data_dir).unique_counts()


def multi_gene_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group multi-gene reads into molecules, each with the intersection of its reads' gene sets."""
    return resolve_multi_gene(Inputs(spark, data_dir).usable_reads(), CELL_KEY)


def count_multi_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count molecules per cell and gene, distributing multi-gene molecules uniformly (the default mode)."""
    return _count_in_mode(Inputs(spark, data_dir).usable_reads(), "Uniform")


def count_multi_prop_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count molecules per cell and gene, weighting multi-gene molecules by the cell's unique counts."""
    return _count_in_mode(Inputs(spark, data_dir).usable_reads(), "PropUnique")


def count_multi_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count molecules per cell and gene, weighting multi-gene molecules by unique plus uniformly distributed counts."""
    return _count_in_mode(Inputs(spark, data_dir).usable_reads(), "Rescue")


def count_multi_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count molecules per cell and gene, distributing multi-gene molecules by expectation-maximisation."""
    return _count_in_mode(Inputs(spark, data_dir).usable_reads(), "EM")


def write_count_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sample's unique counts to ``matrices`` and return the entries read back from those files.

    All samples share one feature list containing every annotated gene, so feature indices match across matrices.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir, 'write_count_matrix')}/matrices"
    counts = checkpoint(inputs.unique_counts())
    genes = get_gene_spans(inputs.table("gene_annotation"))
    write_matrices(
        counts,
        path,
        _SAMPLE_KEY,
        "gene_id",
        {MATRIX_FILE: "n_molecules"},
        all_features=genes,
    )
    return read_matrices(spark, path, _SAMPLE_KEY, shared_features=True).selectExpr(
        "sample_id",
        "feature_no",
        "barcode_no",
        "feature as gene_id",
        "cb",
        "bigint(value) as n_molecules",
    )


def quantify_alignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    modes: Sequence[str] = tuple(MULTI_GENE_MODES),
) -> DataFrame:
    """Build raw and cell-filtered matrices from the best hits, with one count column per multi-gene mode.

    Writes each sample's unique counts and one matrix per mode to ``raw``, and the unique counts of its
    called cells to ``filtered``.
    """
    validate_modes(modes)
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "quantify_alignments")
    records = inputs.table("sam_alignments")
    reads = assign_reads(
        hits_to_placements(get_best_hits(records), records),
        get_gene_spans(inputs.table("gene_annotation")),
    )
    counts = checkpoint(count_matrix(reads.filter(has_usable_tags()), CELL_KEY, modes))

    unique_counts = counts.filter(F.col("n_unique") > 0)
    barcodes = call_cells_by_threshold(
        unique_counts.groupBy(*CELL_KEY).agg(F.sum("n_unique").alias("n_umis"))
    ).select(*CELL_KEY, "is_cell")
    unique_file = {MATRIX_FILE: "n_unique"}
    all_files = unique_file | {
        f"matrix-{mode}.mtx": MULTI_GENE_MODES[mode] for mode in modes
    }

    def write_raw_matrices() -> None:
        write_matrices(counts, f"{out}/raw", _SAMPLE_KEY, "gene_id", all_files)

    def call_cells_and_write_filtered() -> DataFrame:
        called_counts = checkpoint(
            counts.join(barcodes, list(CELL_KEY), "left").fillna(False, ["is_cell"])
        )
        write_matrices(
            called_counts.filter("is_cell and n_unique > 0"),
            f"{out}/filtered",
            _SAMPLE_KEY,
            "gene_id",
            unique_file,
        )
        return called_counts

    called_counts, _ = run_concurrently(
        spark, call_cells_and_write_filtered, write_raw_matrices
    )
    return called_counts.select(*CELL_KEY, "gene_id", "is_cell", *all_files.values())


def count_mirna_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count molecules per cell and mature miRNA from the best hits, using the padded mature miRNA annotation.

    Writes the best hits of reads that overlap a miRNA to ``alignments``, and per-sample counts to ``matrices``.
    """
    inputs = Inputs(spark, data_dir)
    out = resolve_output_dir(spark, out_dir, "count_mirna_matrix")
    return run_mirna_branch(
        inputs.table("sam_alignments"), inputs.table("gene_annotation"), out
    )


def run_mirna_branch(records: DataFrame, annotation: DataFrame, out: str) -> DataFrame:
    """Run the ``count_mirna_matrix`` pipeline on the given alignment records."""
    library_columns = get_library_columns(records)
    hits = checkpoint_bucketed(get_best_hits(records), "read_id")
    assigned = assign_reads(
        hits_to_placements(hits, records), get_mirna_spans(annotation)
    )
    reads = checkpoint(
        assigned.filter(F.size("gene_ids") > 0).select(
            "read_id", *CELL_KEY, "ur", "gene_ids"
        )
    )

    def write_counts() -> DataFrame:
        counts = count_matrix(reads.filter(has_usable_tags()), CELL_KEY)
        counts = checkpoint(
            counts.withColumnsRenamed(
                {"gene_id": "mirna_id", MULTI_GENE_MODES["Uniform"]: "n_total"}
            )
        )
        write_matrices(
            unpack_library_key(counts),
            f"{out}/matrices",
            library_columns,
            "mirna_id",
            {MATRIX_FILE: "n_total"},
        )
        return counts

    def write_best_alignments() -> None:
        mirna_reads = reads.select("read_id", F.col("gene_ids").alias("mirna_ids"))
        best_hits_by_read = (
            hits.groupBy("read_id")
            .agg(F.collect_list("hit_no").alias("best_nos"))
            .join(mirna_reads, "read_id")
        )
        # Repartition by the join key so deduplication needs no extra shuffle. The key is read_id alone, so records
        # already bucketed by read are not shuffled. best_nos is bounded: a read has at most max_loci best hits.
        mirna_records = (
            records.repartition("read_id").join(best_hits_by_read, "read_id").distinct()
        )
        best_records = mirna_records.withColumn(
            "best_no", F.explode("best_nos")
        ).filter("hit_no = best_no")
        write_parquet(
            unpack_library_key(best_records.drop("best_no", "best_nos")),
            f"{out}/alignments",
            library_columns,
        )

    return run_concurrently(records.sparkSession, write_counts, write_best_alignments)[
        0
    ]


def _count_in_mode(reads: DataFrame, mode: str) -> DataFrame:
    return count_matrix(reads, CELL_KEY, [mode]).withColumnRenamed(
        MULTI_GENE_MODES[mode], "n_total"
    )
