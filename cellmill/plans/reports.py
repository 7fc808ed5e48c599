"""Jobs that generate per-library QC reports and aggregate existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.operators.barcodes import has_usable_tags
from cellmill.operators.cells import (
    CELL_KEY,
    compute_barcode_totals,
    filter_to_cells,
    rank_barcodes,
    call_cells_by_threshold,
)
from cellmill.operators.counting import count_unique
from cellmill.operators.demux import LIBRARY_KEY
from cellmill.operators.libraries import pack_library_key, unpack_library_key
from cellmill.operators.summaries import (
    estimate_downsampled_yield,
    compute_outcome_statistics,
    build_report_metrics,
    summarise_libraries,
)
from cellmill.plans.counts import collapse_umis
from cellmill.plans.inputs import Inputs
from cellmill.protocol import BarcodeLayout
from cellmill.sources.folders import write_delimited
from cellmill.sources.matrix import MATRIX_FILE, write_matrices
from cellmill.sources.reports import (
    select_latest_reports,
    irregular_samples,
    parse_metrics,
    write_reports,
)
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir


def feature_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each sample's reads by outcome (unmapped, or no, one or several genes) and write ``feature_stats``."""
    statistics = checkpoint(
        compute_outcome_statistics(Inputs(spark, data_dir).assigned_reads())
    )
    path = f"{resolve_output_dir(spark, out_dir, 'feature_stats')}/feature_stats"
    write_delimited(statistics, path, order=["sample_id", "outcome"])
    return statistics


def library_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-sample QC metrics, such as valid barcodes and median genes per cell, and write ``summary`` as CSV."""
    reads = checkpoint(
        Inputs(spark, data_dir)
        .assigned_reads()
        .selectExpr(*CELL_KEY, "ur", "gene_ids", "1 as n_reads")
    )
    counts = checkpoint(count_unique(reads.filter(has_usable_tags()), CELL_KEY))
    summary = checkpoint(
        summarise_libraries(
            reads, counts, call_cells_by_threshold(compute_barcode_totals(counts))
        )
    )
    write_delimited(
        summary,
        f"{resolve_output_dir(spark, out_dir, 'library_summary')}/summary",
        ",",
        order=["sample_id"],
    )
    return summary


def saturation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's molecule count at lower depths, to assess whether deeper sequencing is worthwhile."""
    return estimate_downsampled_yield(collapse_umis(spark, data_dir))


def collect_qc_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the QC report files of all libraries into one metrics table, matching them by sample name.

    Writes ``metrics``, partitioned by section, and lists samples with a missing or duplicate report in
    ``irregular_samples``.
    """
    lines = Inputs(spark, data_dir).table("qc_report_lines")
    out = resolve_output_dir(spark, out_dir, "collect_qc_reports")
    reports = checkpoint(select_latest_reports(lines))

    def write_metrics() -> DataFrame:
        metrics = checkpoint(parse_metrics(lines, reports))
        sort_keys = [
            "sample_id",
            F.when(F.col("section") == "umi", F.length("metric")),
            "metric",
        ]
        write_delimited(metrics, f"{out}/metrics", folders=["section"], order=sort_keys)
        return metrics

    def write_irregular_samples() -> None:
        write_delimited(
            irregular_samples(reports),
            f"{out}/irregular_samples",
            order=["sample_id", "section"],
        )

    return run_concurrently(spark, write_metrics, write_irregular_samples)[0]


def write_qc_outputs(
    tagged_reads: DataFrame, out: str, layout: BarcodeLayout = BarcodeLayout()
) -> None:
    """Write each library's four QC ``reports`` and the ``filtered`` unique-count matrices of its called cells.

    ``tagged_reads`` is materialised ``tag_reads`` output in which each row represents ``n_reads`` trimmed reads.
    """
    reads = pack_library_key(tagged_reads)
    counts = checkpoint(
        count_unique(reads.filter(has_usable_tags(layout)), CELL_KEY, copies="n_reads")
    )
    barcodes = checkpoint(call_cells_by_threshold(compute_barcode_totals(counts)))

    def write_metrics() -> None:
        metrics = build_report_metrics(
            reads,
            summarise_libraries(reads, counts, barcodes, layout),
            rank_barcodes(barcodes),
        )
        write_reports(checkpoint(unpack_library_key(metrics)), f"{out}/reports")

    def write_filtered_matrices() -> None:
        cell_counts = checkpoint(unpack_library_key(filter_to_cells(counts, barcodes)))
        write_matrices(
            cell_counts,
            f"{out}/filtered",
            LIBRARY_KEY,
            "gene_id",
            {MATRIX_FILE: "n_molecules"},
        )

    run_concurrently(tagged_reads.sparkSession, write_metrics, write_filtered_matrices)
