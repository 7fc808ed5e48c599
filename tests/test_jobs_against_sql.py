"""Compare each job that can be expressed in SQL with its reference query, run in DuckDB."""

import pytest

from cellmill.plans import (
    alignments,
    alignments_sql,
    annotation,
    annotation_sql,
    basecalls,
    basecalls_sql,
    catalogues,
    catalogues_sql,
    cells,
    cells_sql,
    counts,
    counts_sql,
    demux,
    demux_sql,
    fastq,
    fastq_sql,
    features,
    features_sql,
    mapping,
    mapping_sql,
    populations,
    populations_sql,
    quantify,
    quantify_sql,
    reads,
    reads_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    small_rna,
    small_rna_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    runs.dispatch_runs: runs_sql.DISPATCH_RUNS_SQL,
    runs.validate_manifest: runs_sql.VALIDATE_MANIFEST_SQL,
    runs.convert_sample_sheets: runs_sql.CONVERT_SAMPLE_SHEETS_SQL,
    basecalls.decode_basecalls: basecalls_sql.DECODE_BASECALLS_SQL,
    basecalls.cycle_quality_profile: basecalls_sql.CYCLE_QUALITY_PROFILE_SQL,
    basecalls.demux_run: basecalls_sql.DEMUX_RUN_SQL,
    demux.demultiplex_reads: demux_sql.DEMULTIPLEX_READS_SQL,
    demux.demux_stats: demux_sql.DEMUX_STATS_SQL,
    demux.top_unknown_indexes: demux_sql.TOP_UNKNOWN_INDEXES_SQL,
    demux.index_hopping_report: demux_sql.INDEX_HOPPING_REPORT_SQL,
    demux.write_sample_fastq: demux_sql.WRITE_SAMPLE_FASTQ_SQL,
    reads.extract_barcodes: reads_sql.EXTRACT_BARCODES_SQL,
    reads.correct_barcodes: reads_sql.CORRECT_BARCODES_SQL,
    reads.barcode_stats: reads_sql.BARCODE_STATS_SQL,
    reads.trim_cdna_reads: reads_sql.TRIM_CDNA_READS_SQL,
    reads.trim_adapters_with_errors: reads_sql.TRIM_ADAPTERS_WITH_ERRORS_SQL,
    reads.insert_length_profile: reads_sql.INSERT_LENGTH_PROFILE_SQL,
    reads.collapse_inserts: reads_sql.COLLAPSE_INSERTS_SQL,
    fastq.label_fastq_files: fastq_sql.LABEL_FASTQ_FILES_SQL,
    fastq.read_fastq_records: fastq_sql.READ_FASTQ_RECORDS_SQL,
    fastq.merge_fastq_mates: fastq_sql.MERGE_FASTQ_MATES_SQL,
    mapping.read_genome_fasta: mapping_sql.READ_GENOME_FASTA_SQL,
    mapping.align_reads: mapping_sql.ALIGN_READS_SQL,
    mapping.realign_with_indels: mapping_sql.REALIGN_WITH_INDELS_SQL,
    mapping.unmapped_reads: mapping_sql.UNMAPPED_READS_SQL,
    mapping.alignment_stats: mapping_sql.ALIGNMENT_STATS_SQL,
    mapping.annotate_isomirs: mapping_sql.ANNOTATE_ISOMIRS_SQL,
    mapping.isomir_type_profile: mapping_sql.ISOMIR_TYPE_PROFILE_SQL,
    mapping.align_and_tag_reads: mapping_sql.ALIGN_AND_TAG_READS_SQL,
    quantify.quantify_reads: quantify_sql.QUANTIFY_READS_SQL,
    quantify.quantify_with_indels: quantify_sql.QUANTIFY_WITH_INDELS_SQL,
    quantify.quantify_fastq: quantify_sql.QUANTIFY_FASTQ_SQL,
    quantify.complete_run: quantify_sql.COMPLETE_RUN_SQL,
    quantify.launch_runs: quantify_sql.LAUNCH_RUNS_SQL,
    quantify.write_qc_reports: quantify_sql.WRITE_QC_REPORTS_SQL,
    small_rna.quantify_small_rna: small_rna_sql.QUANTIFY_SMALL_RNA_SQL,
    small_rna.small_rna_from_fastq: small_rna_sql.SMALL_RNA_FROM_FASTQ_SQL,
    small_rna.small_rna_from_basecalls: small_rna_sql.SMALL_RNA_FROM_BASECALLS_SQL,
    alignments.rna_region_metrics: alignments_sql.RNA_REGION_METRICS_SQL,
    populations.find_marker_genes: populations_sql.FIND_MARKER_GENES_SQL,
    annotation.export_transcript_models: annotation_sql.EXPORT_TRANSCRIPT_MODELS_SQL,
    alignments.read_sam_alignments: alignments_sql.READ_SAM_ALIGNMENTS_SQL,
    alignments.write_sorted_alignments: alignments_sql.WRITE_SORTED_ALIGNMENTS_SQL,
    alignments.filter_alignments: alignments_sql.FILTER_ALIGNMENTS_SQL,
    alignments.select_best_hits: alignments_sql.SELECT_BEST_HITS_SQL,
    alignments.strand_coverage: alignments_sql.STRAND_COVERAGE_SQL,
    alignments.annotation_coverage: alignments_sql.ANNOTATION_COVERAGE_SQL,
    alignments.unannotated_loci: alignments_sql.UNANNOTATED_LOCI_SQL,
    alignments.dedup_alignments: alignments_sql.DEDUP_ALIGNMENTS_SQL,
    alignments.split_reads_by_cell: alignments_sql.SPLIT_READS_BY_CELL_SQL,
    counts.assign_genes: counts_sql.ASSIGN_GENES_SQL,
    counts.collapse_umis: counts_sql.COLLAPSE_UMIS_SQL,
    counts.collapse_umis_directional: counts_sql.COLLAPSE_UMIS_DIRECTIONAL_SQL,
    counts.count_unique_matrix: counts_sql.COUNT_UNIQUE_MATRIX_SQL,
    counts.multi_gene_molecules: counts_sql.MULTI_GENE_MOLECULES_SQL,
    counts.count_multi_uniform: counts_sql.COUNT_MULTI_UNIFORM_SQL,
    counts.count_multi_prop_unique: counts_sql.COUNT_MULTI_PROP_UNIQUE_SQL,
    counts.count_multi_rescue: counts_sql.COUNT_MULTI_RESCUE_SQL,
    counts.count_multi_em: counts_sql.COUNT_MULTI_EM_SQL,
    counts.write_count_matrix: counts_sql.WRITE_COUNT_MATRIX_SQL,
    counts.quantify_alignments: counts_sql.QUANTIFY_ALIGNMENTS_SQL,
    counts.count_mirna_matrix: counts_sql.COUNT_MIRNA_MATRIX_SQL,
    features.assign_by_rounds: features_sql.ASSIGN_BY_ROUNDS_SQL,
    features.group_features: features_sql.GROUP_FEATURES_SQL,
    features.count_feature_matrix: features_sql.COUNT_FEATURE_MATRIX_SQL,
    features.count_isomir_matrix: features_sql.COUNT_ISOMIR_MATRIX_SQL,
    cells.barcode_rank: cells_sql.BARCODE_RANK_SQL,
    cells.call_cells: cells_sql.CALL_CELLS_SQL,
    cells.fit_droplet_mixture: cells_sql.FIT_DROPLET_MIXTURE_SQL,
    cells.cell_biotype_profile: cells_sql.CELL_BIOTYPE_PROFILE_SQL,
    cells.pseudobulk_counts: cells_sql.PSEUDOBULK_COUNTS_SQL,
    reports.feature_stats: reports_sql.FEATURE_STATS_SQL,
    reports.library_summary: reports_sql.LIBRARY_SUMMARY_SQL,
    reports.saturation_curve: reports_sql.SATURATION_CURVE_SQL,
    reports.collect_qc_reports: reports_sql.COLLECT_QC_REPORTS_SQL,
    catalogues.read_gff3_features: catalogues_sql.READ_GFF3_FEATURES_SQL,
    catalogues.read_gtf_features: catalogues_sql.READ_GTF_FEATURES_SQL,
    catalogues.resolve_feature_parents: catalogues_sql.RESOLVE_FEATURE_PARENTS_SQL,
    catalogues.make_names_unique: catalogues_sql.MAKE_NAMES_UNIQUE_SQL,
    catalogues.build_mirbase_gtf: catalogues_sql.BUILD_MIRBASE_GTF_SQL,
    catalogues.build_mirgenedb_gtf: catalogues_sql.BUILD_MIRGENEDB_GTF_SQL,
    catalogues.build_gencode_gtf: catalogues_sql.BUILD_GENCODE_GTF_SQL,
    catalogues.build_refseq_rrna_gtf: catalogues_sql.BUILD_REFSEQ_RRNA_GTF_SQL,
    catalogues.refseq_contig_map: catalogues_sql.REFSEQ_CONTIG_MAP_SQL,
    catalogues.build_mature_mirna_gtf: catalogues_sql.BUILD_MATURE_MIRNA_GTF_SQL,
    catalogues.trna_fragment_genes: catalogues_sql.TRNA_FRAGMENT_GENES_SQL,
    catalogues.pirna_genes: catalogues_sql.PIRNA_GENES_SQL,
    catalogues.build_dashr_gtf: catalogues_sql.BUILD_DASHR_GTF_SQL,
    annotation.build_combined_annotation: annotation_sql.BUILD_COMBINED_ANNOTATION_SQL,
    annotation.build_biotype_rounds: annotation_sql.BUILD_BIOTYPE_ROUNDS_SQL,
    annotation.mask_rrna_overlaps: annotation_sql.MASK_RRNA_OVERLAPS_SQL,
    annotation.rrna_without_overlap: annotation_sql.RRNA_WITHOUT_OVERLAP_SQL,
    annotation.small_rna_host_genes: annotation_sql.SMALL_RNA_HOST_GENES_SQL,
    annotation.audit_gene_ids: annotation_sql.AUDIT_GENE_IDS_SQL,
    annotation.compare_mirna_catalogues: annotation_sql.COMPARE_MIRNA_CATALOGUES_SQL,
}

# Together, these jobs cover every operator and every writer.
END_TO_END_WORKFLOWS = [
    quantify.launch_runs,
    quantify.write_qc_reports,
    small_rna.quantify_small_rna,
    populations.find_marker_genes,
    mapping.align_and_tag_reads,
    demux.write_sample_fastq,
    alignments.split_reads_by_cell,
    alignments.unannotated_loci,
    counts.quantify_alignments,
    counts.write_count_matrix,
    features.count_feature_matrix,
    features.count_isomir_matrix,
    annotation.small_rna_host_genes,
    reads.trim_adapters_with_errors,
    mapping.realign_with_indels,
    alignments.annotation_coverage,
    catalogues.resolve_feature_parents,
    quantify.quantify_with_indels,
]


def check(job, all_jobs, run, session, data_dir):
    remaining_jobs = all_jobs[all_jobs.index(job) :]
    for pending_job in remaining_jobs[:8]:
        run.start(pending_job, session, data_dir)
    expected = run_sql(data_dir, SQL_BY_JOB[job])
    assert_same_rows(run(job, session, data_dir).result, expected)
    return expected


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_edge_cases(job, run, spark, awkward_dir):
    assert check(job, list(SQL_BY_JOB), run, spark, awkward_dir).num_rows > 0


@pytest.mark.parametrize("job", END_TO_END_WORKFLOWS)
def test_matches_sql_on_realistic_data_without_broadcasts(
    job, run, spark_at_scale, sample_dir
):
    assert (
        check(job, END_TO_END_WORKFLOWS, run, spark_at_scale, sample_dir).num_rows > 0
    )


@pytest.mark.parametrize("job", END_TO_END_WORKFLOWS)
def test_matches_sql_on_empty_tables(job, run, spark, empty_dir):
    check(job, END_TO_END_WORKFLOWS, run, spark, empty_dir)
