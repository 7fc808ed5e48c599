"""Test the quantification jobs on a synthetic 12-read library against hand-computed expected values."""

import random

import pyarrow.parquet as pq
import pytest

from cellmill.plans import (
    alignments,
    cells,
    counts,
    demux,
    fastq,
    features,
    mapping,
    quantify,
    reads,
    reports,
    small_rna,
)
from cellmill.sources.ingest import import_table
from tests.awkward import START, reverse_complement, write_tables
from tests.compare import rows, table_rows, read_text_lines

GENOME = "".join(random.Random(5).choices("CGT", k=600))
CELL = "ACGT" * 4
OTHER_CELL = "TTGG" * 4
INDEX = "CCCCCCCC"
OTHER_INDEX = "GGGGGGGG"

# A single-exon lncRNA host gene contains a miRNA precursor. An rRNA gene is on the opposite strand.
ANNOTATION = [
    ("gene", 51, 400, "+", "host", "lncRNA", None),
    ("exon", 301, 350, "+", "host", "lncRNA", None),
    ("gene", 101, 180, "+", "pre", "pre_miRNA", None),
    ("transcript", 111, 132, "+", "pre", "pre_miRNA", "mir"),
    ("gene", 451, 500, "-", "ribo", "rRNA", None),
]
MATURE, LONGER = GENOME[110:132], GENOME[110:133]

# (raw barcode, corrected barcode, UMI, genomic locus of the insert).
READS = [
    (CELL, CELL, "AAAACCCC", (111, 132, "+")),
    (CELL, CELL, "AAAACCCC", (111, 132, "+")),
    (CELL, CELL, "AAAACCCG", (111, 132, "+")),
    (CELL, CELL, "GGGGTTTT", (111, 133, "+")),
    ("G" + CELL[1:], CELL, "CACACACA", (111, 132, "+")),
    (CELL, CELL, "TGTGTGTG", (341, 360, "+")),
    (CELL, CELL, "CTCTCTCT", (201, 220, "+")),
    (CELL, CELL, "CTCTCTCT", (201, 220, "+")),
    (CELL, CELL, "ACGNACGT", (201, 220, "+")),
    (CELL, CELL, "GGGGGGGG", None),
    (OTHER_CELL, OTHER_CELL, "AAAACCCC", (461, 480, "-")),
    ("C" * 16, None, "AAAACCCC", (491, 510, "+")),
]

# The runs supply the same reads with different input configurations. Every run uses the sample ID 's'.
RUNS = {
    "plain": None,
    "twin": "fastq",
    "delivered": "fastq",
    "bad sheet": "complete",
    "sorted only": "demux",
}

JOBS = [
    *(
        counts.assign_genes,
        features.assign_by_rounds,
        alignments.dedup_alignments,
        alignments.split_reads_by_cell,
    ),
    *(
        features.count_isomir_matrix,
        mapping.isomir_type_profile,
        alignments.rna_region_metrics,
    ),
    *(
        mapping.alignment_stats,
        reads.barcode_stats,
        reports.feature_stats,
        cells.barcode_rank,
        reports.library_summary,
    ),
    *(fastq.label_fastq_files, demux.index_hopping_report),
    *(
        small_rna.quantify_small_rna,
        small_rna.small_rna_from_fastq,
        quantify.write_qc_reports,
        quantify.launch_runs,
    ),
]


def extract_insert(locus):
    if locus is None:
        return "ACAC" * 5
    bases = GENOME[locus[0] - 1 : locus[1]]
    return bases if locus[2] == "+" else reverse_complement(bases)


def build_segments(barcode, _, umi, locus):
    return {
        "R1": barcode[:8],
        "R2": barcode[8:] + umi,
        "R3": f"GGGG{extract_insert(locus)}AAAAAAAACC",
    }


def build_multiplexed_reads(run_id, first_read_id, read_specs=READS, index=INDEX):
    for read_id, read in enumerate(read_specs, first_read_id):
        r1, r2, r3 = build_segments(*read).values()
        yield (
            read_id,
            run_id,
            1,
            1,
            *(field for seq in (r1, index, r2, r3) for field in (seq, "E" * len(seq))),
            START,
        )


def delivered(run_id):
    for segment in ("R1", "R2", "R3"):
        sequences = [build_segments(*read)[segment] for read in READS]
        lines = [
            line
            for i, seq in enumerate(sequences)
            for line in (f"@r{i:02}", seq, "+", "E" * len(seq))
        ]
        yield from (
            (f"{run_id}/p/s_S1_{segment}_001.fastq.gz", line_no, line)
            for line_no, line in enumerate(lines, 1)
        )


def build_alignment_record(read_id, _, cb, umi, locus):
    start, end, strand = locus or (None, None, None)
    sam_fields = (
        ("chr1", start, f"{end - start + 1}M", 0, 20, GENOME[start - 1 : end])
        if locus
        else (*[None] * 5, "AC")
    )
    return (
        read_id,
        1,
        "s",
        1,
        {"+": 0, "-": 16, None: 4}[strand],
        *sam_fields,
        "E" * len(sam_fields[-1]),
        cb,
        umi,
    )


def build_input_tables():
    annotation_rows = [
        (
            row_no,
            "chr1",
            None,
            *feature_fields,
            gene_id,
            None,
            biotype,
            mirna_id,
            None,
            mirna_id and "miRNA",
            None,
        )
        for row_no, (*feature_fields, gene_id, biotype, mirna_id) in enumerate(
            ANNOTATION
        )
    ]
    manifest_rows = [
        (run_id, 1, None if run_id == "bad sheet" else "p", "s", INDEX)
        for run_id in RUNS
        if run_id != "delivered"
    ]
    undetermined_row = ("x/Undetermined_S0_R1_001.fastq.gz", 1, "@")
    return {
        "sequencing_runs": [
            (run_id, None, module, None, True, 8, 8, 16, 40, START)
            for run_id, module in RUNS.items()
        ],
        "sample_manifest": [*manifest_rows, ("twin", 2, "p", "hopped", OTHER_INDEX)],
        "barcode_whitelist": [(CELL,), (OTHER_CELL,)],
        "genome_fasta": [(1, ">chr1"), (2, GENOME)],
        "gene_annotation": annotation_rows,
        "cluster_reads": [
            *(
                read
                for i, (run_id, *_) in enumerate(manifest_rows)
                for read in build_multiplexed_reads(run_id, 100 * i)
            ),
            *build_multiplexed_reads("twin", 900, READS[:1], OTHER_INDEX),
        ],
        "fastq_lines": [
            *delivered("delivered"),
            *delivered("sorted only"),
            undetermined_row,
        ],
        "sam_alignments": [
            build_alignment_record(read_id, *read) for read_id, read in enumerate(READS)
        ],
    }


@pytest.fixture(scope="module")
def lab_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("lab"), build_input_tables())


@pytest.fixture(scope="module")
def result(run, spark, lab_dir):
    """Return a function that selects columns from a job's result, optionally filtered by run_id."""
    for job in JOBS:
        run.start(job, spark, lab_dir)

    def get_result_rows(job, *columns, run_id=None):
        table = run(job, spark, lab_dir).result
        if run_id:
            return [
                row[1:]
                for row in table_rows(table, "run_id", *columns)
                if row[0] == run_id
            ]
        return table_rows(table, *columns)

    return get_result_rows


def test_assigns_reads_to_all_overlapping_genes_on_same_strand(result):
    genes_per_read = [
        gene_ids for _, gene_ids in result(counts.assign_genes, "read_id", "gene_ids")
    ]
    assert genes_per_read == [["host", "pre"]] * 5 + [["host"]] * 4 + [[], ["ribo"], []]


def test_assignment_prioritizes_small_rna_then_exons_then_introns(result):
    assignments = [
        row[1:]
        for row in result(features.assign_by_rounds, "read_id", "gene_id", "round_name")
    ]
    assert assignments[:5] == [("pre", "small")] * 5
    assert assignments[5:] == [
        ("host", "long_exon"),
        *[("host", "long_intron")] * 3,
        ("ribo", "small"),
    ]


def test_deduplicates_reads_by_position_and_valid_umi_cluster(result):
    deduplicated = result(
        alignments.dedup_alignments, "read_id", "five_prime", "n_reads"
    )
    assert deduplicated == [
        (0, 111, 3),
        (3, 111, 1),
        (4, 111, 1),
        (5, 341, 1),
        (6, 201, 2),
        (10, 480, 1),
    ]
    per_cell_counts = result(
        alignments.split_reads_by_cell, "cb", "n_reads", "n_fastq_records", "n_bases"
    )
    assert per_cell_counts == [(CELL, 5, 5, 107), (OTHER_CELL, 1, 1, 20)]


def test_counts_isomirs_per_variant_and_per_mirna(result):
    isomir_counts = result(
        features.count_isomir_matrix,
        "insert_seq",
        "cb",
        "mirna_id",
        "n_isomir",
        "n_mirna",
    )
    assert isomir_counts == [(MATURE, CELL, "mir", 2, 3), (LONGER, CELL, "mir", 1, 3)]
    type_profile = result(
        mapping.isomir_type_profile,
        "n_variants",
        "n_reads",
        "canonical_share",
        "shift3_share",
    )
    assert type_profile == [(2, 21, 17 / 21, 4 / 21)]


def test_counts_bases_per_region(result):
    region_counts = result(
        alignments.rna_region_metrics, "region", "n_bases", "n_antisense_bases"
    )
    assert region_counts == [
        ("exonic", 10, 0),
        ("intergenic", 10, 0),
        ("intronic", 181, 0),
        ("ribosomal", 30, 10),
    ]


def test_reports_statistics_for_each_pipeline_step(result):
    alignment_counts = result(
        mapping.alignment_stats,
        "n_input",
        "n_unique",
        "n_multi",
        "n_unmapped",
        run_id="plain",
    )
    assert alignment_counts == [(12, 11, 0, 1)]
    assert result(
        reads.barcode_stats, "cb_status", "umi_status", "n_reads", run_id="plain"
    ) == [
        *[("corrected", "ok", 1), ("exact", "has_n", 1), ("exact", "homopolymer", 1)],
        *[("exact", "ok", 8), ("no_match", "ok", 1)],
    ]
    outcomes = result(reports.feature_stats, "outcome", "n_reads", "n_usable_reads")
    assert outcomes == [
        ("no_gene", 1, 0),
        ("one_gene", 5, 4),
        ("several_genes", 5, 5),
        ("unmapped", 1, 0),
    ]
    assert result(cells.barcode_rank, "cb_rank", "cb", "n_umis", "n_reads") == [
        (1, CELL, 2, 3),
        (2, OTHER_CELL, 1, 1),
    ]
    assert result(reports.library_summary) == [
        ("s", 12, 0.75, 4, 3, 0.25, 2, 2, 1.5, 1, 1)
    ]


def test_labels_fastq_files_by_path(result):
    labels = set(
        result(fastq.label_fastq_files, "run_id", "project_id", "sample_id", "n_lines")
    )
    assert labels == {
        ("delivered", "p", "s", 48),
        ("sorted only", "p", "s", 48),
        ("x", *["Undetermined"] * 2, 1),
    }


def test_reports_index_hopped_molecule_for_both_samples(result):
    shared_counts = {row[:2]: row[3] for row in result(demux.index_hopping_report)}
    assert shared_counts == {
        ("plain", "s"): 0,
        ("sorted only", "s"): 0,
        ("twin", "s"): 1,
        ("twin", "hopped"): 1,
    }


@pytest.mark.parametrize(
    ("job", "run_id"),
    [
        (small_rna.quantify_small_rna, "plain"),
        (small_rna.small_rna_from_fastq, "delivered"),
    ],
)
def test_raw_reads_produce_feature_isomir_and_mirna_matrices(
    result, run, spark, lab_dir, job, run_id
):
    assert result(
        job,
        "matrix_name",
        "cb",
        "feature_id",
        "feature_detail",
        "n_molecules",
        run_id=run_id,
    ) == [
        ("feature", CELL, "host", "long_exon", 1),
        ("feature", CELL, "host", "long_intron", 1),
        ("feature", CELL, "pre", "small", 3),
        ("feature", OTHER_CELL, "ribo", "small", 1),
        ("isomir", CELL, "mir", MATURE, 2),
        ("isomir", CELL, "mir", LONGER, 1),
        ("mirna", CELL, "mir", "", 3),
    ]
    out_dir = run(job, spark, lab_dir).out
    partition = f"run_id={run_id}/sample_id=s"
    tables = ("alignments", "deduplicated", "cells/alignments")
    assert [
        pq.read_table(out_dir / table / partition).num_rows for table in tables
    ] == [12, 6, 6]
    assert read_text_lines(out_dir / "cells/fastq" / partition)[-3] == extract_insert(
        READS[10][-1]
    )
    assert read_text_lines(
        out_dir / "mirna/matrices/libraries" / partition / "file=matrix.mtx"
    )[1:] == ["1 1 1", "1 1 3.0"]


def test_basecalls_produce_same_matrices_as_raw_reads(spark, result, tmp_path):
    clusters = [
        (r1 + INDEX + r2 + r3).ljust(72, "C")
        for r1, r2, r3 in (build_segments(*read).values() for read in READS)
    ]
    cycles = [
        bytes(0 if base == "N" else 4 * 36 + "ACGT".index(base) for base in cycle)
        for cycle in zip(*clusters)
    ]
    files = [bytes(12) + b"\1" * len(READS), *(bytes(4) + cycle for cycle in cycles)]
    tile_rows = [
        ("plain", 1, 1, cycle_no, content, START)
        for cycle_no, content in enumerate(files)
    ]
    counts_df = small_rna.small_rna_from_basecalls(
        spark,
        write_tables(tmp_path, build_input_tables() | {"basecall_files": tile_rows}),
    )
    assert rows(counts_df) == [
        row for row in result(small_rna.quantify_small_rna) if row[0] == "plain"
    ]


def test_qc_reports_round_trip(result, run, spark, lab_dir, tmp_path):
    metrics = result(
        quantify.write_qc_reports, "section", "metric", "metric_value", run_id="plain"
    )
    metric_values = [value for _, _, value in metrics]
    assert metric_values[:11] == [0, 1, 8, 1, 1, 1, 0, 1, 5, 5, 1]
    assert metric_values[11:] == [1, 1.5, 2, 4, 2, 3, 12, 1, 0.25, 0.75, 2, 1]

    out_dir = run(quantify.write_qc_reports, spark, lab_dir).out
    assert read_text_lines(
        out_dir / "reports/run_id=plain/file=s_UMIperCellSorted.txt"
    ) == ["1\t2", "2\t1"]
    assert read_text_lines(
        out_dir / "filtered/libraries/run_id=plain/sample_id=s/file=matrix.mtx"
    )[2:] == ["1 1 2", "2 2 1"]
    import_table(spark, "qc_report_lines", str(out_dir / "reports"), str(tmp_path))
    imported_df = reports.collect_qc_reports(spark, str(tmp_path)).filter(
        "sample_id = 's'"
    )
    assert rows(imported_df, "section", "metric", "metric_value") == metrics


def test_launch_runs_quantifies_each_input_or_reports_skip_reason(result):
    """Each library has 7 molecules: 2 from the host gene, 1 rRNA and 4 multi-gene, whose UMIs are not collapsed."""
    assert result(
        quantify.launch_runs,
        "run_id",
        "status",
        "sheet_status",
        "unused_inputs",
        "n_molecules",
    ) == [
        ("bad sheet", "rejected_sheet", "missing_value", ["cluster_reads"], 0),
        ("delivered", "ok", None, [], 7),
        ("plain", "ok", "ok", [], 7),
        ("sorted only", "unused_input", "ok", ["fastq_lines"], 0),
        ("twin", "ok", "ok", [], 8),
    ]


def test_computes_multiple_counting_modes_from_one_alignment(spark, lab_dir, tmp_path):
    counts_df = quantify.quantify_reads(
        spark, lab_dir, str(tmp_path), mode=["Uniform", "PropUnique"]
    )
    assert rows(
        counts_df.filter("run_id = 'plain'"),
        "gene_id",
        "n_unique",
        "n_total",
        "n_prop_unique",
    ) == [
        ("host", 2, 4, 6),
        ("pre", 0, 2, 0),
        ("ribo", 1, 1, 1),
    ]
    assert (
        tmp_path
        / "matrices/libraries/run_id=plain/sample_id=s/file=matrix-PropUnique.mtx"
    ).exists()


def test_writes_index_fastq_when_enabled(spark, lab_dir):
    index_stats_df = demux.write_sample_fastq(spark, lab_dir, index_fastq=True).filter(
        "run_id = 'plain' and segment = 'I1'"
    )
    assert rows(index_stats_df, "n_records", "n_bases") == [(12, 96)]
