"""Tests that each job's output files are consistent with its returned result."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmill.plans import (
    alignments,
    annotation,
    basecalls,
    catalogues,
    cells,
    counts,
    demux,
    fastq,
    features,
    mapping,
    quantify,
    reads,
    reports,
    runs,
)
from cellmill.sources.matrix import read_matrices
from tests.compare import read_delimited_rows, rows, run_sql, read_text_lines


@pytest.fixture
def finished(run, spark, awkward_dir):
    return lambda job: run(job, spark, awkward_dir)


def to_sorted_tuples(table, *columns):
    return sorted(zip(*(table[column].to_pylist() for column in columns)))


def read_parquet_rows(directory):
    return [
        row
        for part in sorted(directory.rglob("part-*"))
        for row in pq.ParquetFile(part).read().to_pylist()
    ]


def read_matrix_entries(directory, filename="matrix.mtx"):
    """Parse one library's Matrix Market file without Spark, validating the dimensions in its header."""
    feature_list, barcode_list = (
        read_text_lines(directory / f"file={axis}.tsv")
        for axis in ("features", "barcodes")
    )
    banner, size_line, *entries = read_text_lines(directory / f"file={filename}")
    assert banner.startswith("%%MatrixMarket matrix coordinate")
    assert size_line == f"{len(feature_list)} {len(barcode_list)} {len(entries)}"
    return {
        (barcode_list[int(column) - 1], feature_list[int(row) - 1]): float(value)
        for row, column, value in map(str.split, entries)
    }


def test_sample_sheet_is_single_csv_with_ten_fields(finished):
    job_run = finished(runs.convert_sample_sheets)
    (sheet_path,) = (job_run.out / "sample_sheets/run_id=exact").glob("part-*")
    with sheet_path.open(newline="") as file:
        lines = list(csv.reader(file))
    assert len(lines) == 21 and {len(line) for line in lines} == {10}
    assert [line[0] for line in lines[17:]] == [
        "[Data]",
        "Sample_ID",
        "a=b%41~+*",
        "two\nlines",
    ]
    assert {
        row["run_id"] for row in read_delimited_rows(job_run.out / "refused_runs")
    } == {"gappy"}


def test_manifest_validation_reports_invalid_rows_and_index_collisions(finished):
    job_run = finished(runs.validate_manifest)
    collisions_by_run = Counter()
    for row in read_delimited_rows(job_run.out / "colliding_indexes"):
        collisions_by_run[row["run_id"]] += int(row["n_pairs"])
    assert collisions_by_run == Counter(
        dict(to_sorted_tuples(job_run.result, "run_id", "n_collisions"))
    )
    errors = {
        (row["run_id"], row["fault"])
        for row in read_delimited_rows(job_run.out / "faulty_rows")
    }
    assert {("gappy", "missing_value"), ("ragged", "malformed_index")} <= errors


def test_invalid_tiles_are_quarantined_with_reason(finished):
    reasons = Counter(
        row["reason"]
        for row in read_delimited_rows(
            finished(basecalls.decode_basecalls).out / "unsound_tiles"
        )
    )
    assert reasons == {
        "unknown_run": 2,
        "missing_cycles": 2,
        "missing_filter": 1,
        "unequal_sizes": 2,
    }


def test_demux_run_writes_all_outputs(finished):
    job_run = finished(basecalls.demux_run)
    assert {
        row["run_id"]: row["status"]
        for row in read_delimited_rows(job_run.out / "rejected_runs")
    } == {
        "cased": "bad_sequencer",
        "padded": "bad_module",
        "colliding": "index_collision",
        "gappy": "missing_value",
        "ragged": "bad_index",
        "sheetless": "no_sheet",
        "idle": "no_sheet",
    }
    assert len(read_delimited_rows(job_run.out / "unsound_tiles")) == 5
    assert len(list(job_run.out.glob("sample_sheets/run_id=*"))) == 4
    assert (
        sum(
            int(row["n_reads"])
            for row in read_delimited_rows(job_run.out / "lane_statistics")
        )
        == job_run.result.num_rows
    )
    requested_run_ids = [
        run_id
        for run_id in job_run.result["run_id"].to_pylist()
        if run_id in ("plain", "exact")
    ]
    assert sum(
        len(read_text_lines(segment_dir))
        for segment_dir in job_run.out.glob("fastq/*/*/*/segment=R3")
    ) == 4 * len(requested_run_ids)


def test_fastq_segments_have_same_read_order(finished):
    for job, n_segments in [
        (demux.write_sample_fastq, 3),
        (fastq.merge_fastq_mates, 2),
    ]:
        sample_paths = list(
            finished(job).out.glob("fastq/run_id=*/project_id=*/sample_id=*")
        )
        assert any(
            sample_path.parent.name == "project_id=Undetermined"
            for sample_path in sample_paths
        )
        for sample_path in sample_paths:
            read_names = [
                read_text_lines(segment_dir)[::4]
                for segment_dir in sample_path.iterdir()
            ]
            assert read_names == read_names[:1] * n_segments


def test_every_fastq_record_is_either_valid_or_quarantined(finished, awkward_dir):
    job_run = finished(fastq.read_fastq_records)
    file_paths = finished(fastq.label_fastq_files).result["file_path"].to_pylist()
    all_records = run_sql(
        awkward_dir,
        "SELECT DISTINCT file_path, (line_no + 3) // 4 AS record_no FROM fastq_lines",
    )
    quarantined = read_parquet_rows(job_run.out / "broken_records")
    processed = to_sorted_tuples(job_run.result, "file_path", "record_no") + [
        (row["file_path"], row["record_no"]) for row in quarantined
    ]
    assert sorted(processed) == [
        record
        for record in to_sorted_tuples(all_records, "file_path", "record_no")
        if record[0] in file_paths
    ]
    assert {row["reason"] for row in quarantined} == {
        "missing_lines",
        "bad_header",
        "bad_separator",
        "unequal_lengths",
    }
    assert read_parquet_rows(finished(fastq.merge_fastq_mates).out / "orphan_reads")


def test_tagged_alignments_are_sorted_with_unmapped_reads_last(finished):
    job_run = finished(mapping.align_and_tag_reads)
    written_rows = read_parquet_rows(
        job_run.out / "alignments/run_id=plain/sample_id=0042"
    )
    sort_keys = [
        (row["seqname"] is None, row["seqname"], row["start_pos"])
        for row in written_rows
    ]
    assert sort_keys == sorted(sort_keys) and all(
        row["insert_seq"] for row in written_rows
    )
    unmapped_lines = read_text_lines(
        job_run.out / "unmapped/run_id=plain/sample_id=0042/segment=cdna"
    )
    assert sorted(unmapped_lines[::4]) == sorted(
        f"@{row['read_id']}" for row in written_rows if row["nh"] == 0
    )


def test_unmapped_reads_are_written_with_their_barcode_reads(finished):
    job_run = finished(mapping.unmapped_reads)
    for segment in ("cdna", "bc"):
        n_lines = sum(
            len(read_text_lines(segment_dir))
            for segment_dir in job_run.out.glob(f"unmapped/*/segment={segment}")
        )
        assert n_lines == 4 * job_run.result.num_rows


def test_library_matrices_match_returned_counts(finished, spark):
    job_run = finished(quantify.quantify_reads)
    matrices_df = read_matrices(
        spark, str(job_run.out / "matrices"), ["run_id", "sample_id"]
    )
    assert rows(
        matrices_df, "run_id", "sample_id", "cb", "feature", "value"
    ) == to_sorted_tuples(
        job_run.result, "run_id", "sample_id", "cb", "gene_id", "n_total"
    )


def test_stage_counts_start_at_raw_read_count_and_never_increase(finished):
    stage_counts = [
        [int(n) for n in list(row.values())[2:]]
        for row in read_delimited_rows(
            finished(quantify.quantify_reads).out / "stage_counts"
        )
    ]
    assert all(
        library_counts == sorted(library_counts, reverse=True)
        for library_counts in stage_counts
    )
    assert sorted(
        tuple(library_counts[:2]) for library_counts in stage_counts
    ) == to_sorted_tuples(finished(mapping.alignment_stats).result, "n_raw", "n_input")


def test_writes_raw_matrix_per_mode_and_filtered_cell_matrix(finished):
    job_run = finished(counts.quantify_alignments)
    result_rows = [
        row for row in job_run.result.to_pylist() if row["sample_id"] == "0042"
    ]
    for filename, column in [
        ("matrix.mtx", "n_unique"),
        ("matrix-PropUnique.mtx", "n_prop_unique"),
        ("matrix-EM.mtx", "n_em"),
    ]:
        entries = read_matrix_entries(
            job_run.out / "raw/libraries/sample_id=0042", filename
        )
        assert sorted(entries.values()) == sorted(
            row[column] for row in result_rows if row[column]
        )
    filtered_entries = read_matrix_entries(
        job_run.out / "filtered/libraries/sample_id=0042"
    )
    assert {cb for cb, _ in filtered_entries} == {
        row["cb"] for row in result_rows if row["is_cell"]
    }


@pytest.mark.parametrize(
    ("job", "folder", "column"),
    [
        (counts.count_mirna_matrix, "matrices", "n_total"),
        (features.count_feature_matrix, "matrices", "n_molecules"),
        (features.count_isomir_matrix, "isomir_matrices", "n_isomir"),
        (features.count_isomir_matrix, "mirna_matrices", "n_isomir"),
    ],
)
def test_matrix_totals_match_returned_molecule_counts(finished, job, folder, column):
    job_run = finished(job)
    expected_total = sum(
        row[column] for row in job_run.result.to_pylist() if row["sample_id"] == "0042"
    )
    assert sum(
        read_matrix_entries(job_run.out / folder / "libraries/sample_id=0042").values()
    ) == pytest.approx(expected_total)


def test_filtered_matrices_match_called_cells(finished, spark):
    job_run = finished(cells.call_cells)
    totals_df = (
        read_matrices(spark, str(job_run.out / "filtered"), ["sample_id"])
        .groupBy("sample_id", "cb")
        .agg(F.sum("value"))
    )
    assert rows(totals_df) == to_sorted_tuples(
        job_run.result.filter(job_run.result["is_cell"]), "sample_id", "cb", "n_umis"
    )


def test_barcode_rank_curve_is_written_in_rank_order(finished):
    job_run = finished(cells.barcode_rank)
    expected_lines = [
        f"{rank}\t{n}"
        for sample, rank, n in to_sorted_tuples(
            job_run.result, "sample_id", "cb_rank", "n_umis"
        )
        if sample == "0042"
    ]
    assert (
        read_text_lines(job_run.out / "umis_per_barcode/sample_id=0042")
        == expected_lines
    )


def test_deduplication_writes_each_alignment_of_retained_reads_once(
    finished, awkward_dir
):
    job_run = finished(alignments.dedup_alignments)
    retained_read_ids = set(job_run.result["read_id"].to_pylist())
    input_keys = to_sorted_tuples(
        run_sql(awkward_dir, "SELECT DISTINCT read_id, hit_no FROM sam_alignments"),
        "read_id",
        "hit_no",
    )
    written_keys = sorted(
        (row["read_id"], row["hit_no"])
        for row in read_parquet_rows(job_run.out / "deduplicated")
    )
    assert written_keys == [key for key in input_keys if key[0] in retained_read_ids]
    dedup_stats = read_delimited_rows(job_run.out / "dedup_stats")
    assert sum(int(row["n_reads_in"]) for row in dedup_stats) == len(dict(input_keys))
    assert sum(int(row["n_reads_kept"]) for row in dedup_stats) == len(
        retained_read_ids
    )


def test_combined_gtf_is_gzipped_and_sorted(finished):
    job_run = finished(annotation.build_combined_annotation)
    assert all(part.suffix == ".gz" for part in (job_run.out / "gtf").glob("part-*"))
    written_keys = [
        (fields[0], fields[2], int(fields[3]))
        for fields in (
            line.split("\t") for line in read_text_lines(job_run.out / "gtf")
        )
    ]
    assert written_keys == [
        row[1:]
        for row in to_sorted_tuples(
            job_run.result, "sort_no", "seqname", "feature_type", "start_pos"
        )
    ]
    biotypes = [
        row["biotype"]
        for row in read_delimited_rows(job_run.out / "biotype_rounds", ",")
        if row["biotype"]
    ]
    assert biotypes == sorted(biotypes, key=str.lower)


def test_every_catalogue_line_is_parsed_skipped_or_quarantined(finished, awkward_dir):
    job_run = finished(catalogues.read_gtf_features)
    data_lines_sql = "FROM catalogue_lines WHERE catalogue = 'gencode' AND NOT regexp_matches(line_text, '^#|^ *$')"
    quarantined = read_parquet_rows(job_run.out / "broken_lines")
    processed = job_run.result["line_no"].to_pylist() + [
        row["line_no"] for row in quarantined
    ]
    assert sorted(processed) == sorted(
        run_sql(awkward_dir, data_lines_sql)["line_no"].to_pylist()
    )
    assert {row["reason"] for row in quarantined} == {
        "not_nine_fields",
        "bad_position",
        "start_after_end",
    }


def test_mirbase_gtf_is_written_in_source_order_without_null_attributes(finished):
    job_run = finished(catalogues.build_mirbase_gtf)
    feature_order = {"gene": 0, "transcript": 1, "exon": 2}
    expected = sorted(
        job_run.result.to_pylist(),
        key=lambda row: (row["line_no"], feature_order[row["feature_type"]]),
    )
    for line, row in zip(read_text_lines(job_run.out / "gtf"), expected, strict=True):
        assert line.split("\t")[2:4] == [row["feature_type"], str(row["start_pos"])]
        assert ("transcript_id" in line) == (row["transcript_id"] is not None)


@pytest.mark.parametrize(
    ("job", "folder", "separator"),
    [
        (reads.barcode_stats, "barcode_stats", "\t"),
        (reports.feature_stats, "feature_stats", "\t"),
        (reports.library_summary, "summary", ","),
    ],
)
def test_reports_include_header_and_all_rows(finished, job, folder, separator):
    job_run = finished(job)
    written_rows = read_delimited_rows(job_run.out / folder, separator)
    assert list(written_rows[0]) == job_run.result.column_names
    assert sorted(
        (row["sample_id"], int(row["n_reads"])) for row in written_rows
    ) == to_sorted_tuples(job_run.result, "sample_id", "n_reads")


def test_qc_report_writes_sections_and_lists_missing_or_duplicate_samples(finished):
    job_run = finished(reports.collect_qc_reports)
    assert (
        sum(
            len(read_delimited_rows(section_dir))
            for section_dir in job_run.out.glob("metrics/section=*")
        )
        == job_run.result.num_rows
    )
    assert {
        row["problem"] for row in read_delimited_rows(job_run.out / "irregular_samples")
    } == {"missing", "repeated"}
