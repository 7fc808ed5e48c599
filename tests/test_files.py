"""Tests for reading and writing the file formats, plain and gzipped, with one or many input splits.

All file contents are synthetic, and the malformed ones are intentional.
"""

import gzip
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellmill.cli import discover_jobs, main
from cellmill.functions.attributes import (
    gff3_attribute,
    gff3_pairs,
    gff3_values,
    gtf_attribute,
    gtf_pairs,
)
from cellmill.operators.catalogues import (
    ID_COLUMNS,
    build_refseq_rrna_genes,
    source_sort_keys,
    build_trna_genes,
)
from cellmill.plans.runs import dispatch_runs, load_spreadsheets
from cellmill.sources.basecalls import decode_clusters, read_run_folders
from cellmill.sources.fasta import read_fasta
from cellmill.sources.fastq import read_fastq, write_fastq
from cellmill.sources.features import FIXED_FIELDS, read_gff3, read_gtf, write_gtf
from cellmill.sources.folders import read_parquet, write_parquet
from cellmill.sources.ingest import IMPORTERS, import_table
from cellmill.sources.lines import read_lines
from cellmill.sources.matrix import MATRIX_FILE, read_matrices, write_matrices
from cellmill.sources.sam import load_sorted, read_sam, store_sorted, write_sam
from cellmill.sources.sheets import (
    read_manifest,
    read_whitelist,
    build_spreadsheet_name,
)
from cellmill.sources.tables import SCHEMAS, read_table
from tests.compare import rows, read_text_lines
from tests.records import create_alignment_records

EDGE_CASE_NAMES = [
    "0042",
    "1e5",
    "",
    "~",
    'a, "b"',
    "prøve/試料",
    "a=b%41+*",
    "tab\tand\nbreak",
    "_hidden",
    "..",
    "NULL",
]


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    data = content.encode() if isinstance(content, str) else content
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


@pytest.fixture
def spark_with_tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "301")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_line_numbers_do_not_depend_on_splits_or_compression(
    spark_with_tiny_splits, tmp_path
):
    lines = random.Random(1).choices(
        ["", " x ", "ø\r", "a\rb", "long" * 200, "#"], [9, 9, 9, 9, 0.5, 9], k=300
    )
    names = ["deep/packed.gz", "plain a+b%.txt"]
    paths = [
        write_file(tmp_path / name, "".join(f"{line}\n" for line in lines))
        for name in names
    ]
    expected = [
        (f"file:{path}", line_no, line)
        for path in paths
        for line_no, line in enumerate(lines, 1)
    ]
    assert rows(read_lines(spark_with_tiny_splits, str(tmp_path))) == expected


def test_read_fastq_handles_splits_and_header_like_quality_lines(
    spark_with_tiny_splits, tmp_path
):
    path = write_file(
        tmp_path / "reads.fastq",
        "".join(f"@read{n} note\nacgt\n+\n@+@+\n" for n in range(1, 60)) + "@cut\nAC",
    )
    records = rows(
        read_fastq(spark_with_tiny_splits, path),
        "record_no",
        "read_name",
        "read_comment",
        "seq",
        "qual",
    )
    assert records == [(n, f"read{n}", "note", "ACGT", "@+@+") for n in range(1, 60)]


def test_fastq_round_trip(spark, tmp_path):
    reads = spark.createDataFrame(
        [("s", 1, "ACGT", "@EEE"), ("s", 2, "AC", None), ("t", 3, "", "")],
        ["sample", "id", "b", "q"],
    )
    write_fastq(
        reads, str(tmp_path / "out"), ["sample"], F.col("id"), {"R1": ("b", "q")}
    )
    records = read_fastq(spark, str(tmp_path / "out"))
    assert rows(records, "read_name", "seq", "qual") == [
        ("1", "ACGT", "@EEE"),
        ("2", "", ""),
        ("3", "", ""),
    ]


def test_fasta_chunks_are_contiguous_within_each_contig(
    spark_with_tiny_splits, tmp_path
):
    path = write_file(
        tmp_path / "genome.fa",
        "stray\n>one first\n" + "acgtn\r\n\n" * 90 + ">two\nGG\n>one\nTT",
    )
    chunks = rows(
        read_fasta(spark_with_tiny_splits, path),
        "seqname",
        "start_pos",
        "end_pos",
        "seq",
    )
    assert chunks == [
        *(("one", start, start + 4, "ACGTN") for start in range(1, 450, 5)),
        ("one", 451, 452, "TT"),
        ("two", 1, 2, "GG"),
    ]


def test_gff3_values_are_split_before_decoding(spark):
    attributes = F.lit(" Note=a%2Cb,H+%2541 ;flag;xID=no;ID=first;ID=second,;Empty=")
    value_cols = [
        gff3_attribute(attributes, key) for key in ("Note", "ID", "Empty", "flag")
    ]
    expected_pairs = [
        "Note=a,b",
        "Note=H+%41",
        "xID=no",
        "ID=first",
        "ID=second",
        "ID=",
        "Empty=",
    ]
    assert rows(
        spark.range(1).select(
            *value_cols, gff3_values(attributes, "ID"), gff3_pairs(attributes)
        )
    ) == [("a,b", "first", "", None, ["first", "second", ""], expected_pairs)]


def test_gtf_quoted_text_is_not_parsed_as_attribute(spark, tmp_path):
    path = write_file(
        tmp_path / "genes.gtf",
        'chr1\t.\tgene\t1\t2\t.\t+\t.\tnote "x; gene_id y"; tag a; gene_id  "G"; tag "b"',
    )
    attributes = F.col("attributes")
    features = read_gtf(spark, path).select(
        gtf_attribute(attributes, "gene_id"),
        gtf_attribute(attributes, "G"),
        gtf_pairs(attributes),
    )
    assert rows(features) == [
        ("G", None, ["note=x; gene_id y", "tag=a", "gene_id=G", "tag=b"])
    ]


def test_trna_genes_from_gff3_round_trip_through_gtf(spark, tmp_path):
    features = [
        ("tRF5", 80, 99, "t-tRF5"),
        ("tRNA", 100, 170, "t"),
        ("tRF3", 171, 190, "t-tRF3"),
    ]
    gff3 = "".join(
        f"chr1\tdb\t{kind}\t{start}\t{end}\t.\t.\t.\tID={name}\n"
        for kind, start, end, name in features
    )
    genes = build_trna_genes(
        read_gff3(spark, write_file(tmp_path / "small.gff3.gz", gff3))
    )
    write_gtf(genes, str(tmp_path / "gtf"), source_sort_keys(genes), compression="gzip")

    attributes = {name: gtf_attribute(F.col("attributes"), name) for name in ID_COLUMNS}
    loaded = read_gtf(spark, str(tmp_path / "gtf")).withColumns(attributes)
    assert rows(loaded, *FIXED_FIELDS, *ID_COLUMNS) == rows(
        genes, *FIXED_FIELDS, *ID_COLUMNS
    )
    lines = rows(loaded, "line_no", "feature_type", "start_pos", "end_pos", "gene_id")
    assert len(lines) == 7 and lines[0] == (1, "gene", 80, 190, "t")


def test_rrna_on_patch_contigs_can_be_excluded(spark, tmp_path):
    lines = []
    for accession, chromosome in [("NC_1", "1"), ("NW_2", "1"), ("NW_3", "Unknown")]:
        lines.append(
            f"{accession}\tdb\tregion\t1\t999\t.\t+\t.\tchromosome={chromosome}"
        )
        lines.append(
            f"{accession}\tBestRefSeq\tgene\t5\t9\t.\t+\t.\tDbxref=GeneID:7,X:1;gene=R;gene_biotype=rRNA"
        )
    features = read_gff3(spark, write_file(tmp_path / "all.gff3", "\n".join(lines)))
    assert (
        rows(build_refseq_rrna_genes(features), "seqname", "gene_id")
        == [("chr1", "7")] * 6
    )
    assert rows(build_refseq_rrna_genes(features, "^NC_"), "exon_id") == [
        (None,),
        (None,),
        ("7.t.e",),
    ]


def test_spreadsheets_are_read_as_strings_in_row_order(spark, tmp_path):
    write_file(
        tmp_path / "run 1.csv",
        'notes,index_seq,sample_id,project_id\n"two\nlines",ACGT,0042,p\n,TTTT,"a, ""b""",\n',
    )
    assert rows(read_manifest(spark, str(tmp_path))) == [
        ("run 1", 1, "p", "0042", "ACGT"),
        ("run 1", 2, None, 'a, "b"', "TTTT"),
    ]


def test_load_spreadsheets_handles_per_file_schemas_and_arbitrary_run_ids(
    spark, tmp_path
):
    write_file(
        tmp_path / "A+B.csv",
        "\ufeffproject_id,sample_id,index_seq\r\np, s ,AC\r\n\r\n,,\r\n",
    )
    write_file(
        tmp_path / "100%.csv",
        'sample_id,notes,who,index_seq,project_id\n"s\r\nt",n,w,GG,q\n',
    )
    write_file(tmp_path / "no index.csv", "project_id,sample_id\np,s\n")
    edge_case_run_ids = ["", ".hidden", "_x", "a/b:c*", "%41", "prøve"]
    for run_id in edge_case_run_ids:
        write_file(
            tmp_path / build_spreadsheet_name(run_id),
            "project_id,sample_id,index_seq\np,s,TT",
        )

    loaded = load_spreadsheets(spark, str(tmp_path), str(tmp_path / "_out"))
    assert rows(
        loaded.filter("index_seq = 'TT' and sheet_complete"), "run_id"
    ) == sorted(zip(edge_case_run_ids))
    assert rows(loaded.filter("not index_seq <=> 'TT'")) == [
        ("100%", 1, "q", "s\r\nt", "GG", True),
        ("A+B", 1, "p", " s ", "AC", False),
        ("A+B", 2, None, None, None, False),
        ("no index", 1, "p", "s", None, False),
    ]
    assert read_text_lines(tmp_path / "_out/incomplete_runs")[1:] == [
        "A+B\t2",
        "no index\t1",
    ]


@pytest.mark.parametrize("name", ["a+b c.txt", "marked.txt.gz"])
def test_byte_order_mark_is_kept_by_default_and_can_be_stripped(spark, tmp_path, name):
    write_file(tmp_path / name, "\ufefffirst\n\ufeffsecond\n")
    write_file(tmp_path / "plain.txt", "plain\n")
    assert rows(read_lines(spark, str(tmp_path)), "line_text") == [
        ("plain",),
        ("\ufefffirst",),
        ("\ufeffsecond",),
    ]
    assert ("first",) in rows(
        read_lines(spark, str(tmp_path), keep_byte_order_mark=False), "line_text"
    )


def test_decodes_tile_with_four_million_clusters(spark):
    """Every other cluster passes the filter, and every base call is a C with quality 16."""
    n_clusters = 2**22
    content_expr = f"if(id = 0, repeat('01', {6 + n_clusters // 2}), repeat('A', {4 + n_clusters}))"
    tile_exprs = ("'R' run_id", "1 lane", "1L tile")
    files = spark.range(9).selectExpr(
        *tile_exprs, "int(id) cycle_no", f"binary({content_expr}) file_bytes"
    )
    runs = spark.range(1).selectExpr(
        "'R' run_id", *(f"2 {segment}_cycles" for segment in ("r1", "i1", "r2", "r3"))
    )
    decoded = (
        decode_clusters(files, runs)
        .groupBy("r3", "r3_qual")
        .agg(F.count("*"), F.max("cluster_no"))
    )
    assert rows(decoded) == [("CC", "11", n_clusters // 2, n_clusters)]


def test_sam_files_without_read_groups_or_hit_numbers_are_separate_samples(
    spark, tmp_path
):
    def format_sam(*records):
        return "".join(
            "{}\t{}\tc\t{}\t255\t2M\t*\t0\t0\tAC\tEE\t{}\r\n".format(*record)
            for record in records
        )

    write_file(
        tmp_path / "liver+1.sam",
        format_sam(
            ("r", 256, 1, "NM:i:1"),
            ("r", 0, 2, "NM:i:0\tCB:Z:AC"),
            ("7", 0, 3, "CB:Z:-"),
        ),
    )
    write_file(
        tmp_path / "lung.sam.gz",
        format_sam(
            ("r", 0, 4, "nM:i:2\tNM:i:3"),
            ("7", 0, 5, "UR:Z:-"),
            ("r", 256, 6, "NH:i:2"),
        ),
    )
    records = read_sam(spark, str(tmp_path))
    assert rows(records, "start_pos", "sample_id", "hit_no", "nm", "cb", "ur") == [
        (1, "liver+1", 2, 1, None, None),
        (2, "liver+1", 1, 0, "AC", None),
        (3, "liver+1", 1, None, None, None),
        (4, "lung", 1, 2, None, None),
        (5, "lung", 1, None, None, None),
        (6, "lung", 2, None, None, None),
    ]
    positions_by_read = records.groupBy("read_id").agg(
        F.sort_array(F.collect_list("start_pos")).alias("places")
    )
    assert rows(positions_by_read, "places") == [([1, 2],), ([3],), ([4, 6],), ([5],)]


def test_sam_header_lists_referenced_contigs(spark, tmp_path):
    records = create_alignment_records(spark, [(1, 1, "y", None)])
    write_sam(records, str(tmp_path / "reached"))
    write_sam(
        records,
        str(tmp_path / "known"),
        spark.createDataFrame([("chr1", 9000)], ["seqname", "length"]),
    )
    headers = [
        read_text_lines(tmp_path / name / "sample_id=s")[2]
        for name in ("reached", "known")
    ]
    assert headers == ["@SQ\tSN:chr1\tLN:521", "@SQ\tSN:chr1\tLN:9000"]


def test_whitelist_is_trimmed_and_deduplicated(spark, tmp_path):
    assert rows(
        read_whitelist(
            spark, write_file(tmp_path / "list.txt.gz", " AC\t\r\n\nAC\nac\n")
        )
    ) == [("AC",), ("ac",)]


@pytest.mark.parametrize("clusters_per_block", [1, 2, 8192])
def test_run_folder_decoding_does_not_depend_on_block_size(
    spark, tmp_path, clusters_per_block
):
    lane_dir = tmp_path / "RUN/Data/Intensities/BaseCalls/L002"
    write_file(lane_dir / "s_2_1101.filter", bytes(12) + bytes([1, 0, 3]))
    for cycle, calls in enumerate(
        [[160, 9, 0], [161, 9, 255], [162, 9, 1], [163, 9, 4]], 1
    ):
        write_file(lane_dir / f"C{cycle}.1/s_2_1101.bcl", bytes([3, 0, 0, 0, *calls]))
    runs = spark.createDataFrame(
        [("RUN", 1, 1, 1, 1)],
        "run_id string, r1_cycles int, i1_cycles int, r2_cycles int, r3_cycles int",
    )
    assert rows(
        decode_clusters(
            read_run_folders(spark, str(tmp_path)), runs, clusters_per_block
        )
    ) == [
        ("RUN", 2, 1101, 1, "A", "I", "C", "I", "G", "I", "T", "I"),
        ("RUN", 2, 1101, 3, "N", "!", "T", "`", "C", "!", "A", '"'),
    ]


def test_sam_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    records = read_table(spark, awkward_dir, "sam_alignments").distinct()
    write_sam(records, str(tmp_path / "sam"))
    assert rows(read_sam(spark, str(tmp_path / "sam"))) == rows(records)
    assert (
        min((tmp_path / "sam/sample_id=0042").glob("part-*"))
        .read_text()
        .startswith("@HD\t")
    )


def test_store_sorted_overwrites_only_the_given_samples(spark, awkward_dir, tmp_path):
    records = read_table(spark, awkward_dir, "sam_alignments").distinct()
    store_sorted(records, str(tmp_path))
    store_sorted(records.filter("sample_id = '0042' and read_id < 10"), str(tmp_path))
    stored = load_sorted(spark, str(tmp_path))
    assert rows(stored, *records.columns) == rows(
        records.filter("sample_id != '0042' or read_id < 10")
    )
    numbering = stored.groupBy("sample_id").agg(
        F.expr("max(sort_no) = count(*) as is_dense")
    )
    assert numbering.filter("not is_dense").isEmpty()


def test_write_parquet_preserves_partition_values_and_rejects_existing_path(
    spark, tmp_path
):
    df = spark.createDataFrame(enumerate(EDGE_CASE_NAMES), "n int, name string")
    path = str(tmp_path / "table")
    write_parquet(df, path, ["name"])
    assert rows(read_parquet(spark, path, "n int, name string", ["name"])) == list(
        enumerate(EDGE_CASE_NAMES)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(df, path, ["name"])


def test_matrix_round_trip_with_multiple_part_files(spark_at_scale, tmp_path):
    rng = random.Random(2)
    barcodes = {"".join(rng.choices("ACGT", k=8)) for _ in range(200)}
    entries = sorted(
        ("big", cb, gene, rng.random() / 1e5)
        for cb in barcodes
        for gene in rng.sample(EDGE_CASE_NAMES, 3)
    )
    counts = spark_at_scale.createDataFrame(entries, ["sample_id", "cb", "gene", "n"])
    write_matrices(counts, str(tmp_path), ["sample_id"], "gene", {MATRIX_FILE: "n"})
    assert (
        len(list(tmp_path.glob(f"libraries/sample_id=big/file={MATRIX_FILE}/part-*")))
        > 1
    )
    stored = read_matrices(spark_at_scale, str(tmp_path), ["sample_id"])
    assert rows(stored, "sample_id", "cb", "feature", "value") == entries


def test_every_importer_populates_its_table(spark, tmp_path):
    header = ",".join(
        column.split()[0] for column in SCHEMAS["sequencing_runs"].split(",")
    )
    cases = {
        "sequencing_runs": (
            "runs.csv",
            f"{header}\nR,,demux,,true,8,8,16,50,2026-03-01",
            ("R", None, "demux", None, True),
        ),
        "sample_manifest": (
            "R.csv",
            "project_id,sample_id,index_seq\np,s,AC",
            ("R", 1, "p", "s", "AC"),
        ),
        "barcode_whitelist": ("list.txt", "ACGT", ("ACGT",)),
        "genome_fasta": ("genome.fa.gz", ">chr1", (1, ">chr1")),
        "gene_annotation": (
            "a.gtf",
            '#\nc\t.\tgene\t1\t9\t.\t-\t.\tgene_id "g";',
            (2, "c", None, "gene", 1, 9, "-", "g"),
        ),
        "basecall_files": (
            "R/Data/Intensities/BaseCalls/L001/C7.1/s_1_11.bcl",
            "x",
            ("R", 1, 11, 7, b"x"),
        ),
        "fastq_lines": (
            "R/p q/s_S1_R1_001.fastq.gz",
            "@x",
            ("R/p q/s_S1_R1_001.fastq.gz", 1, "@x"),
        ),
        "sam_alignments": (
            "a.sam",
            "@HD\n5\t16\tc\t7\t255\t2M\t*\t0\t0\tAC\tEE\tRG:Z:s",
            (5, 1, "s", 1, 16, "c", 7, "2M"),
        ),
        "catalogue_lines": ("mirbase.gff3.gz", "#", ("mirbase", 1, "#")),
        "qc_report_lines": (
            "old/s_Summary.csv",
            "a,1",
            ("old/s_Summary.csv", 1, "a,1"),
        ),
    }
    assert cases.keys() == IMPORTERS.keys()
    for table, (name, content, expected) in cases.items():
        write_file(tmp_path / table / name, content)
        import_table(spark, table, str(tmp_path / table), str(tmp_path / "data"))
        (row,) = rows(read_table(spark, str(tmp_path / "data"), table))
        assert row[: len(expected)] == expected


def test_dispatch_runs_tolerates_missing_optional_tables(spark, awkward_dir, tmp_path):
    for table in ("sequencing_runs", "fastq_lines"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    decisions = dispatch_runs(spark, str(tmp_path)).filter("status != 'no_input'")
    assert rows(decisions, "run_id", "status") == [
        ("0042", "ok"),
        ("plain", "no_sheet"),
    ]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs()) > 80
    main(["run", "dispatch_runs", awkward_dir, "--result", str(tmp_path / "result")])
    assert ("idle", "no_input") in rows(
        spark.read.parquet(str(tmp_path / "result")), "run_id", "status"
    )
    with pytest.raises(SystemExit):
        main(["run", "dispatch_runs", awkward_dir, "--mode", "EM"])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in discover_jobs() if f"| `{name}` |" not in jobs_doc] == []
