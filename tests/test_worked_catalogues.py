"""Test the annotation catalogue jobs on a small synthetic input against hand-computed expected rows."""

import pytest

from cellmill.operators.annotation import biotype_rounds
from cellmill.plans import annotation, catalogues
from tests.awkward import write_tables
from tests.compare import rows, table_rows, read_text_lines


def line(seqname, feature_type, start, end, attributes, strand="+", source="."):
    return "\t".join(
        map(
            str,
            (seqname, source, feature_type, start, end, ".", strand, ".", attributes),
        )
    )


def general(
    seqname,
    feature_type,
    start,
    end,
    gene_id,
    extra_attributes="",
    strand="+",
    biotype="lncRNA",
):
    attributes = f'gene_id "{gene_id}"; gene_type "{biotype}"; gene_name "{gene_id.upper()}"; {extra_attributes}'
    return line(seqname, feature_type, start, end, attributes.strip(), strand)


CATALOGUES = {
    "mirbase": [
        line("chr3", "miRNA_primary_transcript", 90, 160, "ID=MI1;Name=hsa-mir-1"),
        line("chr3", "miRNA", 100, 121, "ID=MIMAT1;Name=hsa-miR-1-5p;Derives_from=MI1"),
        line("chr3", "miRNA_primary_transcript", 300, 360, "ID=MI1;Name=hsa-mir-1"),
    ],
    "mirgenedb": [
        line("chr3", "pre_miRNA", 500, 560, "ID=Hsa-Mir-2_pre;Alias=MI2"),
        line("chr3", "miRNA", 500, 521, "ID=Hsa-Mir-2_5p;Alias=MIMAT2"),
        line("chr3", "miRNA", 539, 560, "ID=Hsa-Mir-2_3p"),
    ],
    "dashr": [
        line("chr4", "tRF5", 80, 99, "ID=tRNA-Ala-tRF5"),
        line("chr4", "tRNA", 100, 170, "ID=tRNA-Ala"),
        line("chr4", "tRF3", 171, 190, "ID=tRNA-Ala-tRF3"),
        line("chr5_alt", "piRNA", 1, 30, "ID=piR-7;ncbiAccession=DQ7"),
        line("chr5", "piRNA", 1, 30, "ID=piR-7;ncbiAccession=DQ7"),
        line("chr5", "snRNA", 40, 90, "ID=U1;ncbiAccession=DQ8"),
        line("chr5", "piRNA", 101, 130, "ID=piR-7;ncbiAccession=DQ7"),
    ],
    "gencode": [
        general("chr10", "gene", 5, 50, "untagged"),
        general("chr2", "gene", 9, 90, "basic", 'tag "basic";'),
        general("chr2", "gene", 1, 50, "minus", strand="-", biotype="snoRNA"),
        general("chrX", "gene", 1, 50, "last"),
        general("chrY", "gene", 1, 50, "twin", 'tag "basic"; tag "PAR";'),
        general("chr7", "gene", 1, 50, "fused", 'tag "readthrough_transcript";'),
        *(
            general("chr7", "gene", 1, 50, "unwanted", biotype=biotype)
            for biotype in ("miRNA", "artifact", "TEC")
        ),
        general("chr1", "gene", 15, 40, "displaced"),
        general("chr2", "exon", 70, 90, "basic", 'transcript_id "basic.1";'),
        general("chr2", "exon", 10, 30, "basic", 'transcript_id "basic.1";'),
        general("chr2", "exon", 12, 20, "basic", 'transcript_id "basic.1";'),
        general("chr2", "exon", 31, 40, "basic", 'transcript_id "basic.1";'),
        general("chr2", "CDS", 35, 75, "basic", 'transcript_id "basic.1";'),
    ],
    "refseq": [
        line("NC_1", "region", 1, 900, "chromosome=1"),
        line("NW_2", "region", 1, 900, "chromosome=1"),
        line("NT_3", "region", 1, 900, "chromosome=Unknown"),
        *(
            line(
                contig,
                "gene",
                10,
                20,
                "Dbxref=GeneID:77,HGNC:1;gene=RNA5S;gene_biotype=rRNA",
                source="BestRefSeq",
            )
            for contig in ("NC_1", "NW_2", "NT_3")
        ),
    ],
}

POSITION_COLUMNS = ("feature_type", "start_pos", "end_pos")
ATTRIBUTE_COLUMNS = (
    "gene_id",
    "gene_name",
    "gene_biotype",
    "transcript_id",
    "transcript_name",
    "transcript_biotype",
    "exon_id",
)

EXPECTED = {
    catalogues.build_mirbase_gtf: [
        ("gene", 90, 160, "MI1", "hsa-mir-1", "pre_miRNA", None, None, None, None),
        (
            "transcript",
            100,
            121,
            "MI1",
            "hsa-mir-1",
            "pre_miRNA",
            "MIMAT1",
            "hsa-miR-1-5p",
            "miRNA",
            None,
        ),
        (
            "exon",
            100,
            121,
            "MI1",
            "hsa-mir-1",
            "pre_miRNA",
            "MIMAT1",
            "hsa-miR-1-5p",
            "miRNA",
            "MIMAT1.e",
        ),
        ("gene", 300, 360, "MI1_1", "hsa-mir-1-1", "pre_miRNA", None, None, None, None),
    ],
    catalogues.build_mirgenedb_gtf: [
        (
            "gene",
            500,
            560,
            "MI2",
            "Hsa-Mir-2_pre",
            "pre_miRNA",
            None,
            None,
            "miRNA",
            None,
        ),
        (
            "transcript",
            500,
            521,
            "MI2",
            "Hsa-Mir-2_pre",
            "pre_miRNA",
            "MIMAT2",
            "Hsa-Mir-2_5p",
            "miRNA",
            None,
        ),
        (
            "exon",
            500,
            521,
            "MI2",
            "Hsa-Mir-2_pre",
            "pre_miRNA",
            "MIMAT2",
            "Hsa-Mir-2_5p",
            "miRNA",
            "MIMAT2.e",
        ),
    ],
    catalogues.build_mature_mirna_gtf: [
        (
            "gene",
            97,
            124,
            "MIMAT1",
            "hsa-miR-1-5p",
            "mature_miRNA",
            None,
            None,
            "miRNA",
            None,
        ),
        (
            "transcript",
            97,
            124,
            "MIMAT1",
            "hsa-miR-1-5p",
            "mature_miRNA",
            "MIMAT1.t",
            "hsa-miR-1-5pt",
            "miRNA",
            None,
        ),
        (
            "exon",
            97,
            124,
            "MIMAT1",
            "hsa-miR-1-5p",
            "mature_miRNA",
            "MIMAT1.t",
            "hsa-miR-1-5pt",
            "miRNA",
            "MIMAT1.e",
        ),
        (
            "gene",
            497,
            524,
            "MIMAT2",
            "Hsa-Mir-2_5p",
            "mature_miRNA",
            None,
            None,
            "miRNA",
            None,
        ),
        (
            "transcript",
            497,
            524,
            "MIMAT2",
            "Hsa-Mir-2_5p",
            "mature_miRNA",
            "MIMAT2.t",
            "Hsa-Mir-2_5pt",
            "miRNA",
            None,
        ),
        (
            "exon",
            497,
            524,
            "MIMAT2",
            "Hsa-Mir-2_5p",
            "mature_miRNA",
            "MIMAT2.t",
            "Hsa-Mir-2_5pt",
            "miRNA",
            "MIMAT2.e",
        ),
    ],
    catalogues.trna_fragment_genes: [
        ("gene", 80, 190, "tRNA-Ala", "tRNA-Ala", "tRNA", None, None, None, None),
        (
            "transcript",
            80,
            99,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala-tRF5",
            "tRNA-Ala-tRF5",
            "tRNA",
            None,
        ),
        (
            "exon",
            80,
            99,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala-tRF5",
            "tRNA-Ala-tRF5",
            "tRNA",
            "tRNA-Ala-tRF5.e",
        ),
        (
            "transcript",
            100,
            170,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            None,
        ),
        (
            "exon",
            100,
            170,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala.e",
        ),
        (
            "transcript",
            171,
            190,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala-tRF3",
            "tRNA-Ala-tRF3",
            "tRNA",
            None,
        ),
        (
            "exon",
            171,
            190,
            "tRNA-Ala",
            "tRNA-Ala",
            "tRNA",
            "tRNA-Ala-tRF3",
            "tRNA-Ala-tRF3",
            "tRNA",
            "tRNA-Ala-tRF3.e",
        ),
    ],
    catalogues.pirna_genes: [
        ("gene", 1, 30, "DQ7", "pir-7", "piRNA", None, None, None, None),
        ("transcript", 1, 30, "DQ7", "pir-7", "piRNA", "DQ7.t", "piR-7", "tRNA", None),
        ("exon", 1, 30, "DQ7", "pir-7", "piRNA", "DQ7.t", "piR-7", "tRNA", "DQ7.e"),
        ("gene", 101, 130, "DQ7_1", "pir-7_1", "piRNA", None, None, None, None),
        (
            "transcript",
            101,
            130,
            "DQ7_1",
            "pir-7_1",
            "piRNA",
            "DQ7_1.t",
            "piR-7_1",
            "tRNA",
            None,
        ),
        (
            "exon",
            101,
            130,
            "DQ7_1",
            "pir-7_1",
            "piRNA",
            "DQ7_1.t",
            "piR-7_1",
            "tRNA",
            "DQ7_1.e",
        ),
    ],
    catalogues.build_refseq_rrna_gtf: [
        ("gene", 10, 20, "77", "RNA5S", "rRNA", None, None, None, None),
        ("transcript", 10, 20, "77", "RNA5S", "rRNA", "77.t", "RNA5S", "rRNA", None),
        ("exon", 10, 20, "77", "RNA5S", "rRNA", "77.t", "RNA5S", "rRNA", "77.t.e"),
    ]
    * 2,
}


@pytest.fixture(scope="module")
def finished(run, spark, tmp_path_factory):
    lines = [
        (name, line_no, text)
        for name, texts in CATALOGUES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("catalogues"), {"catalogue_lines": lines}
    )
    other_jobs = [
        annotation.build_combined_annotation,
        annotation.export_transcript_models,
        catalogues.build_gencode_gtf,
    ]
    for job in [*EXPECTED, *other_jobs]:
        run.start(job, spark, data_dir)
    return lambda job: run(job, spark, data_dir)


@pytest.mark.parametrize("job", EXPECTED)
def test_converts_catalogues_to_gene_transcript_and_exon_rows(finished, job):
    assert sorted(
        table_rows(finished(job).result, *POSITION_COLUMNS, *ATTRIBUTE_COLUMNS), key=str
    ) == sorted(EXPECTED[job], key=str)


def test_gencode_filters_out_excluded_tags_and_biotypes(finished):
    gene_ids = set(finished(catalogues.build_gencode_gtf).result["gene_id"].to_pylist())
    assert gene_ids == {"untagged", "basic", "minus", "last", "displaced"}


def test_maps_accessions_to_known_chromosomes(finished):
    assert set(
        finished(catalogues.build_refseq_rrna_gtf).result["seqname"].to_pylist()
    ) == {"chr1"}
    contig_map = [
        row[:2] for row in table_rows(finished(catalogues.refseq_contig_map).result)
    ]
    assert contig_map == [("NC_1", "1"), ("NW_2", "1")]


def test_combined_annotation_sorts_by_natural_chromosome_order_then_strand_then_position(
    finished,
):
    combined = table_rows(
        finished(annotation.build_combined_annotation).result,
        "sort_no",
        *POSITION_COLUMNS,
        "origin",
        "gene_id",
    )
    assert [row[0] for row in combined] == list(range(1, 33))
    assert [
        (origin, gene_id)
        for _, feature_type, _, _, origin, gene_id in combined
        if feature_type == "gene"
    ] == [
        *[("rrna", "77"), ("rrna", "77"), ("general", "basic"), ("general", "minus")],
        *[
            ("mirna", "MI1"),
            ("mirna", "MI1_1"),
            ("trna", "tRNA-Ala"),
            ("pirna", "DQ7"),
            ("pirna", "DQ7_1"),
        ],
        *[("general", "untagged"), ("general", "last")],
    ]


def test_merges_nested_and_adjacent_exons_into_blocks(finished):
    models = read_text_lines(
        finished(annotation.export_transcript_models).out / "transcript_models"
    )
    assert len(models) == 8 and models[:2] == [
        "RNA5S\t77.t\tchr1\t+\t9\t20\t20\t20\t1\t9,\t20,",
        "BASIC\tbasic.1\tchr2\t+\t9\t90\t34\t75\t2\t9,69,\t40,90,",
    ]


def test_small_rna_round_includes_only_listed_biotypes(spark):
    biotypes_df = spark.createDataFrame(
        [("tRF5",), ("tRF5",), ("mature_miRNA",), (None,)], "gene_biotype string"
    )
    assert rows(biotype_rounds(biotypes_df)) == [
        (None, "long", 1),
        ("mature_miRNA", "long", 1),
        ("tRF5", "small", 2),
    ]
