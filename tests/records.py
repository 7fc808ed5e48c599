"""Test data builders for small genomes and synthetic alignment records covering two genes in one cell."""

from cellmill.sources.tables import SCHEMAS

_GENE_STARTS = {"x": 100, "y": 500}


def create_two_gene_annotation(spark):
    genes = [
        (start, "chr1", None, "gene", start, start + 50, "+", gene, *[None] * 6)
        for gene, start in _GENE_STARTS.items()
    ]
    return spark.createDataFrame(genes, SCHEMAS["gene_annotation"])


def create_alignment_records(spark, hits):
    """Create one alignment record for each ``(read_id, hit_no, gene, umi)`` tuple."""
    records = [
        (
            read_id,
            hit_no,
            "s",
            1,
            0,
            "chr1",
            _GENE_STARTS[gene],
            "22M",
            0,
            22,
            None,
            None,
            "ACGT",
            umi,
        )
        for read_id, hit_no, gene, umi in hits
    ]
    return spark.createDataFrame(records, SCHEMAS["sam_alignments"])


def create_genome_chunks(spark, contigs, width=60):
    """Split contigs into the chunks ``parse_fasta`` would return for FASTA lines of the given width."""
    chunks = [
        (name, start + 1, min(start + width, len(bases)), bases[start : start + width])
        for name, bases in contigs.items()
        for start in range(0, len(bases), width)
    ]
    return spark.createDataFrame(
        chunks, "seqname string, start_pos long, end_pos long, seq string"
    )
