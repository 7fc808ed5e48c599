"""Jobs that align trimmed reads to the genome. A ``genome_index`` built by ``index_genome`` replaces the FASTA."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.dna import reverse_complement
from cellmill.operators.alignment import (
    HIT_COLUMNS,
    filter_accepted_hits,
    align_inserts,
    count_hits_per_contig,
    compute_mapping_statistics,
    unmapped,
)
from cellmill.operators.barcodes import extract_tags
from cellmill.operators.demux import LIBRARY_KEY
from cellmill.operators.gapped import align_with_gaps
from cellmill.operators.genome import Genome
from cellmill.operators.hits import MINUS_STRAND_BIT, get_first_records, has_flag
from cellmill.operators.intervals import INTERVAL_COLUMNS
from cellmill.operators.isomirs import match_variants, compute_variant_shares
from cellmill.operators.joins import lookup_join
from cellmill.operators.tagging import ReferenceData, tag_alignments
from cellmill.operators.trimming import trim, trim_and_filter
from cellmill.plans.inputs import Inputs
from cellmill.protocol import AlignmentLimits, GapLimits
from cellmill.sources.fasta import parse_fasta, read_fasta
from cellmill.sources.fastq import write_fastq
from cellmill.sources.folders import read_parquet, write_parquet
from cellmill.sources.genome_index import (
    add_contigs,
    open_genome_index,
    write_genome_index,
)
from cellmill.sources.sam import coordinate_order
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

_UNMAPPED_SEGMENTS = {
    "cdna": ("insert_seq", "insert_qual"),
    "bc": ("bc_seq", "bc_qual"),
}
_SEQUENCE_COLUMNS = ("insert_seq", "insert_qual", "bc_seq", "bc_qual")


def read_genome_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reference genome as sequence chunks with their contig name and position."""
    return parse_fasta(Inputs(spark, data_dir).table("genome_fasta"))


def index_genome(
    spark: SparkSession,
    data_dir: str,
    index_dir: str,
    limits: AlignmentLimits = AlignmentLimits(),
) -> DataFrame:
    """Build a genome index so that later jobs can skip reading and preprocessing the FASTA. Returns the contigs."""
    return write_genome_index(
        Inputs(spark, data_dir).genome(), index_dir, limits
    ).contigs


def extend_index(spark: SparkSession, fasta_path: str, index_dir: str) -> DataFrame:
    """Add the contigs of a FASTA file, such as spike-ins, to a genome index. Returns all contigs in the index."""
    return add_contigs(checkpoint(read_fasta(spark, fasta_path)), index_dir).contigs


def align_reads(
    spark: SparkSession, data_dir: str, genome_index: str | None = None
) -> DataFrame:
    """Align trimmed reads end to end on both strands with at most one mismatch, keeping all best hits."""
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    return _trim_and_align(inputs.raw_reads(), inputs.genome)


def align_to_index(raw_reads: DataFrame, index_dir: str, out: str) -> DataFrame:
    """Align the given raw reads as in ``align_reads``, write the ``hits``, and return hit counts per contig."""
    spark = raw_reads.sparkSession
    index = open_genome_index(spark, index_dir)
    hits = _trim_and_align(raw_reads, lambda: index)
    write_parquet(hits, f"{out}/hits")
    return count_hits_per_contig(
        read_parquet(spark, f"{out}/hits", hits.schema.toDDL()), index
    )


def realign_with_indels(
    spark: SparkSession,
    data_dir: str,
    genome_index: str | None = None,
    gaps: GapLimits = GapLimits(),
) -> DataFrame:
    """Realign externally aligned reads using the small-RNA limits, allowing one short insertion or deletion."""
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    first_records = get_first_records(
        inputs.table("sam_alignments"), ["sample_id", "sam_flag", "seq"]
    )
    original_seq = F.when(
        has_flag(MINUS_STRAND_BIT), reverse_complement(F.col("seq"))
    ).otherwise(F.col("seq"))
    inserts = first_records.filter("seq is not null").select(
        "read_id", "sample_id", original_seq.alias("insert_seq")
    )
    reads, genome = run_concurrently(spark, lambda: checkpoint(inserts), inputs.genome)
    hits = lookup_join(
        reads,
        filter_accepted_hits(align_with_gaps(reads, genome, gaps=gaps)),
        ["insert_seq"],
        "inner",
    )
    return hits.select(
        "read_id", *INTERVAL_COLUMNS, "sample_id", "cigar", "nm", "score", "nh"
    )


def unmapped_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genome_index: str | None = None,
) -> DataFrame:
    """Return the trimmed reads that have no accepted alignment, with the reason, for contamination screening.

    Also writes them and their barcode reads as FASTQ per run, under ``unmapped``.
    """
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    out = resolve_output_dir(spark, out_dir, "unmapped_reads")
    trimmed = trim_and_filter(inputs.raw_reads(), qualities="r3_qual").select(
        "read_id", "run_id", *_SEQUENCE_COLUMNS
    )
    reads, genome = run_concurrently(
        spark, lambda: checkpoint(trimmed.distinct()), inputs.genome
    )
    unmapped_df = unmapped(reads, align_inserts(reads, genome))
    write_fastq(
        unmapped_df, f"{out}/unmapped", ["run_id"], F.col("read_id"), _UNMAPPED_SEGMENTS
    )
    return unmapped_df.drop("bc_seq", "bc_qual")


def alignment_stats(
    spark: SparkSession, data_dir: str, genome_index: str | None = None
) -> DataFrame:
    """Count each library's reads by trimming and alignment outcome: unique, multi-locus, too many hits or unmapped."""
    inputs = Inputs(spark, data_dir, genome_index=genome_index)

    def count_inserts() -> DataFrame:
        reads = (
            trim(inputs.library_reads())
            .select("read_id", *LIBRARY_KEY, "insert_seq")
            .distinct()
        )
        return checkpoint(
            reads.groupBy(*LIBRARY_KEY, "insert_seq").agg(F.count("*").alias("n_reads"))
        )

    inserts, genome = run_concurrently(spark, count_inserts, inputs.genome)
    return compute_mapping_statistics(
        inserts, align_inserts(inserts, genome), LIBRARY_KEY
    )


def annotate_isomirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each distinct trimmed sequence as a mature miRNA variant, with its shifts, substitution and addition."""
    inputs = Inputs(spark, data_dir)
    return match_variants(
        trim_and_filter(inputs.raw_reads()), inputs.isomir_templates()
    )


def isomir_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each miRNA's reads that are canonical, shifted at either end, substituted or extended.

    A shifted 5' end changes which genes a miRNA silences, and often indicates an inaccurate annotation.
    """
    inputs = Inputs(spark, data_dir)
    inserts = (
        trim_and_filter(inputs.raw_reads())
        .groupBy("insert_seq")
        .agg(F.count_distinct("read_id").alias("n_reads"))
    )
    return compute_variant_shares(
        *run_concurrently(spark, lambda: checkpoint(inserts), inputs.isomir_templates)
    )


def align_and_tag_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genome_index: str | None = None,
) -> DataFrame:
    """Align each library's reads and tag every hit with barcode, UMI and gene, keeping unmapped reads.

    See ``write_sorted_alignments`` for the output files.
    """
    inputs = Inputs(spark, data_dir, genome_index=genome_index)
    reads, reference = run_concurrently(spark, inputs.library_reads, inputs.targets)
    alignments = tag_library_reads(
        reads.withColumnsRenamed({"r3": "cdna_seq", "r3_qual": "cdna_qual"}), reference
    )
    return write_sorted_alignments(
        alignments, resolve_output_dir(spark, out_dir, "align_and_tag_reads")
    ).select(
        "read_id",
        "hi",
        *LIBRARY_KEY,
        "seqname",
        "start_pos",
        "end_pos",
        "strand",
        "nh",
        "nm",
        "score",
        "bc_seq",
        "bc_qual",
        "cr",
        "ur",
        "cb",
        "cb_status",
        "gx",
        "gn",
        "ub",
    )


def tag_library_reads(reads: DataFrame, reference: ReferenceData) -> DataFrame:
    """Trim the reads, apply ``tag_alignments`` and checkpoint the result.

    ``reads`` must have a read ID, the library key, and the 'bc' and 'cdna' sequence and quality columns.
    Duplicate rows do not affect barcodes, hits or UMI clusters, so they are left for ``write_sorted_alignments`` to drop.
    """
    trimmed = trim_and_filter(reads, bases="cdna_seq", qualities="cdna_qual")
    tagged_reads = checkpoint(
        extract_tags(trimmed.select("read_id", *LIBRARY_KEY, *_SEQUENCE_COLUMNS))
    )
    return checkpoint(tag_alignments(tagged_reads, LIBRARY_KEY, reference))


def write_sorted_alignments(alignments: DataFrame, out: str) -> DataFrame:
    """Write and return distinct ``alignments``, partitioned by library and sorted by contig and position.

    The output includes bases and qualities. Unmapped reads sort last and are also written as FASTQ under ``unmapped``.
    """
    is_mapped = F.col("nh") > 0
    path = f"{out}/alignments"
    write_parquet(
        alignments.drop("cr", "ur", "umi_status"),
        path,
        LIBRARY_KEY,
        [*coordinate_order(is_mapped), "read_id", "hi"],
        distinct=True,
        derive=lambda sorted_df: extract_tags(sorted_df).select(alignments.columns),
    )
    written_df = read_parquet(
        alignments.sparkSession, path, alignments.schema.toDDL(), LIBRARY_KEY
    )
    write_fastq(
        written_df.filter(~is_mapped),
        f"{out}/unmapped",
        LIBRARY_KEY,
        F.col("read_id"),
        _UNMAPPED_SEGMENTS,
    )
    return written_df


def _trim_and_align(
    raw_reads: DataFrame, load_genome: Callable[[], Genome]
) -> DataFrame:
    trimmed = trim_and_filter(raw_reads).select("read_id", "insert_seq")
    reads, genome = run_concurrently(
        raw_reads.sparkSession, lambda: checkpoint(trimmed.distinct()), load_genome
    )
    hits = filter_accepted_hits(align_inserts(reads, genome))
    return lookup_join(reads, hits, ["insert_seq"], "inner").select(
        "read_id", *HIT_COLUMNS
    )
