"""Jobs that process externally demultiplexed FASTQ files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.dna import count_bases, count_q30
from cellmill.operators.demux import SAMPLE
from cellmill.operators.mates import (
    READ_KEY,
    pivot_segments,
    join_mates,
    orphan_reads,
    filter_complete_reads,
)
from cellmill.plans.inputs import Inputs
from cellmill.protocol import BarcodeLayout, Trimming
from cellmill.sources.fastq import (
    broken_records,
    assemble_labelled_records,
    label_files,
    parse_records,
    filter_valid_records,
    write_fastq,
)
from cellmill.sources.fastq_scan import scan_fastq
from cellmill.sources.folders import write_parquet
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir

PAIRED_SCHEMA = """
    run_id string, project_id string, sample_id string, read_name string,
    bc_seq string, bc_qual string, cdna_seq string, cdna_qual string"""


def label_fastq_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input FASTQ files with their run, project, sample, segment and line count."""
    files = (
        Inputs(spark, data_dir)
        .table("fastq_lines")
        .groupBy("file_path")
        .agg(F.count("*").alias("n_lines"))
    )
    return label_files(files).select("file_path", *SAMPLE, "segment", "n_lines")


def read_fastq_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse FASTQ lines into records, returning valid records and writing invalid ones to ``broken_records``."""
    records = checkpoint(
        assemble_labelled_records(Inputs(spark, data_dir).table("fastq_lines")).drop(
            *SAMPLE, "segment"
        )
    )
    write_parquet(
        broken_records(records),
        f"{resolve_output_dir(spark, out_dir, 'read_fastq_records')}/broken_records",
    )
    return filter_valid_records(records)


def profile_fastq_delivery(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Profile every FASTQ file under ``path`` by scanning its raw bytes, including very large or corrupt files.

    Returns per-file counts of valid records, distinct sequences and records with a poly-A tail; total, GC, N and Q30
    base counts; and minimum and maximum read length. Only the sequences are shuffled, for the distinct count.
    Files without records have zero counts.
    """
    seq, n_copies = F.col("seq"), F.col("n_copies")
    sequences = (
        scan_fastq(spark, path, split_bytes, mark_files=True)
        .groupBy("file_path", "seq")
        .agg(
            F.count(seq).alias("n_copies"),
            F.sum(count_q30(F.col("qual"))).alias("n_q30"),
        )
    )
    record_metrics = {
        "n_with_tail": seq.contains("A" * Trimming().tail_length).cast("int"),
        "n_bases": F.length(seq),
        "n_gc": count_bases(seq, "GC"),
        "n_n": count_bases(seq, "N"),
    }
    return sequences.groupBy("file_path").agg(
        F.sum(n_copies).alias("n_records"),
        F.count(seq).alias("n_distinct_seqs"),
        *(
            F.sum(n_copies * F.zeroifnull(value)).alias(name)
            for name, value in record_metrics.items()
        ),
        F.sum("n_q30").alias("n_q30"),
        F.min(F.length(seq)).alias("min_length"),
        F.max(F.length(seq)).alias("max_length"),
    )


def merge_fastq_mates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each read's three segments by read name and concatenate the first two into one barcode read.

    Writes ``fastq`` per sample, with the 'bc' and 'cdna' segments in the same order, plus the ``pair_reads`` outputs.
    """
    out = resolve_output_dir(spark, out_dir, "merge_fastq_mates")
    reads = pair_reads(Inputs(spark, data_dir).table("fastq_lines"), out)
    segments = {"bc": ("bc_seq", "bc_qual"), "cdna": ("cdna_seq", "cdna_qual")}
    write_fastq(reads, f"{out}/fastq", SAMPLE, F.col("read_name"), segments)
    return reads


def pair_reads(
    lines: DataFrame, out: str, layout: BarcodeLayout = BarcodeLayout()
) -> DataFrame:
    """Return the complete reads in the FASTQ lines, writing the rest to ``broken_records`` and ``orphan_reads``."""
    # Each invalid record forms its own group during pairing, so only the paired result needs to be checkpointed.
    pivoted = pivot_segments(
        parse_records(assemble_labelled_records(lines)), [*READ_KEY, "broken"]
    )
    paired = checkpoint(join_mates(pivoted, layout))
    reads = paired.filter("broken is null").drop("broken")
    run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(orphan_reads(reads), f"{out}/orphan_reads"),
        lambda: write_parquet(
            paired.filter("broken is not null").select("broken.*"),
            f"{out}/broken_records",
        ),
    )
    return filter_complete_reads(reads)
