"""Jobs that process records from an external aligner: import/export, filtering, deduplication and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmill.functions.text import UNPRINTABLE_PATTERN
from cellmill.operators.cells import CELL_KEY
from cellmill.operators.genes import get_gene_spans
from cellmill.operators.hits import (
    SECONDARY_BIT,
    original_orientation_columns,
    get_best_hits,
    decode_records,
    has_flag,
    is_hit,
    filter_passing_hits,
)
from cellmill.operators.intervals import (
    INTERVAL_COLUMNS,
    compute_coverage,
    label_loci,
    overlap_anti_join,
)
from cellmill.operators.joins import lookup_join
from cellmill.operators.libraries import get_library_columns, unpack_library_key
from cellmill.operators.regions import compute_region_metrics
from cellmill.operators.support import compute_feature_coverage
from cellmill.operators.umis import POSITION_KEY, deduplicate, get_read_positions
from cellmill.plans.inputs import DEEP_TABLES, Inputs
from cellmill.sources.fastq import count_cell_fastq, write_cell_fastq
from cellmill.sources.folders import read_parquet, write_delimited, write_parquet
from cellmill.sources.sam import load_sorted, read_sam, store_sorted, write_sam
from cellmill.sources.tables import SCHEMAS
from cellmill.workspace import checkpoint, run_concurrently, resolve_output_dir


def read_sam_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the records to ``sam`` as per-sample SAM text, read them back, and decode flags and CIGAR strings.

    Records with quality strings that are invalid in SAM are exported without qualities and quarantined
    intact in ``unprintable_qualities``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "read_sam_alignments")
    records = checkpoint(Inputs(spark, data_dir).table("sam_alignments").distinct())
    run_concurrently(
        spark,
        lambda: write_sam(records, f"{output_dir}/sam"),
        lambda: _quarantine_invalid_qualities(records, output_dir),
    )
    sam_records = checkpoint(read_sam(spark, f"{output_dir}/sam").drop("seq", "qual"))
    first_records = sam_records.groupBy("read_id").agg(
        F.min("hit_no").alias("hit_no"), F.lit(True).alias("is_first")
    )
    return decode_records(
        sam_records.join(first_records, ["read_id", "hit_no"], "left")
    ).select(
        "read_id",
        "hit_no",
        "sample_id",
        "is_hit",
        F.col("is_first").isNotNull().alias("is_first"),
        has_flag(SECONDARY_BIT).alias("is_secondary"),
        *INTERVAL_COLUMNS,
        "cigar",
        "nm",
        "score",
        "cb",
        "ur",
    )


def write_sorted_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sample's records in coordinate order, with unmapped records last, and read them back.

    Rerunning with the same ``out_dir`` overwrites only the samples being written.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'write_sorted_alignments')}/sorted"
    store_sorted(
        checkpoint(Inputs(spark, data_dir).table("sam_alignments").distinct()), path
    )
    columns = (
        "sample_id",
        "sort_no",
        "read_id",
        "hit_no",
        "sam_flag",
        "seqname",
        "start_pos",
        "cb",
        "ur",
    )
    return load_sorted(spark, path).select(*columns)


def filter_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hits by the small-RNA criteria: end-to-end, ungapped, minimum length and few mismatches."""
    hits = filter_passing_hits(Inputs(spark, data_dir).table("sam_alignments"))
    return hits.select(
        "read_id", "hit_no", "sample_id", *INTERVAL_COLUMNS, "nm", "match_length"
    ).distinct()


def select_best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each read's top-scoring passing hits, including ties, and drop reads that map to too many loci."""
    hits = get_best_hits(Inputs(spark, data_dir).table("sam_alignments"))
    return hits.select(
        "read_id", "hit_no", "hi", "nh", "sample_id", *INTERVAL_COLUMNS, "score"
    )


def strand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage tracks per sample and strand from the best hits, for viewing in a genome browser."""
    return compute_coverage(
        get_best_hits(Inputs(spark, data_dir).table("sam_alignments")),
        ["sample_id", "seqname", "strand"],
    )


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage breadth and depth for every gene, transcript and exon from the deep libraries' best hits.

    Rows without hits are features with no read support. A peak depth far above the mean indicates a fragment pileup.
    """
    inputs = Inputs(spark, data_dir, stored_as=DEEP_TABLES)
    hits = get_best_hits(inputs.table("sam_alignments")).select(
        "read_id", "sample_id", "nh", *INTERVAL_COLUMNS
    )
    return compute_feature_coverage(checkpoint(hits), inputs.table("gene_annotation"))


def rna_region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bases of each read's first best hit by region: ribosomal, exonic, intronic or intergenic."""
    inputs = Inputs(spark, data_dir)
    return compute_region_metrics(
        get_best_hits(inputs.table("sam_alignments")).filter("hi = 1"),
        inputs.table("gene_annotation"),
    )


def unannotated_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the best hits that overlap no annotated gene into loci, as candidates for unannotated small RNAs."""
    inputs = Inputs(spark, data_dir)
    strand_key = ["seqname", "strand"]
    hits = checkpoint(
        get_best_hits(inputs.table("sam_alignments")).drop("hit_no", "hi", "score")
    )
    intervals = checkpoint(hits.select(*INTERVAL_COLUMNS).distinct())
    unannotated_intervals = overlap_anti_join(
        intervals, get_gene_spans(inputs.table("gene_annotation")), INTERVAL_COLUMNS
    )
    locus_key = [*strand_key, "locus_start"]
    return (
        lookup_join(
            hits,
            label_loci(unannotated_intervals, strand_key),
            INTERVAL_COLUMNS,
            "inner",
        )
        .groupBy(*locus_key, "sample_id", "read_id", "nh")
        .agg(F.max("end_pos").alias("end_pos"))
        .groupBy(*locus_key)
        .agg(
            F.max("end_pos").alias("end_pos"),
            F.count("*").alias("n_reads"),
            F.count_if(F.col("nh") == 1).alias("n_unique_reads"),
            F.count_distinct("sample_id").alias("n_samples"),
        )
        .withColumnRenamed("locus_start", "start_pos")
    )


def dedup_alignments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove PCR duplicates, keeping one read per cell, mapping position and UMI cluster.

    Writes all records of the retained reads to ``deduplicated``, partitioned by sample, and counts to ``dedup_stats``.
    """
    records = Inputs(spark, data_dir).table("sam_alignments")
    output_dir = resolve_output_dir(spark, out_dir, "dedup_alignments")
    positions = checkpoint(get_read_positions(records))
    molecules = checkpoint(deduplicate(positions))
    deduplicated_records = records.distinct().join(molecules, "read_id", "left_semi")
    input_counts = positions.groupBy("sample_id").agg(F.count("*").alias("n_reads_in"))
    retained_counts = molecules.groupBy("sample_id").agg(
        F.sum("n_reads").alias("n_usable"), F.count("*").alias("n_reads_kept")
    )
    statistics = input_counts.join(retained_counts, "sample_id", "left").fillna(0)
    run_concurrently(
        spark,
        lambda: write_parquet(
            deduplicated_records, f"{output_dir}/deduplicated", ["sample_id"]
        ),
        lambda: write_delimited(
            statistics, f"{output_dir}/dedup_stats", order=["sample_id"]
        ),
    )
    return molecules.select("read_id", *POSITION_KEY, "ub", "n_reads")


def split_reads_by_cell(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated ``alignments`` and ``fastq`` for every called cell, and return per-cell output counts.

    Output is partitioned by sample and sorted by barcode, so each cell's rows are contiguous. One file per cell
    would create millions of small files, and Parquet statistics make barcode lookups just as efficient.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "split_reads_by_cell")
    records = inputs.table("sam_alignments")
    molecules, called_counts = run_concurrently(
        spark,
        lambda: checkpoint(
            deduplicate(get_read_positions(records, carry=["seq", "qual"]))
        ),
        inputs.called_counts,
    )
    write_cell_outputs(records, molecules, called_counts.barcodes, output_dir)

    written_alignments = read_parquet(
        spark, f"{output_dir}/alignments", SCHEMAS["sam_alignments"], ["sample_id"]
    )
    hit_counts = written_alignments.groupBy(*CELL_KEY).agg(
        F.count_distinct("read_id").alias("n_reads"), F.count("*").alias("n_hits")
    )
    fastq_counts = count_cell_fastq(spark, f"{output_dir}/fastq").withColumnRenamed(
        "n_records", "n_fastq_records"
    )
    return hit_counts.join(fastq_counts, list(CELL_KEY), "left").fillna(0)


def write_cell_outputs(
    records: DataFrame, molecules: DataFrame, barcodes: DataFrame, output_dir: str
) -> None:
    """Write the ``split_reads_by_cell`` output files from materialized ``molecules`` and called ``barcodes``.

    Reads with quality strings that are invalid in FASTQ are quarantined in ``unprintable_qualities``
    with their original qualities.
    """
    library_cols = get_library_columns(records)
    cell_molecules = checkpoint(
        lookup_join(
            molecules,
            barcodes.filter("is_cell").select(*CELL_KEY),
            CELL_KEY,
            "left_semi",
        )
    )
    # Repartition by the join key so that distinct() and the join share a single shuffle.
    distinct_hits = (
        records.filter(is_hit()).drop("cb").repartition("read_id").distinct()
    )
    hits = unpack_library_key(
        distinct_hits.join(cell_molecules.select("read_id", "cb"), "read_id")
    )
    reads = unpack_library_key(
        cell_molecules.filter(F.length("seq") == F.length("qual")).withColumns(
            original_orientation_columns()
        )
    )
    run_concurrently(
        records.sparkSession,
        lambda: write_parquet(
            checkpoint(hits),
            f"{output_dir}/alignments",
            library_cols,
            ["cb", "read_id", "hit_no"],
        ),
        lambda: write_cell_fastq(reads, f"{output_dir}/fastq", library_cols),
        lambda: _quarantine_invalid_qualities(reads, output_dir),
    )


def _quarantine_invalid_qualities(records: DataFrame, output_dir: str) -> None:
    write_parquet(
        records.filter(F.col("qual").rlike(UNPRINTABLE_PATTERN)),
        f"{output_dir}/unprintable_qualities",
    )
